"""Overdue-order alerts on made-up events: raised in time, revised once, never repeated."""

from __future__ import annotations

import datetime as dt

from batchlens.streaming import overdue_orders
from batchlens.streaming import status_events as se


def at(minute):
    return dt.datetime(2026, 1, 1, 23, 0) + dt.timedelta(minutes=minute)


def test_alerts_come_while_the_stream_runs_and_restarts_repeat_none(spark, tmp_path):
    arrivals = [
        # In time; never finished; finished late; finished in time but known too late.
        [("quick", "assigned", 0, 0), ("lost", "assigned", 0, 0), ("slow", "assigned", 5, 5), ("quiet", "assigned", 6, 6)],
        [("quick", "delivered", 30, 30), ("moved", "cancelled", 58, 58), ("exact", "assigned", 10, 59)],
        # The clock passes the due time of "lost" and reaches that of "exact".
        [("lost", "picked_up", 61, 61), ("other", "assigned", 70, 70)],
        [("exact", "delivered", 70, 70), ("slow", "delivered", 80, 80), ("quiet", "delivered", 40, 90)],
        # An assignment that arrives last makes a finished order overdue; copies change nothing.
        [("moved", "assigned", -10, 95), ("slow", "delivered", 80, 96), (None, "assigned", 0, 97)],
    ]
    folder, table = f"{tmp_path}/events", f"{tmp_path}/alerts"
    number = 0
    alerted = []
    for arrived in arrivals:
        rows = []
        for order, status, happened, known in arrived:
            number += 1
            rows.append((number, order, "courier", status, at(happened), at(known), "urban"))
        spark.createDataFrame(rows, se.EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        for _ in range(2):  # the second run finds nothing new
            stream = se.event_stream(spark, folder)
            overdue_orders.alert_overdue(stream, table, f"{tmp_path}/waiting", f"{tmp_path}/checkpoint")
        alerted.append({r["order_id"] for r in overdue_orders.read_alerts(spark, table).collect()})
    assert alerted == [
        set(),
        set(),
        {"lost", "exact", "slow", "quiet"},
        {"lost", "slow", "quiet"},
        {"lost", "slow", "quiet", "moved"},
    ]
    found = {r["order_id"]: tuple(r)[1:] for r in overdue_orders.read_alerts(spark, table).collect()}
    assert found == {
        "lost": (at(0), at(60), None),
        "slow": (at(5), at(65), at(80)),
        "quiet": (at(6), at(66), at(90)),
        "moved": (at(-10), at(50), at(58)),
    }
    written = [r["order_id"] for r in spark.read.parquet(table).collect()]
    assert sorted(written) == ["exact", "exact", "lost", "moved", "quiet", "quiet", "slow", "slow"]
