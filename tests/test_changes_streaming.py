"""Change feeds, versioned history and the event-stream operators, checked against
brute-force Python on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random

from batchlens.operators.changes import apply_keyed_changes, keyed_changes, multiset_changes, scd2_versions
from batchlens.streaming import status_events as se

ATTRS = ["v"]


def test_keyed_changes_and_replay(spark):
    old = spark.createDataFrame([(1, "a"), (2, "b"), (4, None)], "k int, v string")
    new = spark.createDataFrame([(2, "c"), (3, "d"), (4, None)], "k int, v string")
    feed = sorted(tuple(r) for r in keyed_changes(old, new, "k", ATTRS).collect())
    assert feed == [(1, "delete", "a"), (2, "update_postimage", "c"), (2, "update_preimage", "b"), (3, "insert", "d")]
    rebuilt = apply_keyed_changes(old, keyed_changes(old, new, "k", ATTRS), "k", ATTRS)
    assert sorted(map(tuple, rebuilt.collect()), key=str) == sorted(map(tuple, new.collect()), key=str)


def test_multiset_changes_round_trip(spark):
    rng = random.Random(3)
    old_rows = [(rng.randint(0, 3), rng.choice(["x", None])) for _ in range(30)]
    new_rows = [(rng.randint(0, 3), rng.choice(["x", None])) for _ in range(25)]
    old = spark.createDataFrame(old_rows, "a int, b string")
    new = spark.createDataFrame(new_rows, "a int, b string")
    changes = multiset_changes(old, new).collect()
    rebuilt = list(old_rows)
    for r in changes:
        row = (r["a"], r["b"])
        if r["change_type"] == "insert":
            rebuilt.append(row)
        else:
            rebuilt.remove(row)
    assert sorted(rebuilt, key=str) == sorted(new_rows, key=str)


def test_scd2_versions_with_gap_and_change(spark):
    d1, d2, d3 = dt.date(2026, 3, 31), dt.date(2026, 6, 30), dt.date(2026, 9, 30)
    rows = [
        ("a", d1, "x"), ("a", d1, "x"), ("a", d2, "x"), ("a", d3, "y"),
        ("b", d1, "x"), ("b", d3, "x"),
        ("c", d2, None), ("c", d3, None),
    ]
    snaps = spark.createDataFrame(rows, "k string, d date, v string")
    got = sorted(tuple(r) for r in scd2_versions(snaps, "k", "d", ATTRS).collect())
    assert got == [
        ("a", d1, d3, False, "x"),
        ("a", d3, None, True, "y"),
        ("b", d1, d2, False, "x"),
        ("b", d3, None, True, "x"),
        ("c", d2, None, True, None),
    ]


def _events(spark, rows):
    return spark.createDataFrame(rows, se.EVENT_SCHEMA)


def _t(minutes):
    return dt.datetime(2026, 1, 1, 23, 0) + dt.timedelta(minutes=minutes)


def test_sessions_split_on_gaps_longer_than_30_minutes_across_midnight(spark):
    times = [0, 30, 61, 90, 200, 201]
    rows = [(i, "o", "fleet", "assigned", _t(m), _t(m), "urban") for i, m in enumerate(times)]
    rows.append((99, "o", None, "assigned", _t(5), _t(5), "urban"))
    got = sorted(tuple(r) for r in se.courier_sessions(_events(spark, rows)).collect())
    gap = dt.timedelta(minutes=30)
    assert got == [
        ("fleet", _t(0), _t(30) + gap, 2),
        ("fleet", _t(61), _t(90) + gap, 2),
        ("fleet", _t(200), _t(201) + gap, 2),
    ]


def test_first_arrivals_and_lifecycle(spark):
    rows = [
        (1, "o1", "c1", "assigned", _t(0), _t(2), "urban"),
        (1, "o1", "c1", "assigned", _t(0), _t(1), "urban"),
        (2, "o1", "c1", "picked_up", _t(10), _t(11), "urban"),
        (3, "o1", "c1", "delivered", _t(30), _t(95), "urban"),
        (4, "o2", None, "assigned", _t(0), _t(0), "metro"),
        (5, "o2", None, "cancelled", _t(5), _t(5), "metro"),
        (6, "o2", None, "picked_up", _t(5), _t(5), "metro"),
    ]
    firsts = se.first_arrivals(_events(spark, rows))
    assert sorted((r["event_id"], r["ingest_time"]) for r in firsts.collect())[0] == (1, _t(1))
    life = {r["order_id"]: r for r in se.order_lifecycle(firsts).collect()}
    assert life["o1"]["final_status"] == "delivered"
    assert life["o1"]["minutes_to_pickup"] == 10.0 and life["o1"]["minutes_to_deliver"] == 20.0
    assert life["o2"]["final_status"] == "cancelled" and life["o2"]["courier_id"] is None
    late = [r["event_id"] for r in se.late_events(firsts).collect()]
    assert late == [3]
    quality = {(r["city"], r["status"]): tuple(r)[2:] for r in se.quality_counts(_events(spark, rows)).collect()}
    assert quality[("urban", "assigned")] == (2, 1, 1, 0)
    assert quality[("metro", "assigned")] == (1, 1, 0, 1)


def test_merging_snapshots_one_by_one_equals_the_versions_and_reruns_change_nothing(spark):
    from pyspark.sql import functions as F

    from batchlens.operators.changes import merge_snapshot

    d1, d2, d3 = dt.date(2026, 3, 31), dt.date(2026, 6, 30), dt.date(2026, 9, 30)
    rows = [("a", d1, "x"), ("a", d2, "x"), ("a", d3, "y"), ("b", d1, "x"), ("b", d3, "x"), ("c", d2, None)]
    snaps = spark.createDataFrame(rows, "k string, d date, v string")
    dim = spark.createDataFrame([], "k string, valid_from date, valid_to date, is_current boolean, v string")
    for _ in range(2):
        for day in (d1, d2, d3):
            snap = snaps.where(F.col("d") == F.lit(day)).select("k", "v")
            dim = merge_snapshot(dim, snap, day, "k", ATTRS).checkpoint()
    expected = sorted(tuple(r) for r in scd2_versions(snaps, "k", "d", ATTRS).collect())
    assert sorted(tuple(r) for r in dim.collect()) == expected


def test_merging_snapshots_again_changes_nothing_when_keys_only_leave(spark):
    from pyspark.sql import functions as F

    from batchlens.operators.changes import merge_snapshot

    days = [dt.date(2026, 3, 31), dt.date(2026, 6, 30), dt.date(2026, 9, 30)]
    rows = [(key, day, "x") for i, day in enumerate(days) for key in "abc"[i:]]
    snaps = spark.createDataFrame(rows, "k string, d date, v string")
    dim = spark.createDataFrame([], "k string, valid_from date, valid_to date, is_current boolean, v string")
    seen = []
    for _ in range(2):
        for day in days:
            snap = snaps.where(F.col("d") == F.lit(day)).select("k", "v")
            dim = merge_snapshot(dim, snap, day, "k", ATTRS).checkpoint()
        seen.append(sorted(tuple(r) for r in dim.collect()))
    assert seen[0] == seen[1]


def test_a_gap_half_a_second_too_long_starts_a_session(spark):
    times = [_t(0), _t(30) + dt.timedelta(seconds=0.5)]
    rows = [(i, "o", "c", "assigned", t, t, "urban") for i, t in enumerate(times)]
    assert se.courier_sessions(_events(spark, rows)).count() == 2
