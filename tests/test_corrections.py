"""Late corrections on made-up silver rows: ordering, deletes, invalid values, reruns."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from batchlens.plans.corrections import apply_corrections

SILVER = "id string, delivery_person_ratings decimal(10,2), time_taken string, road_traffic_density string, city string, period string"
CORRECTIONS = (
    "correction_id bigint, delivery_id string, op string, changed_at timestamp_ntz, delivery_person_ratings string, "
    "time_taken string, road_traffic_density string, city string, reason string"
)


def t(minute):
    return dt.datetime(2026, 7, 1, 12, minute)


def test_corrections_follow_time_order_and_never_insert(spark):
    silver = spark.createDataFrame(
        [
            ("a", Decimal("4.00"), "(min) 10", "low", "urban", "2026Q1"),
            ("a", Decimal("4.10"), "(min) 11", "low", "urban", "2026Q1"),
            ("b", Decimal("3.00"), "(min) 20", "jam", "metropolitian", "2026Q2"),
            ("c", Decimal("5.00"), "(min) 30", "high", "semi-urban", "2026Q2"),
            ("unknown", Decimal("4.50"), "(min) 40", "unknown", "unknown", "2026Q1"),
        ],
        SILVER,
    )
    # Made-up corrections: later and same-instant updates, a delete after an update,
    # null tokens and an unparseable rating that must leave fields unchanged.
    corrections = spark.createDataFrame(
        [
            (1, "a", "update", t(0), "4.555", None, " High ", None, "fix"),
            (2, "a", "UPDATE", t(5), None, "(min) 12", None, "NaN", "fix"),
            (3, "a", "update", t(5), "junk", None, None, " Urban ", "fix"),
            (4, "b", "update", t(1), "2.5", None, None, None, "fix"),
            (5, "b", "Delete", t(2), None, None, None, None, "gone"),
            (6, "zzz", "update", t(3), "1.0", None, None, None, "no such order"),
            (7, " c ", "update", t(4), "null", "none", "", "METRO", "fix"),
        ],
        CORRECTIONS,
    )
    out = apply_corrections(silver, corrections)
    assert out.columns == silver.columns
    rows = sorted(tuple(r) for r in out.collect())
    assert rows == [
        ("a", Decimal("4.56"), "(min) 12", "high", "urban", "2026Q1"),
        ("a", Decimal("4.56"), "(min) 12", "high", "urban", "2026Q1"),
        ("c", Decimal("5.00"), "(min) 30", "high", "metro", "2026Q2"),
        ("unknown", Decimal("4.50"), "(min) 40", "unknown", "unknown", "2026Q1"),
    ]
    again = sorted(tuple(r) for r in apply_corrections(out, corrections).collect())
    assert again == rows


def test_corrections_replace_only_the_buckets_of_their_orders(spark, tmp_path):
    from batchlens.jobs import sinks

    # Made-up orders: one is updated, one deleted, the others stay.
    silver = spark.createDataFrame([(f"o{i}", Decimal("4.00"), "(min) 10", "low", "urban", "2026Q1") for i in range(12)], SILVER)
    corrections = spark.createDataFrame(
        [
            (1, "O1", "update", t(0), "2.5", None, None, None, "fix"),
            (2, "o2", "delete", t(1), None, None, None, None, "gone"),
        ],
        CORRECTIONS,
    )
    path = str(tmp_path / "silver")
    sinks.write_by_id(silver, path)
    bucket_of = {r["id"]: r[sinks.ID_BUCKET] for r in spark.read.parquet(path).collect()}
    files = {f for f in tmp_path.rglob("*.parquet")}
    expected = sorted((f"o{i}", Decimal("2.50" if i == 1 else "4.00")) for i in range(12) if i != 2)
    for _ in range(2):
        sinks.upsert_table(spark, path, corrections)
        found = spark.read.parquet(path).select("id", "delivery_person_ratings").collect()
        assert sorted(map(tuple, found)) == expected
    gone = {int(f.parent.name.partition("=")[2]) for f in files - {f for f in tmp_path.rglob("*.parquet")}}
    assert gone == {bucket_of["o1"], bucket_of["o2"]}
