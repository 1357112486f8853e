"""Late files, resends, open orders and value distributions on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from batchlens.jobs import orders
from batchlens.jobs.tables import landing_batches, read
from batchlens.operators.comparison import value_drift
from batchlens.operators.intervals import daily_peaks
from batchlens.operators.profiling import approx_distinct_counts, exact_medians, numeric_stats, profile_table
from batchlens.operators.quantiles import cumulative_counts
from batchlens.plans import layers
from batchlens.plans.corrections import apply_corrections
from batchlens.sources.landing import Batches
from tests.oracle import duckdb_rows


def test_current_orders_are_whole_silver_rows_of_the_last_arrival(spark, tables):
    found = orders.current_orders(spark, tables).cache()
    expected = {r[0]: r[1:] for r in duckdb_rows(tables, orders.CURRENT_ORDERS_SQL)[1]}
    assert {r["id"]: (r["versions"], r["arrived_at"]) for r in found.collect()} == expected
    silver = layers.silver(landing_batches(spark, tables)).frame
    corrected = apply_corrections(silver, read(spark, tables, "delivery_corrections"))
    assert found.select(*corrected.columns).exceptAll(corrected.distinct()).isEmpty()


def test_a_resend_that_arrives_later_replaces_the_order(spark):
    listing = spark.createDataFrame(
        [
            (f"q/{n}.csv", f"{n}.csv", "2026Q1", 9, dt.datetime(2026, 4, day), ["id", "city"])
            for n, day in (("old", 1), ("new", 5), ("copy", 9))
        ],
        "path string, file_name string, period string, size_bytes long, modified_at timestamp_ntz, header array<string>",
    )
    rows = [("1", "a", "4.0", "q/old.csv"), ("1", "b", "5.0", "q/new.csv"), ("2", "c", "3.0", "q/new.csv")]
    rows += [("2", "d", None, "q/old.csv"), ("2", "d", None, "q/copy.csv"), ("NaN", "e", "1.0", "q/copy.csv")]
    frame = spark.createDataFrame(
        [(i, "c1", "30", rating, city, file, "2026Q1") for i, city, rating, file in rows],
        "id string, delivery_person_id string, delivery_person_age string, delivery_person_ratings string, "
        "city string, source_file string, period string",
    )
    batches = Batches(frame, {"2026Q1": frame.columns[:5]})
    corrections = spark.createDataFrame(
        [], "correction_id long, delivery_id string, op string, changed_at timestamp_ntz, delivery_person_ratings string, "
        "time_taken string, road_traffic_density string, city string"
    )
    from batchlens.plans.arrivals import current_orders, quarter_restatements

    found = current_orders(batches, listing, corrections)
    assert {r["id"]: (r["city"], r["versions"], r["arrived_at"].day) for r in found.collect()} == {"1": ("b", 2, 5), "2": ("d", 2, 9)}
    days = quarter_restatements(batches, listing).orderBy("arrival_day").collect()
    # The missing rating takes the lower median of what is known: 4.0, then 4.0 of (3, 4, 5), then 3.0 of four.
    assert [(r["files"], r["orders"], r["average_rating"]) for r in days] == [(1, 2, 4.0), (2, 4, 4.0), (3, 5, 3.2)]


def test_daily_peaks_over_midnight_ties_and_touching_intervals(spark):
    day = dt.datetime(2026, 3, 1)

    def at(hour: float) -> dt.datetime:
        return day + dt.timedelta(hours=hour)

    rows = [("a", 1, 2), ("a", 2, 3), ("a", 2.5, 50), ("a", 48, 49), ("b", 5, 5), ("b", 7, 6), ("b", 3, None), ("c", 1, 24)]
    frame = spark.createDataFrame(
        [(k, at(s), at(e) if e is not None else None) for k, s, e in rows], "k string, s timestamp_ntz, e timestamp_ntz"
    )
    peaks = sorted((r["k"], r["day"].day, r["peak"], (r["peak_at"] - day).total_seconds() / 3600) for r in daily_peaks(frame, "k", "s", "e").collect())
    assert peaks == [("a", 1, 2, 2.5), ("a", 2, 1, 24.0), ("a", 3, 2, 48.0), ("c", 1, 1, 1.0)]


def test_running_counts_do_not_depend_on_partitions(spark):
    values = spark.range(5000).select(F.expr("IF(id % 3 = 0, 'hot', 'k')").alias("key"), (F.col("id") % 700 / 7).alias("value"))
    found = {(r["key"], r["value"]): r["upto"] for r in cumulative_counts(values, ["key"], "value").collect()}
    rows = [tuple(r) for r in values.collect()]
    for key, value in list(found)[::97]:
        assert found[key, value] == sum(k == key and v <= value for k, v in rows)


def test_drift_is_symmetric_and_ignores_repetition(spark):
    rows = [("x", 1.0, "a"), ("x", 2.0, "b"), ("x", None, "b"), ("y", 2.0, "b"), ("y", 3.0, None)]
    frame = spark.createDataFrame(rows + rows[:3], "g string, n double, t string").withColumn("none", F.lit(None).cast("string"))

    def drift(left, right):
        return {r["column_name"]: r["distance"] for r in value_drift(frame, "g", left, right, ["n", "t", "none"]).collect()}

    assert drift("x", "y") == drift("y", "x") == {"n": pytest.approx(0.5), "t": pytest.approx(1 / 3), "none": None}


def test_a_batch_without_rows_keeps_all_its_metrics(spark):
    frame = spark.createDataFrame([("p1", 1, "a"), ("p1", 4, None)], "p string, n int, t string")
    columns = {"p1": ["n", "t"], "p2": ["n", "t"]}
    stats = numeric_stats(frame, "p", ["n", "t"], columns).drop("stddev")
    assert {tuple(r) for r in stats.collect()} == {("p1", "n", 2.5, 1.0, 4.0), ("p2", "n", None, None, None)}
    assert {tuple(r) for r in exact_medians(frame, "p", None, columns).collect()} == {("p1", "n", 2.5), ("p2", "n", None)}
    estimates = approx_distinct_counts(frame, "p", None, columns).where("p = 'p2'")
    assert {r["approx_distinct"] for r in estimates.collect()} == {0}
    profile = {(r["p"], r["metric_name"], r["column_name"]): r["value"] for r in profile_table(frame, "p", None, columns).collect()}
    assert len(profile) == 2 * (2 + 4 + 3 * 2)
    assert (profile["p2", "row_count", None], profile["p2", "column_count", None], profile["p2", "mean", "n"]) == (0, 2, None)


def test_metrics_can_be_picked_and_do_not_change_each_other(spark):
    frame = spark.createDataFrame([("p1", 1, "a"), ("p1", 4, "")], "p string, n int, t string")
    whole = set(map(tuple, profile_table(frame, "p").collect()))
    for picked in (["null_count"], ["median", "row_count"], ["distinct_count", "mean", "null_count"], []):
        part = set(map(tuple, profile_table(frame, "p", metrics=picked).collect()))
        assert {r[1] for r in part} == set(picked)
        assert {r for r in part if r[1] != "median"} <= whole
    with pytest.raises(ValueError, match="mode"):
        profile_table(frame, "p", metrics=["mode"])
