"""Named queries against their reference SQL (DuckDB over the same Parquet tables), plus
round trips through the sinks and checks of the physical plans."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from batchlens.jobs import gold, quality, sinks
from tests.oracle import assert_same_rows, duckdb_rows
ORDERED = {
    "orders_by_type": (gold.orders_by_type, gold.ORDERS_BY_TYPE_SQL),
    "weather_impact": (gold.weather_impact, gold.WEATHER_IMPACT_SQL),
}


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_sorted_query_matches_reference_sql_in_order(spark, small_tables, name):
    job, sql = ORDERED[name]
    assert_same_rows(job(spark, small_tables), small_tables, sql, rel=1e-6, ordered=True)


def test_validation_report_has_one_row_per_metric(spark, tables):
    report = quality.validation_report(spark, tables)
    assert report.count() == 81
    assert report.select("metric_name", "column_name").distinct().count() == 81


def test_approximate_queries_stay_within_their_bounds(spark, small_tables):
    exact = {(r["period"], r["column_name"]): r["distinct_count"] for r in quality.distinct_counts(spark, small_tables).collect()}
    for r in quality.approx_distinct_counts(spark, small_tables).collect():
        e = exact[(r["period"], r["column_name"])]
        assert abs(r["approx_distinct"] - e) <= -(-0.05 * e // 1)
    _, rows = duckdb_rows(
        small_tables,
        quality.NUMERIC_SUMMARY_SQL.replace(
            "SELECT period, column_name, avg(x)", "SELECT period, column_name, list(x ORDER BY x) AS xs, avg(x)"
        ),
    )
    values = {(r[0], r[1]): [x for x in r[2] if x is not None] for r in rows}
    for r in quality.approx_medians(spark, small_tables).collect():
        xs = values[(r["period"], r["column_name"])]
        n = len(xs)
        ranks = [i + 1 for i, x in enumerate(xs) if x == r["approx_median"]]
        assert any(abs(k - n / 2) <= 0.01 * n + 1 for k in ranks)


def test_heavy_hitters_include_every_courier_over_one_percent(spark, small_tables):
    g = gold.gold_merge(spark, small_tables)
    totals = {r["quarter"]: r["count"] for r in g.groupBy("quarter").count().collect()}
    exact = g.groupBy("quarter", "delivery_person_id").count().collect()
    listed = {(r["quarter"], r["delivery_person_id"]): r["approx_orders"] for r in gold.approx_courier_heavy_hitters(spark, small_tables).collect()}
    for r in exact:
        key = (r["quarter"], r["delivery_person_id"])
        if r["count"] >= 0.01 * totals[r["quarter"]]:
            assert abs(listed[key] - r["count"]) <= 0.001 * totals[r["quarter"]]
        if r["count"] < 0.009 * totals[r["quarter"]]:
            assert key not in listed


def test_partitioned_gold_write_prunes_quarters(spark, small_tables):
    out = sinks.partitioned_gold_write(spark, small_tables)
    expected = gold.gold_merge(spark, small_tables)
    assert out.count() == expected.count()
    q1 = out.where(F.col("quarter") == "Q1")
    assert q1.count() == expected.where(F.col("quarter") == "Q1").count()
    plan = q1._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(quarter" in plan


def test_report_csv_export_is_one_file_that_reads_back(spark, small_tables):
    exported = sinks.report_csv_export(spark, small_tables)
    report = quality.validation_report(spark, small_tables)
    assert sorted(map(tuple, exported.collect()), key=str) == sorted(map(tuple, report.collect()), key=str)
    folder = exported.inputFiles()[0].rsplit("/", 1)[0].replace("file:", "")
    data = [f for f in os.listdir(folder) if f.endswith(".csv")]
    assert len(data) == 1
    with open(os.path.join(folder, data[0]), encoding="utf-8") as fh:
        assert fh.readline().strip() == "metric_name,column_name,df1_value,df2_value,difference,status"


def test_schema_replace_keeps_only_the_second_batch(spark, small_tables):
    out = sinks.schema_replace_write(spark, small_tables)
    assert "festival" not in out.columns and "customer_note" in out.columns
    assert {r[0] for r in out.select("period").distinct().collect()} == {"2026Q2"}


def test_plans_have_no_python_udfs_and_prune_columns(spark, small_tables):
    plans = [
        quality.validation_report(spark, small_tables),
        gold.orders_by_city(spark, small_tables),
        quality.numeric_summary(spark, small_tables),
    ]
    for df in plans:
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    summary = quality.numeric_summary(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
    assert "customer_note" not in summary.split("ReadSchema")[1].split("\n")[0]
