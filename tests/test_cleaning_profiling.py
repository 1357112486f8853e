"""Cleaning and profiling operators on hand-made batches with odd rows."""

from __future__ import annotations

import contextlib
import io
import math
import random
import re
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from batchlens.functions import is_null_token
from batchlens.jobs.tables import landing_batches
from batchlens.operators import cleaning
from batchlens.operators.comparison import compare_tables, schema_diff
from batchlens.operators.profiling import (
    approx_medians,
    exact_medians,
    null_counts,
    profile_table,
    row_counts,
    value_stats,
)
from batchlens.operators.quantiles import kth_values, lower_median_rank, middle_ranks
from batchlens.plans import layers


def report_dict(df):
    return {(r["metric_name"], r["column_name"]): r for r in df.collect()}


def test_golden_report(spark):
    left = spark.createDataFrame(
        [("a", 20, "Urban", "x"), ("b", 30, "NaN", "y"), ("c", 40, " Urban", "z")],
        "ID string, Age int, City string, Extra string",
    )
    right = spark.createDataFrame([("a", 20, "Urban"), ("b", 40, "none")], "ID string, Age int, City string")
    report = report_dict(compare_tables(left, right))
    assert len(report) == 16
    expect = {
        ("row_count", None): (3, 2, "FAIL"),
        ("column_count", None): (4, 3, "FAIL"),
        ("mean", "Age"): (30, 30, "PASS"),
        ("stddev", "Age"): (10, 14.142136, "FAIL"),
        ("min", "Age"): (20, 20, "PASS"),
        ("max", "Age"): (40, 40, "PASS"),
        ("null_count", "ID"): (0, 0, "PASS"),
        ("null_count", "City"): (1, 1, "PASS"),
        ("null_count", "Extra"): (0, 0, "PASS"),
        ("distinct_count", "City"): (2, 1, "FAIL"),
        ("uniqueness_pct", "City"): (66.666667, 50, "FAIL"),
        ("uniqueness_pct", "ID"): (100, 100, "PASS"),
    }
    for key, (a, b, status) in expect.items():
        row = report[key]
        assert math.isclose(row["df1_value"], a, rel_tol=1e-6), key
        assert math.isclose(row["df2_value"], b, rel_tol=1e-6), key
        assert row["status"] == status, key
    assert ("distinct_count", "Extra") not in report


def test_swapping_sides_negates_difference(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (2, None)], "n int, s string")
    right = spark.createDataFrame([(5, "a")], "n int, s string")
    ab = report_dict(compare_tables(left, right, tolerance=0.05))
    ba = report_dict(compare_tables(right, left, tolerance=0.05))
    assert ab.keys() == ba.keys()
    for key in ab:
        assert ab[key]["difference"] == -ba[key]["difference"]
        assert ab[key]["status"] == ba[key]["status"]


def test_one_row_tables_pass_on_null_stddev(spark):
    one = spark.createDataFrame([(1.0,)], "x double")
    report = report_dict(compare_tables(one, one))
    assert report[("stddev", "x")]["status"] == "PASS"
    assert report[("stddev", "x")]["df1_value"] == 0.0


def test_empty_table_profile_has_zero_uniqueness(spark):
    empty = spark.createDataFrame([], "a string, n int")
    stats = {r["column_name"]: r for r in value_stats(empty).collect()}
    prof = {(r["metric_name"], r["column_name"]): r["value"] for r in profile_table(empty).collect()}
    assert prof[("row_count", None)] == 0.0
    assert {c: (r["rows"], r["uniqueness_pct"]) for c, r in stats.items()} == {"a": (0, 0.0), "n": (0, 0.0)}
    assert (prof[("distinct_count", "a")], prof[("uniqueness_pct", "n")]) == (0.0, 0.0)


def test_batch_without_rows_keeps_its_columns(spark):
    rows = spark.createDataFrame([("p", 1.0, ""), ("p", float("nan"), "x")], "period string, x double, s string")
    columns = {"p": ["x", "s"], "empty": ["x"]}

    def found(stats):
        return {tuple(r) for r in stats.collect()}

    assert found(null_counts(rows, "period", ["x", "s"], columns)) == {("p", "x", 0), ("p", "s", 1), ("empty", "x", 0)}
    assert found(approx_medians(rows, "period", ["x", "s"], columns)) == {("p", "x", 1.0), ("empty", "x", None)}


def test_null_counts_shuffle_no_values(spark):
    rows = spark.createDataFrame([("p", "a"), ("p", None)], "period string, s string")
    plan = null_counts(rows, "period")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(") == 1 and "hashpartitioning(period" in plan


def test_dedup_before_trim_keeps_padded_copies(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a ",)], "v string")
    out = cleaning.trim_values(cleaning.drop_duplicate_rows(df)).collect()
    assert sorted(r[0] for r in out) == ["a", "a"]


def test_trim_keeps_tabs_and_inner_spaces(spark):
    df = spark.createDataFrame([("\ta ",), (" b  c ",), (None,)], "v string")
    assert [r[0] for r in cleaning.trim_values(df).collect()] == ["\ta", "b  c", None]


def test_nullify_keeps_types_and_other_text(spark):
    df = spark.createDataFrame(
        [("NaN", float("nan"), 1), (" none ", 2.0, 2), ("n/a", 3.0, 3), ("banana", None, None)],
        "s string, d double, i int",
    )
    out = cleaning.nullify_tokens(df)
    assert out.dtypes == df.dtypes
    assert [tuple(r) for r in out.collect()] == [(None, None, 1), (None, 2.0, 2), ("n/a", 3.0, 3), ("banana", None, None)]


def test_normalize_headers_raises_on_collision(spark):
    df = spark.createDataFrame([(1, 2)], "`A b` int, `a_b` int")
    with pytest.raises(ValueError):
        cleaning.normalize_headers(df)
    ok = spark.createDataFrame([(1, 2, 3)], "` Order  Date ` int, `Time(min)` int, `a.b` int")
    assert cleaning.normalize_headers(ok).columns == ["order__date", "time(min)", "a.b"]


def test_impute_median_uses_lower_median_and_fallbacks(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "age int")
    assert [r[0] for r in cleaning.impute_median(df, {"age": 30}).collect()] == [1, 2, 3, 4, 2]
    assert exact_medians(df).first()["median"] == 2.5
    empty = spark.createDataFrame([(None, None)], "age int, rating decimal(10,2)")
    row = cleaning.impute_median(empty, {"age": 30, "rating": 4.5}).first()
    assert (row["age"], row["rating"]) == (30, Decimal("4.50"))


def test_fill_defaults_skip_batches_without_the_column(spark):
    df = spark.createDataFrame(
        [("p1", None, None), ("p2", None, None)], "period string, city string, festival string"
    )
    out = cleaning.fill_defaults(
        df, {"city": "Unknown", "festival": "No"}, "period", {"p1": ["city", "festival"], "p2": ["city"]}
    )
    assert sorted(tuple(r) for r in out.collect()) == [("p1", "Unknown", "No"), ("p2", "Unknown", None)]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.integers(-5, 5), st.floats(-1e6, 1e6, allow_nan=False)), min_size=0, max_size=40))
def test_kth_values_match_sorting(spark, values):
    df = spark.createDataFrame([("g", v if v is None else float(v)) for v in values], "g string, v double")
    sizes, found = kth_values(df, ["g"], "v", middle_ranks, buckets=4)
    clean = sorted(float(v) for v in values if v is not None)
    if not clean:
        assert sizes.get(("g",), 0) == 0
        return
    assert sizes[("g",)] == len(clean)
    for k in middle_ranks(len(clean)):
        assert found[("g",)][k] == clean[k - 1]


def test_kth_values_many_groups_brute_force(spark):
    rng = random.Random(7)
    rows = [(f"g{rng.randint(0, 3)}", rng.choice([rng.gauss(0, 1e3), 0.0, 1e-300, -1e300, 5.0])) for _ in range(500)]
    df = spark.createDataFrame(rows, "g string, v double")
    sizes, found = kth_values(df, ["g"], "v", lower_median_rank, buckets=8)
    for g in {r[0] for r in rows}:
        vals = sorted(v for k, v in rows if k == g)
        assert found[(g,)][(len(vals) + 1) // 2] == vals[(len(vals) + 1) // 2 - 1]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["a", "a ", "A", None, "nan"]), st.sampled_from([1, 2, None])), max_size=20))
def test_row_counts_and_idempotent_cleaning(spark, rows):
    df = spark.createDataFrame(rows, "s string, n int")
    counts = row_counts(df).first()
    assert counts["row_count"] == len(rows)
    assert counts["distinct_row_count"] == len(set(rows))
    for step in (cleaning.drop_duplicate_rows, cleaning.trim_values, cleaning.nullify_tokens, cleaning.lowercase_strings):
        once = step(df)
        assert sorted(map(tuple, step(once).collect()), key=str) == sorted(map(tuple, once.collect()), key=str)


def test_schema_diff_classes_names_case_sensitively(spark):
    left = spark.createDataFrame([(1, "x")], "a int, B string")
    right = spark.createDataFrame([(1.0, "x")], "a double, b string")
    got = {r["column_name"]: (r["side"], r["left_type"], r["right_type"]) for r in schema_diff(left, right).collect()}
    assert got == {"a": ("both", "int", "double"), "B": ("left_only", "string", None), "b": ("right_only", None, "string")}


def test_value_stats_count_empty_text_as_missing(spark):
    df = spark.createDataFrame([("",), ("x",), (None,), ("x",)], "s string")
    row = value_stats(df).first()
    assert (row["null_count"], row["distinct_count"], row["rows"]) == (2, 2, 4)
    assert row["uniqueness_pct"] == 50.0


def test_lowercase_goes_character_by_character(spark):
    frame = spark.createDataFrame([("ΟΔΟΣ",)], "v string")
    assert cleaning.lowercase_strings(frame).first()["v"] == "οδοσ"


def test_silver_code_is_small_enough_for_the_jvm_to_compile(spark, small_tables):
    printed = io.StringIO()
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # an adaptive plan has no code before it runs
    try:
        with contextlib.redirect_stdout(printed):
            layers.silver(landing_batches(spark, small_tables)).frame.explain("codegen")
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", printed.getvalue())]
    assert sizes and max(sizes) <= 8000  # the JVM interprets longer methods, at a multiple of the time


def test_null_tokens_may_hold_commas(spark):
    frame = spark.createDataFrame([("n,a",), (" N,A ",), ("n",), ("",), (None,)], "v string")
    marks = frame.select(is_null_token(F.col("v"), ("n,a", "")), is_null_token(F.col("v"), ("n", ""))).collect()
    assert [tuple(r) for r in marks] == [(True, False), (True, False), (False, True), (True, True), (None, None)]
