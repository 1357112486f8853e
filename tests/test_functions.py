"""Column expressions on small hand-made rows, including the odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from batchlens.functions import (
    clean_header_name,
    decimal_or_null,
    int_or_null,
    is_null_token,
    minutes_from_label,
    parse_day,
    seconds_of_day,
)
from batchlens.functions.casts import text_type_rank, type_name_of_rank


def column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_int_or_null_reads_only_signed_integer_literals(spark):
    values = ["37", " 37 ", "37.0", "37.6", "abc", "", None, "+5", "-3", "2147483648", "15"]
    got = [r[0] for r in column(spark, values).select(int_or_null(F.col("v"))).collect()]
    assert got == [37, 37, None, None, None, None, None, 5, -3, None, 15]


def test_decimal_or_null_rounds_half_up_and_rejects_junk(spark):
    values = ["4.555", "4.755", "NaN", "1e9", "6", " 4.5 ", "null", "", "12345678.994", "123456789", "2e1"]
    got = [r[0] for r in column(spark, values).select(decimal_or_null(F.col("v"))).collect()]
    assert got == [
        Decimal("4.56"),
        Decimal("4.76"),
        None,
        None,
        Decimal("6.00"),
        Decimal("4.50"),
        None,
        None,
        Decimal("12345678.99"),
        None,
        Decimal("20.00"),
    ]


def test_a_final_newline_is_no_part_of_a_number(spark):
    frame = spark.createDataFrame([("37\n", "4.5\n", "12\n")], "a string, b string, c string")
    row = frame.select(int_or_null(F.col("a")), decimal_or_null(F.col("b")), text_type_rank(F.col("c"))).first()
    assert tuple(row) == (None, None, 3)


def test_null_tokens_ignore_case_and_padding(spark):
    values = ["NaN", " none ", "NULL", "   ", "", "n/a", "banana", "conditions NaN", "nan "]
    got = [r[0] for r in column(spark, values).select(is_null_token(F.col("v"))).collect()]
    assert got == [True, True, True, True, True, False, False, False, True]


@pytest.mark.parametrize(
    "raw, cleaned",
    [(" Order  Date ", "order__date"), ("Time(min)", "time(min)"), ("a.b", "a.b"), ("Delivery person ID", "delivery_person_id")],
)
def test_clean_header_name(raw, cleaned):
    assert clean_header_name(raw) == cleaned


def test_minutes_from_label(spark):
    values = ["(min) 24", "(MIN) 7 ", "24", "(min) 2.5", None, "(min)", "nan"]
    got = [r[0] for r in column(spark, values).select(minutes_from_label(F.col("v"))).collect()]
    assert got == [24, 7, None, None, None, None, None]


def test_seconds_of_day_reads_clock_times_only(spark):
    values = ["9:05", "09:05", "23:59:59", "24:00", "0.5416666667", "unknown", "9:05:00", "12:60"]
    got = [r[0] for r in column(spark, values).select(seconds_of_day(F.col("v"))).collect()]
    assert got == [32700, 32700, 86399, None, None, None, None, None]


def test_parse_day_accepts_two_layouts_and_real_days(spark):
    values = ["31-01-2026", "2026-01-31", "30-02-2026", "1-2-2026", " 01-04-2026 ", "2026/01/31", None]
    got = [r[0] for r in column(spark, values).select(parse_day(F.col("v"))).collect()]
    assert got == [dt.date(2026, 1, 31), dt.date(2026, 1, 31), None, None, dt.date(2026, 4, 1), None, None]


def test_text_type_rank(spark):
    values = ["12", "-3", "9999999999", "1.5", "1e-5", "NaN", "12:30:00", "2 ", "", None]
    got = [r[0] for r in column(spark, values).select(type_name_of_rank(text_type_rank(F.col("v")))).collect()]
    assert got == ["int", "int", "bigint", "double", "double", "double", "string", "string", "string", "string"]


def test_text_type_rank_tells_most_text_without_a_pattern(spark):
    ranks = {"+5": 0, "9223372036854775808": 2, "1.": 2, ".5": 2, "1E-3": 2, "NaN": 2, "Nan": 3, "N": 3, "O": 3, "+": 3, ":": 3, "1.2.3": 3, " 1": 3, "1d": 3, "(1)": 3}
    got = column(spark, list(ranks)).select("v", text_type_rank(F.col("v"))).collect()
    assert {r[0]: r[1] for r in got} == ranks
    assert str(text_type_rank(F.col("v"))).upper().count("RLIKE") == 1
