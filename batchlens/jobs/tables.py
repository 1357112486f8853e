"""Loading the input tables of the named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchlens.sources.landing import Batches, bronze_lines


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def landing_batches(spark: SparkSession, tables_dir: str) -> Batches:
    """Bronze lines of every period, from the landing listing and the raw lines table."""
    return bronze_lines(read(spark, tables_dir, "landing_files"), read(spark, tables_dir, "delivery_records"))


# Reference SQL (DuckDB dialect) over the same tables, used by the tests to check the
# queries. These fragments define the bronze batches; each query's SQL builds on them.

_RAW = [
    ("id", "VARCHAR"),
    ("delivery_person_id", "VARCHAR"),
    ("delivery_person_age", "VARCHAR"),
    ("delivery_person_ratings", "VARCHAR"),
    ("restaurant_latitude", "DOUBLE"),
    ("restaurant_longitude", "DOUBLE"),
    ("delivery_location_latitude", "DOUBLE"),
    ("delivery_location_longitude", "DOUBLE"),
    ("order_date", "VARCHAR"),
    ("time_orderd", "VARCHAR"),
    ("time_order_picked", "VARCHAR"),
    ("weatherconditions", "VARCHAR"),
    ("road_traffic_density", "VARCHAR"),
    ("vehicle_condition", "INTEGER"),
    ("type_of_order", "VARCHAR"),
    ("type_of_vehicle", "VARCHAR"),
    ("multiple_deliveries", "VARCHAR"),
    ("festival", "VARCHAR"),
    ("city", "VARCHAR"),
    ("time_taken", "VARCHAR"),
    ("customer_note", "VARCHAR"),
]
RAW_COLUMNS = [c for c, _ in _RAW]
NUMERIC_RAW_COLUMNS = [c for c, t in _RAW if t != "VARCHAR"]
STRING_RAW_COLUMNS = [c for c, t in _RAW if t == "VARCHAR"]


def sql_is_token(value: str) -> str:
    """SQL: the value, trimmed of spaces and lower-cased, spells a missing value."""
    return f"lower(trim(CAST({value} AS VARCHAR), ' ')) IN ('none', 'null', 'nan', '')"


# Data files and their periods, the cleaned header names each period carries, and the
# bronze lines (every raw line of a data file, with its period).
BRONZE_SQL_CTES = """data_files AS (
  SELECT path, period, header, modified_at FROM landing_files
  WHERE size_bytes > 0 AND suffix(file_name, '.csv')
    AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.')
), header_cols AS (
  SELECT DISTINCT period, replace(lower(trim(h, ' ')), ' ', '_') AS column_name
  FROM data_files, unnest(header) AS t(h)
), bronze AS (
  SELECT d.*, f.period FROM delivery_records d JOIN data_files f ON d.source_file = f.path
)"""

# Every value of every batch column as text, NULL for a null token, for the columns each
# period carries: (period, column_name, v).
CELLS_SQL_CTE = (
    "cells AS (\n  SELECT b.period, u.column_name, CASE WHEN "
    + sql_is_token("u.v")
    + " THEN NULL ELSE u.v END AS v\n  FROM bronze b CROSS JOIN LATERAL (VALUES "
    + ", ".join(f"('{c}', CAST(b.{c} AS VARCHAR))" for c in RAW_COLUMNS)
    + ") AS u(column_name, v)\n  JOIN header_cols h ON h.period = b.period AND h.column_name = u.column_name\n)"
)

# Numeric values (NaN as NULL) of the numeric batch columns: (period, column_name, x).
NUMBERS_SQL_CTE = (
    "numbers AS (\n  SELECT b.period, u.column_name, u.x\n  FROM bronze b CROSS JOIN LATERAL (VALUES "
    + ", ".join(
        f"('{c}', CASE WHEN isnan(CAST(b.{c} AS DOUBLE)) THEN NULL ELSE CAST(b.{c} AS DOUBLE) END)"
        for c in NUMERIC_RAW_COLUMNS
    )
    + ") AS u(column_name, x)\n  JOIN header_cols h ON h.period = b.period AND h.column_name = u.column_name\n)"
)
