"""Queries about the landing folder: the CSV manifest, headers and their drift, inferred
column types, lines outside their period and the change feed of late files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.functions.text import parse_day
from batchlens.jobs.tables import BRONZE_SQL_CTES, NUMERIC_RAW_COLUMNS, RAW_COLUMNS, landing_batches, read
from batchlens.operators.changes import weighted_changes
from batchlens.session import sized_broadcast
from batchlens.sources import landing


def csv_manifest(spark: SparkSession, tables_dir: str, expected: int | None = None) -> DataFrame:
    """CSV objects of the landing folders; fails when their number differs from ``expected``."""
    return landing.csv_manifest(read(spark, tables_dir, "landing_files"), expected)


def normalize_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every header field with its cleaned name and whether it collides within its header."""
    return landing.header_collisions(read(spark, tables_dir, "landing_files"))


def header_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per period and cleaned column name: data files carrying it and data files lacking it."""
    return landing.header_drift(read(spark, tables_dir, "landing_files"))


def infer_file_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per data file and header field: cleaned name and the type the file's values support."""
    listing = read(spark, tables_dir, "landing_files")
    lines = read(spark, tables_dir, "delivery_records")
    data_columns = [c for c in lines.columns if c != "source_file"]
    types = landing.inferred_types(lines, data_columns, "source_file")
    fields = landing.header_fields(landing.data_files(listing))
    return fields.join(
        types,
        (fields["path"] == types["source_file"]) & (fields["column_name"] == types["column_name"]),
        "left",
    ).select(
        fields["path"],
        fields["position"],
        fields["raw_name"],
        fields["column_name"],
        F.coalesce(types["inferred_type"], F.lit("string")).alias("inferred_type"),
    )


def out_of_period_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze lines whose order date does not parse or falls outside their file's quarter."""
    batches = landing_batches(spark, tables_dir)
    first, last = landing.period_bounds(F.col("period"))
    day = parse_day(F.col("order_date"))
    return (
        batches.frame.select("id", "order_date", day.alias("order_day"), "source_file", "period")
        .where(F.col("order_day").isNull() | ~F.col("order_day").between(first, last))
    )


def bronze_change_feed(spark: SparkSession, tables_dir: str, grace_days: int = 7) -> DataFrame:
    """Lines inserted or deleted between the load made ``grace_days`` after each period's end
    and the full load (the late files' lines)."""
    listing = read(spark, tables_dir, "landing_files")
    lines = read(spark, tables_dir, "delivery_records")
    files = landing.data_files(listing)
    _, last = landing.period_bounds(F.col("period"))
    cutoff = F.date_add(last, grace_days + 1).cast("timestamp_ntz")
    # The full load holds every line of the early load, so a line's net weight (copies in
    # the full load minus copies in the early load) is 1 in a late file and 0 otherwise.
    late = files.select(F.col("path").alias("__path"), (F.col("modified_at") >= cutoff).alias("__late"))
    new = landing.bronze_lines(listing, lines).frame
    tagged = new.join(sized_broadcast(late), new["source_file"] == late["__path"])
    weight = F.when(F.col("__late"), F.lit(1)).otherwise(F.lit(0))
    return weighted_changes(tagged, weight, new.columns)


# Reference SQL (DuckDB) stating what each query returns; the tests compare with it.

CSV_MANIFEST_SQL = """SELECT path, file_name, period, size_bytes, modified_at FROM landing_files
WHERE suffix(file_name, '.csv') AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.')"""

_FIELDS_SQL = """fields AS (
  SELECT path, period, size_bytes, file_name, CAST(i AS INTEGER) AS position, header[i] AS raw_name,
         replace(lower(trim(header[i], ' ')), ' ', '_') AS column_name
  FROM landing_files, range(1, len(header) + 1) AS t(i) WHERE header IS NOT NULL
)"""

NORMALIZE_HEADERS_SQL = f"""WITH {_FIELDS_SQL}
SELECT path, position, raw_name, column_name,
       count(*) OVER (PARTITION BY path, column_name) > 1 AS collision FROM fields"""

HEADER_DRIFT_SQL = f"""WITH {BRONZE_SQL_CTES}, {_FIELDS_SQL}, carried AS (
  SELECT f.period, f.column_name, count(DISTINCT f.path) AS files_with FROM fields f
  JOIN data_files d ON d.path = f.path GROUP BY ALL
), totals AS (SELECT period, count(*) AS files FROM data_files GROUP BY period)
SELECT c.period, c.column_name, files_with, files - files_with AS files_without
FROM carried c JOIN totals t ON t.period = c.period"""

OUT_OF_PERIOD_ROWS_SQL = f"""WITH {BRONZE_SQL_CTES}, dated AS (
  SELECT id, order_date,
    CASE WHEN regexp_full_match(trim(order_date, ' '), '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}')
           THEN CAST(try_strptime(trim(order_date, ' '), '%d-%m-%Y') AS DATE)
         WHEN regexp_full_match(trim(order_date, ' '), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
           THEN CAST(try_strptime(trim(order_date, ' '), '%Y-%m-%d') AS DATE) END AS order_day,
    source_file, period,
    make_date(CAST(left(period, 4) AS INTEGER), CAST(right(period, 1) AS INTEGER) * 3 - 2, 1) AS first_day,
    last_day(make_date(CAST(left(period, 4) AS INTEGER), CAST(right(period, 1) AS INTEGER) * 3, 1)) AS last_day
  FROM bronze
)
SELECT id, order_date, order_day, source_file, period FROM dated
WHERE order_day IS NULL OR order_day < first_day OR order_day > last_day"""

BRONZE_CHANGE_FEED_SQL = f"""WITH {BRONZE_SQL_CTES}, tagged AS (
  SELECT b.*, d.modified_at >= CAST(last_day(make_date(CAST(left(b.period, 4) AS INTEGER),
         CAST(right(b.period, 1) AS INTEGER) * 3, 1)) + INTERVAL 8 DAY AS TIMESTAMP) AS late
  FROM bronze b JOIN data_files d ON d.path = b.source_file
), net AS (
  SELECT {", ".join([*RAW_COLUMNS, "source_file", "period"])},
         sum(CASE WHEN late THEN 1 ELSE 0 END) AS n
  FROM tagged GROUP BY ALL
)
SELECT CASE WHEN n > 0 THEN 'insert' ELSE 'delete' END AS change_type, {", ".join([*RAW_COLUMNS, "source_file", "period"])}
FROM net, range(CAST(abs(n) AS BIGINT)) AS copies(i) WHERE n <> 0"""


def late_file_arrivals(spark: SparkSession, tables_dir: str, grace_days: int = 7) -> DataFrame:
    """Data files that arrived after their period's end plus ``grace_days``: their lines
    miss the first load of the period, so reports built then undercount it."""
    files = landing.data_files(read(spark, tables_dir, "landing_files"))
    _, last = landing.period_bounds(F.col("period"))
    cutoff = F.date_add(last, grace_days + 1).cast("timestamp_ntz")
    return files.where(F.col("modified_at") >= cutoff).select(
        "path",
        "period",
        "modified_at",
        F.date_diff(F.to_date("modified_at"), last).alias("days_after_period"),
    )


LATE_FILE_ARRIVALS_SQL = f"""WITH {BRONZE_SQL_CTES}, bounds AS (
  SELECT path, period, modified_at,
    last_day(make_date(CAST(left(period, 4) AS INTEGER), CAST(right(period, 1) AS INTEGER) * 3, 1)) AS last_day
  FROM data_files
)
SELECT path, period, modified_at, CAST(date_diff('day', last_day, CAST(modified_at AS DATE)) AS INTEGER) AS days_after_period
FROM bounds WHERE modified_at >= CAST(last_day + INTERVAL 8 DAY AS TIMESTAMP)"""

_TEXT_OF = {
    c: (f"CASE WHEN isnan(r.{c}) THEN 'NaN' ELSE CAST(r.{c} AS VARCHAR) END" if c in NUMERIC_RAW_COLUMNS else f"CAST(r.{c} AS VARCHAR)")
    for c in RAW_COLUMNS
}

INFER_FILE_SCHEMAS_SQL = f"""WITH {BRONZE_SQL_CTES}, {_FIELDS_SQL}, cells AS (
  SELECT r.source_file, u.column_name, u.v FROM delivery_records r CROSS JOIN LATERAL (VALUES {
    ", ".join(f"('{c}', {_TEXT_OF[c]})" for c in RAW_COLUMNS)
  }) AS u(column_name, v)
), ranks AS (
  SELECT source_file, column_name, max(CASE
      WHEN v IS NULL OR v = '' THEN NULL
      WHEN regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS INTEGER) IS NOT NULL THEN 0
      WHEN regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL THEN 1
      WHEN regexp_full_match(v, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?|NaN') THEN 2
      ELSE 3 END) AS rank
  FROM cells GROUP BY source_file, column_name
)
SELECT f.path, f.position, f.raw_name, f.column_name,
       coalesce(['int', 'bigint', 'double', 'string'][r.rank + 1], 'string') AS inferred_type
FROM fields f JOIN data_files d ON d.path = f.path
LEFT JOIN ranks r ON r.source_file = f.path AND r.column_name = f.column_name"""
