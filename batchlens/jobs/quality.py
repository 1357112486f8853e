"""Profiling and validation queries over the bronze batches of each period.

Batches are the raw lines of each period's data files with the columns those files
carry; profiles first turn null-token spellings into NULL, as validation does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.functions.tokens import is_null_token
from batchlens.jobs.tables import (
    BRONZE_SQL_CTES,
    CELLS_SQL_CTE,
    NUMBERS_SQL_CTE,
    NUMERIC_RAW_COLUMNS,
    RAW_COLUMNS,
    STRING_RAW_COLUMNS,
    landing_batches,
    read,
    sql_is_token,
)
from batchlens.operators import cleaning, comparison, profiling
from batchlens.plans import layers
from batchlens.sources import landing


def validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles of the first and second period side by side, with difference and PASS/FAIL.

    The report is written as a table (replacing an earlier run) and exported as one CSV
    file under a fresh folder of the checkpoint root; the rows are read back from the
    table. A FAIL stops nothing.
    """
    from batchlens.plans.medallion import Layout
    from batchlens.session import scratch_path
    from batchlens.sources.tables import export_csv, overwrite_table

    layout = Layout(scratch_path(spark, "validation"))
    overwrite_table(layers.validation_report(landing_batches(spark, tables_dir)), layout.report)
    report = spark.read.parquet(layout.report)
    export_csv(report, layout.report_csv)
    return report


def compare_profiles_tolerance(spark: SparkSession, tables_dir: str, tolerance: float = 0.05) -> DataFrame:
    """The validation report, passing metrics whose difference is within ``tolerance`` of the larger side."""
    return layers.validation_report(landing_batches(spark, tables_dir), tolerance=tolerance)


def profile_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nine-metric long profile of each period batch."""
    return layers.batch_profiles(landing_batches(spark, tables_dir))


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per period, repeats included, and distinct lines over the batch columns."""
    batches = landing_batches(spark, tables_dir)
    return profiling.row_counts(batches.values(), batches.group)


def schema_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column names of the first and second period classed as both, left_only or right_only."""
    batches = landing_batches(spark, tables_dir)
    left, right = batches.periods[:2]
    return comparison.schema_diff(batches.period(left), batches.period(right))


def _value_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    nulled = layers.tokens_nulled(landing_batches(spark, tables_dir))
    return profiling.value_stats(nulled.frame, nulled.group, nulled.data_columns, nulled.columns)


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per period and column, null-token spellings included."""
    nulled = layers.tokens_nulled(landing_batches(spark, tables_dir))
    return profiling.null_counts(nulled.frame, nulled.group, nulled.data_columns, nulled.columns)


def distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct non-missing values per period and column."""
    return _value_stats(spark, tables_dir).select("period", "column_name", "distinct_count")


def uniqueness_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values as a percentage of the batch's rows, per period and column."""
    return _value_stats(spark, tables_dir).select("period", "column_name", "uniqueness_pct")


def numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, sample standard deviation, min and max of each numeric column per period."""
    nulled = layers.tokens_nulled(landing_batches(spark, tables_dir))
    return profiling.numeric_stats(nulled.frame, nulled.group, nulled.data_columns, nulled.columns)


def file_profiles(
    spark: SparkSession, tables_dir: str, metrics: tuple[str, ...] = ("row_count", "null_count", "mean", "median")
) -> DataFrame:
    """The chosen metrics of every landing file on its own, so that one bad file stands out."""
    listing = landing.period_files(read(spark, tables_dir, "landing_files"))
    batches = landing_batches(spark, tables_dir)
    found = landing.header_fields(listing).groupBy("path").agg(F.collect_set("column_name").alias("columns")).collect()
    columns = {r["path"]: [c for c in batches.data_columns if c in r["columns"]] for r in found}
    lines = batches.frame.select(F.col("source_file").alias("path"), *batches.data_columns)
    nulled = cleaning.nullify_tokens(lines, columns=batches.data_columns)
    return profiling.profile_table(nulled, "path", batches.data_columns, columns, metrics)


def batch_value_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each column's values are spread differently in the two periods."""
    nulled = layers.tokens_nulled(landing_batches(spark, tables_dir))
    left, right = nulled.periods
    shared = [c for c in nulled.columns[left] if c in nulled.columns[right]]
    return comparison.value_drift(nulled.frame, nulled.group, left, right, shared)


def column_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact interpolated median of each numeric column per period."""
    nulled = layers.tokens_nulled(landing_batches(spark, tables_dir))
    return profiling.exact_medians(nulled.frame, nulled.group, nulled.data_columns, nulled.columns)


def approx_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median of each numeric column per period within 1% rank error, in one pass."""
    nulled = layers.tokens_nulled(landing_batches(spark, tables_dir))
    return profiling.approx_medians(nulled.frame, nulled.group, nulled.data_columns, nulled.columns)


def approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ distinct counts per period and column."""
    nulled = layers.tokens_nulled(landing_batches(spark, tables_dir))
    return profiling.approx_distinct_counts(nulled.frame, nulled.group, nulled.data_columns, nulled.columns)


def null_token_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw spelling of a missing value per period and string column, with its count."""
    batches = landing_batches(spark, tables_dir)
    return profiling.value_inventory(
        batches.values(),
        lambda c: c.isNull() | is_null_token(c),
        batches.group,
        batches.data_columns,
        batches.columns,
    )


def normalized_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per period: lines, distinct lines, and distinct lines once text is trimmed and lower-cased."""
    batches = landing_batches(spark, tables_dir)
    group = batches.group
    data = batches.data_columns
    exact = batches.values().groupBy(group, *data).agg(F.count(F.lit(1)).alias("__c"))
    norm_frame = cleaning.normalized_text(exact, data)
    per_norm = norm_frame.groupBy(group, *data).agg(
        F.sum("__c").alias("__rows"), F.count(F.lit(1)).alias("__exact")
    )
    return per_norm.groupBy(group).agg(
        F.sum("__rows").cast("bigint").alias("row_count"),
        F.sum("__exact").cast("bigint").alias("exact_distinct"),
        F.count(F.lit(1)).alias("normalized_distinct"),
    )


def duplicate_rate_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per data file: lines, distinct lines and lines repeating another line of the same file."""
    batches = landing_batches(spark, tables_dir)
    per_file = profiling.row_counts(batches.frame.select("source_file", *batches.data_columns), "source_file")
    return per_file.select(
        "source_file",
        "row_count",
        "distinct_row_count",
        (F.col("row_count") - F.col("distinct_row_count")).alias("duplicate_rows"),
    )


# Reference SQL (DuckDB) stating what each query returns; the tests compare with it.

_VALUE_STATS_SQL = f"""WITH {BRONZE_SQL_CTES}, {CELLS_SQL_CTE}, stats AS (
  SELECT period, column_name, count(*) FILTER (WHERE v IS NULL) AS null_count,
         count(DISTINCT v) AS distinct_count, count(*) AS rows_in_batch
  FROM cells GROUP BY period, column_name
)"""

NULL_COUNTS_SQL = _VALUE_STATS_SQL + "\nSELECT period, column_name, null_count FROM stats"
DISTINCT_COUNTS_SQL = _VALUE_STATS_SQL + "\nSELECT period, column_name, distinct_count FROM stats"
UNIQUENESS_PCT_SQL = (
    _VALUE_STATS_SQL
    + "\nSELECT period, column_name, CASE WHEN rows_in_batch = 0 THEN 0.0"
    + " ELSE distinct_count * 100.0 / rows_in_batch END AS uniqueness_pct FROM stats"
)

NUMERIC_SUMMARY_SQL = f"""WITH {BRONZE_SQL_CTES}, {NUMBERS_SQL_CTE}
SELECT period, column_name, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max
FROM numbers GROUP BY period, column_name"""

COLUMN_MEDIANS_SQL = f"""WITH {BRONZE_SQL_CTES}, {NUMBERS_SQL_CTE}
SELECT period, column_name, CAST(median(x) AS DOUBLE) AS median FROM numbers GROUP BY period, column_name"""

ROW_COUNTS_SQL = f"""WITH {BRONZE_SQL_CTES}, distinct_rows AS (
  SELECT DISTINCT period, {", ".join(RAW_COLUMNS)} FROM bronze
)
SELECT r.period, r.row_count, d.distinct_row_count
FROM (SELECT period, count(*) AS row_count FROM bronze GROUP BY period) r
JOIN (SELECT period, count(*) AS distinct_row_count FROM distinct_rows GROUP BY period) d USING (period)"""

DUPLICATE_RATE_BY_FILE_SQL = f"""WITH {BRONZE_SQL_CTES}
SELECT source_file, CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS distinct_row_count,
       CAST(sum(copies) - count(*) AS BIGINT) AS duplicate_rows
FROM (SELECT source_file, {", ".join(RAW_COLUMNS)}, count(*) AS copies FROM bronze
      GROUP BY source_file, {", ".join(RAW_COLUMNS)}) GROUP BY source_file"""

NORMALIZED_DUPLICATE_ROWS_SQL = f"""WITH {BRONZE_SQL_CTES}
SELECT r.period, r.row_count, e.exact_distinct, n.normalized_distinct
FROM (SELECT period, count(*) AS row_count FROM bronze GROUP BY period) r
JOIN (SELECT period, count(*) AS exact_distinct FROM (SELECT DISTINCT period, {", ".join(RAW_COLUMNS)} FROM bronze)
      GROUP BY period) e USING (period)
JOIN (SELECT period, count(*) AS normalized_distinct FROM (SELECT DISTINCT period, {
    ", ".join(f"lower(trim({c}, ' '))" if c in STRING_RAW_COLUMNS else c for c in RAW_COLUMNS)
} FROM bronze) GROUP BY period) n USING (period)"""

NULL_TOKEN_INVENTORY_SQL = f"""WITH {BRONZE_SQL_CTES}, raw_cells AS (
  SELECT b.period, u.column_name, u.v FROM bronze b CROSS JOIN LATERAL (VALUES {
    ", ".join(f"('{c}', b.{c})" for c in STRING_RAW_COLUMNS)
  }) AS u(column_name, v)
  JOIN header_cols h ON h.period = b.period AND h.column_name = u.column_name
)
SELECT period, column_name, v AS raw_value, count(*) AS occurrences FROM raw_cells
WHERE v IS NULL OR {sql_is_token("v")} GROUP BY period, column_name, v"""

_PROFILE_SQL = f"""WITH {BRONZE_SQL_CTES}, {CELLS_SQL_CTE}, {NUMBERS_SQL_CTE}, profile AS (
  SELECT period, 'row_count' AS metric_name, CAST(NULL AS VARCHAR) AS column_name, CAST(count(*) AS DOUBLE) AS value
  FROM bronze GROUP BY period
  UNION ALL SELECT period, 'column_count', NULL, CAST(count(*) AS DOUBLE) FROM header_cols GROUP BY period
  UNION ALL SELECT period, 'mean', column_name, avg(x) FROM numbers GROUP BY period, column_name
  UNION ALL SELECT period, 'stddev', column_name, stddev_samp(x) FROM numbers GROUP BY period, column_name
  UNION ALL SELECT period, 'min', column_name, min(x) FROM numbers GROUP BY period, column_name
  UNION ALL SELECT period, 'max', column_name, max(x) FROM numbers GROUP BY period, column_name
  UNION ALL SELECT period, 'null_count', column_name, CAST(count(*) FILTER (WHERE v IS NULL) AS DOUBLE)
  FROM cells GROUP BY period, column_name
  UNION ALL SELECT period, 'distinct_count', column_name, CAST(count(DISTINCT v) AS DOUBLE)
  FROM cells GROUP BY period, column_name
  UNION ALL SELECT period, 'uniqueness_pct', column_name, count(DISTINCT v) * 100.0 / count(*)
  FROM cells GROUP BY period, column_name
)"""

PROFILE_TABLE_SQL = _PROFILE_SQL + "\nSELECT period, metric_name, column_name, value FROM profile"


def report_sql(tolerance: float) -> str:
    """Reference SQL of the validation report with a relative tolerance."""
    return (
        _PROFILE_SQL
        + f""", sides AS (SELECT min(period) AS p1, max(period) AS p2 FROM data_files),
l AS (SELECT * FROM profile WHERE period = (SELECT p1 FROM sides)),
r AS (SELECT * FROM profile WHERE period = (SELECT p2 FROM sides)),
aligned AS (
  SELECT coalesce(l.metric_name, r.metric_name) AS metric_name, coalesce(l.column_name, r.column_name) AS column_name,
         coalesce(l.value, 0.0) AS df1_value, coalesce(r.value, 0.0) AS df2_value,
         l.metric_name IS NOT NULL AND r.metric_name IS NOT NULL AS on_both
  FROM l FULL OUTER JOIN r ON l.metric_name = r.metric_name AND l.column_name IS NOT DISTINCT FROM r.column_name
)
SELECT metric_name, column_name, df1_value, df2_value, df1_value - df2_value AS difference,
       CASE WHEN abs(df1_value - df2_value) <= {float(tolerance)} * greatest(abs(df1_value), abs(df2_value))
            THEN 'PASS' ELSE 'FAIL' END AS status
FROM aligned WHERE metric_name NOT IN ('distinct_count', 'uniqueness_pct') OR on_both"""
    )


VALIDATION_REPORT_SQL = report_sql(0.0)
COMPARE_PROFILES_TOLERANCE_SQL = report_sql(0.05)


def conflicting_resends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids that arrive as more than one different line within a period (a resend with
    changed content): per period and trimmed id, the distinct versions and the lines."""
    from batchlens.functions.tokens import is_null_token as token

    batches = landing_batches(spark, tables_dir)
    data = batches.data_columns
    key = F.trim(F.col("id"))
    versions = (
        batches.values()
        .where(F.col("id").isNotNull() & ~token(F.col("id")))
        .groupBy(batches.group, key.alias("__id"), *data)
        .agg(F.count(F.lit(1)).alias("__lines"))
    )
    return (
        versions.groupBy(batches.group, F.col("__id").alias("id"))
        .agg(F.count(F.lit(1)).alias("versions"), F.sum("__lines").cast("bigint").alias("lines"))
        .where(F.col("versions") > 1)
    )


CONFLICTING_RESENDS_SQL = f"""WITH {BRONZE_SQL_CTES}, versions AS (
  SELECT period, trim(id, ' ') AS tid, {", ".join(RAW_COLUMNS)}, count(*) AS n FROM bronze
  WHERE id IS NOT NULL AND NOT {sql_is_token("id")} GROUP BY ALL
)
SELECT period, tid AS id, count(*) AS versions, CAST(sum(n) AS BIGINT) AS lines FROM versions
GROUP BY period, tid HAVING count(*) > 1"""

FILE_PROFILES_SQL = f"""WITH {BRONZE_SQL_CTES}, fields AS (
  SELECT DISTINCT path, replace(lower(trim(h, ' ')), ' ', '_') AS column_name FROM data_files, unnest(header) AS t(h)
), cells AS (
  SELECT b.source_file AS path, u.column_name, CASE WHEN {sql_is_token("u.v")} THEN NULL ELSE u.v END AS v
  FROM bronze b CROSS JOIN LATERAL (VALUES {", ".join(f"('{c}', CAST(b.{c} AS VARCHAR))" for c in RAW_COLUMNS)}) AS u(column_name, v)
), numbers AS (
  SELECT f.path, f.column_name, avg(CAST(v AS DOUBLE)) AS mean, median(CAST(v AS DOUBLE)) AS median
  FROM fields f LEFT JOIN cells c ON c.path = f.path AND c.column_name = f.column_name
  WHERE f.column_name IN ({", ".join(f"'{c}'" for c in NUMERIC_RAW_COLUMNS)}) GROUP BY ALL
)
SELECT path, 'row_count' AS metric_name, NULL AS column_name, CAST(count(b.source_file) AS DOUBLE) AS value
FROM data_files LEFT JOIN bronze b ON b.source_file = path GROUP BY path
UNION ALL SELECT f.path, 'null_count', f.column_name, CAST(count(c.path) FILTER (WHERE c.v IS NULL) AS DOUBLE)
FROM fields f LEFT JOIN cells c ON c.path = f.path AND c.column_name = f.column_name GROUP BY ALL
UNION ALL SELECT path, 'mean', column_name, mean FROM numbers
UNION ALL SELECT path, 'median', column_name, median FROM numbers"""

BATCH_VALUE_DRIFT_SQL = f"""WITH {BRONZE_SQL_CTES}, {CELLS_SQL_CTE}, shared AS (
  SELECT column_name FROM header_cols GROUP BY 1 HAVING count(*) = 2
), counts AS (
  SELECT column_name, v, count(*) FILTER (WHERE period = '2026Q1') AS a, count(*) FILTER (WHERE period = '2026Q2') AS b
  FROM (SELECT period, column_name, CASE WHEN column_name IN ({", ".join(f"'{c}'" for c in NUMERIC_RAW_COLUMNS)})
               THEN CAST(CAST(v AS DOUBLE) AS VARCHAR) ELSE v END AS v FROM cells WHERE v IS NOT NULL)
  GROUP BY ALL
), shares AS (
  SELECT *, sum(a) OVER (PARTITION BY column_name) AS all_a, sum(b) OVER (PARTITION BY column_name) AS all_b,
         sum(a) OVER w AS upto_a, sum(b) OVER w AS upto_b
  FROM counts WINDOW w AS (PARTITION BY column_name ORDER BY TRY_CAST(v AS DOUBLE), v)
)
SELECT column_name, coalesce(max(all_a), 0) AS df1_values, coalesce(max(all_b), 0) AS df2_values,
       CASE WHEN column_name IN ({", ".join(f"'{c}'" for c in NUMERIC_RAW_COLUMNS)})
            THEN max(abs(upto_a / nullif(all_a, 0) - upto_b / nullif(all_b, 0)))
            ELSE sum(abs(a / nullif(all_a, 0) - b / nullif(all_b, 0))) / 2 END AS distance
FROM shared LEFT JOIN shares USING (column_name) GROUP BY column_name"""
