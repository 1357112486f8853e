"""Queries that write tables and read them back: schema replacement, partitioned gold,
the report's CSV export, and late corrections merged into silver tables in place.

Each run writes under a fresh folder of the session's checkpoint root."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.jobs.tables import landing_batches, read
from batchlens.operators.comparison import REPORT_SCHEMA
from batchlens.plans import layers
from batchlens.plans.corrections import apply_corrections
from batchlens.plans.deliveries import DELIVERIES
from batchlens.plans.medallion import Layout, read_silver
from batchlens.session import materialize, scratch_path
from batchlens.sources.tables import export_csv, overwrite_table, read_csv_export, replace_partitions

ID_BUCKET = "id_bucket"
ID_BUCKETS = 32


def schema_replace_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the first period's silver rows to a table, overwrite it with the second
    period's (other columns), and read back: only the second batch's rows and columns."""
    cleaned = layers.silver(landing_batches(spark, tables_dir))
    first, second = cleaned.periods[:2]
    path = scratch_path(spark, "schema_replace")
    for period in (first, second):
        rows = cleaned.frame.where(F.col(cleaned.group) == period).select(*cleaned.columns[period], cleaned.group)
        overwrite_table(rows, path)
    return spark.read.parquet(path)


def partitioned_gold_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold written with one folder per quarter; read back whole (quarter from the folders)."""
    gold = layers.gold(layers.silver(landing_batches(spark, tables_dir)))
    path = scratch_path(spark, "gold_by_quarter")
    overwrite_table(gold, path, partition_by=[DELIVERIES.quarter])
    return spark.read.parquet(path).select(*gold.columns)


def report_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The validation report exported as one CSV file with a header, read back typed."""
    report = layers.validation_report(landing_batches(spark, tables_dir))
    folder = scratch_path(spark, "report_csv")
    export_csv(report, folder)
    return read_csv_export(spark, folder, REPORT_SCHEMA)


def correction_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver tables with late corrections merged in place (deletes removed, updates applied)."""
    cleaned = layers.silver(landing_batches(spark, tables_dir))
    layout = Layout(scratch_path(spark, "corrected_silver"))
    corrections = read(spark, tables_dir, "delivery_corrections")
    for period in cleaned.periods:
        rows = cleaned.frame.where(F.col(cleaned.group) == period).select(*cleaned.columns[period], cleaned.group)
        write_by_id(rows, f"{layout.silver}/{period}")
        upsert_table(spark, f"{layout.silver}/{period}", corrections)
    return read_silver(spark, layout, cleaned.periods).frame.drop(ID_BUCKET)


def _bucket(order_id: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(order_id), F.lit(buckets)).cast("int")


def write_by_id(silver: DataFrame, path: str) -> None:
    """Write silver rows with one folder per bucket of order ids, for ``upsert_table``."""
    rows = silver.withColumn(ID_BUCKET, _bucket(F.col("id"), ID_BUCKETS))
    overwrite_table(rows.hint("rebalance", F.col(ID_BUCKET)), path, partition_by=[ID_BUCKET])


def upsert_table(spark: SparkSession, path: str, corrections: DataFrame) -> None:
    """Apply corrections to a table written by ``write_by_id``; only buckets with corrected ids are read and replaced.

    Their corrected rows are checkpointed first, so the overwrite no longer reads the files
    it replaces, and a run that stopped halfway can simply be repeated."""
    corrected_id = F.lower(F.trim(F.col("delivery_id")))
    touched = [r[0] for r in corrections.select(_bucket(corrected_id, ID_BUCKETS)).distinct().collect()]
    before = spark.read.parquet(path).where(F.col(ID_BUCKET).isin(touched))
    after = materialize(apply_corrections(before, corrections))
    # A bucket that lost all its rows is not replaced by writing the others, so it is emptied on its own.
    emptied = before.select(ID_BUCKET).distinct().exceptAll(after.select(ID_BUCKET).distinct()).collect()
    replace_partitions(after.hint("rebalance", F.col(ID_BUCKET)), path, [ID_BUCKET])
    for row in emptied:
        overwrite_table(after.drop(ID_BUCKET).limit(0), f"{path}/{ID_BUCKET}={row[0]}")
