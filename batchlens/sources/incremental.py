"""Consume-once ingestion of landing CSV files into an append-only bronze table.

A file stream over the landing folder (names and sizes only, no content) discovers new
files; Spark's checkpoint records which files each micro-batch took, so a stopped and
restarted run neither loses nor repeats a file. Each micro-batch reads its files with
the header-aware CSV reader, casts them to the declared raw types and writes them into
its own ``batch_id`` partition (a replayed micro-batch replaces its own rows). Consumed
files are moved to the archive folder by the stream source once their batch commits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.plans.deliveries import DELIVERIES, DeliverySpec
from batchlens.sources import files as fs
from batchlens.sources import landing
from batchlens.sources.csv_batches import read_csv_files, typed_lines, with_headers

BATCH_ID = "batch_id"
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def landing_arrivals(
    spark: SparkSession, landing_root: str, archive_root: str | None = None, bytes_per_trigger: int = 1 << 30
) -> DataFrame:
    """A stream of the CSV files appearing under ``landing_root`` (path and size only).

    A micro-batch takes files of up to ``bytes_per_trigger``, so that many small files share
    one and its fixed cost. With ``archive_root``, the stream source moves each file there once
    the micro-batch that consumed it has committed.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", "*.csv")
        .option("recursiveFileLookup", "true")
        .option("maxBytesPerTrigger", bytes_per_trigger)
    )
    if archive_root:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_root)
    return reader.load(landing_root).select("path", "length")


def arrived_files(spark: SparkSession, batch: DataFrame, landing_root: str) -> DataFrame:
    """Path, period and header of the data files in one micro-batch of ``landing_arrivals``.

    Raises when one lies in no period's folder, before the checkpoint marks it as consumed.
    """
    root = fs.qualified(spark, landing_root).rstrip("/") + "/"
    relative = F.substring(F.url_decode(F.col("path")), len(root) + 1, 1 << 30)
    new = batch.select(relative.alias("path"), F.col("length").alias("size_bytes")).select(
        "path", landing.period_of_path(F.col("path")).alias("period"), "size_bytes",
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
    )
    files = with_headers(spark, landing.data_files(new), landing_root)
    if stray := [r["path"] for r in files.where(F.col("period").isNull()).limit(5).collect()]:
        raise ValueError(f"data files in no period's folder: {', '.join(stray)}")
    return files


def arrived_lines(spark: SparkSession, files: DataFrame, landing_root: str) -> DataFrame:
    """Lines of ``arrived_files`` (strings under cleaned names) with ``source_file`` and ``period``."""
    lines = read_csv_files(spark, files, landing_root)
    return lines.withColumn("period", landing.period_of_path(F.col("source_file")))


def write_batch_partition(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows into its own ``batch_id`` partition, replacing any
    rows an interrupted earlier attempt of the same micro-batch left there."""
    (
        df.withColumn(BATCH_ID, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_ID)
        .parquet(table)
    )


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    """Run ``handler(batch, batch_id)`` over everything available now, then stop."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def ingest_new_files(
    spark: SparkSession,
    landing_root: str,
    table: str,
    checkpoint: str,
    archive_root: str | None = None,
    spec: DeliverySpec = DELIVERIES,
    bytes_per_trigger: int = 1 << 30,
) -> None:
    """Append the lines of every data file not consumed before, then stop."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        files = arrived_files(spark, batch, landing_root)
        if files.isEmpty():
            return
        typed = typed_lines(spark, files, landing_root, spec.columns, spec.raw_types)
        write_batch_partition(typed, table, batch_id)

    run_available(landing_arrivals(spark, landing_root, archive_root, bytes_per_trigger), write_batch, checkpoint)


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """A table written by micro-batch partitions, without its batch column."""
    frame = spark.read.parquet(table)
    return frame.drop(BATCH_ID)
