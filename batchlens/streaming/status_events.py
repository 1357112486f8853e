"""Courier status events as a stream: raw append, deduplication by event id, late-event
capture and watermarked window counts; plus the aggregates built on the deduplicated
events (windows, order lifecycles, courier sessions, quality counts, daily load).

Every streaming job runs with a checkpoint folder, so a stopped and restarted job
resumes where its last committed micro-batch ended. The deduplicating job checks new ids
against the event days they belong to and writes each micro-batch into its own
(``event_day``, ``batch_id``) partitions with dynamic partition overwrite, so a micro-batch
replayed after a failure replaces its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("courier_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("ingest_time", T.TimestampNTZType()),
        T.StructField("city", T.StringType()),
    ]
)
EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]
BATCH_ID = "batch_id"
EVENT_DAY = "event_day"
# Ties between events of one order at the same instant rank the later stage first.
STATUS_RANK = {"delivered": 4, "cancelled": 3, "picked_up": 2, "assigned": 1}


def event_stream(spark: SparkSession, folder: str, files_per_trigger: int = 4) -> DataFrame:
    """Status events arriving as Parquet files in ``folder``, oldest file first."""
    return (
        spark.readStream.schema(EVENT_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(folder)
    )


def run_to_end(writer, checkpoint: str, state_partitions: int | None = None) -> None:
    """Process everything available now, then stop; progress is kept in ``checkpoint``.

    ``state_partitions`` sets how many partitions a stateful query keeps its state in
    (default: the cluster's cores). It is fixed when the checkpoint is first created;
    later runs reuse the checkpoint's value.
    """
    spark = SparkSession.getActiveSession()
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions or spark.sparkContext.defaultParallelism))
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def append_raw(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Append every delivered copy, unchanged, to the raw event table (exactly once per copy)."""
    run_to_end(stream.writeStream.format("parquet").outputMode("append").option("path", table), checkpoint)


def first_arrivals(batch: DataFrame) -> DataFrame:
    """The earliest-ingested copy of each event id: an aggregation with a map-side step,
    so an id delivered millions of times is folded before the shuffle."""
    others = [c for c in EVENT_COLUMNS if c != "event_id"]
    first = F.min_by(F.struct(*[F.col(c) for c in others]), F.col("ingest_time"))
    return batch.groupBy("event_id").agg(first.alias("__first")).select(
        "event_id", *[F.col(f"__first.{c}").alias(c) for c in others]
    )


def lag_seconds() -> F.Column:
    return F.timestamp_diff("MICROSECOND", F.col("event_time"), F.col("ingest_time")) / F.lit(1_000_000.0)


def deduplicate(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    late_table: str | None = None,
    late_after_seconds: float = 3600.0,
) -> None:
    """Keep each event id once, as first received, however late it arrives.

    Per micro-batch: the earliest copy of each id (an aggregation with a map-side step),
    minus ids already written by earlier micro-batches. Copies of an event share its
    event time, so the output is partitioned by event day and the check reads only the
    days present in the micro-batch: its cost follows the days a batch touches, not the
    length of the history. Each micro-batch writes its own (day, batch) partitions, so a
    replay after a failure replaces its own output. With ``late_table``, first arrivals
    whose ingest lags the event by more than ``late_after_seconds`` are written there too.
    """
    from batchlens.session import sized_broadcast
    from batchlens.sources.files import exists

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        firsts = first_arrivals(batch.select(*EVENT_COLUMNS)).withColumn(EVENT_DAY, F.to_date("event_time"))
        firsts.persist()
        try:
            days = [r[0] for r in firsts.select(EVENT_DAY).distinct().collect()]
            new = firsts
            if days and exists(spark, table):
                seen = (
                    spark.read.parquet(table)
                    .where(F.col(EVENT_DAY).isin(days) & (F.col(BATCH_ID) < batch_id))
                    .select("event_id")
                    .join(sized_broadcast(firsts.select("event_id")), "event_id", "left_semi")
                    .distinct()
                )
                new = firsts.join(seen, "event_id", "left_anti")
            out = new.withColumn(BATCH_ID, F.lit(batch_id).cast("int"))
            _write_partition(out, table)
            if late_table:
                late = out.where(lag_seconds() > late_after_seconds).drop(EVENT_DAY)
                late.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
                    BATCH_ID
                ).parquet(late_table)
        finally:
            firsts.unpersist()

    run_to_end(stream.writeStream.foreachBatch(write_batch), checkpoint)


def _write_partition(df: DataFrame, table: str) -> None:
    # A day's rows go to one writer, so to one file; adaptive execution splits a large day.
    (
        df.hint("rebalance", F.col(EVENT_DAY))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(EVENT_DAY, BATCH_ID)
        .parquet(table)
    )


def read_events(spark: SparkSession, table: str) -> DataFrame:
    """A table written by ``deduplicate`` (without its batch column)."""
    return spark.read.schema(EVENT_SCHEMA).parquet(table).select(*EVENT_COLUMNS)


def late_events(events: DataFrame, threshold_seconds: float = 3600.0) -> DataFrame:
    """First arrivals that reached the pipeline more than ``threshold_seconds`` after they happened."""
    return events.select(
        "event_id", "order_id", "city", "status", "event_time", "ingest_time", lag_seconds().alias("lag_seconds")
    ).where(F.col("lag_seconds") > threshold_seconds)


def window_counts(events: DataFrame, minutes: int = 15) -> DataFrame:
    """Distinct events per tumbling event-time window (aligned to the hour), city and status."""
    w = F.window("event_time", f"{minutes} minutes")
    return (
        events.groupBy(w.alias("w"), "city", "status")
        .agg(F.count_distinct("event_id").alias("events"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "city", "status", "events")
    )


def order_lifecycle(events: DataFrame) -> DataFrame:
    """Per order: first time of each stage, the assigning courier, final status and stage durations."""
    rank = F.create_map(*[x for s, r in STATUS_RANK.items() for x in (F.lit(s), F.lit(r))])
    status = F.col("status")

    def first_at(name: str) -> F.Column:
        return F.min(F.when(status == name, F.col("event_time")))

    lifecycle = events.groupBy("order_id").agg(
        F.min_by(F.col("courier_id"), F.when(status == "assigned", F.col("event_time"))).alias("courier_id"),
        first_at("assigned").alias("assigned_at"),
        first_at("picked_up").alias("picked_up_at"),
        first_at("delivered").alias("delivered_at"),
        first_at("cancelled").alias("cancelled_at"),
        F.max_by(status, F.struct(F.col("event_time"), F.coalesce(F.element_at(rank, status), F.lit(0)))).alias(
            "final_status"
        ),
    )

    def minutes(a: str, b: str) -> F.Column:
        return F.timestamp_diff("MICROSECOND", F.col(a), F.col(b)) / F.lit(60e6)

    return lifecycle.select(
        "order_id",
        "courier_id",
        "assigned_at",
        "picked_up_at",
        "delivered_at",
        "cancelled_at",
        "final_status",
        minutes("assigned_at", "picked_up_at").alias("minutes_to_pickup"),
        minutes("picked_up_at", "delivered_at").alias("minutes_to_deliver"),
    )


def courier_sessions(events: DataFrame, gap_minutes: int = 30, bucket: str = "hour") -> DataFrame:
    """Activity sessions per courier: a session continues while each next event comes at
    most ``gap_minutes`` after the previous one. ``session_end`` is the last event plus the gap.

    Skew-safe in two steps: sessions are first cut within (courier, ``bucket``) slices,
    so a courier with a third of all events is spread over many tasks; the slice
    sessions (far fewer rows) are then chained per courier across slice boundaries.
    """
    gap = gap_minutes * 60_000_000  # microseconds
    rows = events.where(F.col("courier_id").isNotNull()).select(
        "courier_id", "event_time", F.date_trunc(bucket, F.col("event_time")).alias("__slice")
    )
    in_slice = Window.partitionBy("courier_id", "__slice").orderBy("event_time")
    since_prev = F.timestamp_diff("MICROSECOND", F.lag("event_time").over(in_slice), F.col("event_time"))
    cut = rows.withColumn("__new", F.coalesce(since_prev > gap, F.lit(True)).cast("int"))
    cut = cut.withColumn("__local", F.sum("__new").over(in_slice.rowsBetween(Window.unboundedPreceding, 0)))
    pieces = cut.groupBy("courier_id", "__slice", "__local").agg(
        F.min("event_time").alias("__start"), F.max("event_time").alias("__end"), F.count(F.lit(1)).alias("__n")
    )
    chain = Window.partitionBy("courier_id").orderBy("__start")
    since_piece = F.timestamp_diff("MICROSECOND", F.lag("__end").over(chain), F.col("__start"))
    pieces = pieces.withColumn("__brk", F.coalesce(since_piece > gap, F.lit(True)).cast("int"))
    pieces = pieces.withColumn("__sid", F.sum("__brk").over(chain.rowsBetween(Window.unboundedPreceding, 0)))
    return pieces.groupBy("courier_id", "__sid").agg(
        F.min("__start").alias("session_start"),
        (F.max("__end") + F.make_interval(mins=F.lit(gap_minutes))).alias("session_end"),
        F.sum("__n").cast("bigint").alias("events"),
    ).drop("__sid")


def quality_counts(raw: DataFrame) -> DataFrame:
    """Per city and status: copies received, distinct events, redeliveries and distinct
    events without a courier. Copies are first folded per event id (map-side)."""
    per_event = raw.groupBy("city", "status", "event_id").agg(
        F.count(F.lit(1)).alias("__copies"), F.max(F.col("courier_id").isNull().cast("int")).alias("__no_courier")
    )
    return per_event.groupBy("city", "status").agg(
        F.sum("__copies").cast("bigint").alias("received"),
        F.count(F.lit(1)).alias("distinct_events"),
        (F.sum("__copies") - F.count(F.lit(1))).cast("bigint").alias("redelivered"),
        F.sum("__no_courier").cast("bigint").alias("null_courier"),
    )


def courier_daily_load(events: DataFrame) -> DataFrame:
    """Distinct delivered orders per courier and calendar day of the event."""
    return (
        events.where((F.col("status") == "delivered") & F.col("courier_id").isNotNull())
        .groupBy("courier_id", F.to_date("event_time").alias("day"))
        .agg(F.count_distinct("order_id").alias("delivered_orders"))
    )


def watermark_window_counts(
    stream: DataFrame, table: str, checkpoint: str, minutes: int = 15, delay: str = "1 hour"
) -> None:
    """Event counts per tumbling window and status with bounded state: windows are emitted
    once the event-time watermark (max event time seen minus ``delay``) passes their end,
    and events older than the watermark are discarded."""
    timed = stream.withColumn("event_ts", F.col("event_time").cast("timestamp")).withWatermark("event_ts", delay)
    counts = timed.groupBy(F.window("event_ts", f"{minutes} minutes").alias("w"), "status").agg(
        F.count(F.lit(1)).alias("events")
    )
    out = counts.select(
        F.col("w.start").cast("timestamp_ntz").alias("window_start"),
        F.col("w.end").cast("timestamp_ntz").alias("window_end"),
        "status",
        "events",
    )
    run_to_end(out.writeStream.format("parquet").outputMode("append").option("path", table), checkpoint)
