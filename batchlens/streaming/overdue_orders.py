"""Alerts on orders that were neither delivered nor cancelled in time, raised while the stream runs.

Spark's streaming aggregation keeps the facts of every order; a small table of waiting
orders stands for the timers. Both are durable, so a restarted job goes on where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.sources.files import exists
from batchlens.streaming.status_events import BATCH_ID, run_to_end

FINISHED = ("delivered", "cancelled")
ALERT_SCHEMA = "order_id string, assigned_at timestamp_ntz, due_at timestamp_ntz, finish_known_at timestamp_ntz"
WAITING_SCHEMA = "order_id string, assigned_at timestamp_ntz, due_at timestamp_ntz"


def order_facts(events: DataFrame) -> DataFrame:
    """Per order: its earliest assignment and when that was known, when its end was first known, its last arrival."""
    assigned = F.when(F.col("status") == "assigned", F.struct("event_time", "ingest_time"))
    return events.groupBy("order_id").agg(
        F.min(assigned).alias("assigned"),
        F.min(F.when(F.col("status").isin(*FINISHED), F.col("ingest_time"))).alias("finish_known_at"),
        F.max("ingest_time").alias("seen_at"),
    )


def alert_overdue(stream: DataFrame, table: str, waiting: str, checkpoint: str, limit_minutes: int = 60) -> None:
    """Append an alert to ``table`` once an order's end is not known ``limit_minutes`` after its assignment.

    The clock is the latest ``ingest_time`` seen; events must arrive in that order, but may
    tell of any earlier time. An alert is written again only when a later event changes it:
    when the order's end becomes known, or an earlier assignment. Each micro-batch replaces
    its own partition of ``table`` and one of two folders of ``waiting``, the other of which
    holds the state before it, so a batch that is run again repeats nothing.

    ``waiting`` holds only orders that are not due yet. The aggregation keeps one short row
    per order for good, because an event counts however late it arrives.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before, after = (f"{waiting}/{n % 2}" for n in (batch_id - 1, batch_id))
        known = spark.createDataFrame([], WAITING_SCHEMA)
        if batch_id and exists(spark, before):
            known = spark.read.schema(WAITING_SCHEMA).parquet(before)
        # Written once, so the state of the aggregation is not read again for every step below.
        batch.write.mode("overwrite").parquet(f"{waiting}/changed")
        batch = spark.read.schema(batch.schema).parquet(f"{waiting}/changed")
        # The row without an order keeps the clock of the batch before.
        clocks = known.where(F.col("order_id").isNull()).select(F.col("due_at").alias("last"), F.col("due_at").alias("now"))
        clocks = clocks.unionByName(batch.select(F.col("seen_at").alias("now")), allowMissingColumns=True)
        last, now = clocks.agg(F.max("last").cast("string"), F.max("now").cast("string")).first()
        last, now = (F.lit(moment).cast("timestamp_ntz") for moment in (last, now))

        due_at = F.col("assigned.event_time") + F.make_dt_interval(mins=F.lit(limit_minutes))
        facts = batch.where(F.col("order_id").isNotNull() & F.col("assigned").isNotNull()).select(
            "order_id", F.col("assigned.event_time").alias("assigned_at"), due_at.alias("due_at"), "finish_known_at",
            F.greatest(due_at, "assigned.ingest_time", "finish_known_at").alias("changed_at"),
        )
        untouched = known.join(batch.select("order_id"), "order_id", "left_anti").where(F.col("order_id").isNotNull())
        # An end known at the very due time takes back an alert raised at that instant.
        late = F.col("finish_known_at").isNull() | (F.col("finish_known_at") >= F.col("due_at"))
        changed = facts.where(late & (F.col("due_at") <= now) & F.coalesce(F.col("changed_at") >= last, F.lit(True)))
        expired = untouched.where(F.col("due_at") <= now).withColumn("finish_known_at", F.lit(None).cast("timestamp_ntz"))
        alerts = changed.drop("changed_at").unionByName(expired).withColumn(BATCH_ID, F.lit(batch_id).cast("long"))
        alerts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_ID).parquet(table)

        open_orders = facts.where(F.col("finish_known_at").isNull()).select(*known.columns).unionByName(untouched)
        clock = spark.range(1).select(F.lit(None).cast("string"), F.lit(None).cast("timestamp_ntz"), now)
        open_orders.where(F.col("due_at") > now).union(clock).write.mode("overwrite").parquet(after)

    run_to_end(order_facts(stream).writeStream.outputMode("update").foreachBatch(write_batch), checkpoint)


def read_alerts(spark: SparkSession, table: str) -> DataFrame:
    """The overdue orders as last known, one row each."""
    alerts = spark.read.schema(f"{ALERT_SCHEMA}, {BATCH_ID} long").parquet(table)
    newest = F.max_by(F.struct("assigned_at", "due_at", "finish_known_at"), F.col(BATCH_ID)).alias("alert")
    found = alerts.groupBy("order_id").agg(newest).select("order_id", "alert.*")
    return found.where(F.col("finish_known_at").isNull() | (F.col("finish_known_at") > F.col("due_at")))
