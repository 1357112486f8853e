"""How many intervals are open at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def daily_peaks(intervals: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """The most intervals of each ``key`` open at one moment of each ``day``: ``peak`` and its
    first moment ``peak_at``.

    An interval is open from ``start`` up to, not including, ``end`` (both without time zone).
    Each is cut at midnight, so that a day holds all it needs: pieces that begin with the day
    were open before. Running counts then stay within one key and day, which spreads a key
    with very many intervals over as many tasks as it has days.
    """
    valid = intervals.where(F.col(end) > F.col(start))
    last_moment = F.col(end) - F.expr("INTERVAL '0.000001' SECOND")
    days = F.explode(F.sequence(F.to_date(start), F.to_date(last_moment)))
    pieces = valid.select(key, start, end, days.alias("day")).select(
        key,
        "day",
        F.greatest(F.col(start), F.col("day").cast("timestamp_ntz")).alias("from"),
        F.when(F.to_date(end) == F.col("day"), F.col(end)).alias("to"),
    )
    changes = pieces.select(
        key,
        "day",
        F.inline(
            F.array(
                F.struct(F.col("from").alias("at"), F.lit(1).alias("change")),
                F.struct(F.col("to").alias("at"), F.lit(-1).alias("change")),
            )
        ),
    )
    steps = changes.where(F.col("at").isNotNull()).groupBy(key, "day", "at").agg(F.sum("change").alias("change"))
    open_now = F.sum("change").over(Window.partitionBy(key, "day").orderBy("at"))
    levels = steps.select(key, "day", "at", open_now.alias("open"))
    return (
        levels.groupBy(key, "day", "open")
        .agg(F.min("at").alias("at"))
        .groupBy(key, "day")
        .agg(F.max("open").alias("peak"), F.max_by("at", "open").alias("peak_at"))
    )
