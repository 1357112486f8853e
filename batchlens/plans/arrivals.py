"""What was known when: figures after every arrival day, and the current version of each order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from batchlens.operators import cleaning
from batchlens.plans import layers
from batchlens.plans.corrections import apply_corrections
from batchlens.plans.deliveries import DELIVERIES, DeliverySpec
from batchlens.session import sized_broadcast
from batchlens.sources.landing import Batches, period_files

ARRIVED = "arrived_at"


def with_arrivals(batches: Batches, listing: DataFrame) -> Batches:
    """Bronze lines with ``arrived_at``, when the file they came from arrived."""
    files = period_files(listing).select(F.col("path").alias("source_file"), F.col("modified_at").alias(ARRIVED))
    return batches.with_frame(batches.frame.join(sized_broadcast(files), "source_file"))


def quarter_restatements(batches: Batches, listing: DataFrame, spec: DeliverySpec = DELIVERIES) -> DataFrame:
    """Orders and mean rating of each period as they stood after every day a file arrived.

    A line counts from the day its first copy arrived, so each distinct line is looked at once,
    not once a day. What differs between the days, the median that missing ratings take,
    follows from counts per day and rating, of which there are few.
    """
    period, rating = batches.group, spec.rating
    lines = layers.distinct_lines(with_arrivals(batches, listing), ARRIVED, first=True)
    rated = cleaning.nullify_tokens(cleaning.trim_values(lines, [rating]), spec.tokens, [rating])
    rated = cleaning.cast_decimal_or_null(rated, rating, spec.rating_precision, spec.rating_scale)
    news = rated.groupBy(period, F.to_date(ARRIVED).alias("day"), F.col(rating).alias("rating")).agg(F.count("*").alias("n"))

    arrived = period_files(listing).groupBy("period", F.to_date("modified_at").alias("arrival_day")).agg(F.count("*").alias("new"))
    so_far = Window.partitionBy("period").orderBy("arrival_day")
    days = arrived.select(F.col("period").alias(period), "arrival_day", F.sum("new").over(so_far).alias("files"))
    known = days.join(news, period, "left").where(F.col("day").isNull() | (F.col("day") <= F.col("arrival_day")))
    known = known.groupBy(period, "arrival_day", "files", "rating").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"))

    of_day = Window.partitionBy(period, "arrival_day")
    rated_lines = F.when(F.col("rating").isNotNull(), F.col("n")).otherwise(0)
    ranked = known.withColumns(
        {"upto": F.sum(rated_lines).over(of_day.orderBy("rating")), "rated": F.sum(rated_lines).over(of_day)}
    )
    lower_median = F.min(F.when(F.col("upto") >= F.ceil(F.col("rated") / 2), F.col("rating")))
    total = F.sum(F.col("rating").cast("double") * F.col("n"))
    fill = F.coalesce(lower_median.cast("double"), F.lit(spec.rating_fallback))
    missing = F.sum("n") - F.max("rated")
    return ranked.groupBy(period, "arrival_day", "files").agg(
        F.sum("n").alias("orders"),
        F.try_divide(F.coalesce(total, F.lit(0.0)) + fill * missing, F.sum("n")).alias("average_rating"),
    )


def current_orders(
    batches: Batches, listing: DataFrame, corrections: DataFrame, spec: DeliverySpec = DELIVERIES
) -> DataFrame:
    """The silver row of each order that arrived last, with all corrections applied.

    ``versions`` counts the order's silver rows; all values come from one of them. Rows whose
    order id is missing are left out, and so are deleted orders.
    """
    cleaned = layers.silver(with_arrivals(batches, listing), spec, arrival=ARRIVED)
    corrected = apply_corrections(cleaned.frame, corrections, spec)
    key = spec.id_columns[0]
    values = [c for c in (*cleaned.data_columns, cleaned.group) if c != key]
    latest = F.max_by(F.struct(*values), ARRIVED)
    found = corrected.where(F.col(key) != spec.id_filler).groupBy(key).agg(
        latest.alias("row"), F.count("*").alias("versions"), F.max(ARRIVED).alias(ARRIVED)
    )
    return found.select(key, "row.*", "versions", ARRIVED)
