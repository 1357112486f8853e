"""Summaries of the gold table: counts, averages and shares by quarter, city, traffic,
vehicle, order type and weather; delivery-time statistics; courier rankings.

All are grouped aggregations whose partial (map-side) step collapses hot keys such as a
fleet courier holding a large share of the rows before the shuffle; sorts run only on
aggregated output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from batchlens.functions.text import minutes_from_label, seconds_of_day

QUARTER = "quarter"


def counts_by(gold: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per combination of ``keys``; a NULL key forms its own group."""
    return gold.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def orders_by_period(gold: DataFrame) -> DataFrame:
    return counts_by(gold, [QUARTER])


def rating_by_period(gold: DataFrame, rating: str = "delivery_person_ratings") -> DataFrame:
    """Mean rating per quarter; the average of a decimal(10,2) is a decimal(14,6), rounded half up."""
    return gold.groupBy(QUARTER).agg(F.avg(rating).alias("average_rating"))


def orders_by_city(gold: DataFrame) -> DataFrame:
    return counts_by(gold, [QUARTER, "city"])


def orders_by_traffic(gold: DataFrame) -> DataFrame:
    return counts_by(gold, [QUARTER, "road_traffic_density"])


def orders_by_vehicle(gold: DataFrame) -> DataFrame:
    return counts_by(gold, [QUARTER, "type_of_vehicle"])


def pivot_counts(gold: DataFrame, row_key: str, labels: Sequence[str]) -> DataFrame:
    """One row per ``row_key`` value, one count column per quarter label; NULL where none.

    The labels are passed in, so Spark runs no extra job to discover them.
    """
    return gold.groupBy(row_key).pivot(QUARTER, list(labels)).agg(F.count(F.lit(1)))


def city_period_pivot(gold: DataFrame, labels: Sequence[str]) -> DataFrame:
    return pivot_counts(gold, "city", labels)


def orders_by_type(gold: DataFrame) -> DataFrame:
    """Rows per quarter and order type, ordered by both (NULL first)."""
    return counts_by(gold, [QUARTER, "type_of_order"]).orderBy(
        F.col(QUARTER).asc_nulls_first(), F.col("type_of_order").asc_nulls_first()
    )


def weather_impact(gold: DataFrame, rating: str = "delivery_person_ratings") -> DataFrame:
    """Orders and average rating (6 places, then 2, half up) per quarter and weather, ordered."""
    return (
        gold.groupBy(QUARTER, "weatherconditions")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.round(F.avg(rating), 2).cast("decimal(11,2)").alias("avg_rating"),
        )
        .orderBy(F.col(QUARTER).asc_nulls_first(), F.col("weatherconditions").asc_nulls_first())
    )


def with_minutes(gold: DataFrame, column: str = "time_taken") -> DataFrame:
    """Adds ``minutes``: the whole number after ``(min)`` in the delivery-time text."""
    return gold.withColumn("minutes", minutes_from_label(F.col(column)))


def timed_summary(gold: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows, rows with delivery minutes, and their mean, per combination of ``keys``."""
    return (
        with_minutes(gold)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count("minutes").alias("timed_orders"),
            F.avg("minutes").alias("avg_minutes"),
        )
    )


def delivery_time_by_city(gold: DataFrame) -> DataFrame:
    return timed_summary(gold, ["city"])


def festival_delivery_time(gold: DataFrame, quarter: str = "Q1") -> DataFrame:
    """Delivery minutes on festival and other orders, in the quarter that records festivals."""
    return timed_summary(gold.where(F.col(QUARTER) == quarter), ["festival"])


def traffic_weather_time(gold: DataFrame) -> DataFrame:
    return timed_summary(gold, ["road_traffic_density", "weatherconditions"])


def rating_distribution(gold: DataFrame, width: float = 0.5, rating: str = "delivery_person_ratings") -> DataFrame:
    """Rows per quarter and rating bucket ``floor(rating / width) * width``."""
    bucket = (F.floor(F.col(rating) / F.lit(width)) * F.lit(width)).cast("double")
    return gold.groupBy(QUARTER, bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("count"))


def city_period_change(gold: DataFrame, first: str, second: str) -> DataFrame:
    """Orders per city in two quarters (0 when none), their difference and percentage change."""
    counts = gold.groupBy("city").agg(
        F.count(F.when(F.col(QUARTER) == first, F.lit(1))).alias("q1_orders"),
        F.count(F.when(F.col(QUARTER) == second, F.lit(1))).alias("q2_orders"),
    ).where((F.col("q1_orders") + F.col("q2_orders")) > 0)
    change = F.col("q2_orders") - F.col("q1_orders")
    return counts.select(
        "city",
        "q1_orders",
        "q2_orders",
        change.alias("change"),
        F.try_divide(change * 100.0, F.col("q1_orders")).alias("pct_change"),
    )


def top_couriers(gold: DataFrame, k: int = 10, courier: str = "delivery_person_id", filler: str = "unknown") -> DataFrame:
    """The ``k`` couriers with most rows per quarter (ties by id), ``unknown`` left out.

    The rank filter lets Spark keep only the top rows per partition before the final
    window, so no task sees every courier of a quarter.
    """
    counts = gold.where(F.col(courier) != filler).groupBy(QUARTER, courier).agg(F.count(F.lit(1)).alias("orders"))
    order = Window.partitionBy(QUARTER).orderBy(F.col("orders").desc(), F.col(courier).asc())
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select(QUARTER, F.col("rank").cast("int").alias("rank"), courier, "orders")
    )


def courier_performance(gold: DataFrame, courier: str = "delivery_person_id") -> DataFrame:
    """Per quarter and courier: rows, mean rating and mean delivery minutes."""
    return (
        with_minutes(gold)
        .groupBy(QUARTER, courier)
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.avg(F.col("delivery_person_ratings").cast("double")).alias("avg_rating"),
            F.avg("minutes").alias("avg_minutes"),
        )
    )


def order_type_share_by_city(gold: DataFrame) -> DataFrame:
    """Share of each order type within each quarter and city, in percent."""
    counts = counts_by(gold, [QUARTER, "city", "type_of_order"], "orders")
    total = F.sum("orders").over(Window.partitionBy(QUARTER, "city"))
    return counts.withColumn("share_pct", F.col("orders") * 100.0 / total)


def pickup_delay_minutes(gold: DataFrame) -> DataFrame:
    """Minutes from order to pickup where both clock times read; past midnight adds a day."""
    ordered = seconds_of_day(F.col("time_orderd"))
    picked = seconds_of_day(F.col("time_order_picked"))
    delay = (picked - ordered) / 60.0
    return gold.where(ordered.isNotNull() & picked.isNotNull()).select(
        QUARTER, "id", F.when(delay < 0, delay + 1440.0).otherwise(delay).cast("double").alias("pickup_minutes")
    )


def minutes_quantiles(gold: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """10th, 50th and 90th percentile of delivery minutes per quarter and city (1/accuracy rank error)."""
    q = F.percentile_approx("minutes", [0.1, 0.5, 0.9], accuracy)
    return (
        with_minutes(gold)
        .where(F.col("minutes").isNotNull())
        .groupBy(QUARTER, "city")
        .agg(q.alias("p"))
        .select(
            QUARTER,
            "city",
            F.col("p")[0].cast("int").alias("p10"),
            F.col("p")[1].cast("int").alias("p50"),
            F.col("p")[2].cast("int").alias("p90"),
        )
    )


def heavy_hitters(gold: DataFrame, share: float = 0.01, courier: str = "delivery_person_id") -> DataFrame:
    """Couriers holding at least ``share`` of a quarter's rows, with their row counts.

    Counting per courier is a partial aggregation, so even a courier with a third of
    all rows costs one row per map task in the shuffle; the counts are exact.
    """
    per = gold.groupBy(QUARTER, courier).agg(F.count(F.lit(1)).alias("approx_orders"))
    # One row per quarter label: a broadcast whose size is the number of quarters.
    totals = F.broadcast(gold.groupBy(QUARTER).agg(F.count(F.lit(1)).alias("__n")))
    return (
        per.join(totals, QUARTER)
        .where(F.col("approx_orders") >= F.lit(share) * F.col("__n"))
        .select(QUARTER, courier, "approx_orders")
    )
