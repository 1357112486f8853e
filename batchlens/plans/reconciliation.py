"""Gold orders against the courier app's events, and against the distance they travelled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.operators.intervals import daily_peaks
from batchlens.plans.deliveries import DELIVERIES, DeliverySpec
from batchlens.plans.summaries import with_minutes

EARTH_RADIUS_KM = 6371.0
# Of several statuses at an order's last moment, the later one in this list is final.
STATUS_ORDER = ("assigned", "picked_up", "cancelled", "delivered")


def _first(time: str, *statuses: str) -> Column:
    return F.min(F.when(F.col("status").isin(*statuses), F.col(time)))


def _minutes_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(60_000_000.0)


def courier_peak_load(events: DataFrame) -> DataFrame:
    """Per courier and day, the most orders open at once and the first moment with that many.

    An order is open from its first assignment to its first delivery or cancellation.
    ``events`` has each event once; those without a courier are left out.
    """
    orders = events.where(F.col("courier_id").isNotNull()).groupBy("courier_id", "order_id").agg(
        _first("event_time", "assigned").alias("start"), _first("event_time", "delivered", "cancelled").alias("end")
    )
    return daily_peaks(orders, "courier_id", "start", "end").withColumnsRenamed({"peak": "peak_orders"}).select(
        "courier_id", "day", "peak_orders", "peak_at"
    )


def reconcile_orders(gold: DataFrame, events: DataFrame, spec: DeliverySpec = DELIVERIES) -> DataFrame:
    """One row for every order id in the gold rows or the events, with what each side says.

    Both sides are folded to one row per order, and per order and courier, before they meet,
    so repeated rows are never paired with repeated events.
    """
    key, courier = spec.id_columns

    def known(column: str) -> Column:
        return F.nullif(F.lower(F.trim(column)), F.lit(spec.id_filler))

    per_courier = (
        with_minutes(gold)
        .select(F.nullif(key, F.lit(spec.id_filler)).alias("order_id"), F.nullif(courier, F.lit(spec.id_filler)).alias("courier_id"), "minutes")
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id", "courier_id")
        .agg(F.count("*").alias("rows"), F.sum("minutes").alias("total"), F.count("minutes").alias("timed"))
    )
    said = events.withColumns({"order_id": known("order_id"), "courier_id": known("courier_id")})
    said = said.where(F.col("order_id").isNotNull())
    seen = said.where(F.col("courier_id").isNotNull()).select("order_id", "courier_id").distinct()
    matched = per_courier.join(seen.withColumn("seen", F.lit(True)), ["order_id", "courier_id"], "left")
    orders = matched.groupBy("order_id").agg(
        F.sum("rows").alias("gold_rows"),
        F.sum(F.when(F.col("seen"), F.col("rows")).otherwise(0)).alias("same_courier_rows"),
        F.try_divide(F.sum("total"), F.sum("timed")).alias("reported_minutes"),
    )
    rank = F.array_position(F.array(*map(F.lit, STATUS_ORDER)), F.col("status"))
    courses = said.groupBy("order_id").agg(
        F.count("*").alias("events"),
        F.max_by("status", F.struct("event_time", rank)).alias("final_status"),
        _minutes_between(_first("event_time", "picked_up"), _first("event_time", "delivered")).alias("measured_minutes"),
    )
    return orders.join(courses, "order_id", "full").select(
        "order_id",
        F.coalesce("gold_rows", F.lit(0)).alias("gold_rows"),
        F.coalesce("events", F.lit(0)).alias("events"),
        "final_status",
        F.coalesce("same_courier_rows", F.lit(0)).alias("same_courier_rows"),
        F.col("reported_minutes").cast("double").alias("reported_minutes"),
        "measured_minutes",
    )


def distance_effect(gold: DataFrame) -> DataFrame:
    """Per vehicle type: orders, mean distance and minutes, and the minutes each kilometre adds.

    The distance is the great circle from restaurant to drop-off. A restaurant on the other
    side of the equator has a latitude with a flipped sign, and one at 0, 0 has no place. The
    slope's sums merge between tasks, so a frequent vehicle type needs no task of its own.
    """
    names = ("restaurant_latitude", "restaurant_longitude", "delivery_location_latitude", "delivery_location_longitude")
    degrees = with_minutes(gold).select("type_of_vehicle", "minutes", *(F.col(n).try_cast("double").alias(n) for n in names))
    lat, lon, to_lat, to_lon = map(F.col, names)
    placed = degrees.dropna(subset=["minutes", *names]).where((lat != 0) | (lon != 0))
    lat = F.when(F.signum(lat) * F.signum(to_lat) < 0, -lat).otherwise(lat)
    half = [F.pow(F.sin(F.radians(b - a) / 2), F.lit(2)) for a, b in ((lat, to_lat), (lon, to_lon))]
    chord = half[0] + F.cos(F.radians(lat)) * F.cos(F.radians(to_lat)) * half[1]
    km = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), chord)))
    return placed.withColumn("km", km).groupBy("type_of_vehicle").agg(
        F.count("*").alias("orders"),
        F.avg("km").alias("avg_km"),
        F.avg("minutes").alias("avg_minutes"),
        F.when(F.min("km") < F.max("km"), F.regr_slope("minutes", "km")).alias("minutes_per_km"),
    )
