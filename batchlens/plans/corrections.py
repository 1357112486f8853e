"""Late corrections of delivered orders, merged into the silver tables.

Corrections are folded per order first (one row per corrected order: whether any
delete exists, and per field the newest valid value by ``changed_at`` then
``correction_id``), so the merge is one keyed join however many corrections an order
has. Re-applying the same corrections gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.functions.casts import decimal_or_null
from batchlens.functions.tokens import is_null_token
from batchlens.plans.deliveries import DELIVERIES, DeliverySpec
from batchlens.operators.joins import lookup_join

CORRECTED_TEXT = ("time_taken", "road_traffic_density", "city")


def _cleaned(column: str, spec: DeliverySpec) -> Column:
    raw = F.col(column)
    if column == spec.rating:
        return decimal_or_null(raw, spec.rating_precision, spec.rating_scale)
    text = F.lower(F.trim(raw))
    return F.when(~is_null_token(raw, spec.tokens), text)


def net_corrections(corrections: DataFrame, spec: DeliverySpec = DELIVERIES) -> DataFrame:
    """One row per corrected order id: ``__deleted`` and the newest valid value of each field.

    A NULL field, a null token or an unparseable rating leaves the field unchanged, so it
    does not compete for newest.
    """
    fields = [spec.rating, *CORRECTED_TEXT]
    order = F.struct(F.col("changed_at"), F.col("correction_id"))
    op = F.lower(F.trim(F.col("op")))
    staged = corrections.select(
        F.lower(F.trim(F.col("delivery_id"))).alias("__id"),
        op.alias("__op"),
        order.alias("__order"),
        *[_cleaned(f, spec).alias(f) for f in fields],
    )
    return staged.groupBy("__id").agg(
        F.max((F.col("__op") == "delete").cast("int")).alias("__deleted"),
        *[
            F.max_by(F.col(f), F.when((F.col("__op") == "update") & F.col(f).isNotNull(), F.col("__order"))).alias(
                f"__new_{f}"
            )
            for f in fields
        ],
    )


def apply_corrections(silver: DataFrame, corrections: DataFrame, spec: DeliverySpec = DELIVERIES) -> DataFrame:
    """Silver rows with deleted orders removed and updated fields replaced; same columns.

    The folded corrections are broadcast when a count proves them small; otherwise the
    join is salted so the rows of a hot id such as ``unknown`` spread over many tasks.
    """
    net = net_corrections(corrections, spec)
    joined = lookup_join(silver, net, lambda s, n: s["id"] == n["__id"], "left")
    fields = [f for f in [spec.rating, *CORRECTED_TEXT] if f in silver.columns]
    out = joined.where(F.coalesce(F.col("__deleted"), F.lit(0)) == 0).select(
        *[
            F.coalesce(F.col(f"__new_{c}"), silver[c]).cast(silver.schema[c].dataType).alias(c) if c in fields else silver[c]
            for c in silver.columns
        ]
    )
    return out
