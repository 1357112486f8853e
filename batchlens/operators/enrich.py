"""Point-in-time enrichment: attach to each fact row the attributes its entity had in the
snapshot taken for the row's period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.operators.joins import lookup_join


def snapshot_enrich(
    facts: DataFrame,
    period_dates: DataFrame,
    snapshots: DataFrame,
    period: str,
    entity: str,
    snapshot_key: str,
    snapshot_date: str,
    attributes: Sequence[str],
    never_match: Sequence[str] = (),
) -> DataFrame:
    """Left-join each fact to the snapshot row of its entity (case-insensitive) dated
    ``period_dates.as_of`` for the fact's ``period``; one output row per fact, never more.

    Exact repeated snapshot rows count once, and one row per (key, date) is kept, so a
    fact cannot fan out. The snapshot side (one row per entity and date) is broadcast
    when a count proves it small; otherwise the join is salted so a hot entity's facts
    spread over many tasks (``operators.joins.lookup_join``).
    """
    dates = F.broadcast(period_dates.select(F.col(period).alias("__period"), F.col("as_of").alias("__as_of")))
    wanted = snapshots.join(dates, snapshots[snapshot_date] == dates["__as_of"], "left_semi")
    side = (
        wanted.select(
            F.lower(F.col(snapshot_key)).alias("__key"),
            F.col(snapshot_date).alias("__date"),
            *[F.col(a).alias(f"__a_{a}") for a in attributes],
        )
        .dropDuplicates(["__key", "__date"])
    )
    keyed = facts.join(dates, facts[period] == dates["__period"], "left").withColumn(
        "__fact_key",
        F.when(~F.lower(F.col(entity)).isin([v.lower() for v in never_match]), F.lower(F.col(entity))),
    )
    joined = lookup_join(
        keyed, side, lambda f, s: (f["__fact_key"] == s["__key"]) & (f["__as_of"] == s["__date"]), "left"
    )
    return joined.select(*facts.columns, *[F.col(f"__a_{a}").alias(a) for a in attributes])
