"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.session import DEFAULT_BROADCAST_ROWS

SALT = "__salt"


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    condition,
    how: str = "left",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    salts: int = 32,
) -> DataFrame:
    """Join a large fact table to a lookup side holding at most one row per key.

    When a count proves the lookup side small, it is broadcast and the facts are never
    shuffled. Otherwise the facts are spread over ``salts`` sub-keys (by row position,
    stable across task retries of a file scan) and each lookup row is copied once per
    sub-key, so a key holding a third of the facts is split over ``salts`` tasks.
    ``condition(facts, lookup)`` returns the join condition on the two (salted) frames.
    """
    if lookup.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows:
        small = F.broadcast(lookup)
        return facts.join(small, condition(facts, small), how)
    salted_facts = facts.withColumn(SALT, F.pmod(F.monotonically_increasing_id(), F.lit(salts)).cast("int"))
    # Spark's size estimate misses the copies, so without the hint it may still broadcast them all.
    copies = lookup.withColumn(SALT, F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))).hint("merge")
    cond: Column = condition(salted_facts, copies) & (salted_facts[SALT] == copies[SALT])
    return salted_facts.join(copies, cond, how).drop(salted_facts[SALT]).drop(copies[SALT])
