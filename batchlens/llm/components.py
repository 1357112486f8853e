"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach: (``node``, ``component``).

    ``links`` has two columns of the same ordered type; direction, repeats and self-links
    do not matter, and links with a NULL end are ignored. Each round points all larger
    neighbours of a node at its smallest neighbour, then does the same among its smaller
    ones, until nothing changes. Paths shorten geometrically, every step is an aggregation
    or an equi-join, and each round's links are written out, which cuts the lineage.
    """
    a, b = links.columns
    ends = F.greatest(a, b).alias("high"), F.least(a, b).alias("low")
    current = written(links.where(F.col(a) != F.col(b)).select(*ends).distinct(), "links")
    mark = None
    while (now := _fingerprint(current)) != mark:
        mark = now
        both = current.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            current.select(F.col("low"), F.col("high"))
        )
        smallest = both.groupBy("node").agg(F.min("other").alias("least"))
        raised = (
            both.where(F.col("other") > F.col("node"))
            .join(smallest, "node")
            .select(F.col("other").alias("high"), F.least("least", "node").alias("low"))
            .distinct()
        )
        lowest = raised.groupBy("high").agg(F.min("low").alias("least"))
        rest = (
            raised.join(lowest, "high")
            .where(F.col("low") != F.col("least"))
            .select(F.col("low").alias("high"), F.col("least").alias("low"))
        )
        current = written(rest.union(lowest).distinct(), "links")
    members = current.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return members.union(current.select("low", "low")).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    """A row count and hash sum that change when the set of links does."""
    total = F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
    return tuple(links.agg(F.count(F.lit(1)), total).first())
