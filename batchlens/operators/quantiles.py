"""Exact order statistics without gathering a column in one task.

``kth_values`` finds the k-th smallest value of a column (or of several columns and
groups at once) by histogram narrowing: each round counts the candidate values per
bucket of the current value range (a partial aggregation, so only ``buckets`` rows per
target reach the driver), keeps the bucket holding rank k and repeats inside it. The
bucket width shrinks by a factor of ``buckets`` per round, so a double column settles in
a handful of rounds and an integer column with a small range in one. Every round is a
distributed scan; no task or driver ever holds more than a histogram.

It is meant for a bounded number of targets (columns of a batch, a few groups). For a
quantile per group over many groups use ``cumulative_counts``, which returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from batchlens.session import materialize

DEFAULT_BUCKETS = 2048
MAX_ROUNDS = 40


def lower_median_rank(n: int) -> list[int]:
    """The ceil(n/2)-th smallest value: an observed value, used for imputation."""
    return [(n + 1) // 2]


def middle_ranks(n: int) -> list[int]:
    """The one or two middle ranks whose mean is the interpolated median."""
    return sorted({(n + 1) // 2, n // 2 + 1})


def kth_values(
    values: DataFrame,
    keys: Sequence[str],
    value: str,
    ranks: Callable[[int], list[int]],
    buckets: int = DEFAULT_BUCKETS,
) -> tuple[dict[tuple, int], dict[tuple, dict[int, float]]]:
    """Exact values at the requested 1-based ranks of ``value`` within each ``keys`` group.

    ``values`` holds one row per observation; NULL values are ignored. ``ranks(n)``
    gives the ranks wanted for a group of n values. Returns the group sizes and, per
    group, a map rank -> value (as double).
    """
    keys = list(keys)
    data = values.select(*[F.col(k) for k in keys], F.col(value).cast("double").alias("__v")).where(
        F.col("__v").isNotNull() & ~F.isnan("__v")
    )
    stats = data.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.min("__v").alias("lo"), F.max("__v").alias("hi")
    ).collect()
    sizes: dict[tuple, int] = {}
    found: dict[tuple, dict[int, float]] = {}
    # Each open target: (group, rank) -> [lo, hi, values below lo]
    open_targets: dict[tuple, list] = {}
    for row in stats:
        group = tuple(row[k] for k in keys)
        sizes[group] = row["n"]
        found[group] = {}
        for k in ranks(row["n"]):
            if row["lo"] == row["hi"]:
                found[group][k] = row["lo"]
            else:
                open_targets[(group, k)] = [row["lo"], row["hi"], 0]

    target_schema = T.StructType(
        [T.StructField(f"__key{i}", values.schema[k].dataType) for i, k in enumerate(keys)]
        + [
            T.StructField("__tid", T.IntegerType()),
            T.StructField("__lo", T.DoubleType()),
            T.StructField("__hi", T.DoubleType()),
        ]
    )
    spark = values.sparkSession
    rounds = 0
    while open_targets:
        rounds += 1
        if rounds > MAX_ROUNDS:
            raise RuntimeError("order statistic did not converge")
        ids = list(open_targets)
        rows = [
            (*group, tid, float(open_targets[(group, k)][0]), float(open_targets[(group, k)][1]))
            for tid, (group, k) in enumerate(ids)
        ]
        targets = F.broadcast(spark.createDataFrame(rows, target_schema))
        cond: Column = F.lit(True)
        for i, k in enumerate(keys):
            cond = cond & data[k].eqNullSafe(targets[f"__key{i}"])
        width = F.col("__hi") / buckets - F.col("__lo") / buckets
        bucket = F.when(
            width > 0,
            F.least(
                F.floor((F.col("__v") / buckets - F.col("__lo") / buckets) / width * buckets).cast("int"),
                F.lit(buckets - 1),
            ),
        ).otherwise(F.when(F.col("__v") == F.col("__lo"), F.lit(0)).otherwise(F.lit(buckets - 1)))
        hist = (
            data.join(targets, cond)
            .where(F.col("__v").between(F.col("__lo"), F.col("__hi")))
            .groupBy("__tid", bucket.alias("__b"))
            .agg(F.count(F.lit(1)).alias("c"), F.min("__v").alias("bmin"), F.max("__v").alias("bmax"))
            .collect()
        )
        by_target: dict[int, list] = {}
        for h in hist:
            by_target.setdefault(h["__tid"], []).append(h)
        for tid, (group, k) in enumerate(ids):
            lo, hi, below = open_targets.pop((group, k))
            running = below
            for h in sorted(by_target.get(tid, []), key=lambda r: r["__b"]):
                if running + h["c"] >= k:
                    if h["bmin"] == h["bmax"]:
                        found[group][k] = h["bmin"]
                    else:
                        open_targets[(group, k)] = [h["bmin"], h["bmax"], running]
                    break
                running += h["c"]
            else:
                raise RuntimeError("rank outside the counted values")
    return sizes, found


def cumulative_counts(
    values: DataFrame, keys: Sequence[str], value: str, counted: Mapping[str, Column] | None = None
) -> DataFrame:
    """Every distinct ``value`` of each ``keys`` group with ``upto``, how many values of the
    group are not above it. ``counted`` names several such counts, each of the rows where its
    condition holds.

    Equal values are counted first. The distinct ones are then sorted over all partitions, so
    that a running count needs only each partition's own rows and the totals of those before
    it, one row per partition and group: no group is ever sorted in one task.
    """
    names = [F.col(f"`{k}`") for k in keys]
    counted = counted or {"upto": F.lit(True)}
    counts = values.groupBy(*names, value).agg(*(F.count_if(mark).alias(name) for name, mark in counted.items()))
    # The checkpoint fixes which rows a partition holds.
    placed = materialize(counts.repartitionByRange(*names, value).withColumn("__part", F.spark_partition_id()))
    totals = placed.groupBy(*names, "__part").agg(*(F.sum(name).alias(name) for name in counted))
    earlier = Window.partitionBy(*names).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(
        *names, "__part", *(F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"__before_{name}") for name in counted)
    )
    within = Window.partitionBy("__part", *names).orderBy(value)
    running = placed.select(*names, value, "__part", *(F.sum(name).over(within).alias(name) for name in counted))
    return running.join(before, [*keys, "__part"]).select(
        *names, value, *((F.col(name) + F.col(f"__before_{name}")).alias(name) for name in counted)
    )
