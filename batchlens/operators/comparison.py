"""Side-by-side comparison of two batch profiles and of two schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.operators.profiling import numeric_columns, q, unpivot_numeric
from batchlens.operators.quantiles import cumulative_counts

# Metrics reported only for columns that both batches have.
COMMON_COLUMN_METRICS = ("distinct_count", "uniqueness_pct")

REPORT_SCHEMA = (
    "metric_name string, column_name string, df1_value double, df2_value double, difference double, status string"
)


def compare_profiles(
    profiles: DataFrame,
    group: str,
    left: str,
    right: str,
    tolerance: float = 0.0,
) -> DataFrame:
    """Report per metric and column: both values, left minus right, and PASS or FAIL.

    ``profiles`` is a long profile ``(group, metric_name, column_name, value)`` holding
    both batches. An absent or NULL metric counts as 0. A metric passes when
    ``|difference| <= tolerance * max(|left|, |right|)``, so with the default tolerance
    of 0 it must be exactly 0. Distinct counts and uniqueness are kept only for columns
    present on both sides. The sides are aligned with a grouped aggregation, in which a
    NULL ``column_name`` (table-level metrics) matches itself.
    """
    side = F.col(group)
    aligned = (
        profiles.where(side.isin(left, right))
        .groupBy("metric_name", "column_name")
        .agg(
            F.max(F.when(side == left, F.col("value"))).alias("l"),
            F.max(F.when(side == right, F.col("value"))).alias("r"),
            F.max(F.when(side == left, F.lit(1)).otherwise(F.lit(0))).alias("in_l"),
            F.max(F.when(side == right, F.lit(1)).otherwise(F.lit(0))).alias("in_r"),
        )
        .where(~F.col("metric_name").isin(*COMMON_COLUMN_METRICS) | ((F.col("in_l") == 1) & (F.col("in_r") == 1)))
    )
    df1 = F.coalesce(F.col("l"), F.lit(0.0))
    df2 = F.coalesce(F.col("r"), F.lit(0.0))
    diff = df1 - df2
    passed = F.abs(diff) <= F.lit(float(tolerance)) * F.greatest(F.abs(df1), F.abs(df2))
    return aligned.select(
        "metric_name",
        "column_name",
        df1.alias("df1_value"),
        df2.alias("df2_value"),
        diff.alias("difference"),
        F.when(passed, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
    )


def schema_frame(spark: SparkSession, df: DataFrame) -> DataFrame:
    """``(column_name, type_name)`` rows of a frame's schema."""
    return spark.createDataFrame(
        [(f.name, f.dataType.simpleString()) for f in df.schema.fields], "column_name string, type_name string"
    )


def schema_diff(left: DataFrame, right: DataFrame) -> DataFrame:
    """Class each column name as ``both``, ``left_only`` or ``right_only``, with its type on each
    side. Names compare case-sensitively; types do not affect the class."""
    spark = left.sparkSession
    sides = schema_frame(spark, left).withColumn("side", F.lit("l")).unionByName(
        schema_frame(spark, right).withColumn("side", F.lit("r"))
    )
    return (
        sides.groupBy("column_name")
        .agg(
            F.max(F.when(F.col("side") == "l", F.col("type_name"))).alias("left_type"),
            F.max(F.when(F.col("side") == "r", F.col("type_name"))).alias("right_type"),
        )
        .select(
            "column_name",
            F.when(F.col("left_type").isNotNull() & F.col("right_type").isNotNull(), F.lit("both"))
            .when(F.col("left_type").isNotNull(), F.lit("left_only"))
            .otherwise(F.lit("right_only"))
            .alias("side"),
            "left_type",
            "right_type",
        )
    )


def compare_tables(left: DataFrame, right: DataFrame, tolerance: float = 0.0, nullify: bool = True) -> DataFrame:
    """Validation report of two frames with their own columns: null tokens become NULL
    (unless ``nullify`` is False), each side is profiled, and the profiles are compared."""
    from batchlens.operators.cleaning import nullify_tokens
    from batchlens.operators.profiling import profile_table

    sides = []
    for label, frame in (("left", left), ("right", right)):
        frame = nullify_tokens(frame) if nullify else frame
        sides.append(profile_table(frame).withColumn("__side", F.lit(label)))
    return compare_profiles(sides[0].unionByName(sides[1]), "__side", "left", "right", tolerance)


def value_drift(frame: DataFrame, group: str, left: str, right: str, columns: Sequence[str]) -> DataFrame:
    """How far the distribution of each column's values differs between two batches.

    ``distance`` is 0 for equal shares and 1 for nothing in common: for numbers, the largest
    difference between the shares of values up to any number; for other columns, half the
    summed difference between the shares of each value. It is NULL where a batch has no value.
    Values are counted before anything is compared, and no column is sorted in one task.
    """
    sides = {"df1_values": q(group) == left, "df2_values": q(group) == right}
    both = frame.where(q(group).isin(left, right))
    numeric = numeric_columns(frame.select(*map(q, columns)))
    text = [c for c in columns if c not in numeric]

    numbers = unpivot_numeric(both, group, numeric).where(F.col("value").isNotNull() & ~F.isnan("value"))
    running = cumulative_counts(numbers, ["column_name"], "value", sides)
    cells = F.array(*(F.struct(F.lit(c).alias("column_name"), q(c).cast("string").alias("value")) for c in text))
    values = both.select(q(group), F.inline(cells)).where(F.col("value").isNotNull())
    counts = values.groupBy("column_name", "value").agg(*(F.count_if(side).alias(name) for name, side in sides.items()))

    def compared(found: DataFrame, total, combine) -> DataFrame:
        totals = found.groupBy("column_name").agg(*(total(name).alias(f"all_{name}") for name in sides))
        shares = [F.try_divide(F.col(name), F.col(f"all_{name}")) for name in sides]
        return found.join(totals, "column_name").groupBy("column_name").agg(
            *(F.max(f"all_{name}").alias(name) for name in sides), combine(F.abs(shares[0] - shares[1])).alias("distance")
        )

    found = compared(running, F.max, F.max).union(compared(counts, F.sum, lambda d: F.sum(d) / 2))
    known = frame.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return known.join(found, "column_name", "left").select(
        "column_name", *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in sides), "distance"
    )
