"""Column profiles of a batch, or of several batches at once keyed by a group column.

Two scans make a whole profile whatever the number of columns:

* ``numeric_stats`` is one global (or grouped) aggregate over the numeric columns only,
  so column pruning keeps the scan narrow;
* ``value_stats`` unpivots every column to ``(column, value as text)`` and counts each
  distinct value with a partial aggregation before the shuffle, then folds the counts
  per column. Hot values collapse map-side, so a value holding a third of the rows
  costs no more than any other.

When batches with different columns are stacked in one frame (a column a batch lacks
is NULL on its rows), ``columns_by_group`` names the columns each batch really has and
metrics of absent columns are dropped.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchlens.operators.quantiles import cumulative_counts

PROFILE_METRICS = (
    "row_count",
    "column_count",
    "mean",
    "stddev",
    "min",
    "max",
    "null_count",
    "distinct_count",
    "uniqueness_pct",
)


def q(name: str) -> Column:
    """A column by name, quoted so dots and spaces in names are taken literally."""
    return F.col(f"`{name.replace('`', '``')}`")


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Names of the numeric columns (any ``NumericType``), in schema order."""
    return [
        f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType) and f.name not in exclude
    ]


def _profiled(df: DataFrame, group: str | None, columns: Sequence[str] | None) -> list[str]:
    if columns is not None:
        return list(columns)
    return [c for c in df.columns if c != group]


def _group_cols(group: str | None) -> list[Column]:
    return [q(group)] if group else []


def row_counts(df: DataFrame, group: str | None = None) -> DataFrame:
    """Rows per group (or in all), duplicates included, and distinct rows, NULL equal to NULL.

    One shuffle: rows are grouped on every column with a map-side combine, then the
    per-row counts are folded per group.
    """
    cols = [c for c in df.columns if c != group]
    per_row = df.groupBy(*_group_cols(group), *[q(c) for c in cols]).agg(F.count(F.lit(1)).alias("__c"))
    return per_row.groupBy(*_group_cols(group)).agg(
        F.coalesce(F.sum("__c"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_row_count"),
    )


def _as_text(name: str, dtype: T.DataType) -> Column:
    """Text standing for a value, equal for equal values of one column (doubles by value)."""
    col = q(name)
    if isinstance(dtype, T.StringType):
        return col
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(col == 0, F.lit(0.0)).otherwise(col.cast("double")).cast("string")
    return col.cast("string")


def _every_column(
    stats: DataFrame,
    group: str | None,
    columns: Sequence[str],
    columns_by_group: Mapping[str, Sequence[str]] | None,
    empty: Mapping[str, object],
) -> DataFrame:
    """``stats`` with one row for each column (of each known group), with the values of
    ``empty`` where a batch has no rows to aggregate."""
    spark = stats.sparkSession
    if not group:
        known = spark.createDataFrame([(c,) for c in columns], "column_name string")
    elif columns_by_group is not None:
        pairs = [(g, c) for g, cols in columns_by_group.items() for c in cols if c in columns]
        known = spark.createDataFrame(pairs, f"`{group}` string, column_name string")
    else:
        return stats
    joined = known.join(stats, known.columns, "left")
    return joined.select(*[F.coalesce(q(c), F.lit(empty[c])).alias(c) if c in empty else q(c) for c in stats.columns])


def null_counts(
    df: DataFrame,
    group: str | None = None,
    columns: Sequence[str] | None = None,
    columns_by_group: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Per (group,) column: ``null_count``, the rows whose value is NULL or, in a string
    column, empty text. One aggregate over all columns, so only counts are shuffled."""
    cols = _profiled(df, group, columns)

    def missing(name: str) -> Column:
        blank = isinstance(df.schema[name].dataType, T.StringType)
        return q(name).isNull() | (q(name) == "") if blank else q(name).isNull()

    wide = df.groupBy(*_group_cols(group)).agg(*[F.count_if(missing(c)).alias(f"n{i}") for i, c in enumerate(cols)])
    counts = [F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count")) for i, c in enumerate(cols)]
    found = wide.select(*_group_cols(group), F.inline(F.array(*counts)))
    return _every_column(found, group, cols, columns_by_group, {"null_count": 0})


def value_stats(
    df: DataFrame,
    group: str | None = None,
    columns: Sequence[str] | None = None,
    columns_by_group: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Per (group,) column: ``null_count`` (NULL, or empty text in a string column),
    ``distinct_count`` (distinct non-NULL values, compared exactly), ``rows`` and
    ``uniqueness_pct`` (distinct / rows * 100, 0 without rows)."""
    cols = _profiled(df, group, columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    string_idx = [i for i, c in enumerate(cols) if isinstance(types[c], T.StringType)]
    names = F.array(*[F.lit(c) for c in cols])
    cells = df.select(
        *_group_cols(group),
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(i).alias("i"), _as_text(c, types[c]).alias("v"))
                    for i, c in enumerate(cols)
                ]
            )
        ),
    )
    gcols = _group_cols(group)
    per_value = cells.groupBy(*gcols, "i", "v").agg(F.count(F.lit(1)).alias("c"))
    missing = F.col("v").isNull() | (F.col("i").isin(string_idx) & (F.col("v") == ""))
    per_column = per_value.groupBy(*gcols, "i").agg(
        F.sum(F.when(missing, F.col("c")).otherwise(F.lit(0))).cast("bigint").alias("null_count"),
        F.count("v").alias("distinct_count"),
        F.sum("c").cast("bigint").alias("rows"),
    )
    out = per_column.select(
        *gcols,
        F.element_at(names, F.col("i") + 1).alias("column_name"),
        "null_count",
        "distinct_count",
        "rows",
        F.coalesce(F.try_divide(F.col("distinct_count") * 100.0, F.col("rows")), F.lit(0.0)).alias(
            "uniqueness_pct"
        ),
    )
    empty = {"null_count": 0, "distinct_count": 0, "rows": 0, "uniqueness_pct": 0.0}
    return _every_column(out, group, cols, columns_by_group, empty)


def numeric_stats(
    df: DataFrame,
    group: str | None = None,
    columns: Sequence[str] | None = None,
    columns_by_group: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Per (group,) numeric column: ``mean``, ``stddev`` (sample; NULL under two values),
    ``min`` and ``max`` as doubles, from one aggregate that reads only numeric columns."""
    cols = _profiled(df, group, columns)
    numeric = [c for c in numeric_columns(df) if c in cols]
    gcols = _group_cols(group)
    if not numeric:
        schema = (f"`{group}` string, " if group else "") + "column_name string, mean double, stddev double, min double, max double"
        return df.sparkSession.createDataFrame([], schema)
    aggs = []
    for i, c in enumerate(numeric):
        v = q(c).cast("double")
        aggs += [
            F.avg(v).alias(f"a{i}"),
            F.stddev_samp(v).alias(f"s{i}"),
            F.min(v).alias(f"lo{i}"),
            F.max(v).alias(f"hi{i}"),
        ]
    wide = df.groupBy(*gcols).agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"a{i}").alias("mean"),
                F.col(f"s{i}").alias("stddev"),
                F.col(f"lo{i}").alias("min"),
                F.col(f"hi{i}").alias("max"),
            )
            for i, c in enumerate(numeric)
        ]
    )
    return _every_column(wide.select(*gcols, F.inline(rows)), group, numeric, columns_by_group, {})


def profile_table(
    df: DataFrame,
    group: str | None = None,
    columns: Sequence[str] | None = None,
    columns_by_group: Mapping[str, Sequence[str]] | None = None,
    metrics: Sequence[str] = PROFILE_METRICS,
) -> DataFrame:
    """One long table ``(group?, metric_name, column_name, value)`` of the chosen ``metrics``.

    Besides the nine of ``PROFILE_METRICS``, ``median`` can be asked for; only what the choice needs
    is computed. ``row_count`` and ``column_count`` have a NULL ``column_name``; a NULL metric
    (the standard deviation of one value) keeps a NULL value. With ``columns_by_group``, a batch
    without rows has all its metrics too.
    """
    if unknown := [m for m in metrics if m not in (*PROFILE_METRICS, "median")]:
        raise ValueError(f"unknown metrics: {', '.join(unknown)}")
    cols = _profiled(df, group, columns)
    gcols = _group_cols(group)
    per_column = (
        (("mean", "stddev", "min", "max"), numeric_stats),
        (("median",), exact_medians),
        (("null_count",), null_counts),
        (("null_count", "distinct_count", "uniqueness_pct"), value_stats),
    )
    if {"distinct_count", "uniqueness_pct"} & {*metrics}:
        per_column = (*per_column[:2], per_column[3])  # these also count missing values
    else:
        per_column = per_column[:3]
    parts = [_table_metrics(df, group, cols, columns_by_group, metrics)]
    for names, measure in per_column:
        if chosen := [m for m in names if m in metrics]:
            values = F.array(*(F.struct(F.lit(m).alias("metric_name"), q(m).cast("double").alias("value")) for m in chosen))
            parts.append(measure(df, group, cols, columns_by_group).select(*gcols, "column_name", F.inline(values)))
    order = [*gcols, "metric_name", "column_name", "value"]
    return reduce(DataFrame.union, [part.select(*order) for part in parts])


def _table_metrics(
    df: DataFrame,
    group: str | None,
    columns: Sequence[str],
    columns_by_group: Mapping[str, Sequence[str]] | None,
    metrics: Sequence[str],
) -> DataFrame:
    """The chosen ones of ``row_count`` and ``column_count`` of every batch."""
    rows = df.groupBy(*_group_cols(group)).agg(F.count(F.lit(1)).alias("row_count"))
    if group and columns_by_group is not None:
        known = [(g, len(cols)) for g, cols in columns_by_group.items()]
        batches = df.sparkSession.createDataFrame(known, f"`{group}` string, column_count long")
        counts = batches.join(rows, group, "left").withColumn("row_count", F.coalesce("row_count", F.lit(0)))
    else:
        counts = rows.withColumn("column_count", F.lit(len(columns)))
    chosen = [m for m in ("row_count", "column_count") if m in metrics]
    pairs = [F.struct(F.lit(m).alias("metric_name"), q(m).cast("double").alias("value")) for m in chosen]
    none = F.array().cast("array<struct<metric_name: string, value: double>>")
    return counts.select(
        *_group_cols(group), F.lit(None).cast("string").alias("column_name"), F.inline(F.array(*pairs) if pairs else none)
    )


def exact_medians(
    df: DataFrame,
    group: str | None = None,
    columns: Sequence[str] | None = None,
    columns_by_group: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Exact interpolated median of each numeric column (per group): the middle value, or
    the mean of the two middle values; NULL for a column without values.

    The input is read once, for any number of groups; see ``quantiles.cumulative_counts``.
    """
    cols = _profiled(df, group, columns)
    numeric = [c for c in numeric_columns(df) if c in cols]
    keys = [*([group] if group else []), "column_name"]
    long = unpivot_numeric(df, group, numeric).where(F.col("value").isNotNull() & ~F.isnan("value"))
    ranked = cumulative_counts(long, keys, "value")
    sizes = ranked.groupBy(*map(q, keys)).agg(F.max("upto").alias("size"))
    # 1-based ranks of the one or two middle values.
    lower, upper = (F.col("size") + 1) / 2, F.col("size") / 2 + 1
    middle = [F.min(F.when(F.col("upto") >= F.floor(rank), F.col("value"))) for rank in (lower, upper)]
    medians = ranked.join(sizes, keys).groupBy(*map(q, keys)).agg(((middle[0] + middle[1]) / 2).alias("median"))
    return _every_column(medians, group, numeric, columns_by_group, {})


def unpivot_numeric(df: DataFrame, group: str | None, numeric: Sequence[str]) -> DataFrame:
    """Long ``(group?, column_name, value double)`` rows of the given numeric columns."""
    return df.select(
        *_group_cols(group),
        F.inline(
            F.array(
                *[F.struct(F.lit(c).alias("column_name"), q(c).cast("double").alias("value")) for c in numeric]
            )
        ),
    )


def approx_medians(
    df: DataFrame,
    group: str | None = None,
    columns: Sequence[str] | None = None,
    columns_by_group: Mapping[str, Sequence[str]] | None = None,
    accuracy: int = 10_000,
) -> DataFrame:
    """An observed value within 1/accuracy rank error of the median, per numeric column, in
    one pass; NULL for a column without a number."""
    cols = _profiled(df, group, columns)
    numeric = [c for c in numeric_columns(df) if c in cols]
    long = unpivot_numeric(df, group, numeric)
    number = F.when(~F.isnan("value"), F.col("value"))
    medians = long.groupBy(*_group_cols(group), "column_name").agg(
        F.percentile_approx(number, 0.5, accuracy).cast("double").alias("approx_median")
    )
    return _every_column(medians, group, numeric, columns_by_group, {})


def approx_distinct_counts(
    df: DataFrame,
    group: str | None = None,
    columns: Sequence[str] | None = None,
    columns_by_group: Mapping[str, Sequence[str]] | None = None,
    rsd: float = 0.01,
) -> DataFrame:
    """HyperLogLog++ estimates of distinct non-NULL values per column.

    Values are unpivoted first, so each aggregation row holds a single sketch however
    many columns there are.
    """
    cols = _profiled(df, group, columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    gcols = _group_cols(group)
    cells = df.select(
        *gcols,
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("column_name"), _as_text(c, types[c]).alias("v")) for c in cols])
        ),
    )
    found = cells.groupBy(*gcols, "column_name").agg(F.approx_count_distinct("v", rsd).alias("approx_distinct"))
    return _every_column(found, group, cols, columns_by_group, {"approx_distinct": 0})


def value_inventory(
    df: DataFrame,
    predicate,
    group: str | None = None,
    columns: Sequence[str] | None = None,
    columns_by_group: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Occurrences of each exact raw value of the string columns for which ``predicate(col)`` holds."""
    cols = _profiled(df, group, columns)
    strings = [f.name for f in df.schema.fields if f.name in cols and isinstance(f.dataType, T.StringType)]
    gcols = _group_cols(group)
    cells = df.select(
        *gcols,
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        q(c).alias("raw_value"),
                        predicate(q(c)).alias("hit"),
                    )
                    for c in strings
                ]
            )
        ),
    )
    found = cells.where(F.col("hit")).groupBy(*gcols, "column_name", "raw_value")
    counts = found.agg(F.count(F.lit(1)).alias("occurrences"))
    if not group or columns_by_group is None:
        return counts
    known = [(g, c) for g, held in columns_by_group.items() for c in held]
    return counts.join(
        df.sparkSession.createDataFrame(known, f"`{group}` string, column_name string"), [group, "column_name"], "left_semi"
    )
