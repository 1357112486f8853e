"""Cleaning steps for raw batches. Each is a lazy ``DataFrame -> DataFrame`` projection,
except deduplication (one shuffle) and median imputation (exact order statistics).

The order of the steps matters: deduplication before trimming keeps rows that differ
only in padding or case; trimming turns every column into text; casts come after
null tokens are removed.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchlens.functions.casts import decimal_or_null, int_or_null
from batchlens.functions.text import clean_header_name
from batchlens.functions.tokens import NULL_TOKENS, nullify
from batchlens.operators.profiling import q


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Keep one of each set of rows equal in every column (NULL equal to NULL, text exact)."""
    return df.dropDuplicates()


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename columns: trim spaces, lower-case, each remaining space to ``_``.

    Raises when two columns would get the same name.
    """
    names = [clean_header_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for raw, name in zip(df.columns, names):
        if name in seen:
            raise ValueError(f"columns {seen[name]!r} and {raw!r} both clean to {name!r}")
        seen[name] = raw
    return df.toDF(*names)


def _selected(df: DataFrame, columns: Iterable[str] | None) -> set[str]:
    return set(df.columns if columns is None else columns)


def trim_values(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Trim spaces (U+0020 only) at both ends of each value; the columns become strings.

    Tabs, newlines, no-break spaces and inner spaces stay; NULL stays NULL.
    """
    chosen = _selected(df, columns)
    return df.select(
        *[F.trim(q(c).cast("string")).alias(c) if c in chosen else q(c) for c in df.columns]
    )


def nullify_tokens(
    df: DataFrame, tokens: Sequence[str] = NULL_TOKENS, columns: Iterable[str] | None = None
) -> DataFrame:
    """NULL for values whose trimmed, lower-cased text is a null token, and for floating NaN.

    Other values keep their exact text and every column keeps its type.
    """
    chosen = _selected(df, columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(
        *[nullify(q(c), types[c], tokens).alias(c) if c in chosen else q(c) for c in df.columns]
    )


def fill_missing_ids(
    df: DataFrame, columns: Sequence[str] = ("id", "delivery_person_id"), value: str = "unknown"
) -> DataFrame:
    """Replace NULL in the id columns that exist with ``value``; no row is dropped."""
    present = [c for c in columns if c in df.columns]
    return df.select(*[F.coalesce(q(c), F.lit(value)).alias(c) if c in present else q(c) for c in df.columns])


def cast_int_or_null(df: DataFrame, column: str) -> DataFrame:
    """Column as 32-bit int where its trimmed text is a signed integer literal; else NULL."""
    if column not in df.columns:
        return df
    return df.withColumn(column, int_or_null(q(column)))


def cast_decimal_or_null(df: DataFrame, column: str, precision: int = 10, scale: int = 2) -> DataFrame:
    """Column as decimal rounded half up; junk and overflow become NULL."""
    if column not in df.columns:
        return df
    return df.withColumn(column, decimal_or_null(q(column), precision, scale))


def median_fill_values(
    df: DataFrame,
    fallbacks: Mapping[str, float],
    group: str | None = None,
    relative_error: float = 0.0,
    groups: Sequence | None = None,
) -> dict:
    """Fill value per (group, column): the lower median (the ceil(n/2)-th smallest of n
    non-NULL values) or, with ``relative_error`` > 0, an observed value within that rank
    error of the median; the fallback when the column has no value.

    Returns ``{group_value: {column: value}}`` (``group_value`` None without a group).
    ``groups`` lists the group values when known, saving a pass to find them.
    """
    from batchlens.operators.profiling import unpivot_numeric
    from batchlens.operators.quantiles import kth_values, lower_median_rank

    columns = [c for c in fallbacks if c in df.columns]
    if not group:
        groups = [None]
    elif groups is None:
        groups = [r[0] for r in df.select(q(group)).distinct().collect()]
    result: dict = {g: dict(fallbacks) for g in groups}
    if not columns:
        return result
    long = unpivot_numeric(df, group, columns)
    keys = [*([group] if group else []), "column_name"]
    if relative_error > 0:
        accuracy = max(1, int(round(1.0 / relative_error)))
        rows = (
            long.where(F.col("value").isNotNull())
            .groupBy(*keys)
            .agg(F.percentile_approx("value", 0.5, accuracy).alias("m"))
            .collect()
        )
        for r in rows:
            g = r[group] if group else None
            if r["m"] is not None:
                result.setdefault(g, dict(fallbacks))[r["column_name"]] = float(r["m"])
        return result
    sizes, found = kth_values(long, keys, "value", lower_median_rank)
    for key, n in sizes.items():
        g = key[0] if group else None
        column = key[-1]
        if n:
            result.setdefault(g, dict(fallbacks))[column] = found[key][lower_median_rank(n)[0]]
    return result


def fill_from_values(df: DataFrame, fills: Mapping, group: str | None = None) -> DataFrame:
    """Replace NULLs with per-group literal fill values (``{group: {column: value}}``)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    columns = sorted({c for per in fills.values() for c in per if c in df.columns})

    def fill_for(c: str) -> Column:
        if group is None:
            return F.lit(fills[None][c]).cast(types[c])
        expr = None
        for g, per in fills.items():
            if c in per:
                branch = F.lit(per[c]).cast(types[c])
                cond = q(group).isNull() if g is None else (q(group) == F.lit(g))
                expr = F.when(cond, branch) if expr is None else expr.when(cond, branch)
        return expr

    return df.select(
        *[F.coalesce(q(c), fill_for(c)).alias(c) if c in columns else q(c) for c in df.columns]
    )


def impute_median(
    df: DataFrame,
    fallbacks: Mapping[str, float],
    group: str | None = None,
    relative_error: float = 0.0,
) -> DataFrame:
    """Fill NULLs of numeric columns with their (per group) lower median, or the fallback.

    The exact lower median is found by distributed histogram narrowing; pass
    ``relative_error`` (e.g. 0.01) to use a one-pass quantile sketch instead.
    """
    return fill_from_values(df, median_fill_values(df, fallbacks, group, relative_error), group)


def fill_defaults(
    df: DataFrame,
    defaults: Mapping[str, str],
    group: str | None = None,
    columns_by_group: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Replace NULL with a default in each column that exists.

    With stacked batches, a default applies only to rows of batches that carry the
    column, so a column absent from a batch stays NULL there.
    """
    def filled(c: str) -> Column:
        value = F.coalesce(q(c), F.lit(defaults[c]))
        if group and columns_by_group is not None:
            having = [g for g, cols in columns_by_group.items() if c in cols]
            return F.when(q(group).isin(having), value).otherwise(q(c))
        return value

    return df.select(*[filled(c).alias(c) if c in defaults else q(c) for c in df.columns])


def fill_blank_text(df: DataFrame, column: str, value: str = "Unknown") -> DataFrame:
    """Column as text, with NULL or empty replaced by ``value``."""
    if column not in df.columns:
        return df
    text = q(column).cast("string")
    return df.withColumn(column, F.coalesce(F.nullif(text, F.lit("")), F.lit(value)))


def lowercase_strings(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Lower-case every value of the (chosen) string columns; other types are untouched.

    Lower-casing is per character and ignores locale rules.
    """
    chosen = _selected(df, columns)
    return df.select(
        *[
            F.lower(F.replace(q(f.name), F.lit("Σ"), F.lit("σ"))).alias(f.name)  # else a last Σ would become ς
            if f.name in chosen and isinstance(f.dataType, T.StringType)
            else q(f.name)
            for f in df.schema.fields
        ]
    )


def normalized_text(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Every (chosen) string value trimmed of spaces and lower-cased; other columns unchanged."""
    chosen = _selected(df, columns)
    return df.select(
        *[
            F.lower(F.trim(q(f.name))).alias(f.name)
            if f.name in chosen and isinstance(f.dataType, T.StringType)
            else q(f.name)
            for f in df.schema.fields
        ]
    )
