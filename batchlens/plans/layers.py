"""Bronze to report, silver and gold, as lazy plans over stacked period batches.

Every layer keeps both periods in one frame with a ``period`` column, so each step is
one Spark job for all batches, grouped by period where a step is per batch (medians,
profiles, deduplication).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.operators import cleaning
from batchlens.operators.comparison import compare_profiles
from batchlens.operators.profiling import profile_table, q
from batchlens.plans.deliveries import DELIVERIES, DeliverySpec
from batchlens.session import materialize
from batchlens.sources.landing import Batches


def tokens_nulled(batches: Batches, spec: DeliverySpec = DELIVERIES) -> Batches:
    """Raw values with null tokens (and NaN) turned into NULL; nothing else changes."""
    frame = cleaning.nullify_tokens(batches.values(), spec.tokens, batches.data_columns)
    return batches.with_frame(frame)


def batch_profiles(batches: Batches, spec: DeliverySpec = DELIVERIES) -> DataFrame:
    """The nine-metric long profile of every period, after null tokens become NULL."""
    nulled = tokens_nulled(batches, spec)
    return profile_table(nulled.frame, batches.group, nulled.data_columns, batches.columns)


def validation_report(
    batches: Batches,
    left: str | None = None,
    right: str | None = None,
    tolerance: float = 0.0,
    spec: DeliverySpec = DELIVERIES,
) -> DataFrame:
    """Profile two periods side by side; PASS when a metric's difference is within tolerance.

    With just two periods they need no naming. The report blocks nothing.
    """
    periods = batches.periods
    if len(periods) > 2 and not (left and right):
        raise ValueError(f"name the two periods to compare among {', '.join(periods)}")
    left = left or periods[0]
    right = right or periods[1]
    return compare_profiles(batch_profiles(batches, spec), batches.group, left, right, tolerance)


def distinct_lines(batches: Batches, arrival: str | None = None, first: bool = False) -> DataFrame:
    """One of each set of equal lines of a period. With ``arrival``, a column of the frame, it
    keeps the latest arrival of its copies, or the ``first``."""
    if not arrival:
        return cleaning.drop_duplicate_rows(batches.values())
    kept = (F.min if first else F.max)(q(arrival)).alias(arrival)
    return batches.frame.groupBy(*(q(c) for c in (batches.group, *batches.data_columns))).agg(kept)


def cleaned_before_imputation(
    batches: Batches, spec: DeliverySpec = DELIVERIES, arrival: str | None = None
) -> DataFrame:
    """Deduplicate, trim, nullify tokens, fill ids and cast age and rating, per period."""
    data = batches.data_columns
    frame = distinct_lines(batches, arrival)
    frame = cleaning.trim_values(frame, data)
    frame = cleaning.nullify_tokens(frame, spec.tokens, data)
    frame = cleaning.fill_missing_ids(frame, spec.id_columns, spec.id_filler)
    frame = cleaning.cast_int_or_null(frame, spec.age)
    return cleaning.cast_decimal_or_null(frame, spec.rating, spec.rating_precision, spec.rating_scale)


def imputable_values(batches: Batches, spec: DeliverySpec = DELIVERIES) -> DataFrame:
    """Age and rating of every distinct line, converted, with the period: all a median needs.

    Lines are told apart by 128 bits of hashes and which of their values are missing (hashing
    passes over NULLs), so neither the shuffle nor the stored rows hold the other columns.
    """
    values = [q(c) for c in batches.data_columns]
    missing = F.concat(*(F.when(v.isNull(), "1").otherwise("0") for v in values))
    line = {"__hash_1": F.xxhash64(*values), "__hash_2": F.xxhash64(F.lit(1), *values), "__missing": missing}
    wanted = [c for c in (spec.age, spec.rating) if c in batches.data_columns]
    lines = batches.frame.select(q(batches.group), *map(q, wanted), *(v.alias(k) for k, v in line.items()))
    frame = cleaning.nullify_tokens(cleaning.trim_values(lines.distinct().drop(*line), wanted), spec.tokens, wanted)
    frame = cleaning.cast_int_or_null(frame, spec.age)
    return materialize(cleaning.cast_decimal_or_null(frame, spec.rating, spec.rating_precision, spec.rating_scale))


def silver(
    batches: Batches, spec: DeliverySpec = DELIVERIES, impute: bool = True, arrival: str | None = None
) -> Batches:
    """Silver rows of every period: the cleaning steps in order, then per-period imputation,
    defaults and lower-casing. The medians are found ahead, on the two columns they need; the
    rows themselves are one lazy plan.

    Summaries that read neither age nor rating can leave out the imputation: there is
    then no median search. A column named by ``arrival``
    stays beside each row: the latest arrival of the line it was cleaned from.
    """
    group = batches.group
    frame = cleaned_before_imputation(batches, spec, arrival)
    if impute:
        fills = cleaning.median_fill_values(
            imputable_values(batches, spec), spec.median_fallbacks, group, spec.median_relative_error, groups=batches.periods
        )
        for period in batches.periods:
            fills.setdefault(period, dict(spec.median_fallbacks))
        frame = cleaning.fill_from_values(frame, fills, group)
    defaults = dict(spec.defaults)
    defaults[spec.order_time] = spec.order_time_filler
    defaults = {c: v for c, v in defaults.items() if c in frame.columns}
    frame = cleaning.fill_defaults(frame, defaults, group, batches.columns)
    data = [c for c in frame.columns if c != group]
    frame = cleaning.lowercase_strings(frame, data).select(*data, group)
    return batches.with_frame(frame)


def quarter_label(period: Column) -> Column:
    """``Q1`` for a period named like ``2026Q1``."""
    return F.regexp_extract(F.upper(period), r"(Q[0-9])$", 1)


def quarter_of(period: str) -> str:
    """``quarter_label`` for a period name held on the driver."""
    found = re.search(r"(Q[0-9])$", period.upper())
    return found.group(1) if found else ""


def gold(silver_batches: Batches, spec: DeliverySpec = DELIVERIES) -> DataFrame:
    """Silver rows of all periods stacked by name, labelled with their quarter (upper case,
    added after lower-casing). Nothing is deduplicated across periods. Raises when two
    periods, such as the first quarters of two years, would share a label."""
    labels = [quarter_of(p) for p in silver_batches.periods]
    if len(set(labels)) < len(labels):
        raise ValueError(f"periods share a quarter label: {', '.join(silver_batches.periods)}")
    frame = silver_batches.frame
    data = [c for c in frame.columns if c != silver_batches.group]
    return frame.select(*[q(c) for c in data], quarter_label(q(silver_batches.group)).alias(spec.quarter))


def invalid_lines(batches: Batches, spec: DeliverySpec = DELIVERIES) -> DataFrame:
    """Lines whose age or rating is present (not a null token) but does not convert.

    ``reason`` is ``age``, ``rating`` or ``age,rating``. The lines still go to silver,
    where the values become NULL and are imputed; this is a side output.
    """
    from batchlens.functions.casts import decimal_or_null, int_or_null
    from batchlens.functions.tokens import is_null_token

    frame = batches.frame

    def invalid(column: str, converted: Column) -> Column:
        raw = q(column)
        if column not in frame.columns:
            return F.lit(False)
        return raw.isNotNull() & ~is_null_token(raw, spec.tokens) & converted.isNull()

    bad_age = invalid(spec.age, int_or_null(q(spec.age)))
    bad_rating = invalid(spec.rating, decimal_or_null(q(spec.rating), spec.rating_precision, spec.rating_scale))
    reason = F.concat_ws(",", F.when(bad_age, F.lit("age")), F.when(bad_rating, F.lit("rating")))
    return frame.where(bad_age | bad_rating).select(
        "id", spec.age, spec.rating, "source_file", batches.group, reason.alias("reason")
    )
