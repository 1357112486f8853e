"""Spellings of a missing value and the expressions that turn them into NULL."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that stands for a missing value once trimmed of spaces and lower-cased.
NULL_TOKENS = ("none", "null", "nan", "")


def is_null_token(col: Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """True where the text, trimmed of spaces and lower-cased, is one of ``tokens``."""
    text, tokens = F.lower(F.trim(col)), list(tokens)
    if not tokens or any("," in t for t in tokens):
        return text.isin(tokens)
    # One call instead of a comparison per token: over a wide row the JVM would not compile those.
    return F.find_in_set(text, F.lit(",".join(tokens))) > 0


def nullify(col: Column, dtype: T.DataType, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """NULL for a null token (or a floating NaN); every other value keeps its text and type."""
    if isinstance(dtype, T.StringType):
        return F.when(is_null_token(col, tokens), F.lit(None)).otherwise(col)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(col), col)
    return col
