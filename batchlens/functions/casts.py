"""Safe conversions of text to numbers, and the type a column of text supports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and digits: the only text read as a whole number.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Optional sign, digits, optional fraction and optional exponent: text read as a decimal.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# Decimal or scientific numbers, with or without leading digits, or NaN: text inferred as double.
# It starts with its anchor, so that other text is not searched from every place on.
FLOAT_TEXT = r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)\z"


def int_or_null(col: Column) -> Column:
    """A 32-bit int where the text, trimmed of spaces, is a signed integer literal in range; else NULL.

    ``37.0`` and ``37.6`` give NULL, unlike a plain cast.
    """
    text = F.trim(col.cast("string"))
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def decimal_or_null(col: Column, precision: int = 10, scale: int = 2) -> Column:
    """Decimal rounded half up to ``scale`` places; NULL for junk or for a value that overflows."""
    text = F.trim(col.cast("string"))
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(f"decimal({precision},{scale})"))


# Type names in widening order; a column takes the widest type its values need.
TYPE_ORDER = ("int", "bigint", "double", "string")


def text_type_rank(col: Column) -> Column:
    """Rank in ``TYPE_ORDER`` of the narrowest type that reads this text; NULL for empty or NULL text.

    int: sign and digits within 32 bits; bigint: within 64 bits; double: decimal,
    scientific or NaN; else string. Time-of-day text is a string.
    """
    # A pattern costs more than reading the text, so plain comparisons settle most values without one.
    # Numbers start with a sign, a point or a digit, NaN with N.
    like_number = (col.between("+", ":") | col.between("N", "O")) & ~col.contains(":")
    return (
        F.when(col.isNull() | (col == ""), F.lit(None).cast("int"))
        .when(~like_number | ~col.rlike(FLOAT_TEXT), F.lit(3))
        .when(col.contains("."), F.lit(2))
        .when(col.try_cast("int").isNotNull(), F.lit(0))
        .when(col.try_cast("bigint").isNotNull(), F.lit(1))
        .otherwise(F.lit(2))
    )


def type_name_of_rank(rank: Column) -> Column:
    """Type name for a rank from ``text_type_rank``; a column with no value is a string."""
    names = F.array(*[F.lit(n) for n in TYPE_ORDER])
    return F.coalesce(F.element_at(names, rank + 1), F.lit("string"))
