"""Column expressions shared by the operators. Everything here builds Spark ``Column`` objects."""

from batchlens.functions.casts import (
    DECIMAL_TEXT,
    INTEGER_TEXT,
    decimal_or_null,
    int_or_null,
    text_type_rank,
)
from batchlens.functions.text import (
    clean_header_name,
    clean_name_column,
    minutes_from_label,
    parse_day,
    seconds_of_day,
)
from batchlens.functions.tokens import NULL_TOKENS, is_null_token, nullify

__all__ = [
    "DECIMAL_TEXT",
    "INTEGER_TEXT",
    "NULL_TOKENS",
    "clean_header_name",
    "clean_name_column",
    "decimal_or_null",
    "int_or_null",
    "is_null_token",
    "minutes_from_label",
    "nullify",
    "parse_day",
    "seconds_of_day",
    "text_type_rank",
]
