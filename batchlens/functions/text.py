"""Parsing of header names, delivery-time labels, times of day and order dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_header_name(name: str) -> str:
    """Trim spaces, lower-case, then turn each remaining space into ``_``; other punctuation stays."""
    return name.strip(" ").lower().replace(" ", "_")


def clean_name_column(col: Column) -> Column:
    """``clean_header_name`` as a column expression, for header fields held in a table."""
    return F.regexp_replace(F.lower(F.trim(col)), " ", "_")


# A delivery time such as ``(min) 24``: the prefix, then whole minutes.
MINUTES_LABEL = r"^\(min\) *([0-9]+) *\z"


def minutes_from_label(col: Column) -> Column:
    """Whole minutes after the ``(min)`` prefix (case-insensitive, spaces ignored); NULL otherwise."""
    text = F.lower(F.trim(col))
    return F.when(text.rlike(MINUTES_LABEL), F.regexp_extract(text, MINUTES_LABEL, 1).try_cast("int"))


# H:MM or HH:MM, and HH:MM:SS, on a 24-hour clock.
_HOUR_MINUTE = r"^([0-9]|[01][0-9]|2[0-3]):([0-5][0-9])\z"
_HOUR_MINUTE_SECOND = r"^([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\z"


def seconds_of_day(col: Column) -> Column:
    """Seconds since midnight for a readable clock time; NULL for anything else (day fractions too)."""
    text = F.trim(col)
    short = (
        F.regexp_extract(text, _HOUR_MINUTE, 1).cast("int") * 3600
        + F.regexp_extract(text, _HOUR_MINUTE, 2).cast("int") * 60
    )
    full = (
        F.regexp_extract(text, _HOUR_MINUTE_SECOND, 1).cast("int") * 3600
        + F.regexp_extract(text, _HOUR_MINUTE_SECOND, 2).cast("int") * 60
        + F.regexp_extract(text, _HOUR_MINUTE_SECOND, 3).cast("int")
    )
    return F.when(text.rlike(_HOUR_MINUTE), short).when(text.rlike(_HOUR_MINUTE_SECOND), full)


def parse_day(col: Column) -> Column:
    """A date from ``dd-mm-yyyy`` or ``yyyy-mm-dd`` text (digits exactly so, a real calendar day); else NULL."""
    text = F.trim(col)
    return F.when(
        text.rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z"), F.try_to_date(text, "dd-MM-yyyy")
    ).when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))
