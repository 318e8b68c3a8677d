"""Parse strings into typed values. Invalid input becomes null, regardless of ANSI mode.

Spark's built-in casts are too lenient for validation (``1d`` and ``NaN`` are doubles, ``2003`` is
a date), so each cast is guarded by a format check. Leading and trailing spaces are ignored.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelwright.functions.patterns import is_full_match

INTEGER = r"[+-]?\d{1,18}"
NUMBER = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
ISO_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
FLAGS = ("True", "False")

SECONDS_PER_DAY = 86_400
# 0001-01-01 00:00:00 and 9999-12-31 23:59:59 in epoch seconds.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799


def to_integer(text: Column) -> Column:
    """Parse an optionally signed integer of up to 18 digits."""
    return F.when(is_full_match(text, f" *{INTEGER} *"), text.try_cast("bigint"))


def to_number(text: Column) -> Column:
    """Parse a finite number with an optional sign, decimal point and exponent."""
    value = text.try_cast("double")
    return F.when(
        is_full_match(text, f" *{NUMBER} *") & (F.abs(value) < math.inf), value
    )


def coerce_numeric(text: Column, default: float = 0.0) -> Column:
    """Parse a number, falling back to ``default`` for null or non-numeric text."""
    return F.coalesce(to_number(text), F.lit(default))


def to_iso_date(text: Column) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return F.when(is_full_match(text, f" *{ISO_DATE} *"), text.try_cast("date"))


def to_flag(text: Column, true_text: str = "True") -> Column:
    """Return true for an exact match with ``true_text`` and false otherwise, including for null."""
    return text.eqNullSafe(true_text)


def epoch_to_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC ``TIMESTAMP_NTZ``, regardless of the session time zone.

    Return null outside the years 1 to 9999.
    """
    valid_seconds = F.when(
        seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), seconds
    )
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + valid_seconds.cast(
        "interval second"
    )


def day_start_seconds(day: Column) -> Column:
    """Convert a date to epoch seconds at midnight UTC."""
    return F.unix_date(day).cast("bigint") * SECONDS_PER_DAY
