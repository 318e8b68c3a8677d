"""Parse calendar dates from free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelwright.functions.expressions import let
from reelwright.functions.patterns import any_of, extract_first_match, is_full_match
from reelwright.functions.scalars import to_iso_date

MONTHS = (
    "January February March April May June July August September October November December"
).split()
MONTH = any_of(MONTHS)

# Wiki page date formats, keyed by ID: "March 21, 2003", "2003-03-21", "March 2003" and "2003".
DATE_PATTERNS = {
    1: MONTH + r"\s[123]\d,\s\d{4}",
    2: r"\d{4}.[01]\d.[0123]\d",
    3: MONTH + r"\s\d{4}",
    4: r"\d{4}",
}


def month_number(month_name: Column) -> Column:
    """Convert a leading English month name (case-insensitive) to its number, or 0 if not found."""
    abbreviations = F.lit([month[:3].lower() for month in MONTHS])
    return F.array_position(abbreviations, F.lower(F.substring(month_name, 1, 3)))


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """Build a date from digit strings or integers, returning null if the date is invalid."""
    padded = [F.lpad(part.cast("string"), 2, "0") for part in (month, day)]
    return let(F.concat_ws("-", year, *padded), to_iso_date)


def _detect_date_format(written: Column) -> Column:
    return F.coalesce(
        *(
            F.when(is_full_match(written, pattern), format_id)
            for format_id, pattern in DATE_PATTERNS.items()
        )
    )


def _parse_date_text(written: Column) -> Column:
    year_first_date = date_from_parts(
        written.substr(1, 4), written.substr(6, 2), written.substr(9, 2)
    )
    month = F.greatest(month_number(written), F.lit(1))
    day = F.when(
        is_full_match(written, DATE_PATTERNS[1]), written.substr(-8, 2)
    ).otherwise("1")
    year_last_date = date_from_parts(written.substr(-4, 4), month, day)
    return F.when(is_full_match(written, DATE_PATTERNS[2]), year_first_date).otherwise(
        year_last_date
    )


def date_form(text: Column) -> Column:
    """Return the format ID of the first date in the text, or null if there is none."""
    return let(extract_first_match(text, DATE_PATTERNS.values()), _detect_date_format)


def normalize_date(text: Column) -> Column:
    """Parse the first date in the text, returning null if it is invalid.

    A missing month or day defaults to 1. Only the four ``DATE_PATTERNS`` formats are recognized,
    so "March 7, 2003" is parsed as just the year 2003.
    """
    return let(extract_first_match(text, DATE_PATTERNS.values()), _parse_date_text)
