"""Parse film durations from free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelwright.functions.patterns import extract_groups

# Wiki page duration formats: hours with optional minutes ("1 hr 35"), or minutes ("95 min").
DURATION = r"(\d+)\s*ho?u?r?s?\s*(\d*)|(\d+)\s*m"
# The most common format, monitored for coverage: text starting with a number of minutes.
DURATION_PATTERNS = {"minutes": r"^\d*\s*m"}


def extract_duration_parts(text: Column) -> dict[str, Column]:
    """Extract the numeric parts of the first duration in the text. Missing parts default to 0."""
    names = ("hour_part", "extra_minutes", "plain_minutes")
    groups = extract_groups(text, DURATION, len(names))
    numbers = [F.concat(F.lit("0"), digits).cast("double") for digits in groups]
    return dict(zip(names, numbers, strict=True))


def normalize_duration(text: Column) -> Column:
    """Return the first duration in minutes, 0 if there is none, or null if the text is null."""
    hours, extra_minutes, plain_minutes = extract_duration_parts(text).values()
    # Only one format can match, so the other format's parts are 0 and safe to add.
    return hours * 60 + extra_minutes + plain_minutes
