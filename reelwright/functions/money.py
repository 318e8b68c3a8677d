"""Parse dollar amounts from free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelwright.functions.expressions import let
from reelwright.functions.patterns import (
    contains_pattern,
    extract_first_match,
    replace_pattern,
)
from reelwright.functions.scalars import to_number

# Wiki page amount formats: "$12.5 million" (also misspelled "millon") and "$4,250,000", optionally
# as a range such as "$10–12 million" or with footnote markers such as "[2]".
AMOUNT_PATTERNS = {
    "worded": r"\$\s*\d+\.?\d*\s*[mb]illi?on",
    "grouped": r"\$\s*\d{1,3}(?:[,.]\d{3})+(?!\s[mb]illion)",
}
RANGE_START = r"\$.*[-—–](?![a-z])"
FOOTNOTE = r"\[\d+\]\s*"


def collapse_ranges(text: Column) -> Column:
    """Keep a range's upper bound by removing the text after "$" through the line's last dash."""
    return replace_pattern(text, RANGE_START, "$")


def strip_citations(text: Column) -> Column:
    """Remove footnote markers and any whitespace that follows them."""
    return replace_pattern(text, FOOTNOTE, "")


def _parse_dollar_amount(amount: Column) -> Column:
    multiplier = (
        F.when(contains_pattern(amount, "[mM]"), 1e6)
        .when(contains_pattern(amount, "[bB]"), 1e9)
        .otherwise(1.0)
    )
    return let(replace_pattern(amount, r"[^\d.]", ""), to_number) * multiplier


def normalize_money(text: Column, citations: bool = False) -> Column:
    """Parse the first dollar amount in the text, after stripping footnotes if ``citations`` is set.

    Return null if no amount is found. Periods are always treated as decimal points, so an amount
    with more than one also returns null.
    """
    text = collapse_ranges(text)
    if citations:
        text = strip_citations(text)
    return let(
        extract_first_match(text, AMOUNT_PATTERNS.values(), ignore_case=True),
        _parse_dollar_amount,
    )
