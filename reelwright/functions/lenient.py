"""Lenient parsers for amounts, dates and durations.

Published tables use the strict formats so that their values stay comparable over time. These
parsers are for detecting and repairing values that the strict formats miss or parse incorrectly.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelwright.functions.cells import cell_type, flatten_text, is_array
from reelwright.functions.dates import MONTHS, date_from_parts, month_number
from reelwright.functions.expressions import let, literal_map
from reelwright.functions.money import FOOTNOTE
from reelwright.functions.patterns import (
    any_of,
    contains_pattern,
    extract_first_match,
    extract_groups,
    is_full_match,
    replace_pattern,
)
from reelwright.functions.scalars import coerce_numeric, to_integer, to_number

# Lowercase currency symbols and names, mapped to ISO codes.
CURRENCIES = {
    "us$": "USD",
    "usd$": "USD",
    "au$": "AUD",
    "a$": "AUD",
    "ca$": "CAD",
    "c$": "CAD",
    "hk$": "HKD",
    "nz$": "NZD",
    "r$": "BRL",
    "nt$": "TWD",
    "s$": "SGD",
    "mx$": "MXN",
    "cn¥": "CNY",
    "jp¥": "JPY",
    "gb£": "GBP",
    "$": "USD",
    "£": "GBP",
    "€": "EUR",
    "¥": "JPY",
    "₹": "INR",
    "₩": "KRW",
    "dollars": "USD",
    "pounds": "GBP",
    "euros": "EUR",
    "yen": "JPY",
}
CURRENCIES |= {code.lower(): code for code in CURRENCIES.values()}
SCALES = {
    "thousand": 1e3,
    "lakh": 1e5,
    "million": 1e6,
    "millon": 1e6,
    "crore": 1e7,
    "billion": 1e9,
    "billon": 1e9,
    "mil": 1e6,
    "bn": 1e9,
    "k": 1e3,
    "m": 1e6,
    "b": 1e9,
}

# A letter prefix on a currency symbol denotes a distinct currency, even if not listed above.
_CURRENCY = any_of(["[a-z]{1,3}[$£¥]", *map(re.escape, CURRENCIES)])
_SCALE = any_of(SCALES) + r"\b"
_THOUSANDS = r"[1-9]\d{0,2}(?:[,. ]\d{3})+(?!\d)"
_NUMBER = rf"(?:{_THOUSANDS}(?:\.\d+)?|\d+(?:[.,]\d+)?)"
_RANGE_DASH = r"(?:[-–—]|to)(?! ?(?:19|20)\d\d\b)"
_LOWER_BOUND = rf"(?:{_NUMBER} ?(?:{_SCALE})? ?{_RANGE_DASH} ?{_CURRENCY}? ?)?"
_QUANTITY = rf"{_LOWER_BOUND}({_NUMBER}) ?({_SCALE})?"
# Capture groups: currency prefix, number, scale, currency suffix. Patterns are tried in order.
_AMOUNT_PATTERNS = (
    rf"(?<![a-z])(us\$|usd|\$) ?{_QUANTITY}()",
    rf"(?<![a-z])({_CURRENCY}) ?{_QUANTITY}()",
    rf"(){_QUANTITY} ?({_CURRENCY})(?![a-z])",
    rf"\A(){_QUANTITY}()(?: \(?estimated?\)?)?\z",
)

_MONTH = r"\b" + any_of([*MONTHS, "Sept", *(month[:3] for month in MONTHS)]) + r"\b\.?"
_DAY = r"(?<!\d)(\d\d?)(?:st|nd|rd|th)?"
_YEAR = r"(?<!\d)([12]\d{3})(?!\d)"
_MONTH_FIRST = rf"({_MONTH}) {_DAY},? {_YEAR}"
_DAY_FIRST = rf"{_DAY}\.? ({_MONTH}),? {_YEAR}"
_YEAR_FIRST = rf"{_YEAR}[-/.](\d\d?)[-/.](\d\d?)(?!\d)"
_YEAR_LAST = rf"{_DAY}([-/.])(\d\d?)[-/.]{_YEAR}"
_MONTH_AND_YEAR = rf"({_MONTH})(?: \d\d?)?,? {_YEAR}"


def _lookup(mapping: dict, key: Column) -> Column:
    return F.try_element_at(literal_map(mapping), F.lower(key))


def normalize_cell_text(value: Column) -> Column:
    """Convert any cell (even a number, nested list or object) to one line without footnotes."""
    amount_text = F.concat_ws(
        " ",
        F.try_variant_get(value, "$.currency", "string"),
        F.try_variant_get(value, "$.amount", "string"),
    )
    text = (
        F.when(cell_type(value) != "other", flatten_text(value, " "))
        .when(is_array(value), replace_pattern(F.to_json(value), r'[\[\]"]+,?', " "))
        .when(amount_text != "", amount_text)
        .otherwise(F.to_json(value))
    )
    cleaned_text = replace_pattern(text, rf"(?:{FOOTNOTE}|\s)++", " ")
    return F.trim(replace_pattern(cleaned_text, r" (?=,\d{3})", ""))


def _parse_number(digits: Column, has_scale: Column) -> Column:
    """Parse a number, distinguishing thousands separators from decimal separators."""
    is_scaled_decimal = has_scale & is_full_match(digits, r"\d+\.\d+")
    normalized = (
        F.when(
            is_full_match(digits, _THOUSANDS) & ~is_scaled_decimal,
            replace_pattern(digits, r"\D", ""),
        )
        .when(is_full_match(digits, r"\d+,\d+"), replace_pattern(digits, ",", "."))
        .otherwise(replace_pattern(digits, "[, ]", ""))
    )
    return to_number(normalized)


def _parse_amount(parts: Column) -> Column:
    prefix, digits, scale_word, suffix = (parts[i] for i in range(4))
    amount = _parse_number(digits, scale_word != "") * F.coalesce(
        _lookup(SCALES, scale_word), F.lit(1.0)
    )
    symbol = F.concat(prefix, suffix)
    currency = F.coalesce(
        _lookup(CURRENCIES, symbol), F.when(symbol != "", F.upper(symbol))
    )
    return F.struct(amount.alias("amount"), currency.alias("currency"))


def read_amount(text: Column) -> Column:
    """Parse text into a struct of ``amount`` and optional ``currency`` code, preferring USD.

    Unrecognized currency symbols are passed through in uppercase. Ranges resolve to their upper
    bound. No currency conversion is applied.
    """
    matches = [
        F.when(
            contains_pattern(text, pattern, True),
            F.array(*extract_groups(text, pattern, 4, True)),
        )
        for pattern in _AMOUNT_PATTERNS
    ]
    return let(F.coalesce(*matches), _parse_amount)


def _parse_numeric_date(text: Column) -> Column:
    """Parse a year-last date. If ambiguous, assume month-first for slashes, otherwise day-first."""
    first, separator, second, year = extract_groups(text, _YEAR_LAST, 4)
    is_month_first = (to_integer(second) > 12) | (
        (separator == "/") & (to_integer(first) <= 12)
    )
    month = F.when(is_month_first, first).otherwise(second)
    return date_from_parts(year, month, F.when(is_month_first, second).otherwise(first))


def _parse_month_name_date(text: Column, pattern: str, order: str) -> Column:
    parts = dict(
        zip(
            order,
            extract_groups(text, pattern, len(order), ignore_case=True),
            strict=True,
        )
    )
    return date_from_parts(
        parts["y"], month_number(parts["m"]), parts.get("d", F.lit(1))
    )


def _parse_full_date(written: Column) -> Column:
    return F.coalesce(
        _parse_month_name_date(written, _MONTH_FIRST, "mdy"),
        _parse_month_name_date(written, _DAY_FIRST, "dmy"),
        date_from_parts(*extract_groups(written, _YEAR_FIRST, 3)),
        _parse_numeric_date(written),
    )


def read_date(text: Column) -> Column:
    """Parse the first date with the highest precision into a ``day`` and ``precision`` struct."""

    def with_precision(day: Column, precision: str) -> Column:
        precision_col = F.lit(precision).alias("precision")
        return let(
            day,
            lambda day: F.when(
                day.isNotNull(), F.struct(day.alias("day"), precision_col)
            ),
        )

    patterns = [_MONTH_FIRST, _DAY_FIRST, _YEAR_FIRST, _YEAR_LAST]
    return F.coalesce(
        with_precision(
            let(
                extract_first_match(text, patterns, ignore_case=True), _parse_full_date
            ),
            "day",
        ),
        with_precision(_parse_month_name_date(text, _MONTH_AND_YEAR, "my"), "month"),
        with_precision(
            date_from_parts(*extract_groups(text, _YEAR, 1), F.lit(1), F.lit(1)), "year"
        ),
    )


def read_minutes(text: Column) -> Column:
    """Parse a duration into minutes, ignoring case.

    Also accepts "1.5 hours", "1 hour, 35", "1:35:00" and numbers without a unit.
    """

    def parse_duration(pattern: str, *minutes_per_unit: float) -> Column:
        groups = extract_groups(text, pattern, len(minutes_per_unit), ignore_case=True)
        parts = zip(groups, minutes_per_unit, strict=True)
        total = sum(coerce_numeric(group) * minutes for group, minutes in parts)
        return F.when(contains_pattern(text, pattern, ignore_case=True), total)

    return F.coalesce(
        parse_duration(r"(\d+):(\d\d):(\d\d)", 60, 1, 1 / 60),
        parse_duration(
            r"\A\D*(\d+(?:\.\d+)?) ?h(?:ou)?r?s?(?![a-z])\.?,?(?: and)? ?(\d*)", 60, 1
        ),
        parse_duration(r"(\d+(?:\.\d+)?) ?(?:min|m\b|[′'])", 1),
        parse_duration(r"\A(\d{1,3})\z", 1),
    )
