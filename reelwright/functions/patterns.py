r"""Regular expression helpers for scraped text.

In all patterns passed to these functions, ``\s`` matches any Unicode whitespace (pages often
contain non-breaking spaces), ``\d`` matches an ASCII digit, and ``.`` matches any character except
a line feed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _to_java_regex(pattern: str, ignore_case: bool = False) -> str:
    flags = "(?di)" if ignore_case else "(?d)"
    return flags + pattern.replace(r"\s", r"\p{IsWhite_Space}")


def any_of(patterns: Iterable[str]) -> str:
    """Combine patterns into an alternation. The leftmost match is used, then pattern order."""
    return "(?:" + "|".join(patterns) + ")"


def contains_pattern(text: Column, pattern: str, ignore_case: bool = False) -> Column:
    """Check whether ``pattern`` matches anywhere in the text."""
    return text.rlike(_to_java_regex(pattern, ignore_case))


def is_full_match(text: Column, pattern: str, ignore_case: bool = False) -> Column:
    """Check whether ``pattern`` matches the entire text."""
    return contains_pattern(text, rf"\A(?:{pattern})\z", ignore_case)


def replace_pattern(text: Column, pattern: str, replacement: str) -> Column:
    """Replace every match of ``pattern`` with a literal string."""
    escaped = replacement.replace("\\", r"\\").replace("$", r"\$")
    return F.regexp_replace(text, _to_java_regex(pattern), escaped)


def extract_key(text: Column, pattern: str) -> Column:
    """Return the first match, or null if there is none, so join keys are never empty strings."""
    return F.regexp_substr(text, F.lit(_to_java_regex(pattern)))


def extract_first_match(
    text: Column, patterns: Iterable[str], ignore_case: bool = False
) -> Column:
    """Return the leftmost match of any of ``patterns``, or an empty string if there is none."""
    return F.regexp_extract(text, _to_java_regex(any_of(patterns), ignore_case), 0)


def extract_groups(
    text: Column, pattern: str, num_groups: int, ignore_case: bool = False
) -> list[Column]:
    """Return groups 1 to ``num_groups`` of the first match. Unmatched groups are empty strings."""
    java_regex = _to_java_regex(pattern, ignore_case)
    return [
        F.regexp_extract(text, java_regex, group) for group in range(1, num_groups + 1)
    ]
