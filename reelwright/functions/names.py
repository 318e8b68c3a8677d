"""Title normalization and name extraction."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelwright.functions.patterns import replace_pattern


def title_match_key(title: Column) -> Column:
    """Normalize a title into a join key.

    Strip a suffix such as "(1989 film)", lowercase ASCII letters and remove non-alphanumeric ASCII
    characters. Non-ASCII characters are unchanged, so the key is locale-independent.
    """
    base_title = replace_pattern(title, r"\([^()]*\) *\z", "")
    lowercased = F.translate(base_title, string.ascii_uppercase, string.ascii_lowercase)
    return replace_pattern(lowercased, r"[\p{ASCII}&&[^a-z\d]]", "")


def extract_single_quoted_names(text: Column) -> Column:
    """The distinct names in catalog text such as ``[{'id': 301, 'name': 'Drama'}]``."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("'name': '([^']*)'"), 1))


def extract_quoted_names(text: Column) -> Column:
    """Like :func:`extract_single_quoted_names`, but also extract double-quoted names.

    Names are double-quoted when they contain an apostrophe.
    """
    pattern = r"""'name': (['"])(.*?)\1"""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(pattern), 2))
