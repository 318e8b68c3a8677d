"""Central definition of the cleaning rules for film pages.

To override a rule, pass ``dataclasses.replace(RULES, ...)`` to the jobs that take ``rules``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import Column

from reelwright.functions.cells import cell, flatten_text
from reelwright.functions.dates import normalize_date
from reelwright.functions.durations import DURATION_PATTERNS, normalize_duration
from reelwright.functions.money import AMOUNT_PATTERNS, normalize_money


@dataclass(frozen=True, eq=False)
class FreeTextField:
    """Source key and parsing configuration for a free-text field.

    ``separator`` joins the elements of a list value. ``forms`` are the patterns whose
    coverage is monitored. ``unparsed`` is the sentinel that ``parse`` returns for unparseable text.
    """

    key: str
    column: str
    parse: Callable[[Column], Column]
    separator: str = ""
    forms: Mapping[str, str] = field(default_factory=dict)
    unparsed: object = None

    def text(self) -> Column:
        """Return the field's value as text, or null if it is neither a string nor a list."""
        return flatten_text(cell(self.key), self.separator)

    def is_parsed(self, text: Column) -> Column:
        """Return a boolean column that is true where ``text`` parses successfully."""
        value = self.parse(text)
        return text.isNotNull() & ~value.eqNullSafe(self.unparsed)


BOX_OFFICE = FreeTextField(
    "Box office", "box_office", normalize_money, forms=AMOUNT_PATTERNS
)
BUDGET = FreeTextField(
    "Budget",
    "budget",
    partial(normalize_money, citations=True),
    separator=" ",
    forms=AMOUNT_PATTERNS,
)
RELEASE_DATE = FreeTextField("Release date", "release_date", normalize_date)
RUNNING_TIME = FreeTextField(
    "Running time",
    "running_time",
    normalize_duration,
    forms=DURATION_PATTERNS,
    unparsed=0.0,
)

# Smaller budgets and revenues are data entry errors, mostly millions entered as units.
MIN_PLAUSIBLE_AMOUNT = 1_000
# Larger amounts are mostly written in full and followed by a redundant "million".
MAX_PLAUSIBLE_DOLLARS = 10_000_000_000

# Language and script keys that hold a film's alternate titles.
ALTERNATE_TITLE_KEYS = (
    "Also known as",
    "Arabic",
    "Cantonese",
    "Chinese",
    "French",
    "Hangul",
    "Hebrew",
    "Hepburn",
    "Japanese",
    "Literally",
    "Mandarin",
    "McCune-Reischauer",
    "Original title",
    "Polish",
    "Revised Romanization",
    "Romanized",
    "Russian",
    "Simplified",
    "Traditional",
    "Yiddish",
)

# Canonical keys and their aliases, highest priority first. The two trailing spaces are intentional.
# "Release Date" and "Running Time" differ from the "Release date" and "Running time" parsed above.
KEY_ALIASES = {
    "Writer(s)": (
        "Written by",
        "Story by",
        "Screenplay by",
        "Screen story by",
        "Adaptation by",
    ),
    "Composer(s)": ("Theme music composer", "Music by"),
    "Production Company(s)": ("Productioncompany ", "Productioncompanies "),
    "Release Date": ("Released", "Original release"),
    "Running Time": ("Length",),
    "Country": ("Country of origin",),
    "Director": ("Directed by",),
    "Distributor": ("Distributed by",),
    "Editor(s)": ("Edited by",),
    "Producer(s)": ("Produced by",),
}

# Keys renamed by the scraper, mapped to the original names restored in the repaired movies.
APPROVED_RENAMES = {
    "Release dates": "Release date",
    "Countries": "Country",
    "running time": "Running time",
}

# Columns of the cleaned film table, mapped to their canonical source keys.
TEXT_COLUMNS = {"url": "url", "title": "title", "imdb_link": "imdb_link"}
LIST_COLUMNS = {
    "languages": "Language",
    "production_companies": "Production Company(s)",
    "country": "Country",
    "distributor": "Distributor",
    "producers": "Producer(s)",
    "director": "Director",
    "starring": "Starring",
    "cinematography": "Cinematography",
    "editors": "Editor(s)",
    "writers": "Writer(s)",
    "composers": "Composer(s)",
    "based_on": "Based on",
}


@dataclass(frozen=True, eq=False)
class FilmRules:
    """Rules for identifying film pages, parsing their fields and detecting false matches."""

    director_keys: tuple[str, ...] = ("Director", "Directed by")
    series_keys: tuple[str, ...] = ("No. of episodes",)
    link_key: str = "imdb_link"
    title_id: str = r"tt\d{7}"
    alternate_title_keys: tuple[str, ...] = ALTERNATE_TITLE_KEYS
    aliases: Mapping[str, tuple[str, ...]] = field(default_factory=KEY_ALIASES.copy)
    free_text: tuple[FreeTextField, ...] = (
        BOX_OFFICE,
        BUDGET,
        RELEASE_DATE,
        RUNNING_TIME,
    )
    # A field is dropped as sparse when it is null for at least this percentage of films.
    max_null_percent: int = 90
    # A page this recent that links to a catalog film this old is a remake linking to its original.
    false_match_page_after: date = date(1996, 1, 1)
    false_match_catalog_before: date = date(1965, 1, 1)
    # If set, a match is false when its dates differ by more than this many days, in any year.
    false_match_gap_days: int | None = None
    # Whether page values replace null numeric values in the catalog as well as zeros.
    fill_null_figures: bool = False
    # Whether the first page without a title id matches every catalog row without one.
    match_missing_ids: bool = False

    def unified_cell(self, key: str) -> Column:
        """Return the cell for the canonical ``key`` after resolving its aliases."""
        return cell(*self.aliases.get(key, ()), key)


RULES = FilmRules()
