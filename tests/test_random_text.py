"""Fuzz tests checking that Spark and the DuckDB cross-check queries parse text identically."""

from __future__ import annotations

import json
import random

import pytest

from reelwright.cross_checks import build_cross_check_sql
from reelwright.jobs import entry_points
from tests.odd_rows import make_catalog_row
from tests.support import assert_same_rows, query_duckdb, write_tables

SPACES = [
    " ",
    " ",
    "\xa0",
    "\u2009",
    "\u2028",
    "\x85",
    "\x1f",
    "\u200b",
    "\n",
    "\r",
    "\t",
]
MONEY_TOKENS = "$ $ $1 $25 7 ,000 ,500 .250 . , million Million millon billion - – — [3] a £ ٣".split()
DATE_TOKENS = [
    "May",
    "February",
    "may",
    "1999",
    "2024",
    "0000",
    "02",
    "13",
    "29",
    "30,",
    "7",
    "-",
    "😀",
]
DURATION_TOKENS = "1 0 35 007 h hr hours hu m min M . , – ٣".split()
NUMBER_TOKENS = [
    "1",
    "0",
    "25",
    "9" * 9,
    "+",
    "-",
    ".",
    "e",
    "E",
    " ",
    "d",
    "2004-02-",
    "29",
    "30",
]
TOKENS_BY_FIELD = {
    "Box office": MONEY_TOKENS,
    "Budget": MONEY_TOKENS,
    "Release date": DATE_TOKENS,
    "Running time": DURATION_TOKENS,
}


@pytest.fixture(scope="module")
def random_dir(tmp_path_factory):
    rng = random.Random(8)

    def make_text(tokens: list[str], max_tokens: int, space_prob: float = 0.0) -> str:
        sampled = rng.choices(tokens, k=rng.randint(0, max_tokens))
        return "".join(
            token + rng.choice(SPACES) * (rng.random() < space_prob)
            for token in sampled
        )

    def make_field_value(tokens: list[str]) -> str | list[str]:
        return rng.choice(
            [
                make_text(tokens, 9, 0.4),
                [make_text(tokens, 4, 0.4), make_text(tokens, 4, 0.4)],
            ]
        )

    pages = [
        {key: make_field_value(tokens) for key, tokens in TOKENS_BY_FIELD.items()}
        for _ in range(10_000)
    ]
    columns = ["id", "budget", "popularity", "release_date", "revenue", "vote_count"]
    catalog = [
        make_catalog_row(i, **{rng.choice(columns): make_text(NUMBER_TOKENS, 4)})
        for i in range(10_000)
    ]
    return write_tables(
        tmp_path_factory.mktemp("random"),
        wiki_records=list(enumerate(map(json.dumps, pages))),
        film_catalog=[row | {"row_pos": i} for i, row in enumerate(catalog)],
    )


@pytest.mark.parametrize(
    "name",
    [
        "normalize_box_office",
        "normalize_budget",
        "normalize_release_dates",
        "normalize_running_times",
        "pattern_coverage",
        "pattern_residue",
        "clean_catalog",
        "catalog_rejects",
    ],
)
def test_random_text_parsing_matches_duckdb(spark, random_dir, name):
    expected = query_duckdb(random_dir, build_cross_check_sql(name))
    assert_same_rows(entry_points()[name](spark, random_dir), expected)
