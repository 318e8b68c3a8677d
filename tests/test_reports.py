"""Tests for reports against hand-computed results, using synthetic films at rule boundaries."""

from __future__ import annotations

import json

import pytest

from reelwright.jobs import entry_points
from tests.odd_rows import DAY_1, DAY_1_START, make_catalog_row, page
from tests.support import assert_same_rows, write_tables

SECONDS_PER_DAY = 86_400
TWO_GENRES = "[{'name': 'Drama'}, {'name': 'War'}, {'name': 'War'}]"
PAGES = [
    page(
        1,
        Budget="$10 million",
        Box_office="$999,999,999",
        Release_date="March 21, 2003",
    ),
    page(1, Budget="$99 million"),
    page(2, Box_office="$1 billion", Running_time="100 min", Starring=["Bo", "Bo", ""]),
    page(3, Release_date="January 10, 1996"),
    page(4, Release_date="1996", Running_time="varies"),
    page(5) | {"No. of episodes": 3},
    page(6, Release_date="2004") | {"imdb_link": None, "title": "FILM-1 (2004 film)"},
    page(7, Release_date="2005") | {"imdb_link": None, "title": "Film 1"},
    ["no object"],
]
CATALOG = [
    make_catalog_row(1, budget="0", revenue="40000000", runtime=None),
    make_catalog_row(
        2, budget="10000001", revenue="10000001", genres=TWO_GENRES, release_date=None
    ),
    make_catalog_row(3, release_date="1964-12-31"),
    make_catalog_row(
        4, release_date="1964-12-31", revenue="0", runtime="0", popularity="2.5"
    ),
    make_catalog_row(8),
    make_catalog_row(9, id=" 0109 ", budget="much"),
    make_catalog_row(10, adult="True"),
]
# Film 101 is exactly at the thresholds (20 ratings, 40% high); film 104 is one rating short.
RATINGS = [
    *((user, 101, 4.0 if user < 8 else 3.5) for user in range(20)),
    *((user, 104, 5.0) for user in range(6, 25)),
    *[(0, 102, 4.0)] * 2,
    (None, 101, 5.0),
    *((1, film, None) for film in (103, 108, 109, 555, 555)),
]
EVENTS = [
    *[(1, 1, 101, 0.5, DAY_1_START - SECONDS_PER_DAY)] * 2,
    (2, 1, 101, 3.25, DAY_1_START - SECONDS_PER_DAY - 1),
    (3, None, 101, 5.0, DAY_1_START + SECONDS_PER_DAY - 1),
    (4, 1, 101, None, DAY_1_START + SECONDS_PER_DAY),
]
PAGE_FEED = [
    page(4, Release_date="1997"),
    page(8),
    page(1, Budget="$10 million", Starring="New"),
]
CATALOG_FEED = [CATALOG[1], CATALOG[1], CATALOG[0]]

EXPECTED = {
    "stage_counts": [
        *zip(["wiki_read", "wiki_films", "wiki_unique"], [9, 7, 5], strict=True),
        *zip(
            ["catalog_read", "catalog_not_adult", "catalog_valid"],
            [7, 6, 5],
            strict=True,
        ),
        *zip(["matched", "movies", "ratings_read"], [4, 3, 47], strict=True),
    ],
    "audited_refresh": [
        (1, "wiki", 9, 1, 3, 2, 3, None, None),
        (1, "catalog", 7, 1, 1, 2, 3, None, None),
        (1, "ratings", 47, 0, 0, 0, 47, 41, None),
        (2, "wiki", 3, 0, 0, 2, 1, None, 4),
        (2, "catalog", 3, 0, 0, 2, 1, None, None),
        (2, "ratings", 5, 0, 0, 0, 5, 3, None),
    ],
    "orphan_ratings": [
        (103, "date_conflict", 1, 1),
        (108, "no_page", 1, 1),
        (109, "rejected", 1, 1),
        (555, "unknown", 2, 1),
    ],
    "fill_provenance": [
        ("runtime", 2000, "catalog_null", 1),
        ("runtime", None, "catalog", 1),
        ("runtime", 1960, "both_zero", 1),
        ("budget", 2000, "wiki", 1),
        ("budget", None, "catalog", 1),
        ("budget", 1960, "catalog", 1),
        ("revenue", 2000, "catalog", 1),
        ("revenue", None, "catalog", 1),
        ("revenue", 1960, "no_fallback", 1),
    ],
    "rating_delivery_audit": [(DAY_1, 5, 4, 2, 1, 1, 1)],
    "link_films_by_title": [(6, 0, "tt0000001", "FILM-1 (2004 film)", "Film 1", 1)],
    "low_budget_hits": [("tt0000001", 101, "Film 1", 1e7, 4e7, 20, 8, 3.7, 4.0)],
    "genre_returns": [
        ("Drama", "low", 2, 2.0, 4.0),
        ("Drama", "high", 1, 1.5, 1.0),
        ("War", "high", 1, 1.5, 1.0),
    ],
    "credit_track_records": [
        ("director", "Ada Ode", 3, 50_000_001.0, 41, 177 / 41),
        ("starring", "Bo", 1, 10_000_001.0, 2, 4.0),
    ],
    "similar_films": [
        (101, 1, 102, 1, 1 / 8),
        (101, 2, 104, 2, 2 / 25),
        (102, 1, 101, 1, 1 / 8),
        (104, 1, 101, 2, 2 / 25),
    ],
    "compare_runtime_and_budget": [
        ("runtime", 0, 0, 2),
        ("runtime", 10, 9, 1),
        ("runtime", 0, 9, 1),
        ("budget", 2, 0, 1),
        ("budget", 0, 2, 1),
        ("budget", 0, 0, 2),
    ],
    "compare_revenues": [
        ("all", 9, 0, 1),
        ("all", 10, 0, 1),
        ("all", 0, 0, 2),
        ("under_billion", 99, 4, 1),
    ],
    "compare_release_years": [(2003, 2003, 1, 1), (1996, 1964, 2, 0)],
}


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    delivery_fields = {"delivered_on": DAY_1}
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        wiki_records=list(enumerate(map(json.dumps, PAGES))),
        film_catalog=[row | {"row_pos": i} for i, row in enumerate(CATALOG)],
        film_ratings=[(i, *row, 0) for i, row in enumerate(RATINGS)],
        wiki_feed=[
            (i, DAY_1, json.dumps(record)) for i, record in enumerate(PAGE_FEED)
        ],
        catalog_feed=[
            row | delivery_fields | {"row_pos": i} for i, row in enumerate(CATALOG_FEED)
        ],
        rating_feed=[(event_id, DAY_1, *event) for event_id, *event in EVENTS],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_hand_computed_result(spark, worked_dir, name):
    assert_same_rows(entry_points()[name](spark, worked_dir), EXPECTED[name])
