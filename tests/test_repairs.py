"""Tests for link tables and movie repair, using synthetic and partially corrupted rows."""

from __future__ import annotations

import ast
import json

import pytest

from reelwright.plans.catalog.cleaning import typed_catalog
from reelwright.plans.catalog.links import COLLECTION, ITEM_KEYS, build_link_tables
from reelwright.plans.catalog.repair import AFTER_CUT, BEFORE_CUT
from reelwright.plans.movies.repairing import repair_movies
from reelwright.sources.tables import CATALOG_COLUMNS, read_table
from tests.odd_rows import DAY_1, DAY_2, make_catalog_row, page
from tests.support import assert_same_rows, write_tables

LITERALS = [
    """[{'name': "O'Neil, [Sons] {1}", 'id': 1}, {'id': None}, {}, {'id': 1, 'id': -2},]""",
    r"""[{"name": 'a\'b\\n\n\xe9漢\U0001f600\101﻿', 'x': "'name': 'no'", 'y': 1.5}]""",
    " [ {'id': '7', 'name': ''} , {'id': 7, 'name': 'None'} ] ",
    "{'id': 3, 'name': 'Alone', 'poster_path': None}",
    "[{'id': 1, 'name': 'Cut'}, {'id'",
    "[{'id': 1} {'id': 2}]",
    "[{'id': 1, 'name': 'O'Neil'}]",
    "[{'id': 1}] and more",
    r"[{'name': '\xZZ'}]",
    "[1]",
    "[]",
    None,
]


@pytest.fixture(scope="module")
def literal_dir(tmp_path_factory):
    rows = [
        make_catalog_row(1, id=None, **dict.fromkeys(ITEM_KEYS, text))
        for text in LITERALS
    ]
    catalog = [row | {"row_pos": i} for i, row in enumerate(rows)]
    return write_tables(tmp_path_factory.mktemp("literals"), film_catalog=catalog)


def parse_python_objects(text: str | None, column: str) -> list[dict]:
    try:
        value = ast.literal_eval(text or "")
    except (SyntaxError, ValueError):
        return []
    items = [value] if column == COLLECTION else value
    return (
        items
        if isinstance(items, list) and all(isinstance(x, dict) for x in items)
        else []
    )


@pytest.mark.parametrize("tables", ["sample_dir", "literal_dir"])
def test_link_tables_match_literal_eval(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = []
    for row in typed_catalog(read_table(spark, data_dir, "film_catalog")).collect():
        for column, key in ITEM_KEYS.items():
            for i, item in enumerate(parse_python_objects(row[column], column)):
                item_key = None if item.get(key) is None else str(item[key])
                expected.append(
                    (row.row_pos, column, i, row.id, item_key, item.get("name"))
                )
    assert_same_rows(build_link_tables(spark, data_dir), expected)


def test_repair_movies_applies_repairs_and_records_provenance(spark, tmp_path):
    missing_values = {"budget": "0", "revenue": None, "runtime": "0"}
    pages = [
        page(
            1,
            Budget="£2 million",
            Box_office="$3 million",
            Length="1.5 hours",
            year="2003",
        ),
        page(
            2,
            Budget="A$2 million",
            Box_office="$2",
            Countries="Chile",
            running_time="80 min",
        ),
        page(3, Release_date="March 20, 2005", Country="Peru", Countries="Cuba"),
        page(4, Release_dates="March 21, 2005"),
        page(5),
    ]
    catalog = [
        make_catalog_row(1, **missing_values),
        make_catalog_row(2, **missing_values),
        make_catalog_row(3),
        make_catalog_row(4),
    ]
    full_row = dict.fromkeys(CATALOG_COLUMNS) | make_catalog_row(5, overview="One")
    head = {name: full_row[name] for name in (*BEFORE_CUT, "overview")}
    tail = dict(
        zip(
            CATALOG_COLUMNS,
            ["two", *(full_row[name] for name in AFTER_CUT)],
            strict=False,
        )
    )
    feed_rows = [(DAY_1, head), (DAY_2, make_catalog_row(9)), (DAY_1, tail)]
    rates = [
        ("GBP", 2003, 1.0),
        ("GBP", 2003, 2.0),
        ("GBP", 2003, 0.0),
        ("GBP", 2004, 9.0),
    ]
    data_dir = write_tables(
        tmp_path,
        wiki_records=list(enumerate(map(json.dumps, pages))),
        film_catalog=[row | {"row_pos": i} for i, row in enumerate(catalog)],
        catalog_feed=[
            row | {"row_pos": i, "delivered_on": day}
            for i, (day, row) in enumerate(feed_rows)
        ],
        exchange_rates=[(i, *rate) for i, rate in enumerate(rates)],
    )
    base_columns = "row_pos kaggle_id runtime budget revenue runtime_origin budget_origin revenue_origin"
    columns = [*base_columns.split(), "country", "overview", "rejoined"]
    movies_df = repair_movies(spark, data_dir).select(columns)
    expected = [
        (0, 101, 90.0, 3e6, 3e6, "recovered", "recovered", "wiki", None, None, False),
        (1, 102, 80.0, None, None, "wiki", "unknown", "unknown", "Chile", None, False),
        (2, 103, 90.0, 1e6, 3e6, "catalog", "catalog", "catalog", "Peru", None, False),
        (
            0,
            105,
            90.0,
            1e6,
            3e6,
            "catalog",
            "catalog",
            "catalog",
            None,
            "One\ntwo",
            True,
        ),
    ]
    assert_same_rows(movies_df, expected)
