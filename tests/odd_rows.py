"""Small synthetic source tables with edge cases and deliberately malformed records."""

from __future__ import annotations

import json
from datetime import date

from reelwright.sources.tables import CATALOG_COLUMNS

DAY_1 = date(2024, 1, 1)
DAY_2 = date(2024, 1, 2)
DAY_3 = date(2024, 1, 5)
DAY_1_START = 1_704_067_200


def page(film_id: int | str, **more: object) -> dict:
    """Build a wiki film record. Underscores in keyword names are replaced with spaces."""
    fields = {
        "url": f"https://wiki.example/{film_id}",
        "title": f"Film {film_id}",
        "imdb_link": f"https://titles.example/tt{film_id:0>7}/",
        "Directed by": "Ada Ode",
    }
    return fields | {key.replace("_", " "): value for key, value in more.items()}


def make_catalog_row(film_id: int, **more: str | None) -> dict:
    """Build a catalog row matching ``page(film_id)``, with catalog ID ``100 + film_id``."""
    fields = {
        "adult": "False",
        "id": str(100 + film_id),
        "imdb_id": f"tt{film_id:07d}",
        "title": f"Film {film_id}",
        "budget": "1000000",
        "revenue": "3000000",
        "runtime": "90.0",
        "popularity": "1.5",
        "release_date": "2003-03-21",
        "genres": "[{'id': 1, 'name': 'Drama'}]",
        "original_language": "en",
        "video": "False",
    }
    return fields | more


def _drop_key(fields: dict, key: str) -> dict:
    return {name: value for name, value in fields.items() if name != key}


def _serialize_record(record: dict | str) -> str:
    return record if isinstance(record, str) else json.dumps(record)


PAGES = [
    page(
        1,
        Budget="$10–12 million",
        Box_office="$4,250,000",
        Running_time="1h35",
        Release_date=["March\xa021,\xa02003", "(", "2003-03-21", ")"],
        Story_by="A",
        Written_by="B",
        French="C",
        Starring=["Bo Li", "Bo Li", "", "A|B"],
        Language="English",
    ),
    page(1, Budget="$99 million"),
    page(
        2,
        Box_office=["$1", ",500"],
        Budget=["$1", ",500"],
        Language=["English"],
        Starring=[],
    ),
    page(3, Release_date="2006", Language=["English", None]),
    page(4) | {"No. of episodes": None},
    _drop_key(page(5), "Directed by"),
    page(6),
    page(
        7, Budget="$7 [2] million", Running_time="varies", Release_date="March 7, 1996"
    ),
    page(8) | {"imdb_link": "https://titles.example/nm1/", "Release date": "2002"},
    page(9)
    | {"imdb_link": None, "title": "Fïlm: 1 (2003 film) ", "Release date": "2004"},
    _drop_key(page(10, Release_date="May 2004"), "imdb_link") | {"title": "FILM, 1"},
    page(
        "00000115", Box_office="$1,234,567 million", Budget="$1.234.567", Language=None
    ),
    page(
        "00000116",
        Box_office="$5 million\n(1990–1991)",
        Budget="$5 million (1990-1991)",
    ),
    page(11, Box_office="$1.234 million", Budget="$1,234 million", Release_date="0000"),
    page(12, Story_by="A", Written_by=None, Length="80 min", Released="1999", Arabic=[])
    | {"Director": "loses", "Running Time": "1", "running time": "2", "": "empty key"},
    page(
        13,
        Budget={"amount": 1},
        Box_office=[["1"], "x"],
        Running_time=98,
        Release_date=True,
    )
    | {"url": "https://wiki.example/1", "title": ["Film", "13"], "Arabic": None},
    page(
        14,
        Box_office="$2 Billion",
        Budget=[None],
        Running_time='["9 min"]',
        Arabic="فيلم 😀",
    )
    | {
        "McCune–Reischauer": ["a"],
        "McCune-Reischauer": "b",
        "Productioncompany ": "O'Co",
    },
    page(15, Release_date="February 30, 2003", Running_time="", Budget="$0 million")
    | {"McCune–Reischauer": "a", "record_pos": 1, "a.b`c": {"x": [1]}},
    page(16)
    | {"imdb_link": ["https://titles.example/tt0000016/"], "Directed by": None},
    "null",
    "[]",
    "{}",
    "",
    '{"title": "cut off", "Directed by": ["A',
    _serialize_record(page(17)) + " and more",
    _serialize_record(page(18)) + "]",
    _serialize_record(page(19)) + ", null]",
    "{'title': 'single quotes'}",
]

CATALOG = [
    make_catalog_row(
        1, budget="0", revenue="0", runtime="0", overview='Long, "quoted"\n😀' * 3000
    ),
    make_catalog_row(
        2, budget="0", revenue="500", runtime=None, release_date="1950-06-01", title=""
    ),
    make_catalog_row(
        2, id="0102 ", budget=" +5 ", genres="[{'name': 'War'}, {'name': 'War'}]"
    ),
    make_catalog_row(3, release_date="1953-08-01"),
    make_catalog_row(4),
    make_catalog_row(5, title="Fïlm 1"),
    make_catalog_row(6, adult="True"),
    make_catalog_row(
        7,
        budget="300",
        revenue="0",
        runtime="0",
        release_date="1960-01-01",
        video="true",
    ),
    make_catalog_row(8, imdb_id=None),
    make_catalog_row(
        11, id=None, popularity="1e-3", revenue="NaN", runtime="1d", vote_count="1.0"
    ),
    make_catalog_row(12, release_date=None, title=None, video="True", popularity=None),
    make_catalog_row(13, id="101", genres=None),
    make_catalog_row(
        14, revenue="0", production_companies="""[{'name': "O'Co"}, {'name': 'Two'}]"""
    ),
    make_catalog_row(
        14, revenue="0", production_companies="""[{'name': "O'Co"}, {'name': 'Two'}]"""
    ),
    make_catalog_row(15, budget="0", runtime="-5", release_date="1500-01-01"),
    make_catalog_row(20, imdb_id="tt0000001 "),
    make_catalog_row(21, budget=None),
    make_catalog_row(
        22, budget="1.0", popularity="1e999", release_date="2003-02-30", id="12a"
    ),
    make_catalog_row(23, budget="1\n", popularity="", release_date="0000-01-01"),
    make_catalog_row(24, budget="1234567890123456789", release_date="2003-3-1"),
    make_catalog_row(25, adult="false"),
    make_catalog_row(26, adult=None),
    {
        "adult": "False",
        "budget": "7",
        "id": "127",
        "imdb_id": "tt0000027",
        "overview": "First",
    },
    {
        "adult": " second",
        "belongs_to_collection": "0.5",
        "budget": "/x.jpg",
        "id": "1999-09-09",
    },
]

# Rows of (user_id, movie_id, rating, epoch_seconds).
RATINGS = [
    *(
        (user_id, 107, 4.0 if user_id % 5 < 2 else 1.5, user_id)
        for user_id in range(20)
    ),
    *((user_id, 101, 5.0, 86_400) for user_id in (1, 1, 2)),
    (1, 101, 0.5, 86_400),
    (None, 102, 5.0, 0),
    (None, 998, 2.0, 0),
    (3, 102, 3.25, -1),
    (4, 102, None, 253_402_300_799),
    (4, None, 2.0, 253_402_300_800),
    *((5, movie_id, 3.0, None) for movie_id in (103, 104, 106, 121, 999)),
    (6, 114, 4.5, -62_135_596_801),
]

# Rows of (event_no, delivered_on, user_id, movie_id, rating, epoch_seconds).
RATING_FEED = [
    (9, DAY_1, 1, 101, 2.0, 86_400),
    (9, DAY_1, 1, 101, 2.0, 86_400),
    (3, DAY_2, 1, 101, 2.5, 86_400),
    (4, DAY_2, 2, 101, 1.0, 5),
    (10, DAY_1, 7, 102, 10.0, DAY_1_START - 86_400),
    (11, DAY_1, 7, 102, -1.0, DAY_1_START - 86_400),
    (12, DAY_1, 8, 102, 0.0, DAY_1_START - 86_401),
    (13, DAY_1, None, 114, 4.0, DAY_1_START + 86_400),
    (14, DAY_1, 8, 114, 4.0, None),
    (1, DAY_3, 8, None, 4.0, DAY_1_START),
    (2, DAY_3, 8, 555, None, DAY_1_START),
    (5, DAY_3, 9, 555, 3.0, -1),
    (6, DAY_3, 9, 556, 3.0, 2**62),
]

PAGE_FEED = [
    (DAY_2, page(1, Budget="$20 million")),
    (DAY_2, page(1, Budget="$21 million")),
    (DAY_1, page(1, Budget="$30 million") | {"title": ["Film", "1"]}),
    (DAY_1, page(7, Release_date="May 10, 2020 (restored print)")),
    (DAY_1, page(3, Release_date="1953")),
    (DAY_1, page(30, Countries=["A", "B"], Budget={"amount": 5, "currency": "EUR"})),
    (DAY_2, page(8) | {"imdb_link": "none", "url": 5}),
    (DAY_3, '{"title": "cut'),
]

CATALOG_FEED = [
    (DAY_3, make_catalog_row(30)),
    (DAY_2, make_catalog_row(14, revenue="0")),
    (DAY_1, make_catalog_row(14, title="Older")),
    (DAY_1, make_catalog_row(12, revenue="5", title=None)),
    (DAY_1, make_catalog_row(12, revenue="6")),
    (DAY_3, make_catalog_row(12, budget="much")),
    (DAY_3, make_catalog_row(13, id="101", adult="True")),
    (
        DAY_2,
        make_catalog_row(
            15, budget="0", runtime="-5.0001", release_date="1500-01-01", tagline="New"
        ),
    ),
]


def _to_csv(header: list[str], rows: list[dict], line_sep: str) -> str:
    def quote_field(value: str | None) -> str:
        return '"' + value.replace('"', '""') + '"' if value else ""

    lines = [header, *([quote_field(row.get(name)) for name in header] for row in rows)]
    return line_sep.join(",".join(line) for line in lines)


FILES = [
    (
        10,
        "wiki",
        json.dumps(
            [page(1, Budget="$9 million"), None, page(2), "moved", [1]], indent=2
        ),
    ),
    (
        9,
        "wiki",
        json.dumps([5, json.dumps(page(3)), PAGES[0], {}, {"a": '\\"}{,', "A": [{}]}]),
    ),
    (11, "wiki", json.dumps([page(4), page(5)])[:-1]),
    (12, "wiki", '{"error": {"code": 500}}'),
    (13, "wiki", json.dumps([page(6)]) + json.dumps([page(7)])),
    (14, "wiki", json.dumps([page(6), page(7)])[:-1] + ","),
    (15, "wiki", " [ ] "),
    (16, "wiki", ""),
    (20, "catalog", _to_csv(list(CATALOG_COLUMNS), CATALOG[:3], "\n")),
    (
        21,
        "catalog",
        _to_csv(["title", "extra", "id", "Budget", "adult"], CATALOG[3:6], "\r\n"),
    ),
    (
        22,
        "catalog",
        'title,id,title,overview\n\r\na,NA,b,"x\r\n\ny"\r\n"null", 1 \nq\\,2,,,\n5" disk,3\n""\n,\n'
        '"a ""b"",\n",4,",","\n"\n#,n/a,,None\n',
    ),
    (23, "catalog", ""),
    (
        30,
        "ratings",
        'userId,movieId,rating,timestamp\r\n1,101,4.0,5\r\n\r\n"2","101","-1e1","+6"\n3,102\n'
        ',NA,"NaN",NULL\n1,2,3,4,\n1,2,good,4\nuserId,movieId,rating,timestamp\n1.0,2,3,4\n'
        "1,2,Infinity,4\n1,2,3d,4\n1,101,4.0,5",
    ),
    (31, "ratings", "user,film,rating,timestamp\n1,101,4.0,5\n"),
    (32, "ratings", "\nuserId,movieId,rating,timestamp\n1,101,4.0,5\n"),
    (33, "ratings", "1,101,4.0,5\nuserId,movieId,rating,timestamp\n"),
    (34, "ratings", "movieId,userId,rating,timestamp,,\n"),
    (35, "ratings", ""),
]

TABLES = {
    "wiki_records": [
        (3 * i - 4, _serialize_record(record)) for i, record in enumerate(PAGES)
    ][::-1],
    "film_catalog": [row | {"row_pos": 10**5 * i} for i, row in enumerate(CATALOG)][
        ::-1
    ],
    "film_ratings": [(i**11 - 9, *row) for i, row in enumerate(RATINGS)][::-1],
    "wiki_feed": [
        (i, day, _serialize_record(record)) for i, (day, record) in enumerate(PAGE_FEED)
    ],
    "catalog_feed": [
        row | {"row_pos": i, "delivered_on": day}
        for i, (day, row) in enumerate(CATALOG_FEED)
    ],
    "rating_feed": RATING_FEED,
    "source_files": [
        (file_id, f"{source}.txt", source, text) for file_id, source, text in FILES
    ],
}
