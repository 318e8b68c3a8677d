"""Unit tests for column expressions. The malformed inputs are synthetic."""

from datetime import date, datetime

import hypothesis
import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelwright.functions import cells, lenient, scalars
from reelwright.functions.dates import MONTHS, date_form, normalize_date
from reelwright.functions.durations import normalize_duration
from reelwright.functions.money import normalize_money
from reelwright.functions.names import title_match_key
from reelwright.functions.patterns import extract_key
from reelwright.rules import RULES
from reelwright.scratch import create_small_dataframe


def check(spark, column_fn, cases: dict, input_type: str = "string") -> None:
    input_df = create_small_dataframe(
        spark, [(case,) for case in cases], f"input {input_type}"
    )
    results = dict(input_df.select("input", column_fn(F.col("input"))).collect())
    assert results == {
        case: pytest.approx(expected) if isinstance(expected, float) else expected
        for case, expected in cases.items()
    }


def test_normalize_money(spark):
    cases = {
        "$12.5 million": 12.5e6,
        "$\xa02 Billion": 2e9,
        "A$3 millon": 3e6,
        "$4,250,000 (US)": 4.25e6,
        "$10–12 million": 12e6,
        "$10-$12 million": 12e6,
        "$8 million (re-release)": 8e6,
        "$5 million (1990-1991)": None,
        "$5 million\n(1990-1991)": 5e6,
        "$5 million\r(1990-1991)": None,
        "$7 [2] million": None,
        "$900,000 or $2 million": 9e5,
        "$1.234": 1.234,
        "$1.234.567": None,
        "$1,234 million": None,
        "$1,234,567 million": 1234.0,
        "$٣ million": None,
        "£3 million": None,
        "$500": None,
        None: None,
    }
    check(spark, normalize_money, cases)
    citation_cases = cases | {"$7 [2] million": 7e6}
    check(spark, lambda text: normalize_money(text, citations=True), citation_cases)


def test_date_format_detection_and_normalization(spark):
    cases = {
        "March\xa021,\xa02003": (1, date(2003, 3, 21)),
        "2003/03/07": (2, date(2003, 3, 7)),
        "2003😀03x07": (2, date(2003, 3, 7)),
        "21 March 2003": (3, date(2003, 3, 1)),
        "march 2003": (4, date(2003, 1, 1)),
        "March 7, 2003(2003-03-07)": (4, date(2003, 1, 1)),
        "February 30, 2003 or 2004": (1, None),
        "2003-13-01": (2, None),
        "0000": (4, None),
        "TBA": (None, None),
        None: (None, None),
    }
    check(spark, lambda text: F.struct(date_form(text), normalize_date(text)), cases)


def test_normalize_duration(spark):
    cases = {
        "102 minutes": 102.0,
        "1h35": 95.0,
        "1 hour 35 minutes": 95.0,
        "2 hrs": 120.0,
        "1 hour, 35 minutes": 60.0,
        "1.5 hours": 300.0,
        "90–100 minutes": 100.0,
        "95 Minutes": 0.0,
        "": 0.0,
        None: None,
    }
    check(spark, normalize_duration, cases)


@hypothesis.settings(max_examples=5, deadline=None, database=None)
@hypothesis.given(
    dollars=st.lists(st.integers(1_000, 10**12), min_size=20, max_size=50),
    days=st.lists(st.dates(date(1000, 1, 1)), min_size=20, max_size=50),
    minutes=st.lists(st.integers(0, 1_000), min_size=20, max_size=50),
)
def test_formatted_values_round_trip(spark, dollars, days, minutes):
    check(spark, normalize_money, {f"about ${n:,} (US)": float(n) for n in dollars})
    long_dates = {
        f"{MONTHS[d.month - 1]} {d.day}, {d.year}": d for d in days if d.day >= 10
    }
    check(spark, normalize_date, long_dates | {d.isoformat(): d for d in days})
    check(
        spark,
        normalize_duration,
        {f"{n // 60} hr {n % 60} min": float(n) for n in minutes},
    )


@pytest.mark.parametrize("ansi", [True, False])
def test_strict_scalar_parsing(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    invalid_cases = dict.fromkeys(
        ["", "1\n", "\t1", "1d", "NaN", "Infinity", "0x1", "1,0", "１", None]
    )
    check(
        spark,
        scalars.to_integer,
        invalid_cases | {" +007 ": 7, "9" * 18: 10**18 - 1, "1" * 19: None},
    )
    check(
        spark,
        scalars.to_number,
        invalid_cases | {"1.": 1.0, " -.5E1 ": -5.0, "1e999": None, ".": None},
    )
    date_cases = {
        " 2004-02-29 ": date(2004, 2, 29),
        "2003-02-29": None,
        "2003": None,
        "2003-1-1": None,
    }
    check(spark, scalars.to_iso_date, invalid_cases | date_cases)
    check(spark, scalars.to_flag, {"True": True, "true": False, None: False})


def test_epoch_to_timestamp_uses_utc_regardless_of_session_time_zone(spark):
    cases = {
        86_400: datetime(1970, 1, 2),
        -1: datetime(1969, 12, 31, 23, 59, 59),
        scalars.MAX_EPOCH_SECONDS: datetime(9999, 12, 31, 23, 59, 59),
        scalars.MAX_EPOCH_SECONDS + 1: None,
        -(2**63): None,
    }
    check(spark, scalars.epoch_to_timestamp, cases, "bigint")


def test_title_ids_and_match_keys(spark):
    links = {
        "/tt0000001/?to=tt0000002": "tt0000001",
        "/tt12345678": "tt1234567",
        "TT1234567": None,
    }
    check(spark, lambda link: extract_key(link, RULES.title_id), links)
    titles = {
        "The Élan, II (1989 film) ": "theÉlanii",
        "(A) B": "ab",
        "A (b)\n": "ab",
        "(1)": "",
    }
    check(spark, title_match_key, titles)


def test_cell_type_detection_and_flattening(spark):
    def describe_cell(text):
        value = F.parse_json(text)
        return F.struct(
            cells.cell_type(value), cells.json_kind(value), cells.flatten_text(value)
        )

    cases = {
        '"[\\"a\\"]"': ("string", "string", '["a"]'),
        '["a", "b"]': ("list", "list", "a|b"),
        "[]": ("list", "list", ""),
        '["a", null]': ("other", "mixed_list", None),
        '["a", 1]': ("other", "mixed_list", None),
        "1.5": ("other", "number", None),
        "{}": ("other", "object", None),
        "null": ("null", "null", None),
        None: (None, None, None),
    }
    check(spark, describe_cell, cases)


def make_lenient_parser(parse_fn):
    return lambda json_text: parse_fn(
        lenient.normalize_cell_text(F.parse_json(json_text))
    )


def test_lenient_amount_parsing(spark):
    cases = {
        '"£2.9 million"': (2.9e6, "GBP"),
        '"A$9 million"': (9e6, "AUD"),
        '["£1 million", "(", "$2 million", ")"]': (2e6, "USD"),
        '"€1,5 million"': (1.5e6, "EUR"),
        '"$13 million (1978-1979)"': (13e6, "USD"),
        '"$13 million – 1979 estimate"': (13e6, "USD"),
        '"$10 million to $12 million"': (12e6, "USD"),
        '"$7 [2] million"': (7e6, "USD"),
        '"$1.250 billion"': (1.25e9, "USD"),
        '"$1,250 million"': (1.25e9, "USD"),
        '"$14,000,000 million"': (14e12, "USD"),
        '"¥150,000 million"': (1.5e11, "JPY"),
        '"R$5 million"': (5e6, "BRL"),
        '"CN¥200 million"': (2e8, "CNY"),
        '"Zw$9 million"': (9e6, "ZW$"),
        '"$6.281.763"': (6_281_763, "USD"),
        '"$1,234.50 domestic"': (1234.5, "USD"),
        '"$1400000 by March"': (1.4e6, "USD"),
        '"USD 32m"': (32e6, "USD"),
        '"₹25 crore"': (25e7, "INR"),
        '"31 336 897 dollars"': (31_336_897, "USD"),
        '["$415", ",500"]': (415_500, "USD"),
        '{"amount": 66, "currency": "EUR"}': (66, "EUR"),
        '[["3600"], "estimate"]': (3600, None),
        "370000": (370_000, None),
        '"unknown since 1990"': (None, None),
    }
    check(spark, make_lenient_parser(lenient.read_amount), cases)


def test_lenient_date_parsing(spark):
    march_7 = (date(2003, 3, 7), "day")
    inputs = [
        '"March  7, 2003"',
        '"7th mar. 2003"',
        '"03/07/2003"',
        '"7.3.2003"',
        '"2003/3/7"',
    ]
    cases = dict.fromkeys(inputs, march_7) | {
        '["March 2003", "(", "2003-03-07", ")"]': march_7,
        '"7 March 2003 (UK), April 9, 2003 (US)"': march_7,
        '"21/03/2003"': (date(2003, 3, 21), "day"),
        '"Sept 2003"': (date(2003, 9, 1), "month"),
        '"February 30, 2003"': (date(2003, 2, 1), "month"),
        '"Market Festival 2003"': (date(2003, 1, 1), "year"),
        "2003": (date(2003, 1, 1), "year"),
        '"TBA"': None,
    }
    check(spark, make_lenient_parser(lenient.read_date), cases)


def test_lenient_duration_parsing(spark):
    inputs = [
        '"1.5 hours"',
        '"1 hour, 30 minutes"',
        '"1h30"',
        '"1:30:00"',
        '"90 Minutes"',
        "90",
    ]
    cases = dict.fromkeys(inputs, 90.0) | {
        '"90 min (2 hours uncut)"': 90.0,
        '"varies"': None,
    }
    check(spark, make_lenient_parser(lenient.read_minutes), cases)
