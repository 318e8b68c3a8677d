"""Tests of sketches, samples and heuristics against exact results or independent reference data."""

from __future__ import annotations

import json
import random
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from reelwright.cross_checks import build_cross_check_sql
from reelwright.plans.catalog.cleaning import typed_catalog
from reelwright.plans.catalog.repair import rejoin_split_catalog_rows
from reelwright.plans.movies.building import read_matches
from reelwright.plans.previews.sources import approx_quartiles
from reelwright.plans.ratings.counts import approx_distinct_raters
from reelwright.plans.ratings.profile import sample_ratings
from reelwright.plans.wiki.alias_search import suggest_key_aliases
from reelwright.plans.wiki.recovery import recover_unparsed_values
from tests.odd_rows import page
from tests.support import assert_same_rows, collect_rows, query_duckdb, write_tables


@pytest.fixture(params=["large_sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quartiles_are_within_rank_error_bound(spark, data_dir):
    catalog_sql = f"({build_cross_check_sql('clean_catalog')})"
    tables = dict.fromkeys(["budget", "revenue", "runtime", "popularity"], catalog_sql)
    values = {
        name: [
            v
            for (v,) in query_duckdb(data_dir, f"SELECT {name} FROM {table} ORDER BY 1")
            if v
        ]
        for name, table in (tables | {"epoch_seconds": "film_ratings"}).items()
    }
    result = collect_rows(approx_quartiles(spark, data_dir))
    assert len(result) == 3 * len(values)
    for measure, quartile, n, estimate in result:
        sorted_values = values[measure]
        tolerance = 1 + n / 1000
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        assert n == len(sorted_values) and min_rank <= max_rank
        assert min_rank - tolerance <= n * quartile / 4 <= max_rank + tolerance


def test_approx_distinct_raters_are_within_five_percent(spark, data_dir):
    sql = "SELECT movie_id, count(*), count(DISTINCT user_id) FROM film_ratings GROUP BY 1"
    exact = {
        film: counts
        for film, *counts in query_duckdb(data_dir, sql)
        if film is not None
    }
    result = collect_rows(approx_distinct_raters(spark, data_dir))
    assert sorted(film for film, *_ in result) == sorted(exact)
    for film, row_count, rater_count in result:
        assert [row_count, rater_count] == [
            exact[film][0],
            pytest.approx(exact[film][1], rel=0.05),
        ]


def test_sampled_ratings_are_distinct_source_rows(spark, odd_dir):
    sample = set(collect_rows(sample_ratings(spark, odd_dir)))
    assert len(sample) == 5 and sample < set(query_duckdb(odd_dir, "FROM film_ratings"))


def test_recovery_reports_only_unparsed_or_misparsed_values(spark, tmp_path):
    pages = [
        page(
            0, Budget="$5 million", Release_date="March 21, 2003", Running_time="95 min"
        ),
        page(
            1, Budget="£5 million", Box_office="A$2 million", Running_time="1.5 hours"
        ),
        page(2, Budget="unknown", Box_office=None, Length="80 minutes"),
        {"title": "An album", "Length": "45 minutes"},
        page(4, Budget="$2"),
        page(5, Budget="$14,000,000 million", Box_office="Zw$9 million"),
    ]
    data_dir = write_tables(
        tmp_path, wiki_records=list(enumerate(map(json.dumps, pages)))
    )
    result_df = recover_unparsed_values(spark, data_dir)
    actual_df = result_df.select(
        "record_pos", "source_key", "fixed_number", "recovered_number", "outcome"
    )
    expected = [
        (1, "Budget", None, 5e6, "recovered"),
        (1, "Box office", 2e6, 2e6, "corrected"),
        (1, "Running time", 300.0, 90.0, "corrected"),
        (2, "Budget", None, None, "unreadable"),
        (2, "Length", None, 80.0, "recovered"),
        (4, "Budget", None, 2.0, "implausible"),
        (5, "Budget", 14e3, 14e12, "implausible"),
        (5, "Box office", 9e6, 9e6, "corrected"),
    ]
    assert_same_rows(actual_df, expected)


def test_recovered_values_match_catalog_more_often_than_fixed_format_values(
    spark, sample_dir
):
    recovered_df = recover_unparsed_values(spark, sample_dir)
    recovered_df = recovered_df.where(
        "delivered_on IS NULL AND outcome != 'unreadable'"
    )
    matched_df = recovered_df.join(read_matches(spark, sample_dir), "record_pos")
    catalog_value = F.expr(
        "nullif(CASE field WHEN 'Budget' THEN budget_kaggle WHEN 'Box office' THEN revenue "
        "WHEN 'Running time' THEN runtime END, 0)"
    )

    def compute_match_rate(prefix: str):
        within_tolerance = F.abs(F.col(f"{prefix}_number") / catalog_value - 1) < 0.2
        date_matches = F.col(f"{prefix}_date") == F.col("release_date_kaggle")
        return F.avg(
            F.coalesce(within_tolerance, date_matches, F.lit(False)).cast("int")
        )

    comparable_df = matched_df.where(
        catalog_value.isNotNull() | (F.col("unit") == "day")
    )
    match_rates = collect_rows(
        comparable_df.groupBy("field").agg(
            compute_match_rate("fixed"), compute_match_rate("recovered")
        )
    )
    assert len(match_rates) == 4
    for _, fixed_rate, recovered_rate in match_rates:
        assert fixed_rate < 0.2 and recovered_rate > 0.5


def test_alias_suggestions_find_renamed_keys_without_false_positives(spark, tmp_path):
    rng = random.Random(6)
    people = [f"Person {letter}" for letter in "ABCDEFGH"]
    pages = []
    for i in range(90):
        is_renamed = i >= 70
        fields = {
            "Countries" if is_renamed else "Country": rng.choice(["Chile", "Japan"]),
            (
                "running time" if is_renamed else "Running time"
            ): f"{rng.randint(80, 200)} minutes",
            "Starring": rng.sample(people, 2),
        }
        extra_fields = {"Narrated by": rng.choice(people), "Streaming on": "Channel 9"}
        pages.append(page(i) | fields | (extra_fields if is_renamed else {}))
    data_dir = write_tables(
        tmp_path, wiki_records=list(enumerate(map(json.dumps, pages)))
    )
    aliases_df = suggest_key_aliases(spark, data_dir).select(
        "field", "means", "records"
    )
    expected = [("Countries", "Country", 20), ("running time", "Running time", 20)]
    assert_same_rows(aliases_df, expected)


def test_rejoined_catalog_rows_are_valid_and_have_titles(spark, sample_dir):
    rejoined_df = rejoin_split_catalog_rows(spark, sample_dir)
    assert (
        typed_catalog(rejoined_df).where("title IS NOT NULL").count()
        == rejoined_df.count()
        > 0
    )
