"""Tests for query plans with broadcast joins disabled and a third of the rows on one hot key."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.jobs import entry_points
from reelwright.operators import joins
from reelwright.operators.dedup import keep_latest_version
from reelwright.operators.layout import laid_out_by
from reelwright.plans.movies.building import read_movies
from reelwright.plans.movies.comparing import title_disagreements
from reelwright.plans.ratings.counts import rating_counts_by_film
from reelwright.plans.wiki.free_text import pattern_residue
from reelwright.sources.warehouse import Transaction
from tests.odd_rows import DAY_1, make_catalog_row, page
from tests.support import assert_same_rows, write_tables

SKEWED_TABLE_ROWS = 3_000


@pytest.fixture
def large_tables(settings):
    """Lower Spark's size thresholds so that a few thousand rows count as a large table."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.files.maxPartitionBytes": 100_000,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1_000,
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1_000,
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": 1_000,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


def make_skewed_rows(spark) -> DataFrame:
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(0, 30_000, 1, 8).select(
        key.alias("key"), F.xxhash64("id").alias("version")
    )


def test_join_to_own_aggregate_uses_skew_join(spark, large_tables):
    skewed_df = make_skewed_rows(spark)
    counts_df = skewed_df.groupBy("key").count()
    assert "skew=true" not in get_executed_plan(skewed_df.join(counts_df, "key"))
    assert "skew=true" in get_executed_plan(
        joins.lookup_join(skewed_df, counts_df, ["key"])
    )
    assert "skew=true" in get_executed_plan(
        joins.enrich_left(skewed_df, counts_df, "key", "key")
    )
    assert "skew=true" in get_executed_plan(
        keep_latest_version(skewed_df, ["key"], "version")
    )


def test_prepartitioned_join_is_balanced_and_avoids_reshuffle(spark, large_tables):
    skewed_df = make_skewed_rows(spark)
    lookup_df = spark.range(30_000).select("id", -F.col("id")).toDF("key", "negated")
    with laid_out_by(skewed_df, "key") as join:
        assert_same_rows(join(lookup_df), skewed_df.join(lookup_df, "key"))
        plan = get_executed_plan(join(lookup_df))
        partition_sizes = (
            join(lookup_df).groupBy(F.spark_partition_id()).count().collect()
        )
    assert plan.count("ENSURE_REQUIREMENTS") == 1
    assert max(row["count"] for row in partition_sizes) < 30_000 / 3


@pytest.fixture(scope="module")
def hot_dir(tmp_path_factory):
    film_ids = [1 if i % 3 == 0 else i for i in range(SKEWED_TABLE_ROWS)]
    return write_tables(
        tmp_path_factory.mktemp("hot"),
        files=6,
        wiki_records=[
            (i, json.dumps(page(film_id))) for i, film_id in enumerate(film_ids)
        ],
        film_catalog=[
            make_catalog_row(film_id, overview=str(i**9), title=str(i**9))
            | {"row_pos": i**5}
            for i, film_id in enumerate(film_ids)
        ],
        wiki_feed=[(i, DAY_1, json.dumps(page(i))) for i in range(60)],
        film_ratings=[(i, 1, 101, 4.0, 0) for i in range(6)],
    )


def test_read_movies_uses_skew_join_for_hot_title_id(spark, hot_dir, large_tables):
    movies_df = read_movies(spark, hot_dir)
    plan = get_executed_plan(movies_df)
    assert "skew=true" in plan and "partial_min_by" in plan
    assert movies_df.count() == SKEWED_TABLE_ROWS


@pytest.mark.parametrize("hot_rows_by_side", [(200, 200), (400, 1), (1, 400)])
def test_tiled_join_distributes_hot_key_across_partitions(
    spark, monkeypatch, hot_rows_by_side
):
    monkeypatch.setattr(joins, "TILE_ROWS", 5)
    left_df, right_df = (
        spark.range(1 - hot_rows, 20)
        .select(F.greatest("id", F.lit(0)), "id")
        .toDF("key", column)
        for hot_rows, column in zip(hot_rows_by_side, "ab", strict=True)
    )
    joined_df = joins.tiled_join(left_df, right_df, ["key"])
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


@pytest.mark.parametrize("job", [read_movies, pattern_residue])
def test_each_record_is_parsed_once(spark, sample_dir, job):
    assert get_executed_plan(job(spark, sample_dir)).count("from_json") == 1


def test_reports_prune_columns_and_push_down_filters(spark, sample_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": 2_000})
    titles_plan = get_executed_plan(title_disagreements(spark, sample_dir))
    assert "overview" not in titles_plan and "Starring" not in titles_plan
    counts_plan = get_executed_plan(rating_counts_by_film(spark, sample_dir))
    assert "PushedFilters: [IsNotNull(movie_id), IsNotNull(rating)]" in counts_plan
    assert "epoch_seconds" not in counts_plan and counts_plan.count("Exchange") == 1


@pytest.mark.parametrize(
    ("name", "hot_joins", "joins_of_distinct_keys"),
    [("film_identity_clusters", 2, 1)],
)
def test_reports_use_skew_join_for_hot_title_id(
    spark, hot_dir, large_tables, name, hot_joins, joins_of_distinct_keys
):
    plan = get_executed_plan(entry_points()[name](spark, hot_dir))
    assert plan.count("SortMergeJoin(skew=true)") == hot_joins
    assert plan.count("SortMergeJoin") == hot_joins + joins_of_distinct_keys


def test_daily_update_uses_skew_join_for_hot_title_id(
    spark, hot_dir, large_tables, monkeypatch
):
    original_append = Transaction.append
    appended_dfs = {}

    def append_spy(txn, name, df, **kwargs):
        appended_dfs[name] = df
        original_append(txn, name, df, **kwargs)

    monkeypatch.setattr(Transaction, "append", append_spy)
    entry_points()["daily_update"](spark, hot_dir)
    for table, min_joins in [("current_movies", 3), ("movies_with_ratings", 1)]:
        assert (
            get_executed_plan(appended_dfs[table]).count("SortMergeJoin(skew=true)")
            >= min_joins
        )
