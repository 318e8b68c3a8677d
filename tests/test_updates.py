"""Tests that incremental, out-of-order and replayed loads all produce the same tables."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from reelwright.cross_checks import build_cross_check_sql
from reelwright.errors import ChangedInputError
from reelwright.jobs import entry_points
from reelwright.plans.movies.building import read_movies
from reelwright.plans.ratings.counts import mean_rating
from reelwright.plans.updates.daily import daily_update
from reelwright.plans.updates.ratings import append_rating_log
from reelwright.scratch import materialize, create_small_dataframe
from reelwright.sources.tables import SCHEMAS, read_table
from reelwright.sources.warehouse import Transaction
from reelwright.streaming import films, ratings
from reelwright.streaming.feeds import read_feed
from tests.odd_rows import DAY_1, DAY_2, DAY_3, RATING_FEED, TABLES
from tests.support import assert_same_rows, query_duckdb, read_table_rows, write_tables

FEEDS = ("wiki_feed", "catalog_feed", "rating_feed")


@pytest.fixture(scope="module")
def daily_dirs(tmp_path_factory, odd_dir):
    """Return a source directory per day, with the feeds filtered to that day's delivery."""

    def read_feeds(day):
        feeds = {name: read_table_rows(odd_dir, name) for name in FEEDS}
        return {
            name: [r for r in rows if r["delivered_on"] == day]
            for name, rows in feeds.items()
        }

    days = (DAY_1, DAY_2, DAY_3)
    return {
        d: write_tables(tmp_path_factory.mktemp("day"), **TABLES | read_feeds(d))
        for d in days
    }


@pytest.mark.parametrize(
    "name", ["append_ratings", "upsert_ratings", "update_rating_counts"]
)
def test_out_of_order_daily_runs_match_full_load(
    spark, odd_dir, daily_dirs, warehouse, name
):
    job = entry_points()[name]
    target = warehouse.folder.path
    for day in (DAY_2, DAY_3, DAY_1):
        job(spark, daily_dirs[day], target)
    version = warehouse.snapshot().version
    assert_same_rows(
        job(spark, odd_dir, target), query_duckdb(odd_dir, build_cross_check_sql(name))
    )
    assert warehouse.snapshot().version == version


def test_daily_update_needs_only_feeds_after_initial_load(
    spark, odd_dir, tmp_path, warehouse
):
    feeds = {name: TABLES[name] for name in FEEDS}
    history = {name: rows for name, rows in TABLES.items() if name not in FEEDS}
    daily_update(
        spark, write_tables(tmp_path / "first", **history), warehouse.folder.path
    )
    result = daily_update(
        spark, write_tables(tmp_path / "later", **feeds), warehouse.folder.path
    )
    assert_same_rows(
        result, query_duckdb(odd_dir, build_cross_check_sql("daily_update"))
    )


@pytest.mark.parametrize(
    "resent", [[*RATING_FEED, (99, DAY_1, 1, 1, 1.0, 1)], RATING_FEED[1:]]
)
def test_redelivery_with_changed_rows_is_rejected(spark, warehouse, resent):
    append_rating_log(
        warehouse, create_small_dataframe(spark, RATING_FEED, SCHEMAS["rating_feed"])
    )
    with pytest.raises(ChangedInputError, match="2024-01-0"):
        append_rating_log(
            warehouse, create_small_dataframe(spark, resent, SCHEMAS["rating_feed"])
        )


@pytest.fixture
def follow_through_trouble(spark, odd_dir, tmp_path, monkeypatch):
    """Stream a feed in three out-of-order batches, failing after the first commit and restarting."""

    def run(feed: str, run_query) -> None:
        rows = read_table_rows(odd_dir, feed)
        reordered = rows[1::3] + rows[2::3] + rows[0::3]
        landing_dir = Path(
            write_tables(tmp_path / "in", 3, **{feed: reordered}), f"{feed}.parquet"
        )
        stream_df = read_feed(spark, str(landing_dir), feed, files_per_batch=1)
        original_publish = Transaction.publish

        def publish_and_crash(txn):
            original_publish(txn)
            raise OSError("power cut")

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Transaction, "publish", publish_and_crash)
            run_query(stream_df)
        run_query(stream_df)

    return run


def expected_rows(odd_dir: str, job_name: str, columns: str = "*") -> list[tuple]:
    return query_duckdb(
        odd_dir, f"SELECT {columns} FROM ({build_cross_check_sql(job_name)})"
    )


def test_first_films_stream_is_idempotent_on_replay(
    odd_dir, warehouse, follow_through_trouble
):
    follow_through_trouble(
        "wiki_feed", lambda df: films.follow_first_films(df, warehouse)
    )
    stored_df = films.FIRST_FILMS.read(warehouse.snapshot())
    assert_same_rows(stored_df, expected_rows(odd_dir, "stream_first_wiki_films"))
    assert warehouse.read(films.PAGE_STREAM_QUARANTINE).count() == 1


def test_catalog_upsert_is_idempotent_on_replay(
    spark, odd_dir, warehouse, follow_through_trouble
):
    films.init_catalog(warehouse, read_table(spark, odd_dir, "film_catalog"))
    follow_through_trouble(
        "catalog_feed", lambda df: films.follow_catalog(df, warehouse)
    )
    stored_df = films.CURRENT_CATALOG.read(warehouse.snapshot()).select(
        *films.CATALOG_REPORT_COLUMNS
    )
    assert_same_rows(stored_df, expected_rows(odd_dir, "stream_upsert_catalog"))
    assert warehouse.read(films.CATALOG_STREAM_QUARANTINE).count() == 1


def test_daily_activity_deduplicates_across_batches(
    odd_dir, warehouse, follow_through_trouble
):
    follow_through_trouble(
        "rating_feed", lambda df: ratings.follow_daily_activity(df, warehouse)
    )
    stored_df = ratings.DAILY_ACTIVITY.read(warehouse.snapshot())
    result = stored_df.select(
        "movie_id", "rated_on", "rating_count", mean_rating(), "late_count"
    )
    assert_same_rows(result, expected_rows(odd_dir, "stream_daily_rating_activity"))


def test_duplicate_movies_do_not_inflate_totals(
    spark, odd_dir, warehouse, follow_through_trouble
):
    movies_df = materialize(read_movies(spark, odd_dir), "movies")
    follow_through_trouble(
        "rating_feed", lambda df: ratings.follow_movie_ratings(df, warehouse, movies_df)
    )
    stored_df = ratings.MOVIE_TOTALS.read(warehouse.snapshot())
    result = stored_df.select(
        "kaggle_id", "rating_count", mean_rating(), "high_ratings"
    )
    assert_same_rows(
        result, expected_rows(odd_dir, "stream_movie_ratings", "* EXCLUDE (title)")
    )


def test_batch_written_but_not_checkpointed_is_loaded_exactly_once(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", files=3, rating_feed=RATING_FEED)
    stream_df = read_feed(
        spark, f"{data_dir}/rating_feed.parquet", "rating_feed", files_per_batch=1
    )
    ratings.follow_rating_load(stream_df, str(tmp_path))
    for commit_file in ("2", ".2.crc"):
        (tmp_path / "checkpoint" / "commits" / commit_file).unlink()
    ratings.follow_rating_load(stream_df, str(tmp_path))
    assert (tmp_path / "checkpoint" / "commits" / "2").exists()
    assert_same_rows(spark.read.parquet(str(tmp_path / "ratings")), RATING_FEED)
