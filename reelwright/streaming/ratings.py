"""Streaming jobs that ingest the ratings feed and maintain running totals per film and per day."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.scalars import MAX_EPOCH_SECONDS, epoch_to_timestamp
from reelwright.jobs import entry_point
from reelwright.operators.counts import filter_not_null
from reelwright.plans.movies.building import read_movies
from reelwright.plans.ratings.counts import mean_rating, compute_rating_totals
from reelwright.plans.updates.deliveries import delivery_days
from reelwright.scratch import generate_unique_path, materialize
from reelwright.sources.keyed import KeyedTable
from reelwright.sources.warehouse import Transaction, Warehouse
from reelwright.streaming.feeds import apply_batches, replay_feed


def _create_sum_table(
    name: str, keys: tuple[str, ...], bucket_by: tuple[str, ...] = ()
) -> KeyedTable:
    def sum_by_key(df: DataFrame) -> DataFrame:
        sums = [
            F.sum(column).alias(column) for column in df.columns if column not in keys
        ]
        return df.groupBy(*keys).agg(*sums)

    return KeyedTable(name, keys, sum_by_key, bucket_by)


MOVIE_TOTALS = _create_sum_table("movie_rating_totals", ("kaggle_id",))
DAILY_ACTIVITY = _create_sum_table(
    "daily_rating_activity", ("movie_id", "rated_on"), ("rated_on",)
)


def deduplicate_events(
    txn: Transaction, table_name: str, batch: DataFrame
) -> DataFrame:
    """Deduplicate the batch, append events not already in ``table_name``, and return them.

    Duplicates can arrive arbitrarily late, so a watermark would miss some, and without one Spark's
    state store would grow unbounded. A duplicate has the same delivery date as its original, so
    seen events are partitioned by that date and each batch reads only the matching partitions.
    """
    events = batch.distinct()
    if txn.exists(table_name):
        seen_events = txn.read(table_name, delivery_days(batch))
        events = events.join(seen_events, "event_no", "left_anti")
    txn.append(table_name, events, partition_by="delivered_on")
    return txn.read_last_append(table_name)


def follow_rating_load(stream: DataFrame, folder: str) -> None:
    """Append the stream, unchanged, to the Parquet table ``<folder>/ratings``.

    Spark's file sink logs the files of each batch, giving exactly-once writes across restarts.
    """
    writer = stream.writeStream.format("parquet").trigger(availableNow=True)
    writer.start(
        f"{folder}/ratings", checkpointLocation=f"{folder}/checkpoint"
    ).awaitTermination()


@entry_point
def stream_load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ratings feed in bounded micro-batches across a restart; a final rerun is a no-op."""
    folder = generate_unique_path(spark, "rating-load")
    process_stream = partial(follow_rating_load, folder=folder)
    stream = replay_feed(
        spark, data_dir, "rating_feed", process_stream, batches_per_wave=2
    )
    process_stream(stream)
    return spark.read.schema(stream.schema).parquet(f"{folder}/ratings")


def follow_movie_ratings(
    stream: DataFrame, warehouse: Warehouse, movies: DataFrame
) -> None:
    """Maintain rating totals from deduplicated events for each ``kaggle_id`` in ``movies``."""

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        totals = compute_rating_totals(
            deduplicate_events(txn, "movie_rating_events", batch)
        )
        MOVIE_TOTALS.merge(txn, totals.join(movies, "kaggle_id", "left_semi"))

    apply_batches(stream, warehouse, MOVIE_TOTALS.name, process_batch)


@entry_point
def stream_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running totals of streamed ratings for the films in the movies table."""
    titles = (
        read_movies(spark, data_dir)
        .groupBy("kaggle_id")
        .agg(F.min("title").alias("title"))
    )
    titles = materialize(titles, "titles")
    warehouse = Warehouse(spark)
    process_stream = partial(follow_movie_ratings, warehouse=warehouse, movies=titles)
    replay_feed(spark, data_dir, "rating_feed", process_stream)
    totals = MOVIE_TOTALS.read(warehouse.snapshot()).join(titles, "kaggle_id")
    return totals.select(
        "kaggle_id", "title", "rating_count", mean_rating(), "high_ratings"
    )


def _aggregate_daily_activity(events: DataFrame) -> DataFrame:
    seconds = F.col("epoch_seconds")
    valid_df = filter_not_null(events, ["movie_id", "rating"]).where(
        seconds.between(0, MAX_EPOCH_SECONDS)
    )
    valid_df = valid_df.withColumn("rated_on", epoch_to_timestamp(seconds).cast("date"))
    return valid_df.groupBy("movie_id", "rated_on").agg(
        F.count("*").alias("rating_count"),
        F.sum("rating").alias("rating_sum"),
        F.count_if(F.datediff("delivered_on", "rated_on") > 1).alias("late_count"),
    )


def follow_daily_activity(stream: DataFrame, warehouse: Warehouse) -> None:
    """Maintain rating totals per film and UTC event date, including arbitrarily late events."""

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        events = deduplicate_events(txn, "daily_rating_events", batch)
        DAILY_ACTIVITY.merge(txn, _aggregate_daily_activity(events))

    apply_batches(stream, warehouse, DAILY_ACTIVITY.name, process_batch)


@entry_point
def stream_daily_rating_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed ratings per film and day to detect trending films early."""
    warehouse = Warehouse(spark)
    replay_feed(
        spark,
        data_dir,
        "rating_feed",
        partial(follow_daily_activity, warehouse=warehouse),
    )
    daily_totals = DAILY_ACTIVITY.read(warehouse.snapshot())
    return daily_totals.select(
        "movie_id", "rated_on", "rating_count", mean_rating(), "late_count"
    )
