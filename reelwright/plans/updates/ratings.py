"""Three materialized views of the ratings, each updated incrementally from new deliveries.

The log holds every row, the current table holds the latest rating per user and film, and the counts
table holds the number of ratings per film and rating value. Each ``init_*`` function bootstraps its
table from the history if it does not exist, and the matching ``append_*`` or ``merge_*`` function
applies a feed. The entry points can therefore run daily on the same target and process only new
deliveries.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.concurrency import together
from reelwright.jobs import entry_point
from reelwright.operators.columns import compact_partitions
from reelwright.operators.counts import filter_not_null
from reelwright.plans.ratings.counts import filter_complete_ratings
from reelwright.plans.updates.deliveries import as_first_delivery, take_new_deliveries
from reelwright.sources.keyed import KeyedTable
from reelwright.sources.tables import RATING_COLUMNS, read_table
from reelwright.sources.warehouse import Transaction, Warehouse

RATING_LOG = "rating_log"
RATING_QUARANTINE = "rating_quarantine"


def _deliveries_table_name(table: str) -> str:
    return f"{table}_deliveries"


def _to_log_rows(ratings: DataFrame) -> DataFrame:
    """Map history or feed rows to the log schema; ``source_pos`` is the line or event number."""
    if "event_no" not in ratings.columns:
        ratings = as_first_delivery(ratings).withColumnRenamed("line_pos", "event_no")
    return ratings.select(
        *RATING_COLUMNS, "delivered_on", F.col("event_no").alias("source_pos")
    )


def init_rating_log(warehouse: Warehouse, history: DataFrame) -> None:
    """Initialize the log with the full history, in the null ``delivered_on`` partition."""
    with warehouse.change() as txn:
        if not txn.exists(RATING_LOG):
            txn.append(RATING_LOG, _to_log_rows(history), partition_by="delivered_on")


def append_rating_log(warehouse: Warehouse, feed: DataFrame) -> list[date]:
    """Append unprocessed deliveries to the log unchanged, and return their dates."""
    with warehouse.change() as txn:
        new_dates, rows = take_new_deliveries(
            txn, _deliveries_table_name(RATING_LOG), feed
        )
        if new_dates:
            txn.append(RATING_LOG, _to_log_rows(rows))
    return new_dates


@entry_point
def append_ratings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the history, append new deliveries, replay the last one, and summarize by date."""
    warehouse = Warehouse(spark, target)
    feed = read_table(spark, data_dir, "rating_feed")
    init_rating_log(warehouse, read_table(spark, data_dir, "film_ratings"))
    new_dates = append_rating_log(warehouse, feed)
    append_rating_log(warehouse, feed.where(F.col("delivered_on").isin(new_dates[-1:])))
    return (
        warehouse.read(RATING_LOG)
        .groupBy("delivered_on")
        .agg(
            F.count("*").alias("stored_rows"),
            F.count_distinct("user_id").alias("users"),
            F.count_distinct("movie_id").alias("films"),
            F.min("epoch_seconds").alias("first_seconds"),
            F.max("epoch_seconds").alias("last_seconds"),
        )
    )


def _get_latest_ratings(rows: DataFrame) -> DataFrame:
    """Return the latest rating per user and film, breaking ties by latest delivery, then row."""
    latest = F.max(F.struct("epoch_seconds", "delivered_on", "source_pos", "rating"))
    deduped = rows.groupBy("user_id", "movie_id").agg(
        latest.alias("newest"), F.bool_or("in_history").alias("in_history")
    )
    return deduped.select("user_id", "movie_id", "newest.*", "in_history")


CURRENT_RATINGS = KeyedTable(
    "current_ratings", ("user_id", "movie_id"), _get_latest_ratings
)


def _merge_or_quarantine(txn: Transaction, ratings: DataFrame) -> None:
    rows = _to_log_rows(ratings)
    valid_df = filter_not_null(rows, RATING_COLUMNS).withColumn(
        "in_history", F.isnull("delivered_on")
    )
    reason = F.coalesce(
        *(F.when(F.isnull(name), f"missing_{name}") for name in RATING_COLUMNS)
    )
    invalid_df = compact_partitions(
        rows.withColumn("problem", reason).where("problem IS NOT NULL")
    )
    together(
        txn.spark,
        lambda: txn.append(RATING_QUARANTINE, invalid_df),
        lambda: CURRENT_RATINGS.merge(txn, valid_df),
    )


def init_current_ratings(warehouse: Warehouse, history: DataFrame) -> None:
    """Load the latest historical rating per user and film, and quarantine incomplete rows."""
    with warehouse.change() as txn:
        if not txn.exists(CURRENT_RATINGS.name):
            _merge_or_quarantine(txn, history)


def merge_current_ratings(warehouse: Warehouse, feed: DataFrame) -> None:
    """Merge new deliveries and quarantine incomplete rows.

    A late-arriving rating never overwrites a newer one.
    """
    with warehouse.change() as txn:
        new_dates, rows = take_new_deliveries(
            txn, _deliveries_table_name(CURRENT_RATINGS.name), feed
        )
        if new_dates:
            _merge_or_quarantine(txn, rows)


@entry_point
def upsert_ratings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the latest rating per user and film, and label it as kept, updated or inserted."""
    warehouse = Warehouse(spark, target)
    init_current_ratings(warehouse, read_table(spark, data_dir, "film_ratings"))
    merge_current_ratings(warehouse, read_table(spark, data_dir, "rating_feed"))
    change_kind = (
        F.when(F.isnull("delivered_on"), "kept")
        .when(F.col("in_history"), "updated")
        .otherwise("inserted")
    )
    current = CURRENT_RATINGS.read(warehouse.snapshot())
    return current.select(*RATING_COLUMNS, change_kind.alias("change_kind"))


def _sum_rating_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("movie_id", "rating").agg(
        F.sum("total").alias("total"),
        F.sum("added").alias("added"),
        F.max("updated_on").alias("updated_on"),
    )


RATING_COUNTS = KeyedTable("rating_counts", ("movie_id", "rating"), _sum_rating_counts)


def _count_ratings(ratings: DataFrame) -> DataFrame:
    return (
        filter_complete_ratings(ratings)
        .groupBy("movie_id", "rating")
        .agg(
            F.count("*").alias("total"),
            F.count("delivered_on").alias("added"),
            F.max("delivered_on").alias("updated_on"),
        )
    )


def init_rating_counts(warehouse: Warehouse, history: DataFrame) -> None:
    """Initialize the counts of complete ratings per film and rating value from the history."""
    with warehouse.change() as txn:
        if not txn.exists(RATING_COUNTS.name):
            RATING_COUNTS.store(txn, _count_ratings(as_first_delivery(history)))


def merge_rating_counts(warehouse: Warehouse, feed: DataFrame) -> None:
    """Add the counts from new deliveries, deduplicating events within each delivery."""
    with warehouse.change() as txn:
        new_dates, rows = take_new_deliveries(
            txn, _deliveries_table_name(RATING_COUNTS.name), feed
        )
        if new_dates:
            RATING_COUNTS.merge(txn, _count_ratings(rows.distinct()))


@entry_point
def update_rating_counts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Initialize the counts per film and rating, then update them without rereading the history."""
    warehouse = Warehouse(spark, target)
    init_rating_counts(warehouse, read_table(spark, data_dir, "film_ratings"))
    merge_rating_counts(warehouse, read_table(spark, data_dir, "rating_feed"))
    return RATING_COUNTS.read(warehouse.snapshot())
