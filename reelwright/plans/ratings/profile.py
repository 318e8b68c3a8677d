"""Profiling and data quality checks to run on ratings before loading them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.scalars import (
    SECONDS_PER_DAY,
    day_start_seconds,
    epoch_to_timestamp,
)
from reelwright.jobs import entry_point
from reelwright.operators.ordering import sample_rows
from reelwright.operators.profile import profile_schema
from reelwright.operators.statistics import describe_numeric, compute_histogram
from reelwright.plans.ratings.counts import STAR_SCALE
from reelwright.sources.tables import (
    RATING_COLUMNS,
    read_table,
    read_table_with_inferred_schema,
)


@entry_point
def ratings_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the ratings table's columns, types and completeness."""
    return profile_schema(
        read_table_with_inferred_schema(spark, data_dir, "film_ratings")
    )


@entry_point
def describe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of the ratings."""
    return describe_numeric(read_table(spark, data_dir, "film_ratings"), "rating")


@entry_point
def rating_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Compute a histogram of rating values with equal-width bins."""
    return compute_histogram(
        read_table(spark, data_dir, "film_ratings"), "rating", bins
    )


@entry_point
def sample_ratings(
    spark: SparkSession, data_dir: str, rows: int = 5, seed: int = 0
) -> DataFrame:
    """Sample random ratings for a spot check. The sample is deterministic for a given seed."""
    return sample_rows(
        read_table(spark, data_dir, "film_ratings"), "line_pos", rows, seed
    )


@entry_point
def convert_rating_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each rating's epoch seconds with a timezone-naive UTC timestamp."""
    ratings = read_table(spark, data_dir, "film_ratings")
    rated_at = epoch_to_timestamp(F.col("epoch_seconds"))
    return ratings.withColumn("rated_at", rated_at).drop("epoch_seconds")


@entry_point
def rating_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each delivery for duplicates, nulls, off-scale ratings and late or future events.

    A rating is on time if its event time falls on the delivery date or the day before, in UTC.
    """
    feed = read_table(spark, data_dir, "rating_feed")
    # A resent event is an exact duplicate across all columns.
    events = feed.groupBy(*feed.columns).agg(F.count("*").alias("copies"))
    day_start = day_start_seconds(F.col("delivered_on"))
    event_time = F.col("epoch_seconds")
    has_nulls = F.greatest(*map(F.isnull, RATING_COLUMNS))
    return events.groupBy("delivered_on").agg(
        F.sum("copies").alias("received"),
        F.count("*").alias("distinct_events"),
        F.count_if(has_nulls).alias("incomplete"),
        F.count_if(~F.col("rating").isin(*STAR_SCALE)).alias("off_scale"),
        F.count_if(event_time < day_start - SECONDS_PER_DAY).alias("late"),
        F.count_if(event_time >= day_start + SECONDS_PER_DAY).alias("future"),
    )
