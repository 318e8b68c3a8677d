"""Per-film rating aggregates.

Ratings are by far the largest table and can be heavily skewed towards a single film. Every job
therefore reduces them to one row per film, using map-side partial aggregation, before any join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.jobs import entry_point
from reelwright.operators.counts import (
    find_heavy_hitters,
    pivot_counts,
    filter_not_null,
)
from reelwright.sources.tables import read_table

STAR_SCALE = tuple(half_steps / 2 for half_steps in range(1, 11))
HIGH_RATING = 4.0
# 2^13 HyperLogLog buckets give a standard error of about 1%. Low cardinalities are nearly exact.
SKETCH_BITS = 13


def rating_column_name(stars: float) -> str:
    """Return the name of the count column for a rating value, e.g. ``rating_4_5``."""
    return f"rating_{stars}".replace(".", "_")


def filter_complete_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``user_id``, ``movie_id`` and ``rating``."""
    return filter_not_null(ratings, ["user_id", "movie_id", "rating"])


def compute_rating_totals(ratings: DataFrame) -> DataFrame:
    """Aggregate complete ratings into additive totals per film, keyed by catalog ``kaggle_id``."""
    return (
        filter_complete_ratings(ratings)
        .groupBy(F.col("movie_id").alias("kaggle_id"))
        .agg(
            F.count("*").alias("rating_count"),
            F.sum("rating").alias("rating_sum"),
            F.count_if(F.col("rating") >= HIGH_RATING).alias("high_ratings"),
        )
    )


def mean_rating() -> Column:
    """Return ``rating_sum`` divided by ``rating_count``, or null if there are no ratings."""
    return F.try_divide("rating_sum", "rating_count").alias("mean_rating")


@entry_point
def rating_counts_by_film(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot all ratings to one row per film, with a count of users for each rating value.

    Off-scale values are counted in ``other_ratings``. A count is null if the film has no such
    rating.
    """
    ratings = filter_not_null(
        read_table(spark, data_dir, "film_ratings"), ["movie_id", "rating"]
    )
    rating = F.col("rating")
    conditions = {rating_column_name(stars): rating == stars for stars in STAR_SCALE}
    conditions["other_ratings"] = ~rating.isin(*STAR_SCALE)
    return pivot_counts(
        ratings, "movie_id", conditions, F.col("user_id").isNotNull().cast("int")
    )


@entry_point
def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct raters per film, shuffling HyperLogLog sketches instead of user ids."""
    raters = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", SKETCH_BITS))
    df = read_table(spark, data_dir, "film_ratings").where("movie_id IS NOT NULL")
    return df.groupBy("movie_id").agg(
        F.count("*").alias("rating_rows"), raters.alias("raters")
    )


@entry_point
def approx_most_rated_films(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find films with at least ``min_share`` of all ratings, without counting every film."""
    ratings = read_table(spark, data_dir, "film_ratings")
    return find_heavy_hitters(ratings, "movie_id", min_share).withColumnRenamed(
        "rows", "estimated_rows"
    )
