"""Enrich the movies table with each film's rating count per star value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.jobs import entry_point
from reelwright.operators.columns import column, stringify_arrays
from reelwright.operators.counts import count_by
from reelwright.operators.joins import lookup_join
from reelwright.plans.movies.building import MOVIE_COLUMNS, read_movies
from reelwright.plans.ratings.counts import STAR_SCALE, rating_column_name
from reelwright.scratch import materialize
from reelwright.sources.tables import read_table
from reelwright.sources.warehouse import Warehouse

MOVIES_WITH_RATINGS = "movies_with_ratings"


def _stored_rating_column_name(rating: float) -> str:
    return f"rating_{rating}"


def with_pivoted_rating_counts(
    movies: DataFrame, counts: DataFrame, count_col: str
) -> DataFrame:
    """Pivot ``count_col`` per ``movie_id`` into one ``movies`` column per distinct ``rating``.

    Each film's counts are aggregated and joined as a single map, so an unexpected rating value
    adds no overhead until the columns are projected from the map.
    """
    rating_values = sorted(
        rating for (rating,) in counts.select("rating").distinct().collect()
    )
    count_map = F.map_from_entries(F.collect_list(F.struct("rating", count_col))).alias(
        "_by_stars"
    )
    counts_by_film = counts.groupBy(F.col("movie_id").alias("kaggle_id")).agg(count_map)
    pivot_exprs = [
        f"nvl(try_element_at(_by_stars, {x!r}D), 0) AS `{_stored_rating_column_name(x)}`"
        for x in rating_values
    ]
    return lookup_join(movies, counts_by_film, ["kaggle_id"], "left").selectExpr(
        *movies.columns, *pivot_exprs
    )


def with_rating_counts(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add a zero-filled user count column, such as ``rating_4.0``, for each star value."""
    counts = materialize(
        count_by(ratings, ["movie_id", "rating"], "user_id"), "star-counts"
    )
    return with_pivoted_rating_counts(movies, counts, "count")


def publish_enriched(warehouse: Warehouse, enriched_df: DataFrame) -> DataFrame:
    """Write the full table; return it with arrays stringified and exactly ten half-star counts."""
    with warehouse.change() as txn:
        txn.replace(MOVIES_WITH_RATINGS, enriched_df)
    stored_df = warehouse.read(MOVIES_WITH_RATINGS)

    def get_count_column(rating: float) -> Column:
        name = _stored_rating_column_name(rating)
        count = column(name) if name in stored_df.columns else F.lit(0).cast("bigint")
        return count.alias(rating_column_name(rating))

    return stringify_arrays(
        stored_df.select(*MOVIE_COLUMNS, *map(get_count_column, STAR_SCALE))
    )


@entry_point
def movies_with_ratings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the movies table with zero-filled rating counts per film and star value."""
    movies = read_movies(spark, data_dir)
    ratings = read_table(spark, data_dir, "film_ratings")
    return publish_enriched(
        Warehouse(spark, target), with_rating_counts(movies, ratings)
    )
