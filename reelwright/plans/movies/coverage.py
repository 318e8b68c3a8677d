"""Match coverage reports: row counts per stage, unmatched films and orphaned ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.scalars import to_integer
from reelwright.jobs import entry_point
from reelwright.operators.columns import union_all
from reelwright.operators.counts import filter_not_null
from reelwright.operators.profile import aggregate_cases
from reelwright.plans.catalog.cleaning import CATALOG_TYPES, is_not_adult, typed_catalog
from reelwright.plans.movies.building import is_false_match, match_films, read_matches
from reelwright.plans.wiki.cleaning import clean_wiki
from reelwright.scratch import materialize
from reelwright.sources.tables import read_records, read_table

# Statuses of a catalog id, ordered by stage reached, from the movies table back to the raw file.
COVERAGE_STATUSES = ("in_movies", "date_conflict", "no_page", "rejected")


@entry_point
def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each pipeline stage. Pages are parsed only once."""
    films = clean_wiki(read_records(spark, data_dir), pages=F.count("*"))
    films = materialize(films.select("imdb_id", "release_date", "pages"), "films")
    catalog = read_table(spark, data_dir, "film_catalog")
    row_count = F.count("*")

    def count_by_stage(df: DataFrame, **stage_exprs: Column) -> DataFrame:
        return aggregate_cases(
            df,
            "stage",
            {name: {"row_count": expr} for name, expr in stage_exprs.items()},
        )

    stage_dfs = [
        count_by_stage(
            read_table(spark, data_dir, "wiki_records"), wiki_read=row_count
        ),
        count_by_stage(
            films,
            wiki_films=F.coalesce(F.sum("pages"), F.lit(0)),
            wiki_unique=row_count,
        ),
        count_by_stage(
            catalog,
            catalog_read=row_count,
            catalog_not_adult=F.count_if(is_not_adult()),
            catalog_valid=F.count_if(is_not_adult() & CATALOG_TYPES.is_valid),
        ),
        count_by_stage(
            match_films(films, typed_catalog(catalog)),
            matched=row_count,
            movies=F.count_if(~is_false_match()),
        ),
        count_by_stage(
            read_table(spark, data_dir, "film_ratings"), ratings_read=row_count
        ),
    ]
    return union_all(stage_dfs)


@entry_point
def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which sources contain each title id, to identify films dropped by the join."""
    films = clean_wiki(read_records(spark, data_dir)).select("imdb_id", "record_pos")
    catalog_counts = (
        typed_catalog(read_table(spark, data_dir, "film_catalog"))
        .groupBy("imdb_id")
        .count()
    )
    found_in = (
        F.when(F.col("record_pos").isNull(), "catalog_only")
        .when(F.col("count").isNull(), "wiki_only")
        .otherwise("both")
    )
    return filter_not_null(
        films.join(catalog_counts, "imdb_id", "full"), ["imdb_id"]
    ).select(
        "imdb_id",
        found_in.alias("found_in"),
        "record_pos",
        F.coalesce("count", F.lit(0)).alias("catalog_rows"),
    )


def _get_catalog_statuses(raw_catalog: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the ``COVERAGE_STATUSES`` index of the furthest stage reached by each catalog id."""
    status_index = {name: F.lit(index) for index, name in enumerate(COVERAGE_STATUSES)}
    is_valid = is_not_adult() & CATALOG_TYPES.is_valid
    unmatched_status = F.when(is_valid, status_index["no_page"]).otherwise(
        status_index["rejected"]
    )
    matched_status = F.when(is_false_match(), status_index["date_conflict"]).otherwise(
        status_index["in_movies"]
    )
    statuses = raw_catalog.select(to_integer(F.col("id")), unmatched_status).union(
        pairs.select("kaggle_id", matched_status)
    )
    return (
        statuses.toDF("movie_id", "place")
        .groupBy("movie_id")
        .agg(F.min("place").alias("place"))
    )


@entry_point
def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rated films missing from the movies table, with the reason and rating counts."""
    ratings = filter_not_null(read_table(spark, data_dir, "film_ratings"), ["movie_id"])
    rating_counts = ratings.groupBy("movie_id").agg(
        F.count("*").alias("rating_rows"), F.count_distinct("user_id").alias("users")
    )
    statuses = _get_catalog_statuses(
        read_table(spark, data_dir, "film_catalog"), read_matches(spark, data_dir)
    )
    reason = F.coalesce(
        F.get(F.lit(list(COVERAGE_STATUSES)), "place"), F.lit("unknown")
    )
    films = rating_counts.join(statuses, "movie_id", "left").withColumn(
        "reason", reason
    )
    return films.where("reason != 'in_movies'").select(
        "movie_id", "reason", "rating_rows", "users"
    )
