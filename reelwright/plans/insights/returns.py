"""Financial returns and audience metrics by film, genre and credited person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.names import extract_single_quoted_names
from reelwright.jobs import entry_point
from reelwright.operators.columns import stack_cases
from reelwright.operators.joins import lookup_join
from reelwright.operators.statistics import compute_exact_quantiles
from reelwright.plans.movies.building import read_movies
from reelwright.plans.ratings.counts import mean_rating, compute_rating_totals
from reelwright.scratch import materialize
from reelwright.sources.tables import read_table

LOW_BUDGET_THRESHOLD = 10_000_000
CREDIT_COLUMNS = ("director", "writers", "starring")


def _return_multiple() -> Column:
    revenue = F.col("revenue")
    return F.when(revenue > 0, F.try_divide(revenue, "budget")).alias("return_multiple")


@entry_point
def low_budget_hits(
    spark: SparkSession,
    data_dir: str,
    max_budget: int = LOW_BUDGET_THRESHOLD,
    min_ratings: int = 20,
    min_high_percent: int = 40,
) -> DataFrame:
    """Find low-budget films that meet the minimum rating count and share of 4+ star ratings."""
    rating_count = F.col("rating_count")
    highly_rated = compute_rating_totals(
        read_table(spark, data_dir, "film_ratings")
    ).where(
        (rating_count >= min_ratings)
        & (F.col("high_ratings") * 100 >= rating_count * min_high_percent)
    )
    budget = F.col("budget")
    low_budget_films = read_movies(spark, data_dir).where(
        (budget > 0) & (budget <= max_budget)
    )
    return lookup_join(low_budget_films, highly_rated, ["kaggle_id"]).select(
        "imdb_id",
        "kaggle_id",
        "title",
        "budget",
        "revenue",
        "rating_count",
        "high_ratings",
        mean_rating(),
        _return_multiple(),
    )


@entry_point
def genre_returns(
    spark: SparkSession, data_dir: str, max_budget: int = LOW_BUDGET_THRESHOLD
) -> DataFrame:
    """Compare the popularity and median return of low-budget and other films in each genre."""
    budget_band = F.when(F.col("budget") <= max_budget, "low").otherwise("high")
    films = read_movies(spark, data_dir).where("budget > 0")
    films = films.select(
        F.explode(extract_single_quoted_names(F.col("genres"))).alias("genre"),
        budget_band.alias("budget_band"),
        "popularity",
        _return_multiple(),
    )
    films = materialize(films, "genres")
    group_cols = ["genre", "budget_band"]
    means = films.groupBy(*group_cols).agg(
        F.count("*").alias("films"), F.avg("popularity").alias("mean_popularity")
    )
    medians = compute_exact_quantiles(
        films, "return_multiple", {"median_multiple": 0.5}, group_cols
    )
    return means.join(medians, group_cols, "left")


@entry_point
def credit_track_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate film counts, revenue and audience ratings for each director, writer and actor.

    Each film counts once per person and credit, even if the name or catalog row is duplicated.
    """
    movies = read_movies(spark, data_dir).where("kaggle_id IS NOT NULL")
    movies = materialize(
        movies.select("kaggle_id", "revenue", *CREDIT_COLUMNS), "credits"
    )
    rating_totals = compute_rating_totals(read_table(spark, data_dir, "film_ratings"))
    film_stats = movies.groupBy("kaggle_id").agg(F.max("revenue").alias("revenue"))
    film_stats = film_stats.join(rating_totals, "kaggle_id", "left")

    credit_cases = {credit: {"people": F.col(credit)} for credit in CREDIT_COLUMNS}
    film_credits = (
        stack_cases(movies, "credit", credit_cases, ["kaggle_id"])
        .select("kaggle_id", "credit", F.explode("people").alias("person"))
        .where("person != ''")
        .distinct()
    )
    grouped_credits = lookup_join(film_credits, film_stats, ["kaggle_id"]).groupBy(
        "credit", "person"
    )
    person_stats = grouped_credits.agg(
        F.count("*").alias("films"),
        F.sum("revenue").alias("total_revenue"),
        F.coalesce(F.sum("rating_count"), F.lit(0)).alias("rating_count"),
        F.sum("rating_sum").alias("rating_sum"),
    )
    return person_stats.select("*", mean_rating()).drop("rating_sum")
