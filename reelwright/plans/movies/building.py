"""Build the movies table by reconciling scraped pages with the catalog."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.jobs import entry_point
from reelwright.operators.columns import fill_sentinel_from, stringify_arrays
from reelwright.operators.joins import join_sources
from reelwright.plans.catalog.cleaning import typed_catalog
from reelwright.plans.wiki.cleaning import clean_wiki
from reelwright.rules import RULES, FilmRules
from reelwright.sources.tables import read_records, read_table
from reelwright.sources.warehouse import Warehouse

MOVIES = "movies"


class MeasureColumns(NamedTuple):
    """Names of the catalog and wiki columns that hold the same measure in a matched pair."""

    catalog: str
    wiki: str


MEASURES = {
    "runtime": MeasureColumns("runtime", "running_time"),
    "budget": MeasureColumns("budget_kaggle", "budget_wiki"),
    "revenue": MeasureColumns("revenue", "box_office"),
}

MATCH_COLUMNS = (
    "row_pos record_pos imdb_id kaggle_id title_wiki title_kaggle running_time runtime "
    "budget_wiki budget_kaggle box_office revenue release_date_wiki release_date_kaggle "
    "languages_wiki original_language production_companies_wiki production_companies_kaggle video"
).split()

# Output columns of the movies table, in order. Consumers depend on the misspelled "cinematograpy".
MOVIE_COLUMNS = (
    "imdb_id kaggle_id title original_title tagline belongs_to_collection wikipedia_url imdb_link "
    "runtime budget revenue release_date popularity vote_average vote_count genres "
    "original_language overview spoken_languages country production_companies "
    "production_countries distributor producers director starring cinematograpy editors writers "
    "composers based_on"
).split()
MOVIE_LISTS = (
    "country distributor producers director starring cinematograpy editors writers composers "
    "based_on"
).split()
OUTPUT_COLUMN_RENAMES = {
    "title_kaggle": "title",
    "budget_kaggle": "budget",
    "release_date_kaggle": "release_date",
    "production_companies_kaggle": "production_companies",
    "url": "wikipedia_url",
    "cinematography": "cinematograpy",
}


def match_films(
    films: DataFrame, catalog: DataFrame, rules: FilmRules = RULES
) -> DataFrame:
    """Join cleaned pages to typed catalog rows on title id. Duplicate catalog ids are preserved."""
    pairs = join_sources(
        films, catalog, "imdb_id", ("_wiki", "_kaggle"), rules.match_missing_ids
    )
    return pairs.withColumnsRenamed({"id": "kaggle_id", "languages": "languages_wiki"})


def is_false_match(rules: FilmRules = RULES) -> Column:
    """Flag pairs whose release dates indicate different films. False if either date is null."""
    if rules.false_match_gap_days is not None:
        gap_days = F.abs(F.datediff("release_date_wiki", "release_date_kaggle"))
        return F.coalesce(gap_days > rules.false_match_gap_days, F.lit(False))
    wiki_after_cutoff = F.col("release_date_wiki") > rules.false_match_page_after
    catalog_before_cutoff = (
        F.col("release_date_kaggle") < rules.false_match_catalog_before
    )
    return F.coalesce(wiki_after_cutoff & catalog_before_cutoff, F.lit(False))


def reconcile(
    pairs: DataFrame, rules: FilmRules = RULES, columns: Sequence[str] = MOVIE_COLUMNS
) -> DataFrame:
    """Drop false matches and merge each remaining pair into a row of the movies table.

    For fields in both sources, the catalog value takes precedence, by default even when null. A
    zero in a catalog measure is a sentinel for "unknown" and falls back to the wiki value.
    """
    valid_pairs = pairs.where(~is_false_match(rules))
    filled = fill_sentinel_from(
        valid_pairs, dict(MEASURES.values()), 0, rules.fill_null_figures
    )
    return filled.withColumnsRenamed(OUTPUT_COLUMN_RENAMES).select(*columns)


def read_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source tables and return matched pairs with all columns from both sides."""
    catalog = typed_catalog(read_table(spark, data_dir, "film_catalog"))
    return match_films(clean_wiki(read_records(spark, data_dir)), catalog)


def read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source tables and return reconciled movies, with credits as arrays."""
    return reconcile(read_matches(spark, data_dir))


@entry_point
def match_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's scraped and catalog values side by side, before reconciliation."""
    return stringify_arrays(read_matches(spark, data_dir).select(*MATCH_COLUMNS))


@entry_point
def build_movies(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Join pages to the catalog, drop false matches, fill zeros and write the movies table."""
    warehouse = Warehouse(spark, target)
    with warehouse.change() as txn:
        txn.replace(MOVIES, read_movies(spark, data_dir))
    return stringify_arrays(warehouse.read(MOVIES))
