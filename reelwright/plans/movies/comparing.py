"""Compare wiki and catalog values for matched films to assess which source is more reliable."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.cells import LIST_SEPARATOR, cell, cell_type, is_non_null
from reelwright.functions.names import extract_quoted_names
from reelwright.jobs import entry_point
from reelwright.operators import profile
from reelwright.operators.columns import stack_cases
from reelwright.operators.compare import (
    find_mismatched_rows,
    grid_cell,
    is_null_or_empty,
)
from reelwright.operators.counts import filter_not_null
from reelwright.plans.catalog.cleaning import typed_catalog
from reelwright.plans.movies.building import (
    MEASURES,
    MeasureColumns,
    is_false_match,
    match_films,
    match_sources,
    read_matches,
)
from reelwright.plans.wiki.cleaning import clean_wiki
from reelwright.rules import LIST_COLUMNS
from reelwright.scratch import materialize
from reelwright.sources.tables import read_records, read_table
from reelwright.sources.warehouse import Warehouse

TITLE_COLUMNS = ("imdb_id", "title_wiki", "title_kaggle")
DATE_COLUMNS = ("release_date_wiki", "release_date_kaggle")


@entry_point
def matched_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the type and completeness of each source's columns for the matched films."""
    return profile.profile_schema(match_sources(spark, data_dir))


@entry_point
def title_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List matched films whose wiki and catalog titles are not an exact match."""
    mismatches = find_mismatched_rows(
        read_matches(spark, data_dir), "title_wiki", "title_kaggle"
    )
    return mismatches.select("row_pos", *TITLE_COLUMNS)


@entry_point
def matched_film_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List matched films with a blank catalog title or no valid scraped release date."""
    gap_checks = {
        "blank_catalog_title": {"applies": is_null_or_empty(F.col("title_kaggle"))},
        "no_wiki_date": {"applies": F.col("release_date_wiki").isNull()},
    }
    output_cols = [*TITLE_COLUMNS, "release_date_kaggle"]
    check_results = stack_cases(
        read_matches(spark, data_dir), "gap", gap_checks, ["row_pos", *output_cols]
    )
    return check_results.where("applies").select("row_pos", "gap", *output_cols)


def _build_grid_columns(
    measure: MeasureColumns, width: int, shown: Column | bool = True
) -> dict[str, Column]:
    return {
        "wiki_cell": grid_cell(F.col(measure.wiki), width),
        "catalog_cell": grid_cell(F.col(measure.catalog), width),
        "shown": F.lit(shown),
    }


def _count_by_grid_cell(
    pairs: DataFrame, label_col: str, grids: dict[str, dict[str, Column]]
) -> DataFrame:
    """Count films per cell of each grid, producing binned scatter plot data for any input size."""
    cells = stack_cases(pairs, label_col, grids).where("shown")
    return cells.groupBy(label_col, "wiki_cell", "catalog_cell").agg(
        F.count("*").alias("films")
    )


@entry_point
def compare_runtime_and_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 2D histograms of scraped versus catalog runtimes and budgets."""
    grids = {
        "runtime": _build_grid_columns(MEASURES["runtime"], width=10),
        "budget": _build_grid_columns(MEASURES["budget"], width=5_000_000),
    }
    return _count_by_grid_cell(read_matches(spark, data_dir), "measure", grids)


@entry_point
def compare_revenues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 2D histograms of box office versus revenue, with a finer one below one billion."""
    under_billion = F.round("box_office", 3) < 1_000_000_000
    grids = {
        "all": _build_grid_columns(MEASURES["revenue"], width=100_000_000),
        "under_billion": _build_grid_columns(
            MEASURES["revenue"], width=10_000_000, shown=under_billion
        ),
    }
    return _count_by_grid_cell(read_matches(spark, data_dir), "grid", grids)


@entry_point
def compare_release_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the two sources' release years to help identify false matches."""
    wiki_date, catalog_date = map(F.col, DATE_COLUMNS)
    return (
        filter_not_null(read_matches(spark, data_dir), DATE_COLUMNS)
        .groupBy(
            F.year(wiki_date).alias("wiki_year"),
            F.year(catalog_date).alias("catalog_year"),
        )
        .agg(
            F.count("*").alias("films"),
            F.count_if(wiki_date == catalog_date).alias("same_day"),
        )
    )


@entry_point
def release_date_conflicts(
    spark: SparkSession, data_dir: str, max_days: int = 730
) -> DataFrame:
    """List pairs whose dates differ by over ``max_days``, flagging those the movies table drops.

    The fixed cutoff dates only detect remakes of old films. This report shows which other pairs a
    date difference threshold would flag.
    """
    pairs = read_matches(spark, data_dir).withColumn(
        "gap_days", F.datediff(*DATE_COLUMNS)
    )
    return pairs.where(F.abs("gap_days") > max_days).select(
        "row_pos",
        *TITLE_COLUMNS,
        *DATE_COLUMNS,
        "gap_days",
        is_false_match().alias("dropped"),
    )


@entry_point
def matched_language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count films by scraped languages, their raw type (string or list) and catalog language."""
    language = cell(LIST_COLUMNS["languages"])
    value_type = F.when(is_non_null(language), cell_type(language)).otherwise("missing")
    films = clean_wiki(read_records(spark, data_dir).withColumn("shape", value_type))
    pairs = match_films(
        films, typed_catalog(read_table(spark, data_dir, "film_catalog"))
    )
    languages = F.array_join("languages_wiki", LIST_SEPARATOR).alias("languages_wiki")
    return pairs.groupBy("shape", languages, "original_language").agg(
        F.count("*").alias("films")
    )


@entry_point
def compare_production_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched films by the number of production companies in each source and in both."""
    wiki, catalog = F.col("wiki"), F.col("catalog")
    company_names = read_matches(spark, data_dir).select(
        F.array_distinct(F.coalesce("production_companies_wiki", F.array())).alias(
            "wiki"
        ),
        F.coalesce(
            extract_quoted_names(F.col("production_companies_kaggle")), F.array()
        ).alias("catalog"),
    )
    return company_names.groupBy(
        F.size(wiki).alias("wiki_companies"),
        F.size(catalog).alias("catalog_companies"),
        F.size(F.array_intersect(wiki, catalog)).alias("shared_companies"),
    ).agg(F.count("*").alias("films"))


@entry_point
def fill_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which source supplied the movies table's values, by measure and decade."""

    def classify_origin(measure: MeasureColumns) -> Column:
        catalog, wiki = map(F.col, measure)
        return (
            F.when(catalog.isNull(), "catalog_null")
            .when(catalog != 0, "catalog")
            .when(wiki.isNull(), "no_fallback")
            .when(wiki == 0, "both_zero")
            .otherwise("wiki")
        )

    year = F.year("release_date_kaggle")
    valid_pairs = read_matches(spark, data_dir).where(~is_false_match())
    valid_pairs = valid_pairs.withColumn(
        "release_decade", (F.floor(year / 10) * 10).cast("int")
    )
    origins = {
        name: {"origin": classify_origin(measure)} for name, measure in MEASURES.items()
    }
    return (
        stack_cases(valid_pairs, "measure", origins, ["release_decade"])
        .groupBy("measure", "release_decade", "origin")
        .agg(F.count("*").alias("films"))
    )


@entry_point
def drop_constant_columns(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the matched films without constant columns and return a per-column report."""
    matched = materialize(match_sources(spark, data_dir), "matches")
    pruned, column_report = profile.profile_field_sparsity(matched)
    with Warehouse(spark, target).change() as txn:
        txn.drop("matched_films")
        # Every column of a single-row table is constant, which leaves nothing to write.
        if pruned.columns:
            txn.create("matched_films", pruned)
    return column_report
