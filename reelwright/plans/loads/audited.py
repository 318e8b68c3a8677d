"""Daily refresh with schema drift detection, rating counts and row count reconciliation."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.concurrency import together
from reelwright.errors import RowCountError
from reelwright.functions.cells import FIELDS
from reelwright.jobs import entry_point
from reelwright.operators.columns import column
from reelwright.operators.joins import lookup_join
from reelwright.operators.records import (
    parse_records,
    detect_schema_drift,
    count_field_shapes,
)
from reelwright.plans.catalog.cleaning import CATALOG_TYPES, is_not_adult, typed_catalog
from reelwright.plans.loads.refresh import (
    FEED_TABLES,
    RATINGS,
    SOURCE_TABLES,
    Sources,
    refresh,
)
from reelwright.plans.movies.building import MOVIE_COLUMNS, MOVIES, is_false_match
from reelwright.plans.movies.enriching import MOVIES_WITH_RATINGS, with_rating_counts
from reelwright.plans.wiki.cleaning import clean_wiki, find_malformed_pages, why_no_film
from reelwright.rules import RULES, FilmRules
from reelwright.scratch import (
    materialize,
    materialize_with_metrics,
    create_small_dataframe,
)
from reelwright.sources.audit import TableLoad
from reelwright.sources.database import Database, DatabaseChange
from reelwright.sources.warehouse import Transaction, Warehouse

SOURCE_AUDIT = "source_audit"
PAGE_QUARANTINE = "page_quarantine"
PAGE_SHAPES = "page_shapes"
PAGE_DRIFT = "page_drift"
RUNS_METADATA_KEY = "audited_runs"
SOURCE_AUDIT_SCHEMA = (
    "run_no int, source_name string, rows_read bigint, quarantined bigint, filtered bigint, "
    "unmatched bigint, published bigint, counted_ratings bigint, drift_findings bigint"
)

AnyTransaction = Transaction | DatabaseChange


class SourceRowCounts(NamedTuple):
    """Row counts by outcome for one source. Each count is computed independently."""

    rows_read: int
    quarantined: int
    filtered: int
    unmatched: int
    published: int


def _count_pages(pages: DataFrame, rules: FilmRules) -> tuple[int, int]:
    """Return the total page count and the number of parseable non-film pages."""
    is_non_film = F.isnotnull(FIELDS) & why_no_film(rules).isNotNull()
    return parse_records(pages).agg(F.count("*"), F.count_if(is_non_film)).first()


def _count_catalog_rows(catalog: DataFrame) -> tuple[int, int, int]:
    """Count total rows, invalid rows and rows excluded by the adult flag."""
    passes_adult_filter = F.coalesce(is_not_adult(), F.lit(False))
    is_invalid = passes_adult_filter & ~CATALOG_TYPES.is_valid
    return catalog.agg(
        F.count("*"), F.count_if(is_invalid), F.count_if(~passes_adult_filter)
    ).first()


def _count_duplicates_and_unmatched(
    sources: Sources, rules: FilmRules
) -> tuple[int, int, int]:
    """Count duplicate film pages, and the cleaned pages and catalog rows with no valid match."""
    films = clean_wiki(
        parse_records(sources.pages), rules, sources.page_order, pages=F.count("*")
    )
    films, metrics = materialize_with_metrics(
        films.select(
            "imdb_id", F.col("release_date").alias("release_date_wiki"), "pages"
        ),
        "films",
        repeats=F.sum(F.col("pages") - 1),
    )
    catalog = typed_catalog(sources.catalog).withColumnRenamed(
        "release_date", "release_date_kaggle"
    )
    is_matched = (F.isnotnull("pages") & ~is_false_match(rules)).alias("matched")
    catalog = lookup_join(catalog, films, ["imdb_id"], "left", rules.match_missing_ids)
    catalog = materialize(catalog.select("imdb_id", is_matched), "matches")
    matched_ids = catalog.where("matched").select("imdb_id").distinct()
    unmatched_ids = films.select("imdb_id").subtract(matched_ids)
    return (
        metrics["repeats"] or 0,
        unmatched_ids.count(),
        catalog.where("NOT matched").count(),
    )


def _count_movie_pages_and_rows(movies: DataFrame) -> tuple[int, int]:
    """Count distinct source pages (a null title id counts as one) and total rows in ``movies``."""
    return movies.agg(F.count_distinct(F.array("imdb_id")), F.count("*")).first()


def _compute_source_row_counts(
    txn: AnyTransaction, sources: Sources, rules: FilmRules
) -> dict[str, SourceRowCounts]:
    """Count excluded rows from the sources and published rows from the staged tables."""
    txn.replace(PAGE_QUARANTINE, find_malformed_pages(sources.pages))
    (
        (total_pages, non_films),
        catalog_counts,
        (duplicates, unmatched_pages, unmatched_rows),
        (movie_pages, movie_rows),
        ratings_read,
    ) = together(
        txn.spark,
        lambda: _count_pages(sources.pages, rules),
        lambda: _count_catalog_rows(sources.catalog),
        lambda: _count_duplicates_and_unmatched(sources, rules),
        lambda: _count_movie_pages_and_rows(txn.read(MOVIES)),
        sources.ratings.count,
    )
    quarantined, ratings_stored = (
        load.rows_stored for load in txn.audit([PAGE_QUARANTINE, RATINGS])
    )
    return {
        "wiki": SourceRowCounts(
            total_pages,
            quarantined,
            non_films + duplicates,
            unmatched_pages,
            movie_pages,
        ),
        "catalog": SourceRowCounts(*catalog_counts, unmatched_rows, movie_rows),
        "ratings": SourceRowCounts(ratings_read, 0, 0, 0, ratings_stored),
    }


def _record_drift(txn: AnyTransaction, pages: DataFrame, run_number: int) -> int | None:
    """Record schema drift since the last run. Return the finding count, or None on a first run."""
    shapes = count_field_shapes(parse_records(pages)).withColumn(
        "run_no", F.lit(run_number)
    )
    drift_count = None
    if txn.exists(PAGE_SHAPES):
        drift = detect_schema_drift(
            materialize(txn.read(PAGE_SHAPES), "shapes"), shapes, "run_no"
        )
        txn.append(PAGE_DRIFT, drift)
        drift_count = txn.audit([PAGE_DRIFT])[0].rows_stored
    txn.replace(PAGE_SHAPES, shapes)
    return drift_count


def _record_rating_counts(txn: AnyTransaction, ratings: DataFrame) -> int:
    """Write the movies with their rating counts and return the sum of all stored counts."""
    txn.replace(MOVIES_WITH_RATINGS, with_rating_counts(txn.read(MOVIES), ratings))
    counts = txn.read(MOVIES_WITH_RATINGS).drop(*MOVIE_COLUMNS)
    count_array = F.array(*map(column, counts.columns)).cast("array<bigint>")
    return (
        counts.select(F.explode(count_array).alias("cell"))
        .agg(F.sum("cell"))
        .first()[0]
        or 0
    )


def refresh_audited(
    sources: Sources,
    target: Warehouse | Database,
    rules: FilmRules = RULES,
    **options: object,
) -> list[TableLoad]:
    """Run :func:`refresh` with ``options`` and publish audit tables in the same transaction.

    ``movies_with_ratings`` and ``page_quarantine`` are overwritten. Keys and shapes added or
    removed since the previous run are appended to ``page_drift``; drift never fails a run. One row
    per source is appended to ``source_audit``. Unless every source row is quarantined, filtered,
    unmatched or published, :class:`RowCountError` is raised and nothing is published.
    """

    def run_audit(txn: AnyTransaction) -> None:
        run_number = txn.note(RUNS_METADATA_KEY, 0) + 1
        counts_by_source, rating_count, drift_count = together(
            target.spark,
            lambda: _compute_source_row_counts(txn, sources, rules),
            lambda: _record_rating_counts(txn, sources.ratings),
            lambda: _record_drift(txn, sources.pages, run_number),
        )
        for name, counts in counts_by_source.items():
            if counts.rows_read != sum(counts[1:]):
                raise RowCountError(f"the {name} rows do not add up: {counts}")
        extra_metrics = {
            "wiki": (None, drift_count),
            "catalog": (None, None),
            "ratings": (rating_count, None),
        }
        audit_rows = [
            (run_number, name, *counts, *extra_metrics[name])
            for name, counts in counts_by_source.items()
        ]
        txn.append(
            SOURCE_AUDIT,
            create_small_dataframe(target.spark, audit_rows, SOURCE_AUDIT_SCHEMA),
        )
        txn.set_note(RUNS_METADATA_KEY, run_number)

    return refresh(sources, target, rules, before_publishing=run_audit, **options)


@entry_point
def audited_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Refresh from the full sources and then from the feeds, reconciling row counts for both."""
    warehouse = Warehouse(spark, target)
    for tables in (SOURCE_TABLES, FEED_TABLES):
        refresh_audited(Sources.from_tables(spark, data_dir, tables), warehouse)
    return warehouse.read(SOURCE_AUDIT)
