"""Streaming ingestion of the wiki page and catalog feeds.

Rows are deduplicated by delivery date and position, never by arrival order, so the stored tables
do not depend on file order or micro-batch boundaries.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.concurrency import together
from reelwright.functions.cells import cell, cell_string
from reelwright.jobs import entry_point
from reelwright.operators.dedup import dedup_keep_first, dedup_keep_last
from reelwright.operators.records import parse_records
from reelwright.plans.catalog.cleaning import build_quarantine_rows, typed_catalog
from reelwright.plans.updates.deliveries import as_first_delivery
from reelwright.plans.wiki.cleaning import clean_wiki, find_malformed_pages
from reelwright.sources.keyed import KeyedTable
from reelwright.sources.tables import read_table
from reelwright.sources.warehouse import Transaction, Warehouse
from reelwright.streaming.feeds import apply_batches, replay_feed

PAGE_ORDER = ("delivered_on", "record_pos")
PAGE_STREAM_QUARANTINE = "page_stream_quarantine"
CATALOG_STREAM_QUARANTINE = "catalog_stream_quarantine"
CATALOG_REPORT_COLUMNS = (
    "id row_pos delivered_on imdb_id title budget revenue runtime popularity vote_count "
    "release_date"
).split()


def _get_earliest_films(rows: DataFrame) -> DataFrame:
    return dedup_keep_first(
        rows, ["imdb_id"], PAGE_ORDER, times_seen=F.sum("times_seen")
    )


def _get_latest_catalog_rows(rows: DataFrame) -> DataFrame:
    return dedup_keep_last(rows, ["id"], ["delivered_on", "row_pos"])


FIRST_FILMS = KeyedTable("first_wiki_films", ("imdb_id",), _get_earliest_films)
CURRENT_CATALOG = KeyedTable("current_catalog", ("id",), _get_latest_catalog_rows)


def _clean_film_batch(records_df: DataFrame) -> DataFrame:
    with_title_df = records_df.withColumn("page_title", cell_string(cell("title")))
    films_df = clean_wiki(with_title_df, order_by=PAGE_ORDER, times_seen=F.count("*"))
    title_col = F.col("page_title").alias("title")
    return films_df.where("imdb_id IS NOT NULL").select(
        "imdb_id",
        "record_pos",
        "delivered_on",
        title_col,
        "box_office",
        "budget",
        "times_seen",
    )


def follow_first_films(stream: DataFrame, warehouse: Warehouse) -> None:
    """Maintain each film's earliest record and occurrence count; quarantine malformed records."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        together(
            warehouse.spark,
            lambda: txn.append(PAGE_STREAM_QUARANTINE, find_malformed_pages(batch_df)),
            lambda: FIRST_FILMS.merge(txn, _clean_film_batch(parse_records(batch_df))),
        )

    apply_batches(stream, warehouse, FIRST_FILMS.name, process_batch)


@entry_point
def stream_first_wiki_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the stream of scraped pages, keeping each film's earliest record."""
    warehouse = Warehouse(spark)
    replay_feed(
        spark, data_dir, "wiki_feed", partial(follow_first_films, warehouse=warehouse)
    )
    return FIRST_FILMS.read(warehouse.snapshot())


def _get_valid_catalog_rows(raw_df: DataFrame) -> DataFrame:
    return typed_catalog(raw_df).where("id IS NOT NULL")


def init_catalog(warehouse: Warehouse, catalog_df: DataFrame) -> None:
    """Load the full catalog's last valid row per film ID. Feed rows always take precedence."""
    with warehouse.change() as txn:
        CURRENT_CATALOG.merge(
            txn, _get_valid_catalog_rows(as_first_delivery(catalog_df))
        )


def follow_catalog(stream: DataFrame, warehouse: Warehouse) -> None:
    """Upsert valid rows by film ID, skip rows flagged as adult, and quarantine invalid rows."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        together(
            warehouse.spark,
            lambda: txn.append(
                CATALOG_STREAM_QUARANTINE, build_quarantine_rows(batch_df)
            ),
            lambda: CURRENT_CATALOG.merge(txn, _get_valid_catalog_rows(batch_df)),
        )

    apply_batches(stream, warehouse, CURRENT_CATALOG.name, process_batch)


@entry_point
def stream_upsert_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed catalog rows into a typed catalog table with one current row per film."""
    warehouse = Warehouse(spark)
    init_catalog(warehouse, read_table(spark, data_dir, "film_catalog"))
    replay_feed(
        spark, data_dir, "catalog_feed", partial(follow_catalog, warehouse=warehouse)
    )
    return CURRENT_CATALOG.read(warehouse.snapshot()).select(*CATALOG_REPORT_COLUMNS)
