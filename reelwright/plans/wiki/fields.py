"""Profile and normalize the keys of scraped records, and select which ones become columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.cells import (
    FIELDS,
    cell,
    cell_type,
    cell_string,
    flatten_text,
    is_non_null,
)
from reelwright.jobs import entry_point
from reelwright.operators import records as record_ops
from reelwright.operators.counts import value_counts
from reelwright.operators.dedup import dedup_keep_first
from reelwright.operators.ordering import with_frequency_rank, with_running_total
from reelwright.operators.profile import sparse_fields
from reelwright.plans.wiki.cleaning import filter_film_records
from reelwright.rules import RULES, FilmRules
from reelwright.scratch import (
    materialize,
    materialize_with_metrics,
    create_small_dataframe,
)
from reelwright.sources.tables import read_records
from reelwright.sources.warehouse import Transaction, Warehouse


@entry_point
def wiki_key_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every key in the scraped records, with its frequency and value types."""
    keys = record_ops.profile_keys(read_records(spark, data_dir), "record_pos")
    sort_no = (F.col("weight_before") + 1).alias("sort_no")
    return with_running_total(keys, "field", F.lit(1)).select(
        "field", sort_no, *keys.columns[1:]
    )


@entry_point
def records_with_field(
    spark: SparkSession, data_dir: str, field: str = "Arabic"
) -> DataFrame:
    """Return the pages with a non-null value for ``field``, to help inspect rare keys."""
    return (
        read_records(spark, data_dir)
        .where(is_non_null(cell(field)))
        .select(
            "record_pos",
            flatten_text(cell("url")).alias("url"),
            flatten_text(cell(field)).alias("shown_value"),
        )
    )


@entry_point
def wiki_field_values(
    spark: SparkSession, data_dir: str, field: str = "McCune–Reischauer"
) -> DataFrame:
    """Count the values of one key, serialized as JSON to distinguish arrays from strings."""
    value = cell(field)
    records = read_records(spark, data_dir).where(value.isNotNull())
    return value_counts(
        records.select(F.to_json(value).alias("json_value")), "json_value"
    )


@entry_point
def wiki_title_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and distinct URLs per title, to detect rescrapes and films sharing a title."""
    pages = read_records(spark, data_dir).select(
        cell_string(cell("title")).alias("title"), cell_string(cell("url")).alias("url")
    )
    url_counts = pages.where(F.col("title").isNotNull()).groupBy("title", "url").count()
    title_counts = url_counts.groupBy("title").agg(
        F.sum("count").alias("records"), F.count("url").alias("urls")
    )
    return with_frequency_rank(title_counts, "records")


@entry_point
def fold_alternate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each record's titles in other languages and scripts, one row per title."""
    records = read_records(spark, data_dir)
    nested = record_ops.nest_keys_in_map(
        records, RULES.alternate_title_keys, "alt_titles"
    )
    nested = nested.select(
        "record_pos", "alt_titles", F.size(FIELDS).alias("other_keys")
    )
    return nested.select(
        "*", F.explode("alt_titles").alias("title_key", "cell")
    ).select(
        "record_pos",
        "title_key",
        flatten_text(F.col("cell")).alias("alt_title"),
        "other_keys",
    )


@entry_point
def merge_key_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which alias populates each canonical key of a record, and how many it overwrote."""
    records = read_records(spark, data_dir)
    return record_ops.explain_alias_merges(
        records, RULES.aliases, ["record_pos"]
    ).select(
        "record_pos",
        "target_key",
        "source_key",
        flatten_text(F.col("cell")).alias("shown_value"),
        "overwritten",
    )


def store_wide_table(
    txn: Transaction, table: str, records: DataFrame, keys: Sequence[str]
) -> dict[str, str]:
    """Write a table with one column per key, and the key-to-column map to ``<table>_columns``."""
    column_names = record_ops.build_column_names(keys, reserved=["record_pos"])
    txn.replace(table, record_ops.pivot_records(records, column_names, ["record_pos"]))
    mapping_df = create_small_dataframe(
        records.sparkSession, column_names.items(), "field string, column_name string"
    )
    txn.replace(f"{table}_columns", mapping_df)
    return column_names


@entry_point
def tabulate_wiki_records(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the records as a wide table with one column per key, and return its non-null cells."""
    records = read_records(spark, data_dir)
    warehouse = Warehouse(spark, target)
    keys = record_ops.list_keys_by_frequency(records)
    with warehouse.change() as txn:
        column_names = store_wide_table(
            txn, "wiki_wide", record_ops.normalize_json_nulls(records), keys
        )
    cells = record_ops.unpivot_fields(
        warehouse.read("wiki_wide"), column_names, ["record_pos"]
    )
    value = F.col("cell")
    return cells.select(
        "record_pos",
        "field",
        cell_type(value).alias("shape"),
        flatten_text(value).alias("shown_value"),
    )


def normalize_film_records(records: DataFrame, rules: FilmRules = RULES) -> DataFrame:
    """Nest alternate titles in ``alt_titles``, merge key aliases and add an ``imdb_id`` field."""
    nested = record_ops.nest_keys_in_map(
        records, rules.alternate_title_keys, "alt_titles"
    )
    derived_fields = {
        "alt_titles": F.coalesce(F.to_variant_object("alt_titles"), cell("alt_titles")),
        "imdb_id": F.coalesce(
            F.col("imdb_id").cast("variant"), F.parse_json(F.lit("null"))
        ),
    }
    merged = record_ops.merge_key_aliases(nested, rules.aliases)
    return record_ops.update_fields(merged, derived_fields).drop("alt_titles")


@entry_point
def drop_sparse_columns(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the film records without mostly null fields, and return a per-field report."""
    pages = normalize_film_records(
        filter_film_records(read_records(spark, data_dir)).drop("record")
    )
    films = dedup_keep_first(
        record_ops.normalize_json_nulls(pages), ["imdb_id"], ["record_pos"]
    )
    films, metrics = materialize_with_metrics(films, "films", rows=F.count("*"))
    report = materialize(
        sparse_fields(films, metrics["rows"], RULES.max_null_percent), "fields"
    )
    # Safe to collect: at most a small multiple of the average record's key count can be kept.
    dense_fields = [row.field for row in report.where("kept").select("field").collect()]
    with Warehouse(spark, target).change() as txn:
        store_wide_table(txn, "wiki_dense", films, sorted(dense_fields))
    return report
