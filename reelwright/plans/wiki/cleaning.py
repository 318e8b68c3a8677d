"""Clean semi-structured scraped records into one typed row per film."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.cells import (
    FIELDS,
    cell,
    cell_items,
    cell_string,
    flatten_text,
    has_any_key,
)
from reelwright.functions.expressions import built_once
from reelwright.functions.patterns import extract_key
from reelwright.jobs import entry_point
from reelwright.operators.columns import (
    compact_partitions,
    stringify_arrays,
    alias_columns,
)
from reelwright.operators.dedup import dedup_keep_first
from reelwright.operators.joins import lookup_join
from reelwright.operators.records import parse_records
from reelwright.rules import LIST_COLUMNS, RULES, TEXT_COLUMNS, FilmRules
from reelwright.scratch import materialize
from reelwright.sources.tables import read_records
from reelwright.sources.warehouse import Warehouse

WIKI_FILMS = "wiki_films"


@built_once
def title_id(rules: FilmRules = RULES) -> Column:
    """Return the title id in the record's link, truncated to the pattern's length, or null."""
    return extract_key(cell_string(cell(rules.link_key)), rules.title_id)


@built_once
def why_no_film(rules: FilmRules = RULES) -> Column:
    """Return the first rejection reason for a record, or null if it is a film page."""
    return (
        F.when(~has_any_key(rules.director_keys), "no_director")
        .when(~has_any_key([rules.link_key]), "no_link")
        .when(has_any_key(rules.series_keys), "series")
    )


@built_once
def _page_columns(rules: FilmRules) -> list[Column]:
    return alias_columns(
        {field.column: field.text() for field in rules.free_text}
        | {
            name: flatten_text(rules.unified_cell(key))
            for name, key in TEXT_COLUMNS.items()
        }
        | {
            name: cell_items(rules.unified_cell(key))
            for name, key in LIST_COLUMNS.items()
        }
    )


@built_once
def _parsed_columns(rules: FilmRules) -> dict[str, Column]:
    return {field.column: field.parse(F.col(field.column)) for field in rules.free_text}


def filter_film_records(records: DataFrame, rules: FilmRules = RULES) -> DataFrame:
    """Keep film records, including duplicates, and add their ``imdb_id``."""
    return records.where(why_no_film(rules).isNull()).withColumn(
        "imdb_id", title_id(rules)
    )


def find_malformed_pages(pages: DataFrame) -> DataFrame:
    """Return raw rows whose ``record`` is not a JSON object, with a ``problem`` for quarantine."""
    malformed = parse_records(pages).where(F.isnull(FIELDS))
    malformed = malformed.withColumn("record", F.col("record").cast("string"))
    return compact_partitions(
        malformed.select(*pages.columns, F.lit("no_json_object").alias("problem"))
    )


def clean_wiki(
    records: DataFrame,
    rules: FilmRules = RULES,
    order_by: Sequence[str] = ("record_pos",),
    per: Sequence[str] = (),
    **agg_exprs: Column,
) -> DataFrame:
    """Return the first film record per ``imdb_id`` as a typed row, with credits as arrays.

    Pages without an id are treated as one film. If ``per`` is given, records are deduplicated
    within each group (e.g. a delivery). ``agg_exprs`` are computed over all film records for an id.
    All columns of ``records`` except the record itself are passed through.
    """
    keep_cols = [name for name in records.columns if name not in ("record", FIELDS)]
    pages = filter_film_records(records, rules).select(
        *keep_cols, "imdb_id", *_page_columns(rules)
    )
    deduped = dedup_keep_first(pages, [*per, "imdb_id"], order_by, **agg_exprs)
    return deduped.withColumns(_parsed_columns(rules)).select(
        *pages.columns, *agg_exprs
    )


@entry_point
def clean_wiki_films(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write one typed row per scraped film, with canonical field names and parsed free text."""
    warehouse = Warehouse(spark, target)
    with warehouse.change() as txn:
        txn.replace(WIKI_FILMS, clean_wiki(read_records(spark, data_dir)))
    return stringify_arrays(warehouse.read(WIKI_FILMS))


@entry_point
def wiki_record_fates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether cleaning keeps each scraped record, and the reason if it is dropped.

    For film records, ``kept_pos`` is the position of the record kept for the same title id.
    """
    records = read_records(spark, data_dir).select(
        "record_pos", title_id().alias("imdb_id"), why_no_film().alias("rejection")
    )
    # Films without an id count as duplicates of each other, so give them one non-null join key.
    join_key = F.when(F.col("rejection").isNull(), F.coalesce("imdb_id", F.lit("")))
    records = materialize(records, "fates").withColumn("film", join_key)
    first_positions = records.groupBy("film").agg(F.min("record_pos").alias("kept_pos"))
    status = F.when(F.col("record_pos") == F.col("kept_pos"), "kept").otherwise(
        "repeat"
    )
    return lookup_join(records, first_positions, ["film"], "left").select(
        "record_pos",
        "imdb_id",
        F.coalesce("rejection", status).alias("fate"),
        "kept_pos",
    )


@entry_point
def cut_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct films whose keys collide because title ids are truncated to seven digits."""
    full_id = extract_key(cell_string(cell(RULES.link_key)), RULES.title_id + r"\d*")
    films = filter_film_records(read_records(spark, data_dir)).where(
        "imdb_id IS NOT NULL"
    )
    by_full_id = films.groupBy("imdb_id", full_id.alias("full_id")).agg(
        F.count("*").alias("records"), F.min("record_pos").alias("first_pos")
    )
    # Duplicates are already aggregated, so collect_list holds only the distinct ids for each key.
    by_imdb_id = by_full_id.groupBy("imdb_id").agg(
        F.sort_array(F.collect_list("full_id")).alias("full_ids"),
        F.min_by("full_id", "first_pos").alias("kept_full_id"),
        (F.sum("records") - F.min_by("records", "first_pos")).alias("lost_records"),
    )
    return stringify_arrays(by_imdb_id.where("lost_records > 0"))
