"""Record linkage between pages and catalog rows beyond a direct title id match."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.cells import cell, cell_string, has_any_key
from reelwright.functions.names import title_match_key
from reelwright.functions.patterns import is_full_match
from reelwright.jobs import entry_point
from reelwright.operators.components import connected_components
from reelwright.operators.joins import lookup_join, tiled_join
from reelwright.plans.catalog.cleaning import typed_catalog
from reelwright.plans.wiki.cleaning import filter_film_records, title_id
from reelwright.rules import RELEASE_DATE, RULES
from reelwright.scratch import materialize
from reelwright.sources.tables import read_records, read_table


@entry_point
def link_films_by_title(
    spark: SparkSession, data_dir: str, max_year_gap: int = 1
) -> DataFrame:
    """Find candidate catalog matches by title and year for film pages with no valid title id.

    Each page is exploded to one row per candidate year, so the year can be part of the join key.
    This avoids joining same-title films from other decades only to filter them out afterwards.
    """
    is_film = has_any_key(RULES.director_keys) & ~has_any_key(RULES.series_keys)
    pages = read_records(spark, data_dir).where(is_film & title_id().isNull())
    pages = pages.select(
        "record_pos",
        cell_string(cell("title")).alias("title_wiki"),
        RELEASE_DATE.text().alias("date_text"),
    ).select(
        "record_pos",
        "title_wiki",
        title_match_key(F.col("title_wiki")).alias("match_key"),
        F.year(RELEASE_DATE.parse(F.col("date_text"))).alias("page_year"),
    )
    page_year = F.col("page_year")
    candidate_years = F.sequence(page_year - max_year_gap, page_year + max_year_gap)
    pages = pages.where("match_key != ''").withColumn(
        "year", F.explode(candidate_years)
    )
    candidates = typed_catalog(read_table(spark, data_dir, "film_catalog")).select(
        "row_pos",
        "imdb_id",
        F.col("title").alias("title_kaggle"),
        title_match_key(F.col("title")).alias("match_key"),
        F.year("release_date").alias("year"),
    )
    year_gap = (page_year - F.col("year")).alias("year_gap")
    pages = materialize(pages, "pages")
    candidates = materialize(candidates, "titles")
    return tiled_join(pages, candidates, ["match_key", "year"]).select(
        "record_pos", "row_pos", "imdb_id", "title_wiki", "title_kaggle", year_gap
    )


def _build_cluster_members(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Union pages and catalog rows, each with its title id and source-specific ``own_id``."""
    wiki_members = filter_film_records(records).select(
        F.lit("wiki"),
        "record_pos",
        "imdb_id",
        F.concat(F.lit("url "), cell_string(cell("url"))),
    )
    imdb_id = F.col("imdb_id")
    catalog_members = catalog.select(
        F.lit("catalog"),
        "row_pos",
        F.when(is_full_match(imdb_id, RULES.title_id), imdb_id),
        F.concat(F.lit("id "), F.col("id").cast("string")),
    )
    return wiki_members.union(catalog_members).toDF(
        "source_name", "file_pos", "title_id", "own_id"
    )


def _with_cluster(members: DataFrame) -> DataFrame:
    """Assign a cluster id to each member.

    Most ``own_id`` values map to a single title id and add no edges. Each is therefore replaced by
    its minimum title id, and only title ids linked this way are passed to the iterative connected
    components algorithm.
    """
    min_title_ids = members.groupBy("own_id").agg(F.min("title_id").alias("hub"))
    members = materialize(
        lookup_join(members, min_title_ids, ["own_id"], "left"), "members"
    )
    components = connected_components(members, "title_id", "hub")
    members = members.withColumn("node", F.coalesce("title_id", "hub"))
    singleton_id = F.concat_ws(" ", "source_name", "file_pos")
    # Spark only eliminates a join with an empty side after the shuffle, which leaves a skewed node
    # in a single task. Including all nodes in the lookup ensures it is never empty.
    node_lookup = members.select("node").distinct().join(components, "node", "left")
    return lookup_join(members, node_lookup, ["node"], "left").withColumn(
        "cluster", F.coalesce("component", "node", "own_id", singleton_id)
    )


@entry_point
def film_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pages and catalog rows that are transitively linked by shared identifiers.

    A cluster with multiple ``title_ids`` indicates incorrect links. The cluster leader is its first
    member, ordered by source (catalog rows before pages) and then by file position.
    """
    catalog = typed_catalog(read_table(spark, data_dir, "film_catalog"))
    members = materialize(
        _build_cluster_members(read_records(spark, data_dir), catalog), "members"
    )
    members = _with_cluster(members)
    clusters = members.groupBy("cluster").agg(
        F.min(F.struct("source_name", "file_pos")).alias("leader"),
        F.count("*").alias("members"),
        F.count_distinct("title_id").alias("title_ids"),
    )
    return lookup_join(members, clusters, ["cluster"]).select(
        "source_name",
        "file_pos",
        F.col("leader.source_name").alias("leader_source"),
        F.col("leader.file_pos").alias("leader_pos"),
        "members",
        "title_ids",
    )
