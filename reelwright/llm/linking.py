"""Cluster buckets of candidate texts into connected components without an all-pairs comparison.

Buckets are split into size bands and then into bounded-size tiles, where a bitmap filter prunes most
pairs. Only a few remaining candidates per component are verified at a time, because one edge between
two components makes all others between them redundant. A bucket stays unresolved while it has an
unchecked pair from different components, and the candidate limit grows with each pass. No required
edge is missed, and a group of n near-duplicates costs about n verifications.

``label`` is a member's current component, and ``labels`` is its bucket's last distinct label count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.llm.tiles import JaccardThreshold, compare_tiles
from reelwright.operators.components import connected_components
from reelwright.operators.joins import lookup_join
from reelwright.scratch import (
    materialize,
    materialize_with_metrics,
    create_small_dataframe,
)

POSTING_SCHEMA = "bucket bigint, item bigint, size bigint, core boolean"
TILE_ROWS = 128
# A pass verifies all its candidate pairs at once if there are at most this many per item.
PAIRS_PER_ITEM = 2
CANDIDATE_LIMIT_GROWTH = 64
UNLIMITED_CANDIDATES = 2**62

TextLookup = Callable[[DataFrame], DataFrame]


def _deduplicate_buckets(postings: DataFrame) -> DataFrame:
    """Deduplicate buckets with identical members, since near-duplicates share many buckets."""
    member_hash = F.xxhash64("item", "size", "core")
    aggregates = [
        F.min("item").alias("first"),
        F.max("core").alias("has_core"),
        F.sum(F.shiftright(member_hash, 32)).alias("high"),
        F.sum(member_hash % 2**32).alias("low"),
    ]
    buckets = postings.groupBy("bucket").agg(*aggregates).where("has_core")
    unique_buckets = buckets.groupBy("first", "high", "low").agg(
        F.min("bucket").alias("bucket")
    )
    return lookup_join(
        postings, unique_buckets.select("bucket"), ["bucket"], "left_semi"
    )


def _split_buckets_by_size(
    postings: DataFrame, similarity: JaccardThreshold
) -> DataFrame:
    """Split buckets into size bands, replicating each set one band down to match smaller sets."""
    band = F.floor(F.log(101 / similarity.percent, "size"))
    replicated = postings.withColumn("below", F.explode(F.lit([0, 1])))
    return replicated.select(
        F.xxhash64("bucket", band - F.col("below")).alias("bucket"),
        "item",
        "size",
        (F.col("core") & (F.col("below") == 0)).alias("core"),
        F.col("item").alias("label"),
        F.lit(None).cast("long").alias("labels"),
    )


def _init_bucket_members(
    postings: DataFrame, similarity: JaccardThreshold
) -> DataFrame:
    members = _deduplicate_buckets(materialize(postings, "postings")).distinct()
    return materialize(_split_buckets_by_size(members, similarity), "members")


def _get_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets with multiple labels, plus each bucket's tile grid dimensions.

    Every relevant pair has a core member and a member outside ``main_label``. The grid compares the
    smaller of these two groups (``down``) with all members (``across``). A large bucket is
    ``partial`` while its label count keeps halving, meaning only its diagonal tiles are compared.
    """
    label_counts = members.groupBy("bucket", "label").agg(
        F.count("*").alias("rows"),
        F.count_if("core").alias("cores"),
        F.max("labels").alias("last"),
    )
    n_core = F.sum("cores")
    n_non_main = F.sum("rows") - F.max("rows")
    is_converging = F.coalesce(2 * F.count("*") <= F.max("last"), F.lit(True))
    buckets = label_counts.groupBy("bucket").agg(
        F.count("*").alias("labels"),
        F.min_by("label", F.struct(-F.col("rows"), "label")).alias("main_label"),
        (n_core < n_non_main).alias("by_core"),
        F.ceil(F.least(n_core, n_non_main) / TILE_ROWS).alias("down"),
        F.ceil(F.sum("rows") / TILE_ROWS).alias("across"),
        ((F.least(n_core, n_non_main) > TILE_ROWS) & is_converging).alias("partial"),
    )
    return lookup_join(
        members.drop("labels"), buckets.where("labels > 1 AND down > 0"), ["bucket"]
    )


def _build_tiles(members: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Build one row per tile, with about ``TILE_ROWS`` members per side, rehashed on each pass."""
    member_hash = F.xxhash64("bucket", "item", "labels")
    row = F.pmod(F.xxhash64(member_hash), "down")
    column = F.pmod(member_hash, "across")
    is_main = F.col("label") == F.col("main_label")
    is_partial = F.col("partial")
    is_row_member = F.when(F.col("by_core"), F.col("core")).otherwise(~is_main)

    def tile_key(row_index: Column, column_index: Column) -> Column:
        return F.struct(row_index.alias("row"), column_index.alias("column"))

    def map_axis(size_col: str, make_key: Callable[[Column], Column]) -> Column:
        return F.transform(F.sequence(F.lit(0), F.col(size_col) - 1), make_key)

    column_keys = map_axis("down", lambda i: tile_key(i, column))
    row_keys = map_axis("across", lambda i: tile_key(row, i))
    keys = F.when(is_partial, F.array(tile_key(column, column))).when(
        ~is_row_member, column_keys
    )
    joined = lookup_join(
        members, bitmaps.select("item", "size", "bitmap"), ["item", "size"]
    )
    exploded = joined.select(
        "*", F.inline(keys.otherwise(F.array_union(column_keys, row_keys)))
    )
    member = F.struct(
        *("item", "label", "size", "core", "bitmap"),
        is_main.alias("main"),
        is_row_member.alias("down"),
        (is_row_member & (is_partial | (F.col("row") == row))).alias("left"),
        (F.col("column") == column).alias("right"),
    )
    return exploded.groupBy("bucket", "row", "column").agg(
        F.collect_list(member).alias("members")
    )


def _generate_candidate_pairs(
    tiles: DataFrame, similarity: JaccardThreshold, limit: int
) -> DataFrame:
    schema = "bucket long, label long, item long, partner long, distance double, has_more boolean"
    return tiles.mapInArrow(
        partial(compare_tiles, similarity=similarity, limit=limit), schema
    )


def _prioritize_pairs(pairs: DataFrame, limit: int) -> DataFrame:
    """Mark about ``limit`` pairs per label as ``due``, always including the closest pair."""
    pair = F.struct("distance", "partner", "item")
    label_stats = pairs.groupBy("label").agg(
        F.min(pair).alias("closest"), F.approx_count_distinct(pair).alias("pairs")
    )
    is_sampled = F.pmod(F.xxhash64("item", "partner"), "pairs") < limit - 1
    is_due = (pair == F.col("closest")) | is_sampled
    flags = {"due": is_due, "has_more": ~is_due | F.col("has_more")}
    return (
        lookup_join(pairs, label_stats, ["label"])
        .withColumns(flags)
        .drop("closest", "pairs")
    )


def _schedule_pairs(
    pairs: DataFrame, limit: int, budget: int
) -> tuple[DataFrame, bool]:
    """Mark pairs as ``due`` (all of them if within budget) and report whether any are deferred."""
    n_pairs = F.approx_count_distinct(F.struct("item", "partner"))
    pairs, metrics = materialize_with_metrics(
        pairs, "pairs", pairs=n_pairs, more=F.count_if("has_more")
    )
    if metrics["pairs"] <= budget:
        return pairs.withColumn("due", F.lit(True)), metrics["more"] > 0
    return materialize(_prioritize_pairs(pairs, limit), "pairs"), True


def _verified(
    pairs: DataFrame, texts_of: TextLookup, similarity: JaccardThreshold
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_similar = similarity.holds(batch["text"], batch["partner_text"])
            yield batch.select(["item", "partner"]).filter(is_similar)

    texts = texts_of(pairs.select(F.explode(F.array("item", "partner")).alias("item")))
    pairs = lookup_join(pairs.select("item", "partner").distinct(), texts, ["item"])
    pairs = lookup_join(pairs, texts.toDF("partner", "partner_text"), ["partner"])
    return pairs.mapInArrow(verify, "item bigint, partner bigint")


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(links, "item", "partner").toDF("item", "component")


def cluster_similar_items(
    postings: DataFrame,
    bitmaps: DataFrame,
    texts_of: TextLookup,
    similarity: JaccardThreshold,
    known_links: DataFrame | None = None,
) -> DataFrame:
    """Map each linked ``item`` to its ``component``, identified by the component's smallest item.

    The smallest item has no row of its own. Two items are linked if they are similar and share a
    ``bucket`` in ``postings`` where the smaller one is ``core``, or if they appear as ``item`` and
    ``partner`` in ``known_links``. ``bitmaps`` holds the ``size`` and ``bitmap`` of each ``item``.
    ``texts_of`` returns distinct (``item``, ``text``) rows covering at least the given items.
    """
    components = create_small_dataframe(
        postings.sparkSession, [], "item bigint, component bigint"
    )
    if known_links is not None and not known_links.isEmpty():
        components = _find_components(known_links)
    members = _init_bucket_members(postings, similarity)
    budget = None
    for limit in (
        min(CANDIDATE_LIMIT_GROWTH**i, UNLIMITED_CANDIDATES) for i in count()
    ):
        members, metrics = materialize_with_metrics(
            _get_unresolved_buckets(members),
            "members",
            items=F.approx_count_distinct("item"),
            partial=F.count_if("partial"),
        )
        if not metrics["items"]:
            break
        budget = budget or PAIRS_PER_ITEM * metrics["items"]
        pairs = _generate_candidate_pairs(
            _build_tiles(members, bitmaps), similarity, limit
        )
        pairs, has_more = _schedule_pairs(pairs, limit, budget)
        links = _verified(pairs.where("due"), texts_of, similarity)
        components = _find_components(links.union(components))
        if not metrics["partial"] and not has_more:
            break
        pending = pairs.where("has_more").select("bucket", "has_more").distinct()
        members = lookup_join(members, pending, ["bucket"], "left").where(
            "partial OR has_more"
        )
        members = lookup_join(members, components, ["item"], "left").select(
            "bucket",
            "item",
            "size",
            "core",
            F.nvl("component", "item").alias("label"),
            "labels",
        )
    return components


def find_similar_pairs(
    postings: DataFrame,
    bitmaps: DataFrame,
    texts_of: TextLookup,
    similarity: JaccardThreshold,
) -> DataFrame:
    """Return every linked pair as an ``item`` and its smaller ``partner``.

    See :func:`cluster_similar_items` for when two items are linked.
    """
    # A previous label count of 0 cannot halve, so every bucket gets its full grid in one pass.
    members = _init_bucket_members(postings, similarity).withColumn("labels", F.lit(0))
    pairs = _generate_candidate_pairs(
        _build_tiles(_get_unresolved_buckets(members), bitmaps),
        similarity,
        UNLIMITED_CANDIDATES,
    )
    return _verified(pairs, texts_of, similarity)
