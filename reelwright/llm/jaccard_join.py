"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Documents are bucketed into tiles by shingle set size. Within a tile, hashed bitmaps bound each
pair's overlap before any sorted arrays are intersected. Size filtering alone would leave a constant
fraction of all pairs, so tiles are also keyed by a prefix filter, which has no false negatives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.llm.corpus import select_id_and_text, read_corpus
from reelwright.llm.id_sets import IdSet
from reelwright.llm.linking import find_similar_pairs, cluster_similar_items
from reelwright.llm.prefix_filter import (
    SKETCH_BITS,
    rank_sketch_counters,
    build_prefix_postings,
    summarize_texts,
)
from reelwright.llm.tiles import JaccardThreshold
from reelwright.operators.columns import alias_columns
from reelwright.operators.joins import lookup_join
from reelwright.scratch import materialize

DEFAULT_SIMILARITY = JaccardThreshold()


def _link_classes_by_id(signatures: DataFrame, classes: DataFrame) -> DataFrame:
    """Link each id that has multiple distinct shingle sets to the class of each set."""
    hash_ranges = signatures.groupBy("item").agg(
        F.min(F.xxhash64("digest")), F.max(F.xxhash64("digest"))
    )
    ambiguous_ids = hash_ranges.toDF("item", "low", "high").where("low != high")
    digests = lookup_join(
        signatures.select("item", "digest"), ambiguous_ids, ["item"], "left_semi"
    )
    return lookup_join(
        digests, classes.select("digest", F.col("item").alias("partner")), ["digest"]
    )


class JaccardJoin:
    """A similarity self-join of ``docs``. Identical shingle sets form one equivalence class.

    ASCII letters are lowercased, shingles are compared by 64-bit hash, and the similarity threshold
    is inclusive. ``sketch_bits`` only affects performance.

    A text shorter than the shingle size becomes a single shingle. A null or wordless text has no
    shingles and matches nothing. Texts are never truncated. A row with a null id matches nothing
    and gets null output ids. Rows with the same id share their links. Empty input produces empty
    output.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: JaccardThreshold = DEFAULT_SIMILARITY,
        sketch_bits: int = SKETCH_BITS,
    ):
        texts = select_id_and_text(docs).withColumnRenamed("doc_id", "item")
        summaries = summarize_texts(texts, similarity, sketch_bits)
        self._rows = summaries.where("signed.size IS NOT NULL").select("signed.*")
        signature_groups = self._rows.where("size > 0 AND item IS NOT NULL").groupBy(
            "digest", "size", "bitmap"
        )
        self._classes = classes = materialize(
            signature_groups.agg(F.min("item").alias("item")), "classes"
        )
        ranks = rank_sketch_counters(summaries, sketch_bits)
        postings = build_prefix_postings(
            IdSet(classes, "item").rows_in(texts), ranks, similarity
        )

        def fetch_texts(items: DataFrame) -> DataFrame:
            return IdSet(items, "item").rows_in(texts).distinct()

        self._search = (postings, classes, fetch_texts, similarity)

    def members(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``class_id`` (its class's lowest id)."""
        return self._labelled(self._classes, class_id=F.col("item"))

    def links(self) -> DataFrame:
        """Return all pairs of similar classes, as ``class_id`` and a smaller ``similar_id``.

        A cluster of n near-duplicates has about n^2 / 2 pairs; :meth:`components` avoids that cost.
        """
        return find_similar_pairs(*self._search).toDF("class_id", "similar_id")

    def link_counts(self) -> DataFrame:
        """Return :meth:`members` with ``n_links``, the count of other identical or similar rows.

        Duplicates are aggregated by class, so the cost matches :meth:`links` regardless of their
        number.
        """
        members = materialize(self.members(), "members")
        can_link = F.isnotnull("doc_id") & (F.col("n_shingles") > 0)
        class_sizes = members.where(can_link).groupBy("class_id").count()
        reverse_edge = F.struct(
            F.col("similar_id").alias("class_id"), F.col("class_id").alias("other")
        )
        symmetric_edges = F.array(
            F.struct("class_id", F.col("similar_id").alias("other")), reverse_edge
        )
        edges = self.links().distinct().select(F.inline(symmetric_edges))
        neighbor_sizes = lookup_join(
            edges, class_sizes.toDF("other", "count"), ["other"]
        ).drop("other")
        match_counts = (
            class_sizes.unionByName(neighbor_sizes)
            .groupBy("class_id")
            .agg(F.sum("count").alias("rows"))
        )
        n_links = F.when(can_link, F.col("rows") - 1).otherwise(0).alias("n_links")
        return lookup_join(members, match_counts, ["class_id"], "left").select(
            *members.columns, n_links
        )

    def components(self) -> DataFrame:
        """Return :meth:`members` with ``component_id``, their connected component's lowest id."""
        components = cluster_similar_items(
            *self._search, _link_classes_by_id(self._rows, self._classes)
        )
        return self._labelled(
            self._classes.join(components, "item", "left"),
            component_id=F.coalesce("component", "item"),
            class_id=F.col("item"),
        )

    def _labelled(self, classes: DataFrame, **labels: Column) -> DataFrame:
        rows = lookup_join(
            self._rows,
            classes.select("digest", *alias_columns(labels)),
            ["digest"],
            "left",
        )
        label_columns = {
            name: F.when(F.isnotnull("item"), F.coalesce(name, "item"))
            for name in labels
        }
        return rows.select(
            *alias_columns(
                {"doc_id": F.col("item"), "n_shingles": F.col("size"), **label_columns}
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardThreshold = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep only rows whose id is null or the lowest in their connected component."""
    duplicates = (
        JaccardJoin(docs, similarity).components().where("doc_id != component_id")
    )
    return IdSet(duplicates).rows_not_in(docs)


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents into connected components at 80% Jaccard similarity on 5-word shingles."""
    return JaccardJoin(read_corpus(spark, data_dir)).components()
