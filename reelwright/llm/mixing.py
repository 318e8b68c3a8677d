"""Mix sources to target weights using a low-discrepancy schedule.

Each source's documents are reshuffled every epoch, concatenated up to the source's target and split
into fixed-size blocks. Slot ``i`` of the schedule is assigned to the source whose share of the unit
interval contains the fractional part of ``i`` times the golden ratio, and a source's ``n``-th slot
holds its ``n``-th block. Any contiguous range of the schedule therefore closely matches the target
weights, whereas random sampling would deviate by the square root of the range's length.

Scheduling shuffles only ids and sizes, and running totals are range-partitioned so that a source of
any size spans many tasks. Texts are shuffled only when they are sorted into schedule order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelwright.functions.expressions import literal_map
from reelwright.llm.corpus import read_corpus, text_or_empty, word_count
from reelwright.operators.ordering import with_running_total
from reelwright.scratch import materialize, materialize_with_metrics

GOLDEN_FRACTION = (5**0.5 - 1) / 2
# Bin size, in blocks, that turns the range join of points to sources into an equi-join.
CELL_BLOCKS = 65_536
CYCLIC_WEIGHTS = (5, 2, 1)

Weights = Mapping[str | None, float] | Sequence[float]


class CorpusMix(NamedTuple):
    """A mixed corpus.

    ``documents`` has one row per ``doc_id``, with its ``source``, ``size`` and the source's
    ``source_size`` and ``target``. ``schedule`` defines the read order, by ``slot`` and then
    ``place``. Each row selects ``n_words`` words of a ``doc_id``, starting at ``first_word``. Slot
    numbers may have gaps near the end.
    """

    documents: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return ``documents`` with ``taken`` (words used, counting repeats) and ``first_slot``."""
        stats = self.schedule.groupBy(F.col("doc_id").alias("taken_id")).agg(
            F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot")
        )
        joined = self.documents.join(
            stats, F.col("doc_id").eqNullSafe(F.col("taken_id")), "left"
        )
        return joined.drop("taken_id").fillna(0, ["taken"])


def _div(value: Column, divisor: Column | int) -> Column:
    return F.call_function("div", value, F.lit(divisor))


def _source_weight(weights: Weights) -> Column:
    if not isinstance(weights, Mapping):
        return F.lit([float(weight) for weight in weights])[
            F.col("source_no") % len(weights)
        ]
    weight_map = {"": 0.0} | {
        name: float(w) for name, w in weights.items() if name is not None
    }
    mapped_weight = F.coalesce(
        F.try_element_at(literal_map(weight_map), "source"), F.lit(0.0)
    )
    return F.when(F.col("source").isNull(), float(weights.get(None, 0))).otherwise(
        mapped_weight
    )


def _compute_source_targets(
    sizes: DataFrame, weights: Weights, share: float, max_epochs: int, block_words: int
) -> DataFrame:
    """Return one row per source with its ``target`` word count and block range."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    sources = sources.withColumn("source_no", F.row_number().over(by_name) - 1)
    sources = sources.withColumn("weight", _source_weight(weights))
    # Water-filling: sources reach their caps in this order as the words per unit of weight rise.
    # ``level`` uses the full budget if only earlier sources are capped; the maximum is the solution.
    weight = F.col("weight")
    cap = F.col("source_size") * max_epochs
    by_fill = Window.orderBy(F.try_divide(cap, weight).asc_nulls_last(), "source_no")
    all_sources = by_fill.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    words_left = F.sum("source_size").over(all_sources) * share - (
        F.sum(cap).over(by_fill) - cap
    )
    weight_left = F.sum(weight).over(all_sources) - (
        F.sum(weight).over(by_fill) - weight
    )
    sources = sources.withColumn("level", F.when(weight > 0, words_left / weight_left))
    level = F.coalesce(F.max("level").over(all_sources), F.lit(0.0))
    sources = sources.withColumn("target", F.least(cap.cast("double"), level * weight))
    sources = sources.withColumn("quota", F.round("target").cast("long"))
    sources = sources.withColumn(
        "blocks", _div(F.col("quota") + block_words - 1, block_words)
    )
    return sources.withColumn(
        "blocks_before", F.sum("blocks").over(by_name) - F.col("blocks")
    )


def _assign_slots(sources: DataFrame, n_slots: int) -> DataFrame:
    """Assign each ``slot`` a ``source_no`` and a ``block`` (its rank among that source's slots)."""
    point = F.floor(F.col("id") * GOLDEN_FRACTION % 1 * n_slots)
    points = sources.sparkSession.range(n_slots).select(
        F.col("id").alias("slot"),
        point.alias("point"),
        _div(point, CELL_BLOCKS).alias("cell"),
    )
    low = F.col("blocks_before")
    high = F.col("blocks_before") + F.col("blocks") - 1
    cell = F.explode(F.sequence(_div(low, CELL_BLOCKS), _div(high, CELL_BLOCKS)))
    source_cells = sources.where("blocks > 0").withColumn("cell", cell)
    slots = points.join(source_cells, "cell").where(F.col("point").between(low, high))
    ranked = with_running_total(
        slots.select("source_no", "slot"), "slot", F.lit(1), ["source_no"]
    )
    return ranked.select("source_no", F.col("weight_before").alias("block"), "slot")


def _split_into_blocks(documents: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Split documents into the segments that make up each ``block`` of each source."""
    epoch = F.explode(
        F.sequence(F.lit(0), _div(F.col("quota") - 1, F.col("source_size")))
    )
    epoch_docs = documents.where("size > 0 AND quota > 0").select(
        "doc_id",
        "size",
        "source",
        "source_no",
        "quota",
        "blocks_before",
        epoch.alias("epoch"),
    )
    sort_key = F.struct(
        "epoch", F.xxhash64(F.lit(seed), "epoch", "doc_id").alias("draw"), "doc_id"
    )
    with_offsets = with_running_total(
        epoch_docs.withColumn("order", sort_key), "order", F.col("size"), ["source_no"]
    )
    start = F.col("weight_before")
    end = F.least(start + F.col("size"), "quota")
    block = F.explode(F.sequence(_div(start, block_words), _div(end - 1, block_words)))
    within_quota = with_offsets.where(start < end)
    block_start = F.col("block") * block_words
    segment_start = F.greatest(start, block_start)
    return within_quota.withColumn("block", block).withColumns(
        {
            "place": segment_start - block_start,
            "first_word": segment_start - start,
            "n_words": F.least(end, block_start + block_words) - segment_start,
        }
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights = CYCLIC_WEIGHTS,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1_024,
    seed: int = 0,
) -> CorpusMix:
    """Schedule ``share`` times the corpus word count, allocated to each ``source`` by weight.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence
    assigned round-robin to the sources in code point order, null last. Each target is capped at
    ``max_epochs`` times the source's size, and the excess is redistributed by weight. Word targets
    are met exactly: a source's last block may be partial, and the few blocks left without a slot
    are appended to the schedule.

    Null is treated as its own source. Null and empty texts have size 0 and are never scheduled;
    long texts span multiple blocks. Rows with the same id, including null, form one document with
    their total size and minimum source. Ties in the random order are broken by id, so the result
    depends only on the rows and the ``seed``. Empty input produces empty output.
    """
    if min(weights.values() if isinstance(weights, Mapping) else weights) < 0:
        raise ValueError(f"weights must not be negative: {weights}")
    rows = docs.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        word_count(text_or_empty()).alias("size"),
    )
    sizes = rows.groupBy("doc_id").agg(
        F.min("source").alias("source"), F.sum("size").alias("size")
    )
    sizes = materialize(sizes, "sizes")
    targets = _compute_source_targets(sizes, weights, share, max_epochs, block_words)
    sources, metrics = materialize_with_metrics(
        targets, "sources", slots=F.sum("blocks")
    )
    n_slots = metrics["slots"] or 0
    renamed_sources = sources.withColumnRenamed("source", "name")
    documents = sizes.join(renamed_sources, F.col("source").eqNullSafe(F.col("name")))
    segments = _split_into_blocks(documents, block_words, seed)
    overflow_slot = n_slots + F.col("blocks_before") + F.col("block")
    schedule = segments.join(
        _assign_slots(sources, n_slots), ["source_no", "block"], "left"
    ).select(
        F.coalesce("slot", overflow_slot).alias("slot"),
        *("place", "source", "doc_id", "epoch", "first_word", "n_words"),
    )
    return CorpusMix(
        documents.select("doc_id", "source", "size", "source_size", "target"), schedule
    )


def _get_document_occurrences(mix: CorpusMix) -> DataFrame:
    """Return the schedule ``start`` of each occurrence that covers at least half its document."""
    occurrences = mix.schedule.groupBy(F.col("doc_id").alias("taken_id"), "epoch").agg(
        F.sum("n_words").alias("taken"), F.min(F.struct("slot", "place")).alias("start")
    )
    with_sizes = occurrences.join(
        mix.documents, F.col("doc_id").eqNullSafe(F.col("taken_id"))
    )
    return with_sizes.where(2 * F.col("taken") >= F.col("size")).select(
        "doc_id", "start"
    )


def resample_documents(docs: DataFrame, mix: CorpusMix) -> DataFrame:
    """Return the rows of ``docs`` in schedule order, once per occurrence in the mix.

    Any contiguous range of the result, and therefore every output file, closely matches the target
    weights. Texts are never split: each is positioned at its first scheduled word, and one cut off
    by its source's target is included if at least half of it is scheduled. Rows with the same id
    are ordered by a hash of their text, which lets the sort spread them across tasks.
    """
    occurrences = materialize(_get_document_occurrences(mix), "readings")
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col("doc_id").cast("long").alias("row_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )
    scheduled = rows.join(occurrences, F.col("row_id").eqNullSafe(F.col("doc_id")))
    return scheduled.orderBy("start.slot", "start.place", "text_hash").select("row.*")


def source_mix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the corpus with ``CYCLIC_WEIGHTS`` and report the words used from each document."""
    usage = mix_sources(read_corpus(spark, data_dir)).usage()
    return usage.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_slot"
    )
