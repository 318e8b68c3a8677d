"""Deduplicate passages across documents, keeping them only in the first document.

A paragraph is a line with a minimum number of words. MinHash LSH finds candidate paragraph pairs,
which are verified by exact Jaccard similarity. One document per connected component keeps its copies.

A passage pasted into the middle of a paragraph, or across several, does not make any of them similar
enough to collide. To catch these, a sliding window also runs over each text, and the position of its
minimum-hash shingle selects an excerpt (Groot Koerkamp and Pibiri, "The mod-minimizer", 2024).
Adjacent windows usually select the same excerpt and identical windows always do, so a small number
of excerpts is enough to detect every such passage.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.llm.arrays import RaggedArray, ranges, split_text_batches
from reelwright.llm.corpus import read_corpus
from reelwright.llm.id_sets import IdSet
from reelwright.llm.linking import POSTING_SCHEMA, TILE_ROWS, cluster_similar_items
from reelwright.llm.postings import build_shared_postings
from reelwright.llm.prefix_filter import (
    SKETCH_BITS,
    rank_sketch_counters,
    build_prefix_postings,
    summarize_texts,
)
from reelwright.llm.shingles import (
    GOLDEN,
    HashedWords,
    mix64,
    shingle,
    to_sorted_sets,
    split_words,
)
from reelwright.llm.tiles import SIGNATURE_SCHEMA, JaccardThreshold, signatures
from reelwright.operators.joins import lookup_join
from reelwright.scratch import materialize, materialize_with_metrics

# A byte span within a text. ``version`` distinguishes the texts of rows with the same id.
SPAN_SCHEMA = "doc_id bigint, version int, start int, length int"
TEXT_KEY = ("doc_id", "version")


@dataclass(frozen=True)
class PassageDedupConfig:
    """Thresholds for detecting duplicate passages.

    Paragraphs of at least ``paragraph_words`` words are detected with probability ``recall`` at the
    ``similarity`` threshold, and with higher probability above it. Verbatim passages (ignoring ASCII
    case and whitespace) are always detected at ``window_words`` words or more, and never below
    ``excerpt_words``. Up to ``window_words - excerpt_words`` words may remain at each end.
    """

    similarity: JaccardThreshold = JaccardThreshold()
    paragraph_words: int = 50
    recall: float = 0.995
    max_hashes: int = 64
    window_words: int = 48
    excerpt_words: int = 38

    def __post_init__(self):
        if not self.similarity.width <= self.excerpt_words <= self.window_words:
            raise ValueError("an excerpt must hold a shingle and fit in the window")


DEFAULT_CONFIG = PassageDedupConfig()


def tune_bands(similarity: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Choose the LSH bands and rows per band that reach ``recall`` with fewest false positives."""
    for rows in range(max_hashes, 0, -1):
        bands = (
            1
            if similarity == 1
            else math.log1p(-recall) / math.log1p(-(similarity**rows))
        )
        if math.ceil(bands) * rows <= max_hashes:
            return math.ceil(bands), rows
    raise ValueError(f"{max_hashes} hashes cannot reach a recall of {recall}")


def _band_keys(sets: RaggedArray, bands: int, rows: int) -> RaggedArray:
    multipliers = mix64(np.arange(1, bands * rows + 1, dtype=np.uint64) * GOLDEN) | 1
    keys = np.zeros((len(sets), bands), np.uint64)
    for i, multiplier in enumerate(multipliers):
        minhashes = np.minimum.reduceat(sets.values * multiplier, sets.offsets[:-1])
        keys[:, i % bands] = mix64(keys[:, i % bands] + minhashes)
    return RaggedArray(keys.view(np.int64).ravel(), np.arange(len(sets) + 1) * bands)


def _build_span_columns(
    batch: pa.RecordBatch, words: HashedWords, first: np.ndarray, last: np.ndarray
) -> dict:
    """Build the ``SPAN_SCHEMA`` columns for word ranges from ``first`` to ``last``, inclusive."""
    row_indices = np.searchsorted(words.hashes.offsets, first, "right") - 1
    return {
        **{name: batch[name].take(row_indices) for name in TEXT_KEY},
        "start": (words.starts[first] - words.text.offsets[row_indices]).astype(
            np.int32
        ),
        "length": (words.ends[last] - words.starts[first]).astype(np.int32),
    }


def _extract_paragraphs(texts: DataFrame, config: PassageDedupConfig) -> DataFrame:
    """Return each paragraph's span, signature and LSH band keys, with a unique ``item`` id."""
    lsh_params = tune_bands(
        config.similarity.percent / 100, config.recall, config.max_hashes
    )

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words = split_words(pc.ascii_lower(batch["text"]))
            breaks = np.sort(
                np.r_[np.flatnonzero(words.text.values == 0x0A), words.text.offsets]
            )
            lines = RaggedArray(
                words.hashes.values, np.searchsorted(words.starts, breaks)
            )
            long_lines = np.flatnonzero(lines.lengths >= config.paragraph_words)
            sets = to_sorted_sets(
                shingle(lines.take(long_lines), config.similarity.width)
            )
            spans = _build_span_columns(
                batch,
                words,
                lines.offsets[long_lines],
                lines.offsets[long_lines + 1] - 1,
            )
            bands = _band_keys(sets, *lsh_params).to_lists()
            yield pa.record_batch({**spans, **signatures(sets), "bands": bands})

    paragraphs = texts.mapInArrow(
        compute_signatures, f"{SPAN_SCHEMA}, {SIGNATURE_SCHEMA}, bands array<bigint>"
    )
    return materialize(
        paragraphs.withColumn("item", F.monotonically_increasing_id()), "paragraphs"
    )


def _band_postings(paragraphs: pa.RecordBatch) -> pa.RecordBatch:
    keys = RaggedArray.of_lists(paragraphs["bands"])
    cols = {name: paragraphs[name].take(keys.owners) for name in ("item", "size")}
    return pa.record_batch(
        {"bucket": keys.values, **cols, "core": np.ones(len(keys.values), bool)}
    )


def _extract_paragraph_texts(paragraphs: DataFrame, texts: DataFrame) -> DataFrame:
    """Extract each paragraph's ``text`` from its document."""
    spans = materialize(
        paragraphs.select("item", *TEXT_KEY, "start", "length"), "spans"
    )
    joined = spans.join(IdSet(spans).rows_in(texts), list(TEXT_KEY))
    text = F.substring(
        F.col("text").cast("binary"), F.col("start") + 1, F.col("length")
    )
    return materialize(
        joined.select("item", text.cast("string").alias("text")), "texts"
    )


def _replace_oversized_buckets(
    collisions: DataFrame, texts: DataFrame, similarity: JaccardThreshold
) -> DataFrame:
    """Replace buckets larger than a tile with prefix-filter postings for their paragraphs.

    Paragraphs that merely contain the same passage hash to the same LSH buckets, and ruling them
    out would need an all-pairs comparison. Bucketing by their rarest shingles separates them
    without missing any similar pair.
    """
    hot_buckets = collisions.groupBy("bucket").count().where(F.col("count") > TILE_ROWS)
    hot_buckets, metrics = materialize_with_metrics(
        hot_buckets, "crowds", buckets=F.count("*")
    )
    if not metrics["buckets"]:
        return collisions
    hot_postings = lookup_join(collisions, hot_buckets, ["bucket"], "left_semi")
    texts = materialize(texts.join(hot_postings, "item", "left_semi"), "crowded")
    ranks = rank_sketch_counters(
        summarize_texts(texts, similarity, SKETCH_BITS), SKETCH_BITS
    )
    other_postings = lookup_join(collisions, hot_buckets, ["bucket"], "left_anti")
    return other_postings.unionByName(build_prefix_postings(texts, ranks, similarity))


def _cluster_paragraphs(texts: DataFrame, config: PassageDedupConfig) -> DataFrame:
    """Return each paragraph's span and ``cluster``, its component in the similarity graph."""
    paragraphs = _extract_paragraphs(texts, config)
    # Keep one representative per shingle set, however many paragraphs share it.
    representatives = materialize(
        paragraphs.groupBy("digest").agg(F.min("item").alias("item")), "classes"
    )
    distinct = IdSet(representatives, "item").rows_in(paragraphs)
    band_keys = distinct.select("item", "size", "bands")
    collisions = materialize(
        build_shared_postings(band_keys, _band_postings, POSTING_SCHEMA), "collisions"
    )
    candidates = _extract_paragraph_texts(
        paragraphs.join(collisions, "item", "left_semi"), texts
    )
    postings = _replace_oversized_buckets(collisions, candidates, config.similarity)
    components = cluster_similar_items(
        postings, distinct, lambda _: candidates, config.similarity
    )
    clusters = representatives.join(components, "item", "left")
    clusters = clusters.select(
        "digest", F.coalesce("component", "item").alias("cluster")
    )
    return lookup_join(paragraphs, clusters, ["digest"])


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _hash_excerpts(batch: pa.RecordBatch, config: PassageDedupConfig) -> pa.RecordBatch:
    """Return a batch's excerpt spans, with a 96-bit hash split into ``bucket`` and ``check``."""
    words = split_words(pc.ascii_lower(batch["text"]))
    overlap = config.similarity.width - 1
    all_words = words.hashes.joined(np.array([0, len(batch)]))
    shingles = shingle(all_words, config.similarity.width).values
    windows = np.maximum(words.hashes.lengths - config.window_words + 1, 0)
    windows = ranges(words.hashes.offsets[:-1], windows)
    hash_and_pos = shingles.view(np.int64) >> 32 << 32 | np.arange(len(shingles))
    min_pos = (
        _sliding_minima(hash_and_pos, config.window_words - overlap)[windows]
        & 0xFFFFFFFF
    )
    is_start = np.zeros(len(shingles), bool)
    is_start[
        windows + (min_pos - windows) % (config.window_words - config.excerpt_words + 1)
    ] = True
    starts = np.flatnonzero(is_start)

    def sum_per_excerpt(hashes: np.ndarray) -> np.ndarray:
        totals = np.cumulative_sum(hashes, include_initial=True)
        return (totals[starts + config.excerpt_words - overlap] - totals[starts]).view(
            np.int64
        )

    keys = {
        "bucket": sum_per_excerpt(shingles),
        "check": sum_per_excerpt(mix64(shingles)).astype(np.int32),
    }
    return pa.record_batch(
        keys
        | _build_span_columns(batch, words, starts, starts + config.excerpt_words - 1)
    )


def _find_shared_excerpts(texts: DataFrame, config: PassageDedupConfig) -> DataFrame:
    def make_postings(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.concat_batches(
            _hash_excerpts(chunk, config) for chunk in split_text_batches([batch])
        )

    shared = build_shared_postings(
        texts, make_postings, f"bucket bigint, check int, {SPAN_SCHEMA}"
    )
    return materialize(shared, "excerpts")


def _mark_duplicate_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return spans whose ``keys`` occur in multiple documents, ``removed`` in all but the first."""
    groups = spans.groupBy(*keys).agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    return lookup_join(spans, groups.where("first != last"), keys).select(
        *TEXT_KEY,
        "start",
        "length",
        (F.col("doc_id") != F.col("first")).alias("removed"),
    )


def _remove_spans(
    text: bytes, starts: np.ndarray, ends: np.ndarray
) -> tuple[bytes, int]:
    """Remove sorted, possibly overlapping spans and the spacing after each.

    Return the remaining text and the number of words removed.
    """
    ends = np.maximum.accumulate(ends)
    is_new_span = starts > np.r_[-1, ends][:-1]
    starts = [*starts[is_new_span], len(text)]
    ends = ends[np.roll(is_new_span, -1)]
    result, n_words = bytearray(text[: starts[0]]), 0
    for (start, next_start), end in zip(pairwise(starts), ends, strict=True):
        segment = text[end:next_start]
        result += (
            segment.lstrip() if result[-1:] in (b"", b"\n") else segment.lstrip(b" ")
        )
        n_words += len(text[start:end].split())
    return bytes(result), n_words


def _rewrite_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        cleaned_texts = []
        shared_counts = []
        removed_counts = []
        spans = (
            RaggedArray.of_lists(batch[name]) for name in ("start", "length", "removed")
        )
        for data, starts, lengths, is_removed in zip(
            RaggedArray.of_bytes(batch["text"]), *spans, strict=True
        ):
            text, ends = data.tobytes(), starts + lengths
            cleaned_text, n_removed = _remove_spans(
                text, starts[is_removed], ends[is_removed]
            )
            cleaned_texts.append(cleaned_text)
            removed_counts.append(n_removed)
            shared_counts.append(
                n_removed if is_removed.all() else _remove_spans(text, starts, ends)[1]
            )
        texts = pc.if_else(
            batch["text"].is_valid(), pa.array(cleaned_texts, pa.string()), None
        )
        counts = {"shared_words": shared_counts, "removed_words": removed_counts}
        yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts, **counts})


def remove_shared_passages(
    docs: DataFrame, config: PassageDedupConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, ``shared_words`` and ``removed_words``.

    ``shared_words`` counts the words in passages that also appear in another document. A shared
    passage is kept only in the document with the smallest id. Repeats within a document are kept.

    Null texts, empty texts and rows with a null id are returned unchanged. Long texts are searched
    in full. Rows with the same id count as one document and are not deduplicated against each
    other. Empty input produces empty output.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    texts = rows.dropna().withColumn("version", F.hash("text"))
    duplicates = _mark_duplicate_spans(
        _find_shared_excerpts(texts, config), ["bucket", "check"]
    )
    duplicates = duplicates.union(
        _mark_duplicate_spans(_cluster_paragraphs(texts, config), ["cluster"])
    )
    spans = F.sort_array(F.collect_set(F.struct("start", "length", "removed"))).alias(
        "spans"
    )
    edits = materialize(duplicates.groupBy(*TEXT_KEY).agg(spans), "edits")

    affected_ids = IdSet(edits)
    affected = affected_ids.rows_in(rows).withColumn("version", F.hash("text"))
    affected = affected.join(edits, list(TEXT_KEY), "left")
    affected = affected.select(
        *rows.columns, "spans.start", "spans.length", "spans.removed"
    )
    schema = "doc_id bigint, text string, shared_words bigint, removed_words bigint"
    unaffected = affected_ids.rows_not_in(rows).select("*", F.lit(0), F.lit(0))
    return affected.mapInArrow(_rewrite_batches, schema).union(unaffected)


def documents_without_shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document and count the words removed."""
    return remove_shared_passages(read_corpus(spark, data_dir))
