"""Prefix filtering: select a few shingles per text such that any two similar texts share one.

This holds for the leading shingles under any global shingle ordering (Xiao et al., "Efficient
Similarity Joins", 2008). A corpus-wide count sketch orders frequent shingles last, which keeps
shared boilerplate out of the prefixes. The sketch has ``2 ** sketch_bits`` counters, which bounds
its broadcast size; more counters speed up larger corpora and never affect the results.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from reelwright.llm.arrays import RaggedArray, ranges, split_text_batches
from reelwright.llm.linking import POSTING_SCHEMA
from reelwright.llm.postings import build_shared_postings
from reelwright.llm.shingles import to_sorted_sets, text_shingles
from reelwright.llm.tiles import SIGNATURE_SCHEMA, JaccardThreshold, signatures
from reelwright.scratch import materialize

SKETCH_BITS = 20
# The sketch is split into this many stripes, which are aggregated independently.
STRIPES = 256
STRIPE_SCHEMA = "stripe bigint, counts binary"


def _pack_stripes(stripes: Mapping[int, np.ndarray]) -> pa.RecordBatch:
    counts = [
        zstandard.compress(counters.tobytes(), 1) for counters in stripes.values()
    ]
    columns = {
        "stripe": pa.array(stripes.keys(), pa.int64()),
        "counts": pa.array(counts, "binary"),
    }
    return pa.record_batch(columns)


def summarize_texts(
    texts: DataFrame, similarity: JaccardThreshold, sketch_bits: int
) -> DataFrame:
    """Compute a signature row per ``item`` and partial sketch rows per task in a single pass."""

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(1 << sketch_bits, np.int64)
        signature_rows = None
        for batch in split_text_batches(batches):
            sets = similarity.sets(batch["text"])
            np.add.at(counters, (sets.values >> 64 - sketch_bits).view(np.int64), 1)
            signature_rows = pa.record_batch(
                {"item": batch["item"], **signatures(sets)}
            ).to_struct_array()
            sketch = pa.nulls(len(signature_rows), pa.struct(_pack_stripes({}).schema))
            yield pa.record_batch({"signed": signature_rows, "sketch": sketch})
        if signature_rows is not None:
            sketch = _pack_stripes(
                dict(enumerate(counters.reshape(STRIPES, -1)))
            ).to_struct_array()
            yield pa.record_batch(
                {"signed": pa.nulls(STRIPES, signature_rows.type), "sketch": sketch}
            )

    schema = f"signed struct<item bigint, {SIGNATURE_SCHEMA}>, sketch struct<{STRIPE_SCHEMA}>"
    return materialize(texts.mapInArrow(summarize, schema), "signatures")


def rank_sketch_counters(summaries: DataFrame, sketch_bits: int) -> np.ndarray:
    """Merge the partial sketches and return each counter's rank by ascending count."""

    def sum_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(int)
        for batch in batches:
            for stripe, counts in zip(*batch.to_pydict().values(), strict=True):
                totals[stripe] += np.frombuffer(zstandard.decompress(counts), np.int64)
        yield _pack_stripes(totals)

    stripes = summaries.where("sketch.stripe IS NOT NULL").select("sketch.*")
    stripes = stripes.mapInArrow(sum_stripes, STRIPE_SCHEMA).repartition("stripe")
    counters = np.zeros((STRIPES, (1 << sketch_bits) // STRIPES), np.int64)
    for stripe, counts in stripes.mapInArrow(sum_stripes, STRIPE_SCHEMA).collect():
        counters[stripe] = np.frombuffer(zstandard.decompress(counts), np.int64)
    return counters.argsort(axis=None, kind="stable").argsort().astype(np.uint32)


def build_prefix_postings(
    texts: DataFrame, ranks: np.ndarray, similarity: JaccardThreshold
) -> DataFrame:
    """Build postings for the shingles that appear in the prefixes of at least two sets.

    A set's ``core`` prefix is sufficient when comparing it with sets of equal or greater size.
    """
    broadcast_ranks = texts.sparkSession.sparkContext.broadcast(ranks)
    low_bits = 65 - len(ranks).bit_length()

    def extract_prefixes(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles = text_shingles(batch["text"], similarity.width)
        # Replacing the counter index bits with that counter's rank keeps hashes distinct.
        rank = broadcast_ranks.value[
            (shingles.values >> low_bits).view(np.int64)
        ].astype(np.uint64)
        ranked_hashes = rank << low_bits | shingles.values & (1 << low_bits) - 1
        sets = to_sorted_sets(RaggedArray(ranked_hashes, shingles.offsets))
        sizes = sets.lengths
        prefix_lengths = np.minimum(
            sizes, sizes * (100 - similarity.percent) // 100 + 1
        )
        core_lengths = sizes - similarity.overlap_needed(sizes, sizes) + 1
        return pa.record_batch(
            {
                "bucket": sets.values[ranges(sets.offsets[:-1], prefix_lengths)].view(
                    np.int64
                ),
                "item": np.repeat(batch["item"].to_numpy(), prefix_lengths),
                "size": np.repeat(sizes, prefix_lengths),
                "core": ranges(0, prefix_lengths)
                < np.repeat(core_lengths, prefix_lengths),
            }
        )

    def build_postings(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.concat_batches(map(extract_prefixes, split_text_batches([batch])))

    return build_shared_postings(texts, build_postings, POSTING_SCHEMA)
