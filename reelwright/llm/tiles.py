"""Compare shingle sets within a task: filter by size and bitmap, then verify exactly.

A set's bitmap toggles one bit per element. Shared elements cancel out in the XOR of two bitmaps, so
its popcount is at most the size of the symmetric difference. This gives an upper bound on the
overlap, and a pair that fails the bound cannot be similar (Sandes et al., "Bitmap Filter", 2017).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from reelwright.llm.arrays import (
    SLICE_BYTES,
    RaggedArray,
    lengths_to_offsets,
    chunk_by_weight,
)
from reelwright.llm.shingles import set_digests, to_sorted_sets, text_shingles

SIGNATURE_SCHEMA = "size bigint, digest binary, bitmap binary"
# Bitmaps use 2-4 bits per element, sized to a power-of-two number of 64-bit words in this range.
MIN_WORDS, MAX_WORDS = 2, 4_096
PAIR_BATCH_SIZE = WORDS_AT_ONCE = 1 << 19
# Pairs whose bitmap distance is below this fraction of the allowed difference are ranked equally.
HIGH_CONFIDENCE_DISTANCE = 0.75


@dataclass(frozen=True)
class JaccardThreshold:
    """The minimum Jaccard similarity, in ``percent``, between sets of ``width``-word shingles."""

    percent: int = 80
    width: int = 5

    def __post_init__(self):
        if not (0 < self.percent <= 100 and self.width > 0):
            raise ValueError(
                f"{self} needs a percent from 1 to 100 and a positive width"
            )

    def sets(self, texts: pa.Array) -> RaggedArray:
        return to_sorted_sets(text_shingles(texts, self.width))

    def overlap_needed(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the minimum intersection size for sets of these sizes to meet the threshold."""
        return -(-(size + other_size) * self.percent // (100 + self.percent))

    def holds(self, texts: pa.Array, other_texts: pa.Array) -> np.ndarray:
        """Check whether each pair of texts meets the threshold by intersecting their sorted sets."""
        results = []
        lengths = (
            RaggedArray.of_bytes(texts).lengths
            + RaggedArray.of_bytes(other_texts).lengths
        )
        for rows in chunk_by_weight(lengths, SLICE_BYTES):
            for left, right in zip(
                self.sets(texts[rows]), self.sets(other_texts[rows]), strict=True
            ):
                overlap = np.count_nonzero(
                    right.take(right.searchsorted(left), mode="clip") == left
                )
                results.append(overlap >= self.overlap_needed(len(left), len(right)))
        return np.array(results, bool)


def signatures(sets: RaggedArray) -> dict[str, np.ndarray | pa.Array]:
    """Compute the ``SIGNATURE_SCHEMA`` columns for sorted sets."""
    n_words = 2 ** np.ceil(
        np.log2(np.clip(sets.lengths / 32, MIN_WORDS, MAX_WORDS))
    ).astype(np.int64)
    bit_offsets = lengths_to_offsets(64 * n_words)
    row_indices = sets.owners
    bit_indices = bit_offsets[row_indices] + (
        sets.values.view(np.int64) & (64 * n_words - 1)[row_indices]
    )
    packed = np.packbits(
        (np.bincount(bit_indices, minlength=bit_offsets[-1]) & 1).astype(np.uint8)
    )
    bitmaps = RaggedArray(packed, bit_offsets // 8).to_binary()
    return {"size": sets.lengths, "digest": set_digests(sets), "bitmap": bitmaps}


def _fold_bitmaps(bitmaps: RaggedArray, rows: np.ndarray, n_words: int) -> np.ndarray:
    """XOR-fold the selected rows' bitmaps, as if they had been built ``n_words`` words wide."""
    selected = bitmaps.take(rows)
    return np.bitwise_xor.reduceat(
        selected.values.reshape(-1, n_words), selected.offsets[:-1] // n_words
    )


def count_differing_bits(
    bitmaps: pa.Array, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each pair's bitmap Hamming distance, a lower bound on its symmetric difference size."""
    data = RaggedArray.of_bytes(bitmaps)
    data = RaggedArray(data.values.copy().view(np.uint64), data.offsets // 8)
    widths = np.minimum(data.lengths[left], data.lengths[right])
    counts = np.zeros(len(left), int)
    for n_words in np.unique(widths):
        pairs = np.flatnonzero(widths == n_words)
        is_used = np.zeros(len(data), bool)
        is_used[left[pairs]] = is_used[right[pairs]] = True
        matrix = _fold_bitmaps(data, np.flatnonzero(is_used), n_words)
        matrix_rows = np.cumsum(is_used) - 1
        for chunk in np.array_split(pairs, 1 + len(pairs) * n_words // WORDS_AT_ONCE):
            differing_bits = (
                matrix[matrix_rows[left[chunk]]] ^ matrix[matrix_rows[right[chunk]]]
            )
            counts[chunk] = np.bitwise_count(differing_bits).sum(axis=1)
    return counts


def _compare_tile_batch(
    tiles: pa.RecordBatch, similarity: JaccardThreshold, limit: int
) -> pa.RecordBatch:
    members = tiles["members"].flatten()
    item, label, size, is_core, is_main, is_down, is_left, is_right = (
        members.field(name).to_numpy(zero_copy_only=False)
        for name in ("item", "label", "size", "core", "main", "down", "left", "right")
    )
    rows = RaggedArray(
        np.arange(len(members)), lengths_to_offsets(tiles["members"].value_lengths())
    )
    tile = rows.owners
    candidates = rows.where(is_right).take(tile[is_left])
    left, right = rows.values[is_left][candidates.owners], candidates.values

    smaller = np.where(size[left] <= size[right], left, right)
    min_overlap = similarity.overlap_needed(size[left], size[right])
    # A pair of two "down" members appears twice in the grid, so keep only one ordering.
    is_unique_pair = np.where(
        is_down[right], label[right] < label[left], label[right] != label[left]
    )
    is_candidate = is_unique_pair & is_core[smaller] & (size[smaller] >= min_overlap)
    # Direct edges from the larger label, but never from the main label, to form star graphs.
    swap = is_main[left] | ~is_main[right] & (label[left] < label[right])
    left, right = (
        np.where(swap, right, left)[is_candidate],
        np.where(swap, left, right)[is_candidate],
    )
    max_diff = size[left] + size[right] - 2 * min_overlap[is_candidate]
    bitmap_diff = count_differing_bits(members.field("bitmap"), left, right)
    distance = np.maximum(
        bitmap_diff / np.maximum(max_diff, 1), HIGH_CONFIDENCE_DISTANCE
    )
    left, right, distance = (
        column[bitmap_diff <= max_diff] for column in (left, right, distance)
    )

    order = np.lexsort((item[left], item[right], distance, label[left], tile[left]))
    sorted_left = left[order]
    positions = np.arange(len(order))
    is_group_start = np.ones(len(order), bool)
    is_group_start[1:] = (np.diff(tile[sorted_left]) != 0) | (
        np.diff(label[sorted_left]) != 0
    )
    is_top_k = positions - np.maximum.accumulate(positions * is_group_start) < limit
    top_k = order[is_top_k]
    return pa.record_batch(
        {
            "bucket": tiles["bucket"].take(tile[left[top_k]]),
            "label": label[left[top_k]],
            "item": item[left[top_k]],
            "partner": item[right[top_k]],
            "distance": distance[top_k],
            "has_more": np.isin(tile[left[top_k]], tile[sorted_left[~is_top_k]]),
        }
    )


def compare_tiles(
    batches: Iterator[pa.RecordBatch], similarity: JaccardThreshold, limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield the ``limit`` closest pairs that pass the filters, per tile and source ``label``.

    ``has_more`` flags every pair from a tile whose candidates were truncated by the limit.
    """
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy().astype(np.int64)
        for rows in chunk_by_weight(sizes**2, PAIR_BATCH_SIZE):
            yield _compare_tile_batch(batch[rows], similarity, limit)
