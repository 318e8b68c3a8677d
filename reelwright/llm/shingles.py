"""Compute 64-bit hashes of words and word shingles, one slice of texts at a time."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reelwright.llm.arrays import RaggedArray, lengths_to_offsets, ranges

# The increment and multipliers of the SplitMix64 generator.
GOLDEN, MIX_1, MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
# Words up to this length use vectorized hashing, 8 bytes at a time; longer ones are hashed in a loop.
SHORT_WORD_BYTES = 32
BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class HashedWords(NamedTuple):
    """Word hashes grouped by text, with each word's byte offsets into ``text.values``."""

    text: RaggedArray
    hashes: RaggedArray
    starts: np.ndarray
    ends: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * MIX_1
    values = (values ^ (values >> 27)) * MIX_2
    return values ^ (values >> 31)


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=1)
    first_chunk = uint64_view[starts] & BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(first_chunk + lengths.astype(np.uint64) * GOLDEN)
    for offset in range(8, SHORT_WORD_BYTES, 8):
        active = np.flatnonzero(lengths > offset)
        chunk = (
            uint64_view[starts[active] + offset]
            & BYTE_MASKS[np.minimum(lengths[active] - offset, 8)]
        )
        hashes[active] = mix64(hashes[active] ^ chunk)
    for i in np.flatnonzero(lengths > SHORT_WORD_BYTES):
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes


def split_words(texts: pa.Array) -> HashedWords:
    """Split texts on ASCII whitespace and hash each word."""
    text = RaggedArray.of_bytes(texts)
    in_word = (text.values != 0x20) & ((text.values < 0x09) | (text.values > 0x0D))
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    hashes = _hash_spans(text.values, starts, ends - starts)
    return HashedWords(
        text, RaggedArray(hashes, np.searchsorted(starts, text.offsets)), starts, ends
    )


def shingle(words: RaggedArray, width: int) -> RaggedArray:
    """Hash each ``width``-word shingle in order. Shorter rows yield one shingle, empty rows none."""
    counts, padding = words.lengths, width - 1
    # Zero padding between rows fills out short rows and stops shingles from crossing row boundaries.
    row_starts = words.offsets[:-1] + padding * np.arange(len(words))
    n_positions = len(words.values) + padding * len(words)
    padded = np.zeros(n_positions + padding, np.uint64)
    padded[ranges(row_starts, counts)] = words.values
    hashes = padded[:n_positions].copy()
    for offset in range(1, width):
        hashes *= GOLDEN
        hashes += padded[offset : offset + n_positions]
    counts = np.maximum(counts - padding, np.minimum(counts, 1))
    return RaggedArray(
        mix64(hashes[ranges(row_starts, counts)]), lengths_to_offsets(counts)
    )


def text_shingles(texts: pa.Array, width: int) -> RaggedArray:
    """Return the shingle hashes of each text after ASCII lowercasing."""
    return shingle(split_words(pc.ascii_lower(texts)).hashes, width)


def to_sorted_sets(rows: RaggedArray) -> RaggedArray:
    """Return the distinct values of each row in ascending order."""
    sorted_rows = RaggedArray(rows.values.copy(), rows.offsets)
    for row in sorted_rows:
        row.sort()
    is_new = np.ones(len(sorted_rows.values) + 1, bool)
    is_new[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
    is_new[sorted_rows.offsets] = True
    return sorted_rows.where(is_new[:-1])


def set_digests(sets: RaggedArray) -> pa.Array:
    """Return a 128-bit digest of each sorted set."""
    return pa.array([xxhash.xxh3_128_digest(row) for row in sets], pa.binary())
