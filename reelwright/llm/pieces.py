"""Tokenize batches of texts, encoding each distinct piece only once.

Byte-level BPE pre-tokenizes text with ``SPLIT_PATTERN`` and never merges across matches. Most match
boundaries can be detected from two adjacent bytes without running the regex. Texts are split at
these boundaries, and the resulting pieces, most of which are duplicates, are encoded independently.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelwright.llm.arrays import RaggedArray, lengths_to_offsets, chunk_by_bytes

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes of text that share one dictionary of pieces, and bytes of that dictionary encoded per call.
ENCODE_GROUP_BYTES = 48 << 20
ENCODE_CHUNK_BYTES = 1 << 19


def split_into_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all pieces in order, and each text's offset into them followed by the total count."""
    text = RaggedArray.of_bytes(texts)
    data, lower = text.values, text.values | 0x20
    is_visible = (data > 0x20) & (data < 0x7F)
    is_letter = (lower >= ord("a")) & (lower <= ord("z"))
    # Non-ASCII whitespace starts with C2, E1, E2 or E3 in UTF-8.
    is_non_whitespace = is_visible | (data > 0xC2) & (data < 0xE1) | (data > 0xE3)
    is_boundary = np.zeros(len(data) + 1, bool)
    # A space starts a match if it is followed by non-whitespace in the same text.
    is_boundary[:-2] = (data[:-1] == 0x20) & is_non_whitespace[1:]
    is_boundary[text.offsets - 1] = False
    # A match ends after its last letter, and before a newline unless the match is whitespace.
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (
        data[1:] < 0x80
    ) | is_visible[:-1] & (data[1:] == 0x0A)
    is_boundary[text.offsets] = True
    starts = np.flatnonzero(is_boundary)
    return RaggedArray(data, starts).to_binary(), np.searchsorted(starts, text.offsets)


def is_one_word(pieces: pa.Array) -> np.ndarray:
    """Return a mask of single-word pieces (nearly all of them), which need no further splitting."""
    return pc.match_substring_regex(pieces, r"^ ?\pL+$").to_numpy(zero_copy_only=False)


def encode_by_pieces(
    batches: Iterator[pa.RecordBatch], encode: Callable[[pa.Array], RaggedArray]
) -> Iterator[tuple[pa.RecordBatch, RaggedArray]]:
    """Yield batch slices with the token ids of each ``text``; ``encode`` maps pieces to ids."""
    for batch in batches:
        for rows in chunk_by_bytes(batch["text"], ENCODE_GROUP_BYTES):
            yield from _encode_batch(batch[rows], encode)


def _encode_batch(
    batch: pa.RecordBatch, encode: Callable[[pa.Array], RaggedArray]
) -> Iterator[tuple[pa.RecordBatch, RaggedArray]]:
    slices = [batch[rows] for rows in chunk_by_bytes(batch["text"])]
    pieces, piece_offsets = zip(
        *(split_into_pieces(part["text"]) for part in slices), strict=True
    )
    # Add a dummy piece so the dictionary has an entry even if all texts are empty.
    pieces = pa.chunked_array([*pieces, [b" "]]).dictionary_encode()
    distinct = pieces.chunk(0).dictionary.cast(pa.string())
    encoded = [
        encode(distinct[rows]) for rows in chunk_by_bytes(distinct, ENCODE_CHUNK_BYTES)
    ]
    lengths = np.concatenate([ids.lengths for ids in encoded])
    lookup = RaggedArray(
        np.concatenate([ids.values for ids in encoded]), lengths_to_offsets(lengths)
    )
    indices = pa.chunked_array([chunk.indices for chunk in pieces.chunks])
    position = 0
    for part, offsets in zip(slices, piece_offsets, strict=True):
        part_indices = indices.slice(position, offsets[-1]).to_numpy()
        yield part, lookup.take(part_indices).joined(offsets)
        position += len(part_indices)
