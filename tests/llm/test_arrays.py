"""Tests for the array helpers used in Spark tasks and for ID sets."""

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given
from hypothesis import settings as limits
from hypothesis import strategies as st

from reelwright.llm.arrays import chunk_by_weight
from reelwright.llm.id_sets import IdSet
from reelwright.llm.pieces import SPLIT_PATTERN, split_into_pieces
from reelwright.llm.shingles import split_words
from reelwright.llm.tiles import JaccardThreshold, count_differing_bits, signatures
from tests.llm.texts import (
    WORD_PATTERN,
    documents,
    replace_words,
    generate_text,
    shingle_set,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

FRAGMENTS = [
    *"abA1.'é漢\x00\x1c \n\t\u00a0\u0085\u2003",
    " ",
    "'s",
    "'ll",
    "longerthan8",
    "x" * 33,
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1
)


def test_chunk_by_weight_covers_all_rows_and_splits_at_limit():
    ranges = [
        (chunk.start, chunk.stop)
        for chunk in chunk_by_weight(np.array([3, 3, 9, 0, 1, 5, 1]), 6)
    ]
    assert ranges == [(0, 2), (2, 3), (3, 6), (6, 7)]


@limits(deadline=None)
@given(TEXTS)
def test_word_hashes_are_consistent_and_collision_free(texts):
    hashes = split_words(pa.array(texts, pa.string())).hashes
    words = [WORD_PATTERN.findall(text or "") for text in texts]
    assert hashes.lengths.tolist() == list(map(len, words))
    pairs = set(
        zip(
            (word for doc_words in words for word in doc_words),
            hashes.values,
            strict=True,
        )
    )
    assert len(pairs) == len(dict(pairs)) == len(set(hashes.values))


@limits(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_set_sizes_match_reference(texts, width):
    shingle_sets = JaccardThreshold(width=width).sets(pa.array(texts, pa.string()))
    assert shingle_sets.lengths.tolist() == [
        len(shingle_set(text, width)) for text in texts
    ]


@limits(deadline=None, max_examples=400)
@given(TEXTS)
def test_split_into_pieces_preserves_regex_matches(texts):
    pieces, offsets = split_into_pieces(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        doc_pieces = pieces[offsets[i] : offsets[i + 1]].to_pylist()
        matches = [
            match
            for piece in doc_pieces
            for match in regex.findall(SPLIT_PATTERN, piece.decode())
        ]
        assert matches == regex.findall(SPLIT_PATTERN, text or "")


def test_bitmaps_give_tight_lower_bound_on_symmetric_difference_across_widths():
    texts = [generate_text(1, size) for size in (5, 60, 130, 135, 500, 520)]
    texts += [replace_words(texts[-1], range(0, 500, 50), "x"), generate_text(2, 500)]
    shingle_sets = list(map(shingle_set, texts))
    left, right = np.indices((len(texts), len(texts))).reshape(2, -1)
    bounds = count_differing_bits(
        signatures(JaccardThreshold().sets(pa.array(texts)))["bitmap"], left, right
    )
    exact_sizes = np.array(
        [
            len(shingle_sets[a] ^ shingle_sets[b])
            for a, b in zip(left, right, strict=True)
        ]
    )
    assert (bounds <= exact_sizes).all() and (bounds >= 0.7 * exact_sizes)[
        exact_sizes <= 20
    ].all()


def test_id_set_membership_is_exact_for_negative_large_and_null_ids(spark, settings):
    included_ids = [None, -65, -1, 1, 63, 64, 2**63 - 1]
    excluded_ids = [-(2**63), -64, 0, 62, 65, 127]
    docs = with_conflicting_columns(
        documents(spark, [(doc_id, "") for doc_id in included_ids + excluded_ids])
    )
    id_set = IdSet(documents(spark, [(doc_id, "") for doc_id in included_ids * 2]))
    for threshold in ("10m", "-1"):
        settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
        assert_same_rows(id_set.rows_in(docs).select("doc_id"), zip(included_ids))
        assert_same_rows(id_set.rows_not_in(docs).select("doc_id"), zip(excluded_ids))
