"""Tests for recursive byte-level BPE merges, using tiktoken as the reference."""

import hashlib

import pytest
import tiktoken
from pyspark.errors import PythonException

from reelwright.llm.byte_bpe import (
    MULTILINGUAL_RANKS,
    ByteBpe,
    bpe_digests,
    load_multilingual_bpe,
    read_ranks,
)
from reelwright.llm.corpus import resolve_vocabulary_path
from reelwright.llm.pieces import SPLIT_PATTERN
from reelwright.scratch import create_small_dataframe
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows, read_table_rows


def make_tiktoken_encoder(ranks: dict | None = None):
    ranks = ranks or read_ranks(resolve_vocabulary_path(MULTILINGUAL_RANKS))
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding("test", **options).encode_ordinary


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_sample_digests_match_tiktoken(spark, sample_dir):
    encode, expected = make_tiktoken_encoder(), []
    for row in read_table_rows(sample_dir, "documents"):
        token_ids = encode(row["text"])
        digests = sha256(",".join(map(str, token_ids))), sha256(row["text"])
        expected.append((row["doc_id"], len(token_ids), *digests))
    assert_same_rows(bpe_digests(spark, sample_dir), expected)


def test_edge_case_rows_and_long_words_round_trip(spark):
    long_word = generate_text(1, 4_000).replace(" ", "")
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(2, 200_000),
        " " * 9_000,
        "漢字" * 900,
        "a" * 255,
        "a" * 30_001,
    ]
    texts += [long_word[:size] for size in (255, 256, 257, None)]
    chars = map(chr, [*range(0x3100), *range(0xE000, 0x34000, 37)])
    texts.append("".join(f"a{char}'s  {char}1" for char in chars))
    rows = [*enumerate(texts), (None, "no id"), (0, None)]
    bpe = load_multilingual_bpe(spark)
    encode = make_tiktoken_encoder()
    encoded = collect_rows(bpe.encode(with_conflicting_columns(documents(spark, rows))))
    assert_same_rows(encoded, [(doc_id, encode(text or "")) for doc_id, text in rows])
    encoded_df = create_small_dataframe(
        spark, [*encoded, (99, None)], "doc_id bigint, ids array<int>"
    )
    expected = [(doc_id, (text or "").encode()) for doc_id, text in [*rows, (99, None)]]
    assert_same_rows(bpe.decode(encoded_df), expected)
    assert not collect_rows(bpe.encode(documents(spark, []), decode=True))


def test_merges_break_ties_leftmost_and_rerank_new_pairs(spark):
    ranks = {bytes([byte]): byte for byte in range(256)}
    ranks |= {b"aba": 256, b"ab": 257, b"aa": 258, b"xyz": 259}
    rows = list(enumerate(["aaa", "abab", "xyz", "xyzx", "ab" * 200]))
    bpe = ByteBpe(spark, ranks)
    encode = make_tiktoken_encoder(ranks)
    actual = dict(collect_rows(bpe.encode(documents(spark, rows))))
    assert [actual[doc_id] for doc_id in range(3)] == [[258, 97], [256, 98], [259]]
    assert actual == {doc_id: encode(text) for doc_id, text in rows}
    with pytest.raises(PythonException, match="not in the vocabulary"):
        bpe.decode(
            create_small_dataframe(
                spark, [(1, [97, 260])], "doc_id bigint, ids array<int>"
            )
        ).collect()
