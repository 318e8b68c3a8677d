"""Tests for the token store against full-text encoding with the tokenizers library."""

import base64
import json
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from reelwright.llm.corpus import read_corpus, resolve_vocabulary_path
from reelwright.llm.token_store import (
    DEFAULT_TOKENIZER,
    read_token_store,
    stored_token_digests,
    write_token_store,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows, read_table_rows


def stored_rows(rows: list[tuple]) -> list[tuple]:
    """Return the expected (doc_id, offset, length, token IDs) tuples for pre-sorted rows."""
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(DEFAULT_TOKENIZER)))
    tokenizer.encode_special_tokens = True
    expected, offset = [], 0
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append((doc_id, offset, len(token_ids), token_ids))
        offset += len(token_ids)
    return expected


def sample_rows(data_dir: str) -> list[tuple]:
    rows = read_table_rows(data_dir, "documents")
    return stored_rows(sorted((row["doc_id"], row["text"]) for row in rows))


def test_sample_digests_match_reference(spark, sample_dir):
    expected = [
        (*row, zlib.crc32(np.array(token_ids, "<u4")))
        for *row, token_ids in sample_rows(sample_dir)
    ]
    assert_same_rows(stored_token_digests(spark, sample_dir), expected)


def test_sort_order_dictionary_compression_and_lookup_by_id(
    spark, small_sample_dir, tmp_path
):
    docs = read_corpus(spark, small_sample_dir)
    expected = sample_rows(small_sample_dir)
    write_token_store(
        docs.repartition(3), str(tmp_path), resolve_vocabulary_path(DEFAULT_TOKENIZER)
    )
    files = sorted((tmp_path / "blocks").glob("*.parquet"))
    blocks = [block for file in files for block in pq.read_table(file).to_pylist()]
    assert len(files) > 1
    assert [doc_id for block in blocks for doc_id in block["doc_ids"]] == [
        row[0] for row in expected
    ]
    size_without_dictionary = sum(
        len(zstandard.compress(np.array(row[3], "<u2").tobytes())) for row in expected
    )
    assert (
        sum(len(block["frames"]) for block in blocks) < 0.95 * size_without_dictionary
    )
    lookup_rows = [expected[7], expected[150]]
    assert_same_rows(
        read_token_store(spark, str(tmp_path), [row[0] for row in lookup_rows]),
        lookup_rows,
    )

    # Pair the same blocks with a fake manifest that has the wrong compression dictionary.
    manifest = json.loads((tmp_path / "manifest.json").read_text())
    (tmp_path / "other").mkdir()
    (tmp_path / "other" / "blocks").symlink_to(tmp_path / "blocks")
    manifest["dictionary"] = base64.b64encode(b"something else").decode()
    (tmp_path / "other" / "manifest.json").write_text(json.dumps(manifest))
    with pytest.raises(PythonException, match="another dictionary"):
        read_token_store(spark, str(tmp_path / "other")).collect()


@pytest.mark.parametrize(
    "rows",
    [
        [
            (None, "first"),
            (-(2**62), "low"),
            *enumerate(EDGE_CASE_TEXTS),
            (50, "twice"),
            (50, "twice"),
        ],
        [(1, generate_text(1, 120_000)), (2**62 + 1, "a" * 5_000)],
        [(1, None), (2, "")],
        [],
    ],
    ids=["odd", "long", "blank", "none"],
)
def test_edge_case_tables_round_trip(spark, tmp_path, rows):
    docs = with_conflicting_columns(documents(spark, rows))
    write_token_store(docs, str(tmp_path), resolve_vocabulary_path(DEFAULT_TOKENIZER))
    assert_same_rows(
        collect_rows(read_token_store(spark, str(tmp_path))), stored_rows(rows)
    )


def test_rejects_non_byte_level_tokenizer(spark, tmp_path):
    with pytest.raises(ValueError, match="byte-level"):
        write_token_store(
            documents(spark, []),
            str(tmp_path),
            resolve_vocabulary_path("word_bpe_49k.json"),
        )
