"""Tests for streaming exact deduplication: output, checkpoint recovery and hash collisions."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from reelwright.llm.exact_dedup import (
    EXACT_COPY_GROUPS_SQL,
    ExactDedup,
    exact_copy_groups,
)
from tests.llm.texts import query_corpus, generate_text, write_documents
from tests.support import assert_same_rows, collect_rows

DEDUP_RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_sample_matches_sql(spark, sample_dir):
    expected = query_corpus(sample_dir, "documents", EXACT_COPY_GROUPS_SQL)
    assert_same_rows(exact_copy_groups(spark, sample_dir), expected)


def test_deduplicates_edge_case_rows(spark, tmp_path):
    long_text = generate_text(1, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "Éa"),
        (4, "ÉA"),
        (5, "éa"),
        (6, "x"),
        (6, "X"),
        (None, "x"),
    ]
    rows += [
        (7, long_text),
        (8, long_text.upper()),
        (9, long_text + "."),
        (None, "alone"),
    ]
    write_documents(tmp_path / "with space" / "documents.parquet", rows)
    expected = [(1, 2, 2, False), (2, 2, 2, True), (3, 4, 2, False), (4, 4, 2, True)]
    expected += [
        (5, 5, 1, True),
        (6, 6, 3, False),
        (6, 6, 3, True),
        (None, 6, 3, False),
    ]
    expected += [
        (7, 8, 2, False),
        (8, 8, 2, True),
        (9, 9, 1, True),
        (None, None, 1, True),
    ]
    actual = exact_copy_groups(spark, str(tmp_path / "with space"))
    assert_same_rows(actual.select(*DEDUP_RESULT_COLUMNS), expected)


def test_state_survives_restart_and_byte_comparison_resolves_hash_collisions(
    spark, tmp_path
):
    def run_stream() -> ExactDedup:
        dedup = ExactDedup(
            spark, str(tmp_path / "in"), str(tmp_path / "state"), digest=F.length
        )
        dedup.catch_up(files_per_batch=1)
        return dedup

    write_documents(tmp_path / "in" / "a.parquet", [(5, "aa"), (6, "bb")])
    run_stream()
    # Clear the checkpoint's commit log so the first micro-batch is replayed.
    for commit in (tmp_path / "state/_streams/state" / "commits").iterdir():
        commit.unlink()
    write_documents(tmp_path / "in" / "b.parquet", [(1, "AA"), (7, "BB"), (8, "cc")])
    actual = run_stream().verdicts()
    expected = [(1, 5, 2, False), (5, 5, 2, True), (6, 7, 2, False), (7, 7, 2, True)]
    assert_same_rows(actual.select(*DEDUP_RESULT_COLUMNS), [*expected, (8, 8, 1, True)])
    assert set(collect_rows(actual.select("first_id"))) == {(5,)}
    assert (
        "RocksDB" in (tmp_path / "state/_streams/state" / "offsets" / "0").read_text()
    )

    (tmp_path / "in" / "a.parquet").unlink()
    write_documents(tmp_path / "in" / "c.parquet", [(9, "aa")])
    with pytest.raises(StreamingQueryException, match="no text to compare with"):
        run_stream()


def test_handles_empty_directory_and_empty_file(spark, tmp_path):
    (tmp_path / "documents.parquet").mkdir()
    assert not collect_rows(exact_copy_groups(spark, str(tmp_path)))
    write_documents(tmp_path / "documents.parquet" / "a.parquet", [])
    assert not collect_rows(exact_copy_groups(spark, str(tmp_path)))
