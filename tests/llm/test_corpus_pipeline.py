"""Tests for the end-to-end pipeline and for each stage on edge-case and empty input."""

import hashlib
from collections import Counter

import pytest

from corpus_pipeline import STAGES, run
from tests.llm.texts import (
    brute_force_connected_components,
    documents,
    replace_words,
    generate_text,
    shingle_set,
    with_conflicting_columns,
)
from tests.support import collect_rows, read_table_rows

EXTRA_COLUMNS_DDL = ", lang string, source string, n_chars bigint"
TEXT = generate_text(1, 100)
ROWS = [
    (1, TEXT, "en", "a", None),
    (2, TEXT.upper(), "en", "a", 1),
    (3, replace_words(TEXT, [50], "x"), None, "a", 1),
    (4, None, "en", None, None),
    (5, "", "en", None, 0),
    (6, "12 34", "en", "a", 5),
    (7, generate_text(2, 50), "en", "a", 1),
    (7, generate_text(2, 50), "en", "a", 1),
    (None, generate_text(3, 100_000), None, None, None),
]
EXPECTED_RETAINED_IDS = {
    "language_id": [1, 2, 3, 7, 7, None],
    "exact_dedup": [2, 3, 5, 6, 7, None],
    "jaccard_join": [1, 4, 5, 6, 7, 7, None],
    "source_mix": [*[1, 2, 3, 6, 7, 7] * 3, None],
    "byte_bpe": [row[0] for row in ROWS],
}


@pytest.mark.parametrize(("name", "stage"), STAGES, ids=dict(STAGES))
def test_stage_handles_edge_case_and_empty_input(spark, sample_dir, name, stage):
    docs = with_conflicting_columns(documents(spark, ROWS, EXTRA_COLUMNS_DDL))
    result = stage(spark, docs, sample_dir)
    rows = collect_rows(result)
    assert Counter(row[0] for row in rows) == Counter(EXPECTED_RETAINED_IDS[name])
    if stage is not STAGES[-1][1]:
        assert result.dtypes == docs.dtypes and set(rows) <= set(collect_rows(docs))
    assert not collect_rows(
        stage(spark, documents(spark, [], EXTRA_COLUMNS_DDL), sample_dir)
    )


def test_pipeline_preserves_full_text_and_removes_near_duplicates(
    spark, small_sample_dir
):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_table_rows(small_sample_dir, "documents")
    }
    rows = collect_rows(run(spark, small_sample_dir))
    for doc_id, n_tokens, token_ids, digest in rows:
        assert (
            n_tokens == len(token_ids)
            and digest == hashlib.sha256(texts[doc_id].encode()).hexdigest()
        )
    counts_by_id = Counter(row[0] for row in rows)
    assert len(counts_by_id) > len(texts) / 2 and set(counts_by_id.values()) == {
        1,
        2,
        3,
    }
    components = brute_force_connected_components(
        {doc_id: shingle_set(texts[doc_id]) for doc_id in counts_by_id}
    )
    assert len(set(components.values())) == len(counts_by_id)
