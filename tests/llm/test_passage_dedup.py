"""Tests for paragraph and passage deduplication across documents."""

from collections import defaultdict
from dataclasses import replace

import pytest

from reelwright.llm.passage_dedup import (
    DEFAULT_CONFIG,
    documents_without_shared_passages,
    remove_shared_passages,
    tune_bands,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    brute_force_connected_components,
    documents,
    replace_words,
    generate_text,
    shingle_set,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows, read_table_rows


@pytest.mark.parametrize("similarity", [0.5, 0.8, 0.95, 1])
def test_tuned_lsh_bands_meet_target_recall(similarity):
    bands, rows = tune_bands(similarity, 0.995, 64)
    assert bands * rows <= 64 and 1 - (1 - similarity**rows) ** bands >= 0.995


def find_docs_with_duplicate_passages(texts: dict, n_words: int) -> set[int]:
    doc_ids_by_hash = defaultdict(list)
    for doc_id in sorted(texts):
        for passage in shingle_set(texts[doc_id], n_words):
            if len(passage) == n_words:
                doc_ids_by_hash[hash(passage)].append(doc_id)
    return {doc_id for doc_ids in doc_ids_by_hash.values() for doc_id in doc_ids[1:]}


def test_changes_exactly_the_sample_documents_with_duplicate_passages(
    spark, small_sample_dir
):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_table_rows(small_sample_dir, "documents")
    }
    paragraphs = {
        (doc_id, line): shingle_set(line)
        for doc_id, text in texts.items()
        for line in text.split("\n")
        if len(WORD_PATTERN.findall(line)) >= DEFAULT_CONFIG.paragraph_words
    }
    clusters = brute_force_connected_components(paragraphs)
    near_duplicate_ids = {
        doc_id for (doc_id, _), (first_id, _) in clusters.items() if doc_id > first_id
    }
    rows = collect_rows(documents_without_shared_passages(spark, small_sample_dir))
    changed_ids = {doc_id for doc_id, text, _, _ in rows if text != texts[doc_id]}
    assert len(rows) == len(texts) and changed_ids == {
        doc_id for doc_id, _, _, n_removed in rows if n_removed
    }
    assert (
        near_duplicate_ids
        | find_docs_with_duplicate_passages(texts, DEFAULT_CONFIG.window_words)
        <= changed_ids
    )
    assert changed_ids <= near_duplicate_ids | find_docs_with_duplicate_passages(
        texts, DEFAULT_CONFIG.excerpt_words
    )


def test_clusters_near_duplicate_paragraphs_transitively_and_preserves_edge_case_rows(
    spark,
):
    first = generate_text(1, 100)
    second = replace_words(first, [30, 65], "x")
    third = replace_words(second, [15, 85], "y")
    dissimilar = replace_words(first, range(0, 100, 20), "z")
    repeated = generate_text(2, 60)
    boilerplate = generate_text(3, 20)
    unchanged = [
        *enumerate(EDGE_CASE_TEXTS * 2, start=100),
        (4, dissimilar),
        (5, f"{repeated}\n{repeated}\n{boilerplate}"),
        (5, f"{repeated}\n{repeated}\n{boilerplate}"),
        (6, boilerplate),
        (None, first),
        (2, None),
        (2, "another text under the same id"),
    ]
    rows = [
        (1, first),
        (2, f"Héad.\n{second}\nTail."),
        (3, third),
        (3, third),
        (7, first.upper()),
    ]
    actual = remove_shared_passages(
        with_conflicting_columns(documents(spark, rows + unchanged))
    )
    expected = [(1, first, 100, 0), (2, "Héad.\nTail.", 100, 100), (7, "", 100, 100)]
    expected += [(3, "", 100, 100)] * 2
    assert_same_rows(actual, expected + [(*row, 0, 0) for row in unchanged])


def test_detects_duplicate_passages_at_any_offset(spark):
    passages = [generate_text(-i, 51, "qrstuvwxyz") for i in range(1, 21)]
    inserted = {
        i: passages[i % 20].replace(" ", "\n", i % 3)
        for i in [*range(21, 400), 150_000]
    }
    rows = [
        (i, f"{generate_text(i, i)} {inserted[i]} {generate_text(i + 999, 90)}")
        for i in inserted
    ]
    actual = {
        row[0]: row[1:]
        for row in collect_rows(remove_shared_passages(documents(spark, rows)))
    }
    for doc_id, original in rows:
        text, n_shared, n_removed = actual[doc_id]
        assert 38 <= n_shared <= 51 and (
            38 <= n_removed <= n_shared if doc_id > 40 else n_removed == 0
        )
        assert text.startswith(generate_text(doc_id, doc_id)) and text.endswith(
            generate_text(doc_id + 999, 90)
        )
        assert len(text.split()) == len(original.split()) - n_removed


def test_detects_near_duplicates_among_many_paragraphs_with_common_prefix(spark):
    config = replace(DEFAULT_CONFIG, window_words=200, excerpt_words=190)
    texts = {
        i: f"{generate_text(0, 70)} {generate_text(1 + i % 600, 12)} end{i}"
        for i in range(620)
    }
    actual = remove_shared_passages(documents(spark, texts.items()), config)
    expected = [(doc_id, 83 * (doc_id >= 600)) for doc_id in texts]
    assert_same_rows(actual.select("doc_id", "removed_words"), expected)


def test_handles_empty_input(spark):
    assert not collect_rows(remove_shared_passages(documents(spark, [])))
