"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from reelwright.llm import linking
from reelwright.llm.jaccard_join import JaccardJoin, near_copy_components
from reelwright.llm.tiles import JaccardThreshold
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    brute_force_connected_components,
    documents,
    replace_words,
    generate_text,
    shingle_set,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows, read_table_rows


def expected_rows(
    texts: dict, threshold_percent: int = 80, width: int = 5
) -> list[tuple]:
    shingle_sets = {doc_id: shingle_set(text, width) for doc_id, text in texts.items()}
    components = brute_force_connected_components(shingle_sets, threshold_percent)
    return [(doc_id, len(shingle_sets[doc_id]), components[doc_id]) for doc_id in texts]


def test_sample_matches_brute_force(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    assert_same_rows(
        near_copy_components(spark, sample_dir).drop("class_id"), expected_rows(texts)
    )


def test_handles_threshold_boundaries_transitive_matches_and_edge_case_rows(spark):
    words = generate_text(1, 200).split()
    long_text = generate_text(2, 120_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE\ntwo",
        "ünïcode àb ab İ ß \u212a",
        # Sharing 80 of 100 shingles meets the threshold; sharing 79 does not.
        *(generate_text(3, size) for size in (104, 84)),
        *(generate_text(4, size) for size in (104, 83)),
        *(" ".join(words[start : start + 100]) for start in (40, 0, 30, 10, 20)),
        long_text,
        replace_words(long_text, range(0, 120_000, 100), "x"),
    ]
    text_a = generate_text(5, 30)
    text_b = generate_text(6, 30)
    id_edge_cases = [
        (None, text_a),
        (100, text_a),
        (100, text_a),
        (101, text_b),
        (102, text_a),
        (102, text_b),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(texts), *id_edge_cases])
    )
    expected = [
        (doc_id, 26, doc_id and 100) for doc_id, _ in id_edge_cases
    ] + expected_rows(dict(enumerate(texts)))
    assert_same_rows(JaccardJoin(docs).components().drop("class_id"), expected)


@pytest.mark.parametrize(("percent", "width"), [(80, 5), (60, 2)])
def test_finds_all_near_threshold_pairs_across_tiles(
    spark, monkeypatch, percent, width
):
    monkeypatch.setattr(linking, "TILE_ROWS", 8)
    rng = random.Random(percent)
    max_edits = 400 // percent
    texts = {
        doc_id: replace_words(
            generate_text(doc_id % 2, rng.randint(50, 70)),
            rng.sample(range(0, 50, 4), rng.randint(1, max_edits)),
            rng.randrange(40),
        )
        for doc_id in range(240)
    }
    join = JaccardJoin(
        documents(spark, texts.items()), JaccardThreshold(percent, width), sketch_bits=8
    )
    assert_same_rows(
        join.components().drop("class_id"), expected_rows(texts, percent, width)
    )
    shingle_sets = {
        doc_id: shingle_set(texts[doc_id], width)
        for _, _, doc_id in collect_rows(join.members())
    }
    expected_pairs = [
        (high, low)
        for low, high in combinations(sorted(shingle_sets), 2)
        if 100 * len(shingle_sets[low] & shingle_sets[high])
        >= percent * len(shingle_sets[low] | shingle_sets[high])
    ]
    assert_same_rows(join.links(), expected_pairs)


def test_large_near_duplicate_cluster_avoids_all_pairs_verification(spark, monkeypatch):
    original_verify = linking._verified
    pair_counts = []

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.select("item", "partner").distinct().count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(linking, "_verified", verify_spy)
    rows = [
        (doc_id, replace_words(generate_text(1, 200), [doc_id % 200], doc_id))
        for doc_id in range(1_500)
    ]
    actual = JaccardJoin(documents(spark, rows)).components()
    assert set(collect_rows(actual.select("component_id"))) == {(0,)}
    assert sum(pair_counts) < 2 * len(rows)


def test_hub_document_connects_otherwise_unmatched_documents(spark):
    hub_text = generate_text(0, 104)
    rows = [
        (doc_id, f"{hub_text} {generate_text(doc_id + 1, 25 + doc_id % 2)}")
        for doc_id in range(600)
    ]
    actual = JaccardJoin(documents(spark, [*rows, (600, hub_text)])).components()
    expected = [(doc_id, doc_id if doc_id % 2 else 0) for doc_id in range(601)]
    assert_same_rows(actual.select("doc_id", "component_id"), expected)


def test_link_counts_match_brute_force(spark):
    words = generate_text(1, 140).split()
    windows = [" ".join(words[start : start + 100]) for start in range(0, 50, 10)]
    texts = [
        *windows,
        *[windows[1].upper()] * 3,
        generate_text(2, 50),
        "one",
        "ONE",
        "",
        "",
        None,
    ]
    rows = [*enumerate(texts), (0, windows[0]), (None, windows[0])]
    shingle_sets = [
        set() if doc_id is None else shingle_set(text or "") for doc_id, text in rows
    ]

    def count_neighbors(shingles: set) -> int:
        return (
            sum(
                5 * len(shingles & other) >= 4 * len(shingles | other)
                for other in shingle_sets
            )
            - 1
            if shingles
            else 0
        )

    actual = JaccardJoin(with_conflicting_columns(documents(spark, rows))).link_counts()
    expected = [
        (doc_id, count_neighbors(shingles))
        for (doc_id, _), shingles in zip(rows, shingle_sets, strict=True)
    ]
    assert_same_rows(actual.select("doc_id", "n_links"), expected)


def test_handles_empty_input(spark):
    join = JaccardJoin(documents(spark, []))
    assert not collect_rows(join.components()) and not collect_rows(join.links())
    assert not collect_rows(join.link_counts())
