"""Tests for document statistics against a Python reference and for boosted trees on held-out data."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from reelwright.llm.boosting import fit_boosted_trees
from reelwright.llm.corpus import read_corpus
from reelwright.llm.quality import document_quality, fit_quality_model, score_quality
from reelwright.scratch import create_small_dataframe
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows, read_table_rows


def expected_row(doc_id: int | None, text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    starts = [start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    repeated_positions = {start + offset for start in starts for offset in range(5)}
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    counts = (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return (
        doc_id,
        *counts,
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def judged(docs, model):
    scored = docs.select("doc_id", score_quality(F.col("text"), model).alias("verdict"))
    return scored.select("doc_id", "verdict.*")


def test_sample_statistics_match_reference(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents")
    actual = document_quality(spark, sample_dir)
    expected = [expected_row(row["doc_id"], row["text"]) for row in rows]
    assert_same_rows(actual.drop("kept", "score"), expected)
    assert actual.where("kept AND base_failed").isEmpty()


def test_separates_low_and_high_quality_held_out_documents(spark, large_sample_dir):
    docs, labels = (
        read_corpus(spark, large_sample_dir, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(docs, labels.where("doc_id % 2 = 0"))
    held_out = judged(docs, model).join(labels.where("doc_id % 2 = 1"), "doc_id")
    retention_rates = dict(
        collect_rows(held_out.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))))
    )
    assert retention_rates[1] > 0.95 and retention_rates[0] < 0.1


def test_scores_edge_case_rows_without_usable_labels(spark):
    ngram = generate_text(1, 5)
    # Ten repeated words out of 50 is exactly the 20% limit and passes; ten out of 49 fails.
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(2, 9),
        generate_text(2, 10),
        "a\n \n \na\na\r\nb #<|",
        generate_text(3, 150_000),
    ]
    texts += [f"{ngram} {generate_text(4, size)} {ngram}" for size in (40, 39)]
    rows = [*enumerate(texts), (None, ngram), (0, None)]
    docs = with_conflicting_columns(documents(spark, rows))
    labels = create_small_dataframe(
        spark, [(None, 0), (1, None), (999, 0)], "doc_id bigint, quality bigint"
    )
    model = fit_quality_model(docs, labels)
    expected = [
        (*row, not row[-1], 0.5) for row in (expected_row(*row) for row in rows)
    ]
    assert_same_rows(judged(docs, model), expected)
    assert not collect_rows(judged(documents(spark, []), model))


def test_monotonic_constraints_hold_for_non_monotonic_labels():
    rng = np.random.default_rng(0)
    samples = rng.random((4_000, 3))
    signal = np.sin(12 * samples[:, :2]) + 2 * samples[:, :2]
    labels = (signal[:, 0] - signal[:, 1] + samples[:, 2] > 0.5).astype(float)

    def compute_deltas(model, feature: int) -> np.ndarray:
        grid = np.repeat(samples[:100, None], 50, axis=1)
        grid[:, :, feature] = np.linspace(-0.1, 1.1, 50)
        return np.diff(model.probabilities(grid.reshape(-1, 3)).reshape(100, 50))

    constrained = fit_boosted_trees(samples, labels, np.array([1, -1, 0]))
    assert (
        compute_deltas(constrained, 0).min() >= -1e-12
        and compute_deltas(constrained, 1).max() <= 1e-12
    )
    assert compute_deltas(constrained, 0).max() > 0.05
    unconstrained = fit_boosted_trees(samples[:3_000], labels[:3_000], np.zeros(3, int))
    assert compute_deltas(unconstrained, 0).min() < -0.05
    assert (
        np.mean((unconstrained.probabilities(samples[3_000:]) > 0.5) == labels[3_000:])
        > 0.9
    )
