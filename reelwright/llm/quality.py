"""Document quality scoring with heuristic rules and gradient-boosted trees over text statistics.

Monotonic constraints ensure that more symbols, capitals, digits or repetition never raise a
document's score, even with noisy labels. Scoring takes a single pass with no shuffle.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.llm.arrays import RaggedArray, ranges, chunk_by_bytes
from reelwright.llm.boosting import GradientBoostedTrees, fit_boosted_trees
from reelwright.llm.corpus import select_id_and_text, read_corpus
from reelwright.llm.id_sets import IdSet
from reelwright.llm.shingles import GOLDEN, shingle, to_sorted_sets, split_words
from reelwright.scratch import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = "#*$%&|<>"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Model features and their constraints on the score: increasing (1), decreasing (-1) or none (0).
MONOTONE_CONSTRAINTS = {
    "n_words": 0,
    "mean_word_length": 0,
    "words_per_line": 0,
    "short_word_share": 0,
    "distinct_word_share": 0,
    "punctuation_share": 0,
    "symbol_share": -1,
    "capital_share": -1,
    "digit_share": -1,
    "repeated_line_share": -1,
    "repeated_word_share": -1,
}


def _count_repeated_words(words: RaggedArray) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    ngrams = shingle(words, REPEAT_WINDOW)
    keys = ngrams.values + ngrams.owners.astype(np.uint64) * GOLDEN
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    starts = ranges(words.offsets[:-1], ngrams.lengths)[
        order[np.r_[duplicates, duplicates + 1]]
    ]
    is_repeated = np.zeros(len(words.values), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[starts + offset] = True
    return words.where(is_repeated).lengths


def _count_lines(text: np.ndarray) -> tuple[int, int]:
    """Return the number of non-blank lines and how many of them duplicate an earlier line."""
    lines = [line for line in text.tobytes().split(b"\n") if line.strip()]
    return len(lines), len(lines) - len(set(lines))


def _compute_slice_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute all ``COUNT_COLUMNS`` and features for a slice of texts."""
    words = split_words(texts)
    histograms = np.array([np.bincount(text, minlength=256) for text in words.text])
    n_lines, n_dup_lines = np.array([_count_lines(text) for text in words.text]).T
    n_words = words.hashes.lengths
    n_repeat_words = _count_repeated_words(words.hashes)

    def count_chars(characters: str) -> np.ndarray:
        return histograms[:, list(characters.encode())].sum(axis=1)

    continuation_bytes = histograms[:, 0x80:0xC0].sum(axis=1)
    word_chars = (
        words.text.lengths - continuation_bytes - count_chars(string.whitespace)
    )
    per_char, per_word, per_line = 1 / np.maximum([word_chars, n_words, n_lines], 1)
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": count_chars(SYMBOLS),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat_words,
        "mean_word_length": word_chars * per_word,
        "words_per_line": n_words * per_line,
        "short_word_share": words.hashes.where(words.ends - words.starts <= 3).lengths
        * per_word,
        "distinct_word_share": to_sorted_sets(words.hashes).lengths * per_word,
        "punctuation_share": count_chars(string.punctuation) * per_char,
        "symbol_share": count_chars(SYMBOLS) * per_char,
        "capital_share": count_chars(string.ascii_uppercase) * per_char,
        "digit_share": count_chars(string.digits) * per_char,
        "repeated_line_share": n_dup_lines * per_line,
        "repeated_word_share": n_repeat_words * per_word,
    }


def _compute_batch_stats(texts: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return the ``COUNT_COLUMNS`` and the feature matrix for a batch of texts."""
    slice_stats = [_compute_slice_stats(texts[rows]) for rows in chunk_by_bytes(texts)]
    stats = {
        name: np.concatenate([part[name] for part in slice_stats])
        for name in slice_stats[0]
    }
    return {name: stats[name] for name in COUNT_COLUMNS}, np.column_stack(
        [stats[x] for x in MONOTONE_CONSTRAINTS]
    )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, seed: int = 0
) -> GradientBoostedTrees:
    """Fit a model to ``labels.quality`` (0 or 1) on at most ``sample_rows`` hash-sampled documents.

    Labels with a null value, a null id or an id missing from ``docs`` are ignored. Duplicate rows
    each count. With no valid labels the model scores 0.5, so documents pass the default threshold.
    """

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        matrix = _compute_batch_stats(texts)[1]
        return RaggedArray(
            matrix.ravel(), np.arange(len(matrix) + 1) * len(MONOTONE_CONSTRAINTS)
        ).to_lists()

    docs = select_id_and_text(docs)
    sample_order = [F.xxhash64(F.lit(seed), "doc_id"), "label"]
    valid_labels = labels.select(
        "doc_id", (F.col("quality").cast("int") > 0).alias("label")
    ).dropna()
    valid_labels = valid_labels.join(docs, "doc_id", "left_semi")
    sampled_labels = materialize(
        valid_labels.orderBy(sample_order).limit(sample_rows), "labels"
    )
    features = (
        IdSet(sampled_labels)
        .rows_in(docs)
        .select("doc_id", extract_features("text").alias("features"))
    )
    sample = (
        features.join(sampled_labels, "doc_id")
        .orderBy(sample_order)
        .limit(sample_rows)
        .toArrow()
    )
    matrix = RaggedArray.of_lists(sample["features"].combine_chunks()).values.reshape(
        -1, len(MONOTONE_CONSTRAINTS)
    )
    targets = sample["label"].to_numpy().astype(float)
    return fit_boosted_trees(
        matrix, targets, np.array(list(MONOTONE_CONSTRAINTS.values()))
    )


def score_quality(
    text: Column, model: GradientBoostedTrees, min_score: float = 0.5
) -> Column:
    """Return a struct of ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and the model's ``score``.

    ``word_chars`` counts code points in words, ``n_dup_lines`` counts non-blank lines that
    duplicate an earlier line, and ``n_repeat_words`` counts words in repeated 5-grams. A text fails
    the base rules if it has fewer than ``MIN_WORDS`` words (including null and empty texts) or more
    than ``MAX_REPEAT_PERCENT`` percent repeated words. Otherwise it is kept if it scores at least
    ``min_score``. Texts are never truncated, and results do not depend on other columns or rows.
    """
    counts_schema = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)

    @F.arrow_udf(f"{counts_schema}, base_failed boolean, kept boolean, score double")
    def score_batch(texts: pa.Array) -> pa.Array:
        counts, features = _compute_batch_stats(texts)
        is_repetitive = (
            100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
        )
        failed = (counts["n_words"] < MIN_WORDS) | is_repetitive
        score = model.probabilities(features)
        result = {
            "base_failed": failed,
            "kept": ~failed & (score >= min_score),
            "score": score,
        }
        return pa.record_batch(counts | result).to_struct_array()

    return score_batch(text.cast("string"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on the labelled documents, then score every document."""
    docs = read_corpus(spark, data_dir)
    model = fit_quality_model(docs, read_corpus(spark, data_dir, "labels"))
    scored = docs.select("doc_id", score_quality(F.col("text"), model).alias("quality"))
    return scored.select("doc_id", "quality.*")
