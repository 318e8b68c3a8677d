"""Tests for the GRU language classifier: gradient checks and held-out accuracy."""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from reelwright.llm.arrays import RaggedArray
from reelwright.llm.gru import (
    PAD,
    GruWeights,
    split_into_windows,
    compute_gradients,
    predict_position_probabilities,
    init_weights,
)
from reelwright.llm.language_id import (
    document_languages,
    fit_language_model,
    filter_by_language_score,
)
from tests.llm.texts import documents, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows, read_table_rows

# Alphabets for two synthetic languages.
ALPHABETS = {"low": "abcdef", "high": "uvwxyzé"}


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    net = GruWeights(*(weights.astype(float) for weights in init_weights(3, 2, rng)))
    windows, labels = split_into_windows(
        RaggedArray.of_bytes(pa.array(["abcabbaca", "cabb"])), 6
    )

    def compute_loss(network: GruWeights) -> float:
        label_probs = predict_position_probabilities(network, windows)[
            :, labels, np.arange(len(labels))
        ]
        return -np.log(label_probs[windows.T != PAD]).mean()

    for name, gradient in compute_gradients(net, windows, labels)._asdict().items():
        step = rng.normal(0, 1e-6, gradient.shape)
        loss_plus, loss_minus = (
            compute_loss(net._replace(**{name: getattr(net, name) + s}))
            for s in (step, -step)
        )
        assert np.isclose(
            (loss_plus - loss_minus) / 2, (gradient * step).sum(), rtol=1e-5, atol=0
        )


def test_padding_does_not_affect_predictions():
    net = init_weights(4, 3, np.random.default_rng(0))
    text = RaggedArray.of_bytes(pa.array(["abcde"]))
    unpadded, padded = (
        predict_position_probabilities(net, split_into_windows(text, width)[0])
        for width in (5, 64)
    )
    assert np.allclose(unpadded, padded[:5], atol=1e-5) and not padded[5:].any()


def test_held_out_accuracy(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    rows = collect_rows(document_languages(spark, sample_dir))
    assert sorted(row[0] for row in rows) == sorted(labels)
    for doc_id, held_out, _, score in rows:
        assert (
            held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0) and 0 <= score <= 1
        )
    assert (
        np.mean(
            [lang == labels[doc_id] for doc_id, held_out, lang, _ in rows if held_out]
        )
        > 0.98
    )


def test_handles_edge_case_rows_and_scores_full_text(spark):
    train_rows = [
        (doc_id, generate_text(doc_id, 40, ALPHABETS[lang]), lang)
        for doc_id in range(9)
        for lang in ALPHABETS
    ]
    train_rows += [
        (None, "abc", "low"),
        (20, None, "none"),
        (21, "123", "digits"),
        (22, "abc", None),
    ]
    train_df = with_conflicting_columns(documents(spark, train_rows, ", lang string"))
    model = fit_language_model(train_df, steps=60)
    assert model.languages == ("high", "low")
    # The last two thirds of the bytes are "high", which should outweigh the "low" prefix.
    mixed_text = f"{generate_text(1, 50_000, ALPHABETS['low'])} {generate_text(2, 90_000, ALPHABETS['high'])}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 - 3\n"),
        (None, "fade bad cab"),
        (5, mixed_text),
    ] * 2
    docs = with_conflicting_columns(documents(spark, rows))
    predictions = docs.select("doc_id", model.identify(F.col("text")).alias("found"))
    expected = [(1, "und", 0.0), (2, "und", 0.0), (3, "und", 0.0), (None, "low", 1.0)]
    rounded = predictions.select("doc_id", "found.lang_pred", F.round("found.score", 1))
    assert_same_rows(rounded, [*expected, (5, "high", 0.7)] * 2)
    assert (
        collect_rows(filter_by_language_score(docs, model, 0.9).select("doc_id"))
        == [(None,)] * 2
    )


def test_predicts_undetermined_without_training_labels(spark):
    model = fit_language_model(documents(spark, [], ", lang string"))
    docs = documents(spark, [(1, "abc"), (2, "123")])
    predictions = collect_rows(docs.select(model.identify(F.col("text"))))
    assert predictions == [({"lang_pred": "und", "score": 0.0},)] * 2
    assert collect_rows(filter_by_language_score(docs, model)) == [(1, "abc")]
