"""Language identification with a byte-level bidirectional GRU.

Texts are split into windows so that windows from many texts can be batched together. The network
classifies each byte using context from both directions within its window, and the probabilities are
mean-pooled per text. Training uses a bounded sample, and inference is a single pass with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.llm.arrays import RaggedArray, chunk_by_bytes
from reelwright.llm.corpus import read_corpus, text_or_empty
from reelwright.llm.gru import (
    GruWeights,
    split_into_windows,
    predict_position_probabilities,
    init_weights,
    train,
)
from reelwright.scratch import materialize

UNDETERMINED = "und"
LETTER = r"\p{L}"
WINDOW_BYTES = 64
WINDOW_BATCH_SIZE = 512
EXCERPT_CHARS = 512
FOLDS = 5


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its class labels, ``languages``."""

    languages: tuple[str, ...]
    network: GruWeights

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities, averaged over its bytes."""
        text_bytes = RaggedArray.of_bytes(texts)
        windows, text_indices = split_into_windows(text_bytes, WINDOW_BYTES)
        totals = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(windows), WINDOW_BATCH_SIZE):
            rows = slice(start, start + WINDOW_BATCH_SIZE)
            window_sums = predict_position_probabilities(
                self.network, windows[rows]
            ).sum(axis=0)
            np.add.at(totals, text_indices[rows], window_sums.T.astype(float))
        return np.minimum(totals / np.maximum(text_bytes.lengths, 1)[:, None], 1)

    def identify(self, text: Column) -> Column:
        """Return a struct of the predicted language (``lang_pred``) and probability (``score``).

        Texts that are null, empty or contain no letters get ``und`` with score 0. Long texts are
        not truncated, and ties are broken by language name. The prediction is independent of all
        other columns and rows.
        """

        @F.arrow_udf("lang_pred string, score double")
        def predict(texts: pa.Array) -> pa.Array:
            probs = np.vstack(
                [self.probabilities(texts[rows]) for rows in chunk_by_bytes(texts)]
            )
            has_letter = pc.match_substring_regex(texts, LETTER).fill_null(False)
            labels = pc.if_else(
                has_letter, pc.take(self.languages, probs.argmax(1)), UNDETERMINED
            )
            scores = pc.if_else(pc.equal(labels, UNDETERMINED), 0.0, probs.max(axis=1))
            return pa.record_batch(
                {"lang_pred": labels, "score": scores}
            ).to_struct_array()

        return predict(text.cast("string"))


def _sample_training_excerpts(docs: DataFrame, sample_rows: int, seed: int) -> pa.Table:
    """Sample up to ``sample_rows`` excerpts, one per document, roughly balanced by language."""
    sample_key = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(2**53)) / 2**53
    labelled = docs.where(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"),
        text_or_empty().alias("text"),
        sample_key.alias("draw"),
    )
    language_counts = materialize(labelled.groupBy("lang").count(), "languages")
    # A document's expected rank in a random ordering of its language. Filtering on it first keeps
    # the number of rows that tasks emit from growing with the corpus.
    expected_rank = F.col("draw") * F.col("count")
    n_starts = F.greatest(F.length("text") - EXCERPT_CHARS, F.lit(0)) + 1
    excerpt = F.substring("text", F.pmod(F.hash("draw"), n_starts) + 1, EXCERPT_CHARS)
    sampled = labelled.join(language_counts, "lang").where(expected_rank < sample_rows)
    sampled = sampled.where(F.col("text").rlike(LETTER))
    sampled = sampled.select(
        expected_rank.alias("place"), "lang", excerpt.alias("excerpt")
    )
    return sampled.orderBy(sampled.columns).limit(sample_rows).toArrow()


def fit_language_model(
    docs: DataFrame,
    sample_rows: int = 8_000,
    units: int = 12,
    steps: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train a ``lang`` classifier on ``text`` excerpts from at most ``sample_rows`` documents.

    ``doc_id`` only seeds the sampling and may be null or duplicated. Rows with a null ``lang`` or
    no letters are skipped. If there are no usable rows, the model always predicts ``und``.
    More languages need more hidden ``units`` per direction and more training ``steps``.
    """
    sample = _sample_training_excerpts(docs, sample_rows, seed)
    rng = np.random.default_rng(seed)
    if not len(sample):
        return LanguageModel((UNDETERMINED,), init_weights(units, 1, rng))
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    excerpts = RaggedArray.of_bytes(sample["excerpt"].combine_chunks())
    windows, excerpt_indices = split_into_windows(excerpts, WINDOW_BYTES)
    network = init_weights(units, len(languages), rng)
    train(network, windows, labels[excerpt_indices], rng, steps)
    return LanguageModel(tuple(languages), network)


def is_held_out() -> Column:
    """Flag the 20% of documents held out for testing. Null ids are never held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0, F.lit(False)
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, whose text scores at least ``min_score`` for a known language.

    If the model was not trained on any language, only texts with no letters are dropped.
    """
    if model.languages == (UNDETERMINED,):
        return docs.where(text_or_empty().rlike(LETTER))
    pred = model.identify(F.col("text"))
    return docs.where(
        (pred["lang_pred"] != UNDETERMINED) & (pred["score"] >= min_score)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the documents and predict the language of every document."""
    docs = read_corpus(spark, data_dir)
    pred = fit_language_model(docs.where(~is_held_out())).identify(F.col("text"))
    predictions = docs.select(
        "doc_id", is_held_out().alias("held_out"), pred.alias("found")
    )
    return predictions.select("doc_id", "held_out", "found.*")
