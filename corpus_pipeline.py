"""Convert raw documents to token IDs: ``spark-submit corpus_pipeline.py TABLES OUTPUT``.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Its
result is checkpointed as Parquet under ``spark.checkpoint.dir``, so losing an executor recomputes
at most part of one stage. All stages except the last preserve their input columns, regardless of
column names. Texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.llm.byte_bpe import load_multilingual_bpe
from reelwright.llm.corpus import read_corpus
from reelwright.llm.exact_dedup import drop_exact_duplicates
from reelwright.llm.jaccard_join import drop_near_duplicates
from reelwright.llm.language_id import (
    fit_language_model,
    is_held_out,
    filter_by_language_score,
)
from reelwright.llm.mixing import mix_sources, resample_documents
from reelwright.scratch import materialize
from reelwright.session import build_session


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or have a top language probability below 0.5.

    The model is trained on the ``lang`` column of ``docs``. If no row is labeled, no model can be
    trained and only texts without letters are dropped. Duplicate rows get the same result.
    """
    return filter_by_language_score(
        docs, fit_language_model(docs.where(~is_held_out()))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest ID.

    The comparison ignores ASCII case and treats null as an empty string.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest ID in each connected component.

    Documents are linked at a Jaccard similarity threshold of 0.8 over five-word shingles. Rows with
    no words or a null ID are retained, and rows that share an ID are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match source weights that cycle through 5, 2, 1.

    Rows are returned in schedule order, so each output file has the same mix. A null source counts
    as its own source, rows with no words are dropped, and rows that share an ID are one document.
    """
    return resample_documents(docs, mix_sources(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids`` (none for null text) and a SHA-256 of the decoded text."""
    return (
        load_multilingual_bpe(spark)
        .encode(docs, decode=True)
        .select(
            "doc_id",
            F.size("ids").cast("long").alias("n_tokens"),
            "ids",
            F.sha2("decoded", 256).alias("decoded_sha256"),
        )
    )


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mix", mix_to_weights),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all ``STAGES`` to ``<sf_dir>/documents.parquet``."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new Parquet folder for the result")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)
