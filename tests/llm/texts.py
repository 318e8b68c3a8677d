"""Synthetic test documents and reference implementations for the corpus operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.scratch import create_small_dataframe

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r",
    "x",
    "one two",
    "trailing  ",
    "Ünïcode ÀB ab İ ß \u212a",
    "no\u00a0break\u2003em\u0085next\x1cfile \u3000 wide",
    "nul\x00byte 😀 漢字 e\u0301",
    "it's we'll 'd 'S I'M ''s 1st 2,000.50\r\n\r\n  end \n",
    "before<|endoftext|>after",
]
# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "block mask row file first digest item size bucket label count key blob whole ids"
)


def generate_text(seed: int, n_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)
    )


def replace_words(text: str, positions: Iterable[int], tag: object) -> str:
    """Replace the words at ``positions`` with placeholders containing ``tag``."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"edit{tag}at{position}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Build a multi-partition DataFrame with doc_id, text and any columns in ``extra_ddl``."""
    return create_small_dataframe(
        spark, rows, f"doc_id bigint, text string{extra_ddl}"
    ).repartition(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        dict.fromkeys(
            [*CONFLICTING_COLUMN_NAMES.split(), "dotted.name"], F.lit("extra")
        )
    )


def write_documents(path: Path, rows: Iterable[tuple]) -> None:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def query_corpus(data_dir: str, table: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return connection.sql(sql).fetchall()


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def shingle_set(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    words = WORD_PATTERN.findall(ascii_lower(text))
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_connected_components(
    shingle_sets: Mapping, threshold_percent: int = 80
) -> dict:
    """Map each key to the smallest key in its connected component, using all-pairs Jaccard similarity."""
    component_ids = {key: key for key in shingle_sets}
    for key, shingles in shingle_sets.items():
        for other in (
            other
            for other in shingle_sets
            if component_ids[other] != component_ids[key]
        ):
            overlap = len(shingles & shingle_sets[other])
            if overlap and 100 * overlap >= threshold_percent * (
                len(shingles) + len(shingle_sets[other]) - overlap
            ):
                low, high = sorted((component_ids[key], component_ids[other]))
                component_ids |= {
                    member: low
                    for member in shingle_sets
                    if component_ids[member] == high
                }
    return component_ids
