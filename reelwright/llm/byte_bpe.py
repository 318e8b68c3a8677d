"""Byte-level BPE as recursive DuckDB queries, one in-process connection per Spark partition.

The distinct words in a batch are exploded into (token, position) rows. Each recursive step joins
them to the merge table and merges each word's leftmost lowest-rank pair, until no mergeable pairs
remain. Decoding joins to the vocabulary and concatenates the bytes in order. There is no shuffle,
and only the vocabulary, whose size is independent of the corpus, is broadcast.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator, Mapping
from contextlib import closing
from functools import cached_property
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from reelwright.llm.arrays import RaggedArray, lengths_to_offsets, ranges
from reelwright.llm.corpus import (
    select_id_and_text,
    read_corpus,
    resolve_vocabulary_path,
)
from reelwright.llm.pieces import SPLIT_PATTERN, encode_by_pieces, is_one_word

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
# One merge per step is quadratic in word length, so longer words use an equivalent heap algorithm.
MAX_RECURSIVE_BYTES = 256
DECODE_BATCH_SIZE = 500_000

# Each row stores the next token to avoid a window function. ``best`` packs the rank and position
# of the word's next merge. It is initialized past the end of any word and becomes null once the
# word is fully merged. Words that are already in the vocabulary skip merging.
MERGE_SQL = f"""
WITH RECURSIVE whole_words AS (
    SELECT word, token FROM words JOIN vocabulary USING (piece)
), states(word, pos, token, next_token, best) AS (
    SELECT word, pos, token, next_token, {MAX_RECURSIVE_BYTES + 1}
    FROM bytes ANTI JOIN whole_words USING (word)
    UNION ALL (
        WITH contracted AS MATERIALIZED (
            SELECT word, pos - (pos > merge_at)::INTEGER AS pos,
                   CASE WHEN pos = merge_at + 1 THEN merged ELSE token END AS token,
                   CASE WHEN pos = merge_at - 1 THEN merged ELSE next_token END AS next_token
            FROM (SELECT *, best >> 9 AS merged, best & 511 AS merge_at FROM states)
            WHERE pos <> merge_at
        )
        SELECT word, pos, token, next_token, best
        FROM contracted LEFT JOIN (
            SELECT word, min(rank * 512 + pos) AS best
            FROM contracted JOIN merges USING (token, next_token)
            GROUP BY word
        ) USING (word)
    )
)
SELECT word, pos, token FROM states WHERE best IS NULL
UNION ALL SELECT word, 0, token FROM whole_words
UNION ALL SELECT word, generate_subscripts(tokens, 1), unnest(tokens)
          FROM long_words ANTI JOIN whole_words USING (word)
ORDER BY word, pos
"""
DECODE_SQL = """
SELECT text, unhex(string_agg(digits, '' ORDER BY pos)), count(*) - count(digits)
FROM ids LEFT JOIN vocabulary USING (token)
GROUP BY text
"""


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a rank file. Each line holds a base64-encoded token and its rank (also its id)."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def _tables(ranks: Mapping[bytes, int]) -> tuple[pa.Table, pa.Table]:
    """Build the vocabulary table and the merge table of all token pairs that form another token."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    merges = [
        {
            "token": ranks[piece[:split]],
            "next_token": ranks[piece[split:]],
            "rank": rank,
        }
        for piece, rank in ranks.items()
        for split in range(1, len(piece))
        if piece[:split] in ranks and piece[split:] in ranks
    ]
    schema = pa.schema(dict.fromkeys(("token", "next_token", "rank"), pa.int32()))
    vocabulary = pa.table(
        {"piece": list(ranks), "token": pa.array(ranks.values(), pa.int32())}
    )
    return vocabulary, pa.Table.from_pylist(merges, schema)


def _merge_long_word(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply the same merges as ``MERGE_SQL``, in the same order, in O(n log n) using a heap."""
    ends = {start: start + 1 for start in range(len(word))}
    starts = {end: start for start, end in ends.items()}
    heap = []

    def push_candidate(boundary: int) -> None:
        if boundary in starts and boundary in ends:
            rank = ranks.get(word[starts[boundary] : ends[boundary]])
            if rank is not None:
                heapq.heappush(heap, (rank, starts[boundary], boundary, ends[boundary]))

    for boundary in range(1, len(word)):
        push_candidate(boundary)
    while heap:
        _, start, boundary, end = heapq.heappop(heap)
        if ends.get(start) == boundary and ends.get(boundary) == end:
            del ends[boundary], starts[boundary]
            ends[start], starts[end] = end, start
            push_candidate(start)
            push_candidate(end)
    return [ranks[word[start:end]] for start, end in ends.items()]


class _BpeConnection:
    """A per-task DuckDB connection with the vocabulary and merge tables loaded."""

    def __init__(self, vocabulary: pa.Table, merges: pa.Table):
        self._db = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._db.from_arrow(vocabulary).project("*, hex(piece) AS digits").create(
            "vocabulary"
        )
        self._db.from_arrow(merges).create("merges")
        self._vocabulary = vocabulary
        # This regex engine matches the same Unicode letters as tiktoken; ``regex`` matches more.
        self._split = Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str

    def close(self) -> None:
        self._db.close()

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        return dict(zip(*self._vocabulary.to_pydict().values(), strict=True))

    def _run(self, sql: str, **tables: dict) -> pa.Table:
        for name, columns in tables.items():
            self._db.register(name, pa.table(columns))
        return self._db.sql(sql).to_arrow_table()

    def encode(self, pieces: pa.Array) -> RaggedArray:
        """Pre-tokenize each piece with the split pattern and return its token ids in order."""
        is_word = is_one_word(pieces)
        splits = list(map(self._split, pieces.filter(~is_word).to_pylist()))
        split_words = pa.array(
            [word for matches in splits for word, _ in matches], pa.string()
        )
        words = pa.concat_arrays([pieces.filter(is_word), split_words]).cast(
            pa.binary()
        )
        word_counts = np.ones(len(pieces), int)
        word_counts[is_word.sum() :] = [len(matches) for matches in splits]
        order = np.argsort(~is_word, kind="stable")
        return (
            self._merge(words)
            .joined(lengths_to_offsets(word_counts))
            .take(order.argsort())
        )

    def _merge(self, words: pa.Array) -> RaggedArray:
        word_bytes = RaggedArray.of_bytes(words)
        is_long = word_bytes.lengths > MAX_RECURSIVE_BYTES
        short_words = word_bytes.where(~is_long[word_bytes.owners])
        byte_tokens = np.array(
            [self._ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        tokens = byte_tokens[short_words.values]
        word_ids = short_words.owners.astype(np.int32)
        long_word_tokens = [
            _merge_long_word(word, self._ranks)
            for word in words.filter(is_long).to_pylist()
        ]
        result = self._run(
            MERGE_SQL,
            words={"word": np.arange(len(words), dtype=np.int32), "piece": words},
            bytes={
                "word": word_ids,
                "pos": ranges(0, short_words.lengths).astype(np.int32),
                "token": tokens,
                "next_token": np.where(
                    np.diff(word_ids, append=-1) == 0, np.roll(tokens, -1), -1
                ),
            },
            long_words={
                "word": np.flatnonzero(is_long).astype(np.int32),
                "tokens": pa.array(long_word_tokens, pa.list_(pa.int32())),
            },
        )
        token_counts = np.bincount(result["word"].to_numpy(), minlength=len(words))
        return RaggedArray(result["token"].to_numpy(), lengths_to_offsets(token_counts))

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each row of token ids to bytes."""
        chunks = [[] for _ in range(len(ids))]
        text_ids = ids.owners.astype(np.int32)
        for start in range(0, len(text_ids), DECODE_BATCH_SIZE):
            batch_slice = slice(start, start + DECODE_BATCH_SIZE)
            positions = np.arange(len(text_ids[batch_slice]), dtype=np.int32)
            table = {
                "text": text_ids[batch_slice],
                "pos": positions,
                "token": ids.values[batch_slice],
            }
            result_columns = self._run(DECODE_SQL, ids=table).to_pydict().values()
            for text_id, chunk, n_unknown in zip(*result_columns, strict=True):
                if n_unknown:
                    raise ValueError(
                        f"{n_unknown} ids of a text are not in the vocabulary"
                    )
                chunks[text_id].append(chunk)
        return pa.array(map(b"".join, chunks), pa.binary())


class ByteBpe:
    """A byte-level BPE tokenizer defined by ``ranks`` and ``SPLIT_PATTERN``; no special tokens.

    Rows are processed independently, so null document ids and duplicate rows pass through, and
    empty input produces empty output. Null or empty text encodes to an empty list, and a null or
    empty id list decodes to empty bytes. Texts and words are never truncated. When pairs tie on
    rank, the leftmost is merged first.
    """

    def __init__(self, spark: SparkSession, ranks: Mapping[bytes, int]):
        self._tables = spark.sparkContext.broadcast(_tables(ranks))

    def encode(self, docs: DataFrame, decode: bool = False) -> DataFrame:
        """Return ``doc_id`` and token ``ids``, plus round-trip ``decoded`` bytes if ``decode``."""
        broadcast_tables = self._tables

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with closing(_BpeConnection(*broadcast_tables.value)) as connection:
                for batch, ids in encode_by_pieces(batches, connection.encode):
                    columns = {"doc_id": batch["doc_id"], "ids": ids.to_lists()}
                    if decode:
                        columns["decoded"] = connection.decode(ids)
                    yield pa.record_batch(columns)

        schema = "doc_id bigint, ids array<int>" + (
            ", decoded binary" if decode else ""
        )
        return select_id_and_text(docs).mapInArrow(encode_partition, schema)

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the bytes ``decoded`` from ``ids``. Fails on unknown token ids."""
        broadcast_tables = self._tables

        def decode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with closing(_BpeConnection(*broadcast_tables.value)) as connection:
                for batch in batches:
                    decoded = connection.decode(RaggedArray.of_lists(batch["ids"]))
                    yield pa.record_batch(
                        {"doc_id": batch["doc_id"], "decoded": decoded}
                    )

        rows = encoded.select(
            F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")
        )
        return rows.mapInArrow(decode_partition, "doc_id bigint, decoded binary")


def load_multilingual_bpe(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> ByteBpe:
    """Load the tokenizer from the ``MULTILINGUAL_RANKS`` file."""
    return ByteBpe(
        spark, read_ranks(resolve_vocabulary_path(MULTILINGUAL_RANKS, tokenizer_dir))
    )


def bpe_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    encoded = load_multilingual_bpe(spark, tokenizer_dir).encode(
        read_corpus(spark, data_dir), decode=True
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
