"""A token id store with random access to individual documents.

Each document's ids form one zstandard frame. Short frames compress poorly on their own, so all
frames share a dictionary trained on serialized id arrays. The store layout is::

    blocks/part-*.parquet   one file per shard, one row per block, all in ascending doc_id order
    manifest.json           the dictionary and its hash, the id type, each shard's token offset

A block holds about ``BLOCK_BYTES`` of frames, the hash of their dictionary, and an offset index of
each document's id, token count and byte offset. The manifest is written last, so its presence marks
the store as complete. Only compressed frames are shuffled, and only once.
"""

from __future__ import annotations

import base64
import hashlib
import json
from collections.abc import Iterator, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from reelwright.filesystem import HadoopDirectory
from reelwright.llm.arrays import RaggedArray, lengths_to_offsets, chunk_by_weight
from reelwright.llm.corpus import (
    select_id_and_text,
    read_corpus,
    resolve_vocabulary_path,
)
from reelwright.llm.pieces import encode_by_pieces, is_one_word
from reelwright.scratch import create_scratch_folder

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MANIFEST = "manifest.json"
BLOCK_BYTES = 32 << 10
# Use small row groups for cheap lookups, and skip dictionary encoding of the compressed frames.
FILE_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.enable.dictionary#frames": False,
}
DICTIONARY_BYTES = 64 << 10
# The dictionary targets short documents, so training samples are truncated to this length.
SAMPLE_CHARS = 2_000
WORDS_PER_LINE = 256
BLOCK_SCHEMA = (
    "shard int, first_id bigint, last_id bigint, ids_before bigint, dictionary_sha256 string, "
    "doc_ids array<bigint>, n_tokens array<bigint>, offsets array<bigint>, frames binary"
)


def _bytes_to_unicode() -> np.ndarray:
    """Return the byte-level alphabet: visible bytes map to themselves, others to U+0100 onward."""
    code_points = np.arange(256, dtype="<u2")
    needs_remap = [not chr(byte).isprintable() or byte == 0x20 for byte in range(256)]
    code_points[needs_remap] = 256 + np.arange(sum(needs_remap))
    return code_points


class _Encoder:
    """A ``tokenizers`` wrapper for byte-level tokenizers that can encode text piece by piece.

    The library spends longer on pre-tokenization than on BPE merges. Nearly all pieces are single
    words, so those are passed directly to the tokenizer's model.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        pre_tokenizer = tokenizer.pre_tokenizer
        if tokenizer.normalizer or not getattr(pre_tokenizer, "use_regex", False):
            raise ValueError(
                "the tokenizer must be a byte-level one without a normalizer"
            )
        if pre_tokenizer.add_prefix_space or tokenizer.truncation or tokenizer.padding:
            raise ValueError("the tokenizer must not add spaces, truncate or pad")
        tokenizer.encode_special_tokens = True
        # Disable the model's cache: it does not help with distinct pieces and would outlive the task.
        tokenizer.model._resize_cache(0)
        self._merger = Tokenizer(tokenizer.model)
        self._merger.pre_tokenizer = CharDelimiterSplit(" ")
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        self.token_bytes = np.array([len(token or "") for token in tokens])

    def __call__(self, pieces: pa.Array) -> RaggedArray:
        is_word = is_one_word(pieces)
        other_pieces = pieces.filter(~is_word).to_pylist()
        # Encode one line at a time, because a multi-line batch would use every core on the machine.
        lines = self._spelt(pieces.filter(is_word))
        encodings = chain(
            (self._merger.encode_batch_fast([line])[0] for line in lines),
            self._tokenizer.encode_batch_fast(
                [other_pieces], True, add_special_tokens=False
            ),
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        order = np.argsort(~is_word, kind="stable")
        piece_starts = lengths_to_offsets(RaggedArray.of_bytes(pieces).lengths[order])
        token_offsets = np.searchsorted(
            lengths_to_offsets(self.token_bytes[ids]), piece_starts
        )
        return RaggedArray(ids, token_offsets).take(order.argsort())

    @staticmethod
    def _spelt(words: pa.Array) -> Iterator[str]:
        """Map words to the byte-level alphabet and join them into space-separated lines."""
        data = RaggedArray.of_bytes(words)
        code_points = np.insert(
            _bytes_to_unicode()[data.values], data.offsets[1:], 0x20
        )
        line_starts = lengths_to_offsets(data.lengths + 1)[
            WORDS_PER_LINE::WORDS_PER_LINE
        ]
        return (
            line.tobytes().decode("utf-16-le")
            for line in np.split(code_points, line_starts)
        )


def _encode_and_serialize(
    batches: Iterator[pa.RecordBatch],
    tokenizer_json: Broadcast,
    end_id: int,
    id_type: str,
) -> Iterator[tuple[pa.Array, RaggedArray]]:
    """Yield each slice's ``doc_id`` values and token ids as ``id_type``, with ``end_id`` appended."""
    for batch, ids in encode_by_pieces(batches, _Encoder(tokenizer_json.value)):
        terminated_ids = np.insert(ids.values.astype(id_type), ids.offsets[1:], end_id)
        yield batch["doc_id"], RaggedArray(
            terminated_ids, lengths_to_offsets(ids.lengths + 1)
        )


def _train_dictionary(sample: DataFrame, encoder_args: tuple) -> bytes:
    """Train a zstandard dictionary on the sample's token ids; empty if the sample is too small."""

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, ids in _encode_and_serialize(batches, *encoder_args):
            yield pa.record_batch({"ids": ids.to_binary()})

    arrays = sample.mapInArrow(serialize, "ids binary").toArrow()["ids"].to_pylist()
    dictionary_size = min(DICTIONARY_BYTES, sum(map(len, arrays)) // 10)
    if len(arrays) < 16 or dictionary_size < 1_024:
        return b""
    return zstandard.train_dictionary(dictionary_size, arrays, k=64, d=6).as_bytes()


def _compress_documents(
    docs: DataFrame, encoder_args: tuple, dictionary: bytes, boundaries: list[int]
) -> DataFrame:
    """Compress each document into a ``frame`` and assign its ``shard`` by doc id ``boundaries``."""

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(dict_data=zstd_dict, write_checksum=True)
        for doc_ids, ids in _encode_and_serialize(batches, *encoder_args):
            shard_keys = doc_ids.fill_null(np.iinfo(np.int64).min).to_numpy()
            yield pa.record_batch(
                {
                    "shard": np.searchsorted(np.int64(boundaries), shard_keys).astype(
                        np.int32
                    ),
                    "doc_id": doc_ids,
                    "n_tokens": ids.lengths,
                    "frame": pa.array(
                        [compressor.compress(row) for row in ids], pa.binary()
                    ),
                }
            )

    return docs.mapInArrow(
        compress, "shard int, doc_id bigint, n_tokens bigint, frame binary"
    )


def _pack_blocks(shards: DataFrame, dictionary_sha256: str) -> DataFrame:
    """Pack frames into indexed blocks. Each partition must hold a single sorted shard."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for batch in batches:
            frames, counts = (
                RaggedArray.of_bytes(batch["frame"]),
                batch["n_tokens"].to_numpy(),
            )
            bounds = np.array(
                [
                    0,
                    *(
                        rows.stop
                        for rows in chunk_by_weight(frames.lengths, BLOCK_BYTES)
                    ),
                ]
            )
            offsets = frames.offsets[:-1] - np.repeat(
                frames.offsets[bounds[:-1]], np.diff(bounds)
            )
            yield pa.record_batch(
                {
                    "shard": batch["shard"].take(bounds[:-1]),
                    "first_id": batch["doc_id"]
                    .take(bounds[:-1])
                    .fill_null(np.iinfo(np.int64).min),
                    "last_id": batch["doc_id"].take(bounds[1:] - 1),
                    "ids_before": token_offset
                    + lengths_to_offsets(counts)[bounds[:-1]],
                    "dictionary_sha256": pa.repeat(dictionary_sha256, len(bounds) - 1),
                    "doc_ids": pa.ListArray.from_arrays(bounds, batch["doc_id"]),
                    "n_tokens": RaggedArray(counts, bounds).to_lists(),
                    "offsets": RaggedArray(offsets, bounds).to_lists(),
                    "frames": frames.joined(bounds).to_binary(),
                }
            )
            token_offset += counts.sum()

    return shards.mapInArrow(pack, BLOCK_SCHEMA)


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | Path,
    end_id: int = 0,
    n_shards: int | None = None,
    sample_rows: int = 2_000,
) -> None:
    """Tokenize every ``text``, append ``end_id`` and write the ids to a new directory at ``path``.

    ``n_shards`` defaults to the number of shuffle partitions. The dictionary is trained on at most
    ``sample_rows`` documents, which affects only the compression ratio. Special token strings are
    encoded as ordinary text. Null or empty text is stored as just ``end_id``, and long texts are
    never truncated. Every row is stored: null ids sort first, and ties on id are broken by frame
    bytes. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    docs = select_id_and_text(docs)
    n_shards = n_shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    max_token_id = max(len(_Encoder(tokenizer_json).token_bytes) - 1, end_id)
    id_type = "<u2" if max_token_id < 1 << 16 else "<u4"
    encoder_args = (spark.sparkContext.broadcast(tokenizer_json), end_id, id_type)

    fractions = [(shard + 1) / n_shards for shard in range(n_shards)]
    quantiles = F.percentile_approx("doc_id", fractions, max(1_000, 10 * n_shards))
    n_docs, boundaries = docs.agg(F.count("*"), quantiles).first()
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(max(n_docs, 1)))
    sample = docs.where(sample_key < sample_rows).withColumn(
        "text", F.left("text", F.lit(SAMPLE_CHARS))
    )
    dictionary = _train_dictionary(
        sample.orderBy(sample_key, "text").limit(sample_rows), encoder_args
    )
    digest = hashlib.sha256(dictionary).hexdigest()

    store_dir = HadoopDirectory(spark, path)
    frames = _compress_documents(
        docs, encoder_args, dictionary, (boundaries or [])[:-1]
    )
    sorted_frames = frames.repartitionById(n_shards, "shard").sortWithinPartitions(
        "doc_id", "frame"
    )
    writer = _pack_blocks(sorted_frames, digest).write.options(**FILE_OPTIONS)
    writer.parquet(store_dir / "blocks", compression="none")

    index = spark.read.schema(BLOCK_SCHEMA).parquet(store_dir / "blocks")
    index = index.select("shard", F.explode("n_tokens").alias("n_tokens"))
    totals = dict(index.groupBy("shard").sum("n_tokens").collect())
    manifest = {
        "id_type": id_type,
        "end_id": end_id,
        "tokenizer_sha256": hashlib.sha256(tokenizer_json.encode()).hexdigest(),
        "shard_starts": lengths_to_offsets(
            [totals.get(shard, 0) for shard in range(n_shards)]
        ).tolist(),
        "dictionary_sha256": digest,
        "dictionary": base64.b64encode(dictionary).decode(),
    }
    store_dir.create_text(MANIFEST, json.dumps(manifest))


def read_token_store(
    spark: SparkSession,
    path: str,
    doc_ids: Sequence[int] | None = None,
    as_bytes: bool = False,
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    If ``doc_ids`` is given, only row groups in their range are read and only their frames are
    decompressed. ``ids`` is an array, or packed little-endian uint32 values if ``as_bytes`` is set.
    Reading fails on a corrupt frame or a block written with a different dictionary.
    """
    store_dir = HadoopDirectory(spark, path)
    manifest = json.loads(store_dir.read_text(MANIFEST))
    dictionary = base64.b64decode(manifest.pop("dictionary"))
    digest = hashlib.sha256(dictionary).hexdigest()

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )
        for batch in batches:
            if set(batch["dictionary_sha256"].to_pylist()) - {digest}:
                raise ValueError(
                    f"{path} has blocks that were written with another dictionary"
                )
            frames = _unpack_frames(batch, manifest["shard_starts"])
            if doc_ids is not None:
                frames = frames.filter(
                    pc.is_in(frames["doc_id"], pa.array(doc_ids, pa.int64()))
                )
            for rows in chunk_by_weight(frames["n_tokens"].to_numpy(), 1 << 20):
                chunk = frames[rows]
                id_bytes = b"".join(
                    map(decompressor.decompress, chunk["frame"].to_pylist())
                )
                values = np.frombuffer(id_bytes, manifest["id_type"]).astype("<i4")
                ids = RaggedArray(
                    values, lengths_to_offsets(chunk["n_tokens"].to_numpy())
                )
                column = ids.to_binary() if as_bytes else ids.to_lists()
                yield chunk.drop_columns("frame").append_column("ids", column)

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(store_dir / "blocks")
    if doc_ids:
        in_range = (F.col("first_id") <= max(doc_ids)) & (
            F.col("last_id") >= min(doc_ids)
        )
        requested_ids = F.lit(list(doc_ids)).cast("array<bigint>")
        blocks = blocks.where(in_range & F.arrays_overlap("doc_ids", requested_ids))
    ids_sql_type = "binary" if as_bytes else "array<int>"
    return blocks.mapInArrow(
        decompress, f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_sql_type}"
    )


def _unpack_frames(blocks: pa.RecordBatch, shard_starts: list[int]) -> pa.RecordBatch:
    """Extract each document's ``frame`` and ``start`` using the blocks' offset index."""
    counts = RaggedArray.of_lists(blocks["n_tokens"])
    data = RaggedArray.of_bytes(blocks["frames"])
    block_starts = (
        np.take(shard_starts, blocks["shard"]) + blocks["ids_before"].to_numpy()
    )
    token_offsets = lengths_to_offsets(counts.values)
    frame_offsets = data.offsets[counts.owners] + blocks["offsets"].flatten().to_numpy()
    return pa.record_batch(
        {
            "doc_id": blocks["doc_ids"].flatten(),
            "start": (block_starts - token_offsets[counts.offsets[:-1]])[counts.owners]
            + token_offsets[:-1],
            "n_tokens": counts.values,
            "frame": RaggedArray(
                data.values, np.append(frame_offsets, len(data.values))
            ).to_binary(),
        }
    )


def stored_token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip the corpus through a token store; return each document's offset, length and CRC."""
    path = create_scratch_folder(spark, "tokens")
    tokenizer_file = resolve_vocabulary_path(DEFAULT_TOKENIZER, tokenizer_dir)
    write_token_store(read_corpus(spark, data_dir), path, tokenizer_file)
    stored_docs = read_token_store(spark, path, as_bytes=True)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
