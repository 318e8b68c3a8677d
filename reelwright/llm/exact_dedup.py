"""Exact deduplication of incoming Parquet files with stateful Structured Streaming.

The first streaming query hashes each text once. The second keeps one RocksDB state entry per
digest, with no expiry: the id, file and row of the first document seen with that digest. Text is
never stored in the state or included in its shuffle, and each task pre-aggregates its own
duplicates. A document with a known digest is a candidate duplicate, which is verified byte for byte
against the first document to rule out hash collisions.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from reelwright.llm.corpus import SCHEMAS, ascii_lower, text_or_empty
from reelwright.llm.id_sets import IdSet
from reelwright.operators.joins import lookup_join
from reelwright.scratch import materialize, create_scratch_folder
from reelwright.sources.warehouse import Warehouse

STATE_STORE = "spark.sql.streaming.stateStore"
STATE_SETTINGS = {
    f"{STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
    # Prevent RocksDB from preallocating disk space for its logs in every partition.
    f"{STATE_STORE}.rocksdb.allowFAllocate": "false",
}
ROW_LOCATION_COLUMNS = ("file", "row")
LAST_BATCH = "last_batch"


def sha256(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the UTF-8 encoded text."""
    return F.unhex(F.sha2(text, 256))


def _create_stateful_session(spark: SparkSession) -> SparkSession:
    """Create a session with the caller's configuration and a RocksDB state store."""
    session = spark.newSession()
    for key, value in (spark.conf.getAll | STATE_SETTINGS).items():
        if key.startswith(STATE_STORE) or session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def _select_with_row_location(df: DataFrame, *columns: Column) -> DataFrame:
    file_path = F.col("_metadata.file_path")
    row_index = F.col("_metadata.row_index")
    return df.select(file_path.alias("file"), row_index.alias("row"), *columns)


class ExactDedup:
    """Incrementally finds exact duplicate texts in the Parquet files at ``source``.

    ``folder`` stores the state and results, so later runs can resume from it. Source files must not
    be moved, because they are reread to verify candidate duplicates; a missing file is an error.
    Texts are compared after applying ``normalize``. The result is exact for any ``digest``.

    Null text is treated as empty, and texts are never truncated. Every row is counted, including
    those with a null or duplicate id. Each duplicate group keeps the row with the largest id (null
    sorts lowest), with ties going to the last file and row. Empty input produces empty output.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str | None = None,
        schema: StructType | str = SCHEMAS["documents"],
        normalize: Callable[[Column], Column] = ascii_lower,
        digest: Callable[[Column], Column] = sha256,
    ):
        self._spark = spark
        self._source = source.rstrip("/")
        self._schema = schema
        self._normalize, self._digest = normalize, digest
        self._store = Warehouse(
            spark, folder or create_scratch_folder(spark, "exact-dedup")
        )

    def catch_up(self, files_per_batch: int = 10_000) -> None:
        """Ingest all unprocessed files exactly once, even after a failure."""
        session = _create_stateful_session(self._spark)
        fingerprints_path = self._store.folder / "_fingerprints"

        def read_stream(path: str, schema: StructType | str) -> DataFrame:
            reader = session.readStream.option("maxFilesPerTrigger", files_per_batch)
            return reader.schema(schema).parquet(path)

        def run_available_now(writer: DataStreamWriter, name: str) -> None:
            writer = writer.option(
                "checkpointLocation", self._store.folder / f"_streams/{name}"
            )
            writer.trigger(availableNow=True).start().awaitTermination()

        # Use a glob pattern so the source can be either a single file or a directory.
        source_stream = read_stream(
            re.sub(r"[^/]+$", r"{\g<0>}", self._source), self._schema
        )
        fingerprints = self._fingerprints(source_stream)
        run_available_now(
            fingerprints.writeStream.format("parquet").option(
                "path", fingerprints_path
            ),
            "fingerprints",
        )

        new_rows = read_stream(fingerprints_path, fingerprints.schema)
        first_seen = F.min(F.struct("arrived", "doc_id", *ROW_LOCATION_COLUMNS)).alias(
            "first"
        )
        state = (
            new_rows.withColumn("arrived", F.current_timestamp())
            .groupBy("digest")
            .agg(first_seen)
        )
        rows_and_state = new_rows.unionByName(state, allowMissingColumns=True)
        run_available_now(
            rows_and_state.writeStream.outputMode("update").foreachBatch(self._record),
            "state",
        )

    def verdicts(self) -> DataFrame:
        """Return the dedup result for each ingested row, with its ``digest``, ``file`` and ``row``.

        In each group of ``group_size`` duplicates, ``kept`` flags the retained row and ``keep_id``
        is its id, which may change as more data arrives. ``first_id`` identifies the first document
        seen with the digest and never changes.
        """
        snapshot = self._store.snapshot()
        if snapshot.exists("sightings"):
            fingerprints = snapshot.read("sightings")
            collisions = snapshot.read("collisions")
        else:
            fingerprints = self._fingerprints(self._files()).limit(0)
            fingerprints = fingerprints.withColumn("first_id", F.col("doc_id"))
            collisions = fingerprints.select(
                *ROW_LOCATION_COLUMNS, F.lit("").alias("text")
            )
        # Resolve hash collisions: rows that differ from their digest's first text group by full text.
        variant = F.coalesce(F.concat(F.lit("="), "text"), F.lit(""))
        rows = fingerprints.join(
            collisions, list(ROW_LOCATION_COLUMNS), "left"
        ).withColumn("variant", variant)
        group_keys = ["digest", "variant"]
        row_key = F.struct("doc_id", *ROW_LOCATION_COLUMNS)
        groups = rows.groupBy(group_keys).agg(
            F.max(row_key).alias("keep"), F.count("*").alias("group_size")
        )
        return lookup_join(rows, groups, group_keys).select(
            "doc_id",
            F.col("keep.doc_id").alias("keep_id"),
            "group_size",
            (row_key == F.col("keep")).alias("kept"),
            "first_id",
            "digest",
            *ROW_LOCATION_COLUMNS,
        )

    def kept_rows(self) -> DataFrame:
        """Return the deduplicated rows with all source columns."""
        retained_ids = IdSet(self.verdicts().where("kept"), "row", scope=["file"])
        rows = _select_with_row_location(self._files(), F.struct("*").alias("whole"))
        return retained_ids.rows_in(rows).select("whole.*")

    def _files(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(self._source)

    def _fingerprints(self, docs: DataFrame) -> DataFrame:
        digest = self._digest(self._normalize(text_or_empty())).alias("digest")
        return _select_with_row_location(docs, F.col("doc_id").cast("long"), digest)

    def _record(self, batch: DataFrame, batch_id: int) -> None:
        """Join a micro-batch's new rows to its state updates and append the results."""
        # Evaluate the batch even if it was already written, so that Spark commits its state.
        path = f"{create_scratch_folder(self._spark, 'batch')}/rows"
        batch.write.parquet(path)
        with self._store.change() as transaction:
            if batch_id <= transaction.note(LAST_BATCH, -1):
                return
            # Use the caller's session: stateful streaming disables AQE, needed for skewed digests.
            rows = self._spark.read.schema(batch.schema).parquet(path)
            state_updates = rows.where(F.col("first").isNotNull()).select(
                "digest", "first"
            )
            new_rows = rows.where(F.col("first").isNull()).drop("first")
            joined = materialize(
                lookup_join(new_rows, state_updates, ["digest"]), "arrivals"
            )
            candidates = joined.where("file != first.file OR row != first.row")
            transaction.append("collisions", self._collisions(candidates))
            fingerprints = joined.withColumn("first_id", F.col("first.doc_id")).drop(
                "first"
            )
            transaction.append("sightings", fingerprints)
            transaction.set_note(LAST_BATCH, batch_id)

    def _collisions(self, candidates: DataFrame) -> DataFrame:
        """Return the location and normalized text of candidates that differ from ``first``."""
        location_pair = F.array(
            F.struct(*ROW_LOCATION_COLUMNS), F.struct("first.file", "first.row")
        )
        locations = candidates.select(F.inline(location_pair))
        file_paths = [path for (path,) in locations.select("file").distinct().collect()]
        texts = _select_with_row_location(
            self._files(), text_or_empty().alias("text")
        ).where(F.col("file").isin(file_paths))
        texts = IdSet(locations, "row", scope=["file"]).rows_in(texts)
        candidate_texts = lookup_join(candidates, texts, ROW_LOCATION_COLUMNS, "left")
        candidate_texts = candidate_texts.select(
            F.struct(*ROW_LOCATION_COLUMNS, "text").alias("hit"),
            "first.file",
            "first.row",
        )
        text = F.col("hit.text")
        first_text = F.col("text")
        missing_text_error = F.raise_error(
            F.concat(F.lit("no text to compare with in "), "file")
        )
        is_collision = F.when(
            text.isNull() | first_text.isNull(), missing_text_error
        ).otherwise(
            (text != first_text)
            & (self._normalize(text) != self._normalize(first_text))
        )
        collisions = lookup_join(
            candidate_texts, texts, ROW_LOCATION_COLUMNS, "left"
        ).where(is_collision)
        return collisions.select(
            "hit.file", "hit.row", self._normalize(text).alias("text")
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Stage ``docs`` as Parquet files and deduplicate them with :class:`ExactDedup`."""
    spark = docs.sparkSession
    staging_path = f"{create_scratch_folder(spark, 'landing')}/documents"
    docs.write.parquet(staging_path, compression="zstd")
    dedup = ExactDedup(spark, staging_path, schema=docs.schema)
    dedup.catch_up()
    return dedup.kept_rows()


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate group size and retained id, ignoring ASCII case."""
    dedup = ExactDedup(spark, f"{data_dir}/documents.parquet")
    dedup.catch_up()
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    return dedup.verdicts().select("doc_id", "keep_id", "group_size", "kept", digest)


EXACT_COPY_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(lowered) AS text_sha256
FROM (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                             'abcdefghijklmnopqrstuvwxyz') AS lowered
    FROM documents
)
WINDOW same AS (PARTITION BY lowered)
"""
