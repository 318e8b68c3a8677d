"""A Parquet warehouse with atomic multi-table transactions.

A plain Spark overwrite deletes existing data before writing and cannot span tables. Instead, each
write is staged in a new folder, and a small snapshot file lists the folders of each table::

    movies/write_id=.../part-*.parquet
    ratings/write_id=.../part-*.parquet
    _snapshots/0000000007.json

Readers use the latest snapshot, so they never see the uncommitted writes of an interrupted job.
Nothing is ever overwritten or deleted; :meth:`Warehouse.unused_folders` lists what may be expired.
Only one job at a time should write to a warehouse.
"""

from __future__ import annotations

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelwright.errors import (
    ChangedInputError,
    ConcurrentModificationError,
    NoSuchTableError,
    TableExistsError,
)
from reelwright.filesystem import HadoopDirectory
from reelwright.scratch import generate_unique_path
from reelwright.sources.audit import TableLoad, validate_loads

SNAPSHOTS_DIR = "_snapshots"
RUNS_DIR = "_runs"
WRITE_ID = "write_id"

log = logging.getLogger(__name__)


def _snapshot_file(version: int) -> str:
    return f"{SNAPSHOTS_DIR}/{version:010d}.json"


def _run_folder(run_id: str) -> str:
    return f"{RUNS_DIR}/{quote(run_id, safe='')}"


def _find_latest_version(folder: HadoopDirectory) -> int:
    """Find the latest snapshot version by exponential search, relying on contiguous versions."""
    upper_bound = 1
    while folder.exists(_snapshot_file(upper_bound)):
        upper_bound *= 2
    return bisect_left(
        range(1, upper_bound), True, key=lambda v: not folder.exists(_snapshot_file(v))
    )


class Snapshot:
    """A point-in-time view of a warehouse's tables and job metadata (notes)."""

    def __init__(self, spark: SparkSession, folder: HadoopDirectory):
        self.spark, self._folder = spark, folder
        state = {"version": 0, "tables": {}, "notes": {}}
        if version := _find_latest_version(folder):
            state = json.loads(folder.read_text(_snapshot_file(version)))
        self.version: int = state["version"]
        self._tables: dict[str, dict] = state["tables"]
        self._notes: dict[str, Any] = state["notes"]

    def table_names(self) -> list[str]:
        return sorted(self._tables)

    def exists(self, name: str) -> bool:
        return name in self._tables

    def note(self, key: str, default: Any = None) -> Any:
        return self._notes.get(key, default)

    def folders(self, name: str, partitions: Iterable | None = None) -> list[str]:
        """List the table's Parquet folders, optionally pruned to integer or date ``partitions``."""
        folders = [self._folder / folder for folder in self._table(name)["folders"]]
        if partitions is None:
            return folders
        partition_values = set(map(str, partitions))
        return [
            folder
            for folder in folders
            if folder.rpartition("=")[2] in partition_values
        ]

    def read(self, name: str, partitions: Iterable | None = None) -> DataFrame:
        return self._read_folders(name, self.folders(name, partitions))

    def _table(self, name: str) -> dict:
        if not self.exists(name):
            raise NoSuchTableError(f"{self._folder.path} has no table {name}")
        return self._tables[name]

    def _read_folders(self, name: str, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(self._table(name)["schema"])
        if not folders:
            null_cols = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(null_cols)
        reader = self.spark.read.schema(schema).option("basePath", self._folder / name)
        return reader.parquet(*folders).drop(WRITE_ID)


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    if sorted(df.columns) != sorted(schema.names):
        raise ValueError(f"the table has the columns {schema.names}, not {df.columns}")
    return df.to(schema)


class Transaction(Snapshot):
    """Staged writes that are readable within the transaction and visible to others after commit.

    Multiple threads may write concurrently as long as they write to different tables.
    """

    def __init__(
        self, spark: SparkSession, folder: HadoopDirectory, run_id: str | None
    ):
        super().__init__(spark, folder)
        self._run_id = run_id
        self._written: list[tuple[str, dict]] = []
        self._unchanged = self._content()

    def replace(self, name: str, df: DataFrame) -> None:
        """Create or replace the table with the contents of ``df``."""
        self.drop(name)
        self.append(name, df)

    def create(self, name: str, df: DataFrame) -> None:
        """Create the table, or raise :class:`TableExistsError` without writing anything."""
        if self.exists(name):
            raise TableExistsError(f"{self._folder.path} already has a table {name}")
        self.append(name, df)

    def append(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Append rows, creating the table if needed. ``partition_by`` only affects a new table."""
        table_spec = {
            "schema": df.schema.toNullable().jsonValue(),
            "partition_by": partition_by,
        }
        table = self._tables.get(name, table_spec | {"folders": []})
        if table["schema"] != table_spec["schema"]:
            df = _conform_to_schema(df, StructType.fromJson(table["schema"]))
        manifest = self._write(name, df, table["partition_by"])
        table["folders"] = list(dict.fromkeys(table["folders"] + manifest["folders"]))
        self._tables[name] = table
        self._written.append((name, manifest))

    def read_last_append(self, name: str) -> DataFrame:
        """Read back this transaction's last append to the table to avoid recomputing it."""
        folders = dict(self._written)[name]["folders"]
        return self._read_folders(name, [self._folder / folder for folder in folders])

    def drop_partitions(self, name: str, partitions: Iterable) -> None:
        """Remove the given partitions from the next snapshot without deleting their files."""
        table = self._table(name)
        dropped_paths = set(self.folders(name, partitions))
        table["folders"] = [
            entry
            for entry in table["folders"]
            if self._folder / entry not in dropped_paths
        ]

    def drop(self, name: str) -> None:
        """Remove the table from the next snapshot without deleting its files."""
        self._tables.pop(name, None)

    def set_note(self, key: str, value: Any) -> None:
        """Record progress as JSON metadata, committed atomically with the data."""
        self._notes[key] = value

    def audit(
        self, table_names: Sequence[str], **source_counts: int
    ) -> list[TableLoad]:
        """Validate the row count of this transaction's last write to each table; raise on mismatch.

        The expected count comes from ``source_counts`` if given, else from the write metrics.
        """
        expected_counts = {
            name: manifest["rows"] for name, manifest in self._written
        } | source_counts
        return validate_loads(
            TableLoad(name, expected_counts[name], self.read_last_append(name).count())
            for name in table_names
        )

    def publish(self) -> None:
        """Commit the transaction by writing the next snapshot, unless nothing has changed."""
        if self._content() == self._unchanged:
            return
        self.version += 1
        try:
            self._folder.create_text(_snapshot_file(self.version), self._content())
        except FileExistsError as error:
            raise ConcurrentModificationError(
                f"{self._folder.path} changed during this job"
            ) from error

    def _content(self) -> str:
        return json.dumps(
            {"version": self.version, "tables": self._tables, "notes": self._notes}
        )

    def _write(self, name: str, df: DataFrame, partition_by: str | None) -> dict:
        """Stage rows in a new folder, or reuse a write completed by a prior attempt of this run."""
        manifest_path = None
        if self._run_id:
            write_index = sum(table == name for table, _ in self._written)
            manifest_path = f"{_run_folder(self._run_id)}/{name}.{write_index}.json"
            if self._folder.exists(manifest_path):
                return json.loads(self._folder.read_text(manifest_path))
        folder = f"{name}/{WRITE_ID}=w{uuid.uuid4().hex}"
        observation = Observation()
        observed_df = df.observe(observation, F.count("*").alias("rows"))
        observed_df.write.parquet(self._folder / folder, partitionBy=partition_by)
        folders = [folder]
        if partition_by:
            folders = [
                f"{folder}/{entry}"
                for entry in self._folder.names_in(folder)
                if "=" in entry
            ]
        manifest = {"folders": folders, "rows": observation.get["rows"]}
        log.info("%s: staged %d rows", name, manifest["rows"])
        if manifest_path:
            self._folder.create_text(manifest_path, json.dumps(manifest))
        return manifest


class Warehouse:
    """The tables under ``path``. Without a path, a new folder under ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.folder = HadoopDirectory(
            spark, path or generate_unique_path(spark, "warehouse")
        )

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot, which provides consistent reads across tables."""
        return Snapshot(self.spark, self.folder)

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    @contextmanager
    def change(
        self, run_id: str | None = None, input_digest: str = ""
    ) -> Iterator[Transaction]:
        """Open a transaction that commits atomically on exit. Nothing is committed on an exception.

        Retrying an interrupted transaction with the same ``run_id`` reuses its completed writes.
        ``input_digest`` identifies the input data; reusing a ``run_id`` with a different digest
        raises :class:`ChangedInputError`.
        """
        if run_id:
            digest_path = f"{_run_folder(run_id)}/inputs"
            if not self.folder.exists(digest_path):
                self.folder.create_text(digest_path, input_digest)
            if self.folder.read_text(digest_path) != input_digest:
                raise ChangedInputError(f"run {run_id!r} was started on other input")
        txn = Transaction(self.spark, self.folder, run_id)
        yield txn
        txn.publish()

    def unused_folders(self) -> list[str]:
        """List data folders not in the latest snapshot: replaced tables and uncommitted writes."""
        snapshot = self.snapshot()
        used = {
            path for name in snapshot.table_names() for path in snapshot.folders(name)
        }
        used_parents = {path.rpartition("/")[0] for path in used}
        unused = []
        for table in self.folder.names_in("."):
            for write_folder in self._data_folders(table):
                candidates = (
                    self._data_folders(write_folder)
                    if self.folder / write_folder in used_parents
                    else [write_folder]
                )
                unused += [
                    self.folder / path
                    for path in candidates
                    if self.folder / path not in used
                ]
        return unused

    def _data_folders(self, parent: str) -> list[str]:
        return [
            f"{parent}/{name}" for name in self.folder.names_in(parent) if "=" in name
        ]
