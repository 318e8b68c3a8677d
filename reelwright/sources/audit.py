"""Source-to-target row count reconciliation, and checksums to detect input changes between runs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.errors import RowCountError

AUDIT_SCHEMA = "table_name string, rows_read bigint, rows_stored bigint"


class TableLoad(NamedTuple):
    """Source and target row counts for a table load."""

    table_name: str
    rows_read: int
    rows_stored: int


def validate_loads(loads: Iterable[TableLoad]) -> list[TableLoad]:
    """Return the loads sorted by table name, or raise :class:`RowCountError` if counts differ."""
    loads = sorted(loads)
    for name, rows_read, rows_stored in loads:
        if rows_read != rows_stored:
            raise RowCountError(
                f"{name}: read {rows_read} rows but stored {rows_stored}"
            )
    return loads


def content_checksum(df: DataFrame) -> Column:
    """Return a string aggregate of row count and checksum, independent of row and column order."""
    row_hash = F.xxhash64(
        *(part for name in sorted(df.columns) for part in (name, F.isnull(name)))
    )
    checksum = F.sum(row_hash.cast("decimal(38, 0)"))
    return F.concat_ws(" ", F.count("*"), F.lit("rows with checksum"), checksum)


def compute_file_metadata_digest(spark: SparkSession, paths: Sequence[str]) -> str:
    """Checksum the path, size and mtime of all files under ``paths`` without reading them."""
    files = spark.read.format("binaryFile").load(list(paths), recursiveFileLookup=True)
    metadata_df = files.drop("content")
    return metadata_df.agg(content_checksum(metadata_df)).first()[0]
