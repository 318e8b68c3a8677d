"""Standalone bulk loads of the large ratings file."""

from __future__ import annotations

import logging
from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.jobs import entry_point
from reelwright.operators.ordering import (
    BLOCK_BITS,
    get_block_id,
    compute_block_offsets,
    with_row_index,
    with_exclusive_prefix_sum,
)
from reelwright.plans.loads.refresh import RATINGS
from reelwright.scratch import materialize
from reelwright.sources.audit import TableLoad
from reelwright.sources.database import Database
from reelwright.sources.tables import RATING_COLUMNS, read_table
from reelwright.sources.warehouse import Warehouse

PROGRESS_METADATA_KEY = "ratings_load"
CHUNK_ROWS = 1_000_000

log = logging.getLogger(__name__)


def bulk_reload(ratings: DataFrame, target: Warehouse | Database) -> list[TableLoad]:
    """Overwrite the ratings table in one parallel write, failing on a row count mismatch."""
    with target.change() as txn:
        indexed_ratings = with_row_index(ratings, "line_pos")
        txn.replace(RATINGS, indexed_ratings.select("row_index", *RATING_COLUMNS))
        return txn.audit([RATINGS], ratings=ratings.count())


@entry_point
def reload_ratings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the ratings table from the source file, with a zero-based index in file order."""
    warehouse = Warehouse(spark, target)
    bulk_reload(read_table(spark, data_dir, "film_ratings"), warehouse)
    return warehouse.read(RATINGS)


def _log_progress(done: int, slices: int) -> None:
    log.info("loaded %d of %d slices of the ratings", done, slices)


def _in_position_range(
    lower_exclusive: int | None, upper_inclusive: int | None
) -> Column:
    position = F.col("line_pos")
    always_true = F.lit(True)
    above_lower_bound = (
        always_true if lower_exclusive is None else position > lower_exclusive
    )
    return above_lower_bound & (
        always_true if upper_inclusive is None else position <= upper_inclusive
    )


def load_in_slices(
    ratings: DataFrame,
    target: Warehouse | Database,
    slices: int = 3,
    on_progress: Callable[[int, int], None] = _log_progress,
) -> None:
    """Append the ratings by position range, so an interruption loses at most one range of work.

    Each range is written in parallel and committed together with a progress checkpoint. A restart
    reuses the saved ranges and resumes after the last completed one. Rerunning a completed load is
    a no-op.
    """
    with target.change() as txn:
        progress = txn.note(PROGRESS_METADATA_KEY)
    if progress is None:
        probabilities = [step / slices for step in range(1, slices)]
        boundaries = ratings.approxQuantile(
            "line_pos", probabilities, relativeError=0.01
        )
        progress = {"cuts": [int(boundary) for boundary in boundaries], "done": 0}
    ranges = list(pairwise([None, *progress["cuts"], None]))
    for done in range(progress["done"] + 1, len(ranges) + 1):
        with target.change() as txn:
            txn.append(RATINGS, ratings.where(_in_position_range(*ranges[done - 1])))
            txn.set_note(
                PROGRESS_METADATA_KEY, progress | {"done": done, "of": len(ranges)}
            )
        on_progress(done, len(ranges))


def _find_chunk_boundary_blocks(
    source_df: DataFrame, chunk_rows: int, total_rows: int
) -> DataFrame:
    """Return the position blocks that contain the first or last row of a chunk."""
    block_offset = F.col("_offset")
    block_size = F.col("_size")
    offset_in_chunk = F.pmod(block_offset, chunk_rows)
    is_boundary = (
        (offset_in_chunk == 0)
        | (offset_in_chunk + block_size >= chunk_rows)
        | (block_offset + block_size == total_rows)
    )
    blocks = compute_block_offsets(source_df, "line_pos", F.lit(1)).where(is_boundary)
    return materialize(blocks.select("_block", F.lit(True).alias("is_edge")), "edges")


def audit_chunks(
    source_df: DataFrame, stored_df: DataFrame, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """For every ``chunk_rows`` consecutive source rows, count the stored rows in their range.

    The tables are unioned, and a running count of source rows assigns each position to a chunk.
    This avoids a range join and also detects stored rows with no source row. Blocks in the interior
    of a chunk are pre-aggregated to one row each, so few rows need sorting.
    """
    total_rows = source_df.count()
    count_cols = ("source_rows", "stored_rows", "stored_rated")
    sum_exprs = [F.sum(name).alias(name) for name in count_cols]
    row_flags = source_df.selectExpr("line_pos", "1", "0", "0").union(
        stored_df.selectExpr("line_pos", "0", "1", "int(rating IS NOT NULL)")
    )
    row_flags = row_flags.toDF("line_pos", *count_cols).select(
        "*", get_block_id("line_pos")
    )
    row_flags = row_flags.join(
        _find_chunk_boundary_blocks(source_df, chunk_rows, total_rows), "_block", "left"
    )
    position_key = F.when(F.col("is_edge"), F.col("line_pos")).otherwise(
        F.shiftleft("_block", BLOCK_BITS)
    )
    position_counts = materialize(
        row_flags.groupBy(position_key.alias("place")).agg(*sum_exprs), "places"
    )
    position_counts = with_exclusive_prefix_sum(
        position_counts, "place", F.col("source_rows"), "before"
    )

    preceding_rows = F.col("before")
    is_within_chunk = (F.pmod(preceding_rows, chunk_rows) > 0) & (
        preceding_rows < total_rows
    )
    return (
        position_counts.where((F.col("source_rows") > 0) | is_within_chunk)
        .groupBy(F.expr(f"before DIV {chunk_rows:d}").alias("chunk_no"))
        .agg(
            F.min("place").alias("first_pos"),
            F.max("place").alias("last_pos"),
            *sum_exprs,
        )
    )
