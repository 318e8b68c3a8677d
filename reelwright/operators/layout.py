"""Size tasks by data volume and pre-partition tables for repeated joins in iterative algorithms."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.expressions import literal_map
from reelwright.operators.counts import find_heavy_hitters

# A key is salted once its row count exceeds this fraction of an average task's rows.
HOT_TASK_SHARE = 0.5
# Spark's freqItems does not accept a support threshold much lower than this.
MIN_HOT_SHARE = 2e-4
TASK_ROWS = 1_500_000
# Key splits are hash-partitioned across tasks, which only balances if each task fits several.
PARTS_PER_TASK = 8
# Target number of rows in a block for each lookup row replicated to it.
BLOCK_ROWS_PER_KEY = 8
# A block's keys go in a hash table, which cannot spill. The one-time sort of its rows can spill.
MAX_BLOCK_KEYS = 5_000_000
MAX_BLOCK_ROWS = 30_000_000

Joiner = Callable[[DataFrame], DataFrame]


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Return a task count that uses every core and averages at most ``TASK_ROWS`` rows per task."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / TASK_ROWS))


def estimate_block_count(spark: SparkSession, rows: int, keys: int) -> int:
    """Estimate the block count for a repeatedly joined table from its row and key counts.

    Lookup rows are replicated to each block. With a fixed block size, a table that grows in both
    rows and keys would need more copies of a larger lookup, so block size scales with the key count
    up to a per-task limit. The result is a multiple of the core count to avoid idle cores.
    """
    max_block_size = MAX_BLOCK_ROWS if keys <= MAX_BLOCK_KEYS else MAX_BLOCK_KEYS
    block_size = max(TASK_ROWS, min(BLOCK_ROWS_PER_KEY * keys, max_block_size))
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(rows / (block_size * cores)))


def key_split_count(rows: Column) -> Column:
    """Return how many splits a key with this row count needs so that no split fills a task."""
    return F.ceil(rows * PARTS_PER_TASK / TASK_ROWS)


def find_hot_keys(rows: DataFrame, key: str, row_count: int) -> list:
    """Return the few values of ``key`` that have too many rows for a single task."""
    share = HOT_TASK_SHARE * TASK_ROWS / max(row_count, 1)
    if share >= 1:
        return []
    return [
        row[key]
        for row in find_heavy_hitters(rows, key, max(share, MIN_HOT_SHARE)).collect()
    ]


def _salt_count(rows: DataFrame, key: str, max_share: float) -> Column:
    """Return the number of salt buckets per key, each sized for up to ``max_share`` of the rows.

    At most ``1 / max_share`` keys need more than one bucket.
    """
    hot_keys = (
        find_heavy_hitters(rows, key, max_share)
        .select(key, "rows", "total_rows")
        .collect()
    )
    salt_counts = {
        value: math.ceil(count / total / max_share) for value, count, total in hot_keys
    }
    if not salt_counts:
        return F.lit(1)
    num_salts = F.try_element_at(literal_map(salt_counts), key)
    return F.when(F.col(key).isin(*salt_counts), num_salts).otherwise(1)


@contextmanager
def laid_out_by(rows: DataFrame, key: str) -> Iterator[Joiner]:
    """Yield a function that joins ``rows`` to a lookup on ``key``, shuffling only the lookup.

    The rows are partitioned and sorted once, with hot keys salted, and cached until the context
    exits. They should come from a stored table so Spark can recompute them after executor loss.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = _salt_count(rows, key, HOT_TASK_SHARE / num_partitions)
    keys = [key, "_salt"]
    salted = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(*rows.columns), num_salts).cast("int")
    )
    cached = (
        salted.repartition(num_partitions, *keys).sortWithinPartitions(*keys).persist()
    )
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    try:
        yield lambda lookup: cached.join(
            lookup.withColumn("_salt", all_salts), keys
        ).drop("_salt")
    finally:
        cached.unpersist()


@contextmanager
def laid_out_in_blocks(
    rows: DataFrame, group: str, key: str, blocks: int
) -> Iterator[tuple[DataFrame, Joiner]]:
    """Yield ``rows`` with a ``block`` id hashed from ``group``, and a function to join on ``key``.

    Each block is one cached partition, sorted by group. The lookup has one row per key listing the
    ``blocks`` that contain it, and each row is replicated only to those. The join preserves
    partitioning and sort order, so a later window or aggregation by group and block needs no
    shuffle.
    """
    with_block = rows.withColumn(
        "block", F.pmod(F.xxhash64(group), F.lit(blocks)).cast("int")
    )
    cached = (
        with_block.repartitionById(blocks, "block")
        .sortWithinPartitions(group, "block")
        .persist()
    )

    def join_lookup(lookup: DataFrame) -> DataFrame:
        replicated = lookup.withColumn("block", F.explode("blocks")).drop("blocks")
        # estimate_block_count limits the keys per block, which bounds the hash table size.
        replicated = replicated.repartitionById(blocks, "block").hint("shuffle_hash")
        return cached.join(replicated, [key, "block"])

    try:
        # Materialize the cache first; the planner cannot see its partitioning until then.
        cached.count()
        yield cached, join_lookup
    finally:
        cached.unpersist()
