"""Row numbers, running totals, ranks and slices without a single-partition sort.

Rows are split into ordered blocks. Each block is numbered independently, and only the block sizes
are accumulated across blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwright.scratch import materialize

# A 64-bit position splits into 18 + 23 + 23 bits. This caps a block at 262,144 rows and a window
# over block sizes at 8.4 million rows, regardless of how the positions are distributed.
BLOCK_BITS = 18
GROUP_BITS = 23
MAX_BROADCAST_BLOCKS = 1_000_000


def _exclusive_prefix_sum(
    weight: Column, partition_by: Sequence[str], order_by: str
) -> Column:
    window = Window.partitionBy(*partition_by).orderBy(order_by)
    return F.sum(weight).over(window.rowsBetween(Window.unboundedPreceding, 0)) - weight


def get_block_id(position: str) -> Column:
    """Return the ``_block`` id for an integer position, which must not be null."""
    # A non-nullable key stops Spark from inferring null filters, which would prevent the branches
    # of these plans from reusing one scan.
    return F.coalesce(F.shiftright(position, BLOCK_BITS), F.lit(0)).alias("_block")


def compute_block_offsets(df: DataFrame, position: str, weight: Column) -> DataFrame:
    """Sum ``weight`` within each ``_block`` (``_size``) and over preceding blocks (``_offset``)."""
    size = F.col("_size")
    blocks = df.groupBy(get_block_id(position)).agg(F.sum(weight).alias("_size"))
    blocks = blocks.withColumn("_group", F.shiftright("_block", GROUP_BITS))
    groups = blocks.groupBy("_group").agg(F.sum(size).alias("_size"))
    groups = groups.select(
        "_group", _exclusive_prefix_sum(size, [], "_group").alias("_offset")
    )
    offset = F.col("_offset") + _exclusive_prefix_sum(size, ["_group"], "_block")
    return blocks.join(groups, "_group").select("_block", size, offset.alias("_offset"))


def _with_prefix_sum_from_blocks(
    df: DataFrame, blocks: DataFrame, position: str, weight: Column, output_col: str
) -> DataFrame:
    prefix_sum = F.col("_offset") + _exclusive_prefix_sum(weight, ["_block"], position)
    joined = df.select("*", get_block_id(position)).join(blocks, "_block")
    return joined.select(*df.columns, prefix_sum.alias(output_col))


def with_exclusive_prefix_sum(
    df: DataFrame, position: str, weight: Column, output_col: str
) -> DataFrame:
    """Add the sum of ``weight`` over all rows with a smaller ``position``, a unique integer."""
    return _with_prefix_sum_from_blocks(
        df, compute_block_offsets(df, position, weight), position, weight, output_col
    )


def with_row_index(df: DataFrame, position: str) -> DataFrame:
    """Add a zero-based ``row_index`` ordered by ``position``, a unique integer that may have gaps."""
    return with_exclusive_prefix_sum(df, position, F.lit(1), "row_index")


def slice_rows(df: DataFrame, position: str, start: int, stop: int) -> DataFrame:
    """Return the rows whose ``row_index`` (see :func:`with_row_index`) is in ``[start, stop)``.

    Only the blocks that overlap the range are shuffled and sorted.
    """
    blocks = compute_block_offsets(df, position, F.lit(1))
    offset = F.col("_offset")
    blocks = blocks.where((offset < stop) & (offset + F.col("_size") > start))
    if stop - start <= MAX_BROADCAST_BLOCKS:
        # Every remaining block contains a requested row, so there are at most stop - start blocks.
        blocks = F.broadcast(blocks)
    indexed = _with_prefix_sum_from_blocks(df, blocks, position, F.lit(1), "row_index")
    return indexed.where(F.col("row_index").between(start, stop - 1))


def with_running_total(
    df: DataFrame, order_by: str, weight: Column, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add each group's exclusive running total (``weight_before``) and total (``weight_total``).

    ``order_by`` may have any sortable type but must be unique within a group, and group keys must
    not be null. Range partitioning produces evenly sized blocks, so a large group spans many tasks.
    Spark picks the range boundaries by sampling, so the blocks are materialized to keep them stable.
    """
    partitioned = df.repartitionByRange(*group_cols, order_by).withColumn(
        "_block", F.spark_partition_id()
    )
    blocked_df = materialize(partitioned, "ranges")
    block_keys = [*group_cols, "_block"]
    size = F.col("_size")
    # This aggregate has at most one row per group and shuffle partition.
    blocks = blocked_df.groupBy(*block_keys).agg(F.sum(weight).alias("_size"))
    blocks = blocks.select(
        *block_keys,
        _exclusive_prefix_sum(size, group_cols, "_block").alias("_offset"),
        F.sum(size).over(Window.partitionBy(*group_cols)).alias("weight_total"),
    )
    prefix_sum = F.col("_offset") + _exclusive_prefix_sum(weight, block_keys, order_by)
    return blocked_df.join(blocks, block_keys).select(
        *df.columns, prefix_sum.alias("weight_before"), "weight_total"
    )


def with_frequency_rank(
    df: DataFrame, count_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``frequency_rank``: 1 plus the number of rows in the group with a larger ``count_col``.

    Only the distinct counts are sorted. Counts that sum to n have fewer than sqrt(2n) distinct
    values (1.5 million for a trillion), so they can be broadcast for a small, fixed set of groups.
    """
    ties = df.groupBy(*group_cols, count_col).agg(F.count("*").alias("_ties"))
    ties = ties.withColumn("_descending", -F.col(count_col))
    rank = _exclusive_prefix_sum(F.col("_ties"), group_cols, "_descending") + 1
    ranks = ties.select(*group_cols, count_col, rank.alias("frequency_rank"))
    return df.join(F.broadcast(ranks), [*group_cols, count_col]).select(
        *df.columns, "frequency_rank"
    )


def first_rows(df: DataFrame, position: str, n: int = 5) -> DataFrame:
    """Return the ``n`` rows with the smallest ``position``. Each task retains at most ``n`` rows."""
    return df.orderBy(position).limit(n)


def last_rows(df: DataFrame, position: str, n: int = 5) -> DataFrame:
    """Return the ``n`` rows with the largest ``position``."""
    return df.orderBy(F.desc(position)).limit(n)


def sample_rows(df: DataFrame, key_col: str, n: int, seed: int) -> DataFrame:
    """Sample exactly ``n`` rows without replacement, by lowest hash of the unique ``key_col``.

    The sample depends only on the seed and the keys, not on row order or partitioning.
    """
    return df.orderBy(F.xxhash64(F.lit(seed), key_col), key_col).limit(n)
