"""Equi-joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.operators.columns import column, fill_nulls

TILE_ROWS = 1_000


def _hide_partitioning(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Wrap the keys in a no-op expression so the planner cannot reuse an earlier partitioning."""
    return df.withColumns({key: F.greatest(key, key) for key in keys})


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join possibly skewed ``rows`` to a ``lookup`` with one row, or a small fixed number, per key.

    Spark broadcasts the lookup if it is small enough. Otherwise adaptive query execution (AQE)
    splits each skewed partition of ``rows`` across tasks, but only if both sides come directly from
    a shuffle and no later step relies on the join's partitioning. An upstream or downstream
    aggregation or join on the same keys would disable this, so each is forced to reshuffle.
    """
    if nulls_match:
        # Wrap the keys in arrays for a null-safe join: null array elements compare equal.
        wrapped_keys = {key: F.array(key) for key in keys}
        joined = lookup_join(
            rows.withColumns(wrapped_keys), lookup.withColumns(wrapped_keys), keys, how
        )
        return joined.withColumns({key: F.col(key)[0] for key in keys})
    joined = rows.join(_hide_partitioning(lookup, keys), list(keys), how)
    return _hide_partitioning(joined, keys)


def join_sources(
    unique_df: DataFrame,
    other_df: DataFrame,
    key: str,
    suffixes: tuple[str, str],
    nulls_match: bool = False,
) -> DataFrame:
    """Inner join two sources on ``key``, adding suffixes to overlapping non-key column names.

    ``unique_df`` has one row per key, while ``other_df`` may have duplicate keys. Null keys match
    only if ``nulls_match`` is set.
    """
    shared_cols = set(unique_df.columns) & set(other_df.columns) - {key}
    unique_df, other_df = (
        df.withColumnsRenamed({name: name + suffix for name in shared_cols})
        for df, suffix in zip((unique_df, other_df), suffixes, strict=True)
    )
    return lookup_join(other_df, unique_df, [key], nulls_match=nulls_match)


def enrich_left(
    rows: DataFrame, counts: DataFrame, key: str, counts_key: str
) -> DataFrame:
    """Left join ``counts`` (one row per key) to ``rows``, filling nulls in its columns with 0."""
    count_cols = [name for name in counts.columns if name != counts_key]
    joined = lookup_join(rows, counts.withColumnRenamed(counts_key, key), [key], "left")
    return fill_nulls(joined, count_cols).select(
        *map(column, rows.columns + count_cols)
    )


def _tile_counts(
    df: DataFrame, keys: Sequence[str], name: str, tile_size: int
) -> DataFrame:
    return df.groupBy(*keys).agg(F.ceil(F.count("*") / tile_size).alias(name))


def _replicate_to_tiles(
    df: DataFrame, grid: DataFrame, keys: Sequence[str], salt_col: str, replica_col: str
) -> DataFrame:
    """Hash each row to one tile index in ``salt_col`` and replicate it along ``replica_col``."""
    salted = lookup_join(df, grid, keys).withColumn(
        salt_col, F.pmod(F.xxhash64(*df.columns), salt_col)
    )
    return salted.withColumn(
        replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tile_rows: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Perform a salted many-to-many inner join, for outputs much larger than the inputs.

    AQE detects skew by input size, so it would leave all matches for a key in one task. Instead,
    each key is salted on both sides into a grid of tiles with about ``TILE_ROWS`` rows per side,
    and the tiles are distributed across tasks. Each pair of rows is joined in exactly one tile.
    Both inputs are read twice. Callers that know the output size can override ``tile_rows`` and
    ``num_partitions``, which defaults to the session's shuffle partition count.
    """
    tile_size = tile_rows or TILE_ROWS
    grid = _tile_counts(left, keys, "_down", tile_size)
    grid = grid.join(_tile_counts(right, keys, "_across", tile_size), list(keys))
    # An explicit partition count stops AQE from coalescing the small input partitions.
    num_partitions = num_partitions or int(
        left.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    tile_keys = [*keys, "_down", "_across"]
    left = _replicate_to_tiles(left, grid, keys, "_down", "_across").repartition(
        num_partitions, *tile_keys
    )
    right = _replicate_to_tiles(right, grid, keys, "_across", "_down").repartition(
        num_partitions, *tile_keys
    )
    return left.join(right, tile_keys).drop("_down", "_across")
