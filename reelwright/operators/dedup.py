"""Deduplicate rows by key.

These functions use aggregations rather than windows: partial aggregation reduces a hot key to one
row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.operators.columns import alias_columns
from reelwright.operators.joins import lookup_join


def _dedup_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[[str, Column], Column],
    extra_aggs: dict[str, Column],
) -> DataFrame:
    sort_key = F.struct(*order_by) if len(order_by) > 1 else F.col(order_by[0])
    # Use one aggregate per column so that unused columns are pruned before the shuffle.
    column_aggs = {
        name: agg_fn(name, sort_key) for name in df.columns if name not in keys
    }
    return df.groupBy(*keys).agg(*alias_columns(column_aggs | extra_aggs))


def dedup_keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Keep the row that sorts first for each key; null keys form one group.

    ``order_by`` must uniquely order the distinct rows of a key. ``extra_aggs`` are computed over
    all rows of the key, and either add columns or replace those with the same name.
    """
    return _dedup_by_key(df, keys, order_by, F.min_by, extra_aggs)


def dedup_keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Like :func:`dedup_keep_first`, but keep the row that sorts last. Nulls sort first."""
    return _dedup_by_key(df, keys, order_by, F.max_by, extra_aggs)


def keep_latest_version(
    df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Keep all rows with the highest version for each non-null key. Null versions are oldest."""
    latest = df.groupBy(*keys).agg(F.max(version_col).alias("_latest"))
    joined = lookup_join(df, latest, keys)
    # Avoid an equality predicate, which Spark would add to the join keys.
    is_outdated = F.coalesce(
        F.col(version_col) < F.col("_latest"), F.col("_latest").isNotNull()
    )
    return joined.where(~is_outdated).select(*df.columns)
