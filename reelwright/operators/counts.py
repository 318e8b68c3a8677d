"""Frequency tables and cross-tabulations, using partial aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwright.operators.ordering import with_frequency_rank


def count_by(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the ``count`` of non-null ``value_col`` values, grouped by non-null ``keys``."""
    return (
        filter_not_null(df, keys).groupBy(*keys).agg(F.count(value_col).alias("count"))
    )


def filter_not_null(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any given column. Unlike ``dropna``, this pushes down to scans."""
    return df.where(" AND ".join(f"`{name}` IS NOT NULL" for name in names))


def value_counts(df: DataFrame, name: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the ``row_count`` and ``frequency_rank`` of each value (including null) per group."""
    counts = df.groupBy(*group_cols, name).agg(F.count("*").alias("row_count"))
    return with_frequency_rank(counts, "row_count", group_cols)


def pivot_counts(
    df: DataFrame, index: str, conditions: Mapping[str, Column], count: Column
) -> DataFrame:
    """Pivot to one row per ``index`` and one column per condition, summing ``count`` over matches.

    Cells with no matching rows are null. Conditional sums need one shuffle; ``pivot`` needs two.
    """
    sums = [
        F.sum(F.when(condition, count)).alias(name)
        for name, condition in conditions.items()
    ]
    return df.groupBy(index).agg(*sums)


def find_heavy_hitters(df: DataFrame, name: str, min_share: float) -> DataFrame:
    """Return values in at least ``min_share`` of non-null rows, with ``rows`` and ``total_rows``.

    A Misra-Gries sketch yields at most about ``1 / min_share`` candidates with no false negatives.
    A second pass counts only those candidates, which avoids shuffling every distinct value.
    """
    values = filter_not_null(df, [name]).select(name)
    candidates = values.freqItems([name], support=min_share * 0.8).first()[0]
    candidate = F.when(F.col(name).isin(candidates), F.col(name))
    counts = values.groupBy(candidate.alias(name)).agg(F.count("*").alias("rows"))
    counts = counts.withColumn("total_rows", F.sum("rows").over(Window.partitionBy()))
    return filter_not_null(counts, [name]).where(
        F.col("rows") / F.col("total_rows") >= min_share
    )
