"""Helpers for comparing two sources or two versions of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Round before comparing, since amounts such as 8.2 * 1e6 have floating-point error.
DECIMALS = 3


def find_mismatched_rows(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Return rows where the two columns differ or either is null."""
    return df.where(F.coalesce(F.col(left_col) != F.col(right_col), F.lit(True)))


def is_null_or_empty(text: Column) -> Column:
    """Check for a null or empty string. Whitespace does not count as empty."""
    return text.isNull() | (text == "")


def grid_cell(value: Column, bin_width: float) -> Column:
    """Return the value's bin index in a density grid, treating null as 0."""
    return F.floor(F.round(F.coalesce(value, F.lit(0.0)), DECIMALS) / bin_width)


def find_changed_keys(
    old: DataFrame, new: DataFrame, key: str, compare_cols: Sequence[str], measure: str
) -> DataFrame:
    """Return keys whose rows differ between two versions, as multisets of ``compare_cols`` values.

    Each key has its ``change_kind``, plus the row count and maximum ``measure`` for each version.
    Both versions are counted in one aggregation, which avoids join fan-out on duplicate keys.
    """
    combined = old.withColumn("_new", F.lit(False)).unionByName(
        new.withColumn("_new", F.lit(True))
    )
    dtypes = dict(combined.dtypes)
    is_new = F.col("_new")
    group_cols = [
        F.round(name, DECIMALS) if dtypes[name] == "double" else name
        for name in compare_cols
    ]
    old_measure = f"old_{measure}"
    new_measure = f"new_{measure}"
    variant_stats = combined.groupBy(key, *group_cols).agg(
        F.count_if(~is_new).alias("old_rows"),
        F.count_if(is_new).alias("new_rows"),
        F.max(F.when(~is_new, F.col(measure))).alias(old_measure),
        F.max(F.when(is_new, F.col(measure))).alias(new_measure),
    )
    old_count = F.sum("old_rows")
    new_count = F.sum("new_rows")
    change_kind = (
        F.when(old_count == 0, "added")
        .when(new_count == 0, "removed")
        .when(F.bool_or(F.col("old_rows") != F.col("new_rows")), "changed")
    )
    key_stats = variant_stats.groupBy(key).agg(
        change_kind.alias("change_kind"),
        old_count.alias("old_rows"),
        new_count.alias("new_rows"),
        F.max(old_measure).alias(old_measure),
        F.max(new_measure).alias(new_measure),
    )
    return key_stats.where(F.col("change_kind").isNotNull())
