"""Summary statistics for numeric columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.operators.counts import filter_not_null
from reelwright.operators.ordering import with_running_total
from reelwright.scratch import create_small_dataframe

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def compute_exact_quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Mapping[str, float],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles of non-null values, one column per probability.

    Spark's ``percentile`` collects all distinct values of a group in one task. This keeps them
    distributed and uses a cumulative count to find the values at the target ranks.
    """
    counts = filter_not_null(df, [value_col]).groupBy(*group_cols, value_col).count()
    ranked = with_running_total(counts, value_col, F.col("count"), group_cols)

    def value_at_rank(rank: Column) -> Column:
        return F.max(F.when(F.col("weight_before") <= rank, F.col(value_col)))

    def quantile(probability: float) -> Column:
        rank = (F.col("weight_total") - 1) * probability
        lower = value_at_rank(F.floor(rank))
        upper = value_at_rank(F.ceil(rank))
        return lower + (upper - lower) * F.max(rank - F.floor(rank))

    return ranked.groupBy(*group_cols).agg(
        *(quantile(p).alias(name) for name, p in probabilities.items())
    )


def describe_numeric(df: DataFrame, value_col: str) -> DataFrame:
    """Return one row with the count, mean, sample standard deviation, min, max and exact quartiles."""
    quartiles = (
        compute_exact_quantiles(df, value_col, QUARTILES)
        .select(F.struct(*QUARTILES))
        .scalar()
    )
    stats = df.agg(
        F.count(value_col).alias("n"),
        F.avg(value_col).alias("mean"),
        F.stddev_samp(value_col).alias("std_dev"),
        F.min(value_col).alias("lowest"),
        F.max(value_col).alias("highest"),
    )
    return stats.withColumn("quartiles", quartiles).select(
        "n", "mean", "std_dev", "lowest", "quartiles.*", "highest"
    )


def estimate_quartiles(
    df: DataFrame, value_col: str, group_cols: Sequence[str], accuracy: int = 4_000
) -> DataFrame:
    """Return one estimate per group and ``quartile``, with a rank error of at most ``n / accuracy``.

    Each task keeps one mergeable sketch per group, so no raw values are shuffled.
    """
    sketches = df.groupBy(*group_cols).agg(
        F.count(value_col).alias("n"),
        F.percentile_approx(value_col, list(QUARTILES.values()), accuracy).alias(
            "estimates"
        ),
    )
    estimates = sketches.select(
        *group_cols, "n", F.posexplode("estimates").alias("place", "estimate")
    )
    return estimates.select(
        *group_cols, (F.col("place") + 1).alias("quartile"), "n", "estimate"
    )


def _compute_bin_edges(min_value: float, max_value: float, bins: int) -> list[float]:
    # Use Decimal to avoid floating-point error, such as an edge at 0.30000000000000004 for 0.3.
    low, high = Decimal(repr(min_value)), Decimal(repr(max_value))
    if low == high:
        low, high = low - Decimal("0.5"), high + Decimal("0.5")
    return [float(low + (high - low) * step / bins) for step in range(bins + 1)]


def compute_histogram(df: DataFrame, value_col: str, bins: int = 10) -> DataFrame:
    """Count non-null values in equal-width bins from min to max, including empty bins.

    Each bin includes its lower edge, and the last also includes its upper edge. If all values are
    equal, the bins span 0.5 on either side of that value. With no values, the result is empty.
    """
    values = filter_not_null(df, [value_col])
    min_value, max_value = values.agg(F.min(value_col), F.max(value_col)).first()
    edges = [] if min_value is None else _compute_bin_edges(min_value, max_value, bins)
    bounds = create_small_dataframe(
        df.sparkSession,
        [(i, edges[i - 1], edges[i]) for i in range(1, len(edges))],
        "bin_no int, lower_edge double, upper_edge double",
    )
    bin_no = sum(
        ((F.col(value_col) >= edge).cast("int") for edge in edges[1:-1]), F.lit(1)
    )
    counts = values.groupBy(bin_no.alias("bin_no")).agg(F.count("*").alias("row_count"))
    return bounds.join(counts, "bin_no", "left").fillna(0, "row_count")
