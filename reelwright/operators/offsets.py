"""Ridge regression of a value on two crossed factors, such as rating on user and film.

The model is ``value = mean + rater offset + item offset``. The offsets minimise the squared error
plus an L2 term weighted by ``penalty``. With N the matrix of counts per rater and item, and R and
I the diagonal matrices of counts plus penalty, eliminating the rater offsets leaves the symmetric
system ``(I - N' R^-1 N) x = b`` for the item offsets. The conjugate gradient method solves it in a
few iterations, whereas alternating least squares takes dozens. Every vector is a DataFrame, and
only aggregates of the vectors are collected to the driver.

The rows are partitioned once into blocks by rater. Each iteration sends every block the vector
entries for its items and returns one sum per item, with no per-rater shuffle. The block count grows
with the rows and the block size with the items, so these entries stay small relative to the input.
Only hot raters, which are too large for one block, are aggregated across multiple tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwright.errors import ReelwrightError
from reelwright.operators.columns import alias_columns
from reelwright.operators.counts import filter_not_null
from reelwright.operators.joins import lookup_join
from reelwright.operators.layout import (
    estimate_block_count,
    laid_out_by,
    laid_out_in_blocks,
    find_hot_keys,
)
from reelwright.scratch import materialize, materialize_with_metrics

MAX_ITERATIONS = 500


@dataclass(frozen=True)
class OffsetModel:
    """A fitted model. ``items`` includes each item's count (``rows``) and value sum (``total``)."""

    mean: float | None
    raters: DataFrame
    items: DataFrame


def _fit_rater_offsets(
    rows: DataFrame, amount: Column, penalty: float, *group_cols: str
) -> DataFrame:
    """Fit each rater's ``offset`` to ``amount`` and return it with its ``shrinkage`` factor."""
    weight = F.count("*") + penalty
    return rows.groupBy("rater", *group_cols).agg(
        (F.sum(amount) / weight).alias("offset"), (penalty / weight).alias("shrinkage")
    )


def _with_rater_offsets(
    blocked_df: DataFrame, amount: Column, penalty: float
) -> DataFrame:
    """Add the :func:`_fit_rater_offsets` columns to each row without shuffling across blocks."""
    rater_window = Window.partitionBy("rater", "block")
    weight = F.count("*").over(rater_window) + penalty
    fit_cols = {
        "offset": F.sum(amount).over(rater_window) / weight,
        "shrinkage": penalty / weight,
    }
    return blocked_df.withColumns(fit_cols)


def _aggregate_by_item(ratings: DataFrame, num_partitions: int) -> DataFrame:
    """Aggregate each item's row count, value total, block ids and summed rater statistics."""
    block_aggs = {
        "rows": F.count("*"),
        "total": F.sum("value"),
        "explained": F.sum("offset"),
        "shrinkage": F.sum("shrinkage"),
    }
    per_block = (
        ratings.groupBy("item", "block")
        .agg(*alias_columns(block_aggs))
        .repartition(num_partitions, "item")
    )
    item_aggs = {name: F.sum(name) for name in block_aggs} | {
        "blocks": F.collect_list("block")
    }
    return per_block.groupBy("item").agg(*alias_columns(item_aggs))


def _solve_item_offsets(
    items: DataFrame,
    fit_raters: Callable[[DataFrame], DataFrame],
    mean: float,
    penalty: float,
    tolerance: float,
) -> DataFrame:
    """Solve for the item offsets with the preconditioned conjugate gradient method.

    ``fit_raters`` adds to each row its rater's ``offset``, fitted to the items' ``direction``.
    """
    row_count = F.col("rows")
    residual = F.col("residual")
    direction = F.col("direction")
    centred = F.col("total") - row_count * mean
    diagonal = row_count + penalty
    matvec = F.col("image")
    # The matrix is diagonally dominant and each of its rows sums to shrinkage + penalty, so this
    # is an upper bound on the error of every offset.
    error_bound = F.max(F.abs(residual) / (F.col("shrinkage") + penalty))

    items = materialize(items, "offsets").withColumns(
        {
            "offset": F.lit(0.0),
            "direction": F.lit(0.0),
            "residual": centred - F.col("explained"),
        }
    )
    prev_norm = math.inf
    for _ in range(MAX_ITERATIONS):
        error, norm = items.agg(
            error_bound, F.sum(residual * residual / diagonal)
        ).first()
        if error is None or error <= tolerance:
            return items
        items = items.withColumn(
            "direction", residual / diagonal + norm / prev_norm * direction
        )
        fitted = fit_raters(items.select("item", "blocks", "direction"))
        offset_sums = fitted.groupBy("item").agg(F.sum("offset").alias("explained"))
        items = items.drop("explained").join(offset_sums, "item")
        items, metrics = materialize_with_metrics(
            items.withColumn("image", diagonal * direction - F.col("explained")),
            "offsets",
            curvature=F.sum(direction * matvec),
        )
        step = norm / metrics["curvature"]
        prev_norm = norm
        items = items.withColumns(
            {
                "offset": F.col("offset") + step * direction,
                "residual": residual - step * matvec,
            }
        )
    raise ReelwrightError(f"the offsets did not settle within {MAX_ITERATIONS} passes")


def fit_offsets(
    df: DataFrame, rater: str, item: str, value: str, penalty: float, tolerance: float
) -> OffsetModel:
    """Fit the model on non-null rows until every offset is within ``tolerance`` of the optimum."""
    ratings = filter_not_null(df, [rater, item, value]).select(rater, item, value)
    ratings, metrics = materialize_with_metrics(
        ratings.toDF("rater", "item", "value"),
        "rated",
        mean=F.avg("value"),
        rows=F.count("*"),
        items=F.approx_count_distinct("item"),
    )
    mean = metrics["mean"] or 0.0
    num_blocks = estimate_block_count(
        df.sparkSession, metrics["rows"], metrics["items"]
    )
    centred = F.col("value") - mean
    direction = F.col("direction")
    hot_raters = find_hot_keys(ratings, "rater", metrics["rows"])
    is_hot = F.col("rater").isin(hot_raters)
    regular_df = ratings.where(~is_hot)
    hot_df = ratings.where(is_hot)

    with ExitStack() as caches:
        blocked_df, join_by_item = caches.enter_context(
            laid_out_in_blocks(regular_df, "rater", "item", num_blocks)
        )
        initial_fit = _with_rater_offsets(blocked_df, centred, penalty)
        if hot_raters:
            join_hot_by_rater = caches.enter_context(laid_out_by(hot_df, "rater"))
            join_hot_by_item = caches.enter_context(laid_out_by(hot_df, "item"))
            hot_fitted = join_hot_by_rater(_fit_rater_offsets(hot_df, centred, penalty))
            initial_fit = initial_fit.unionByName(hot_fitted, allowMissingColumns=True)

        def fit_raters(vector: DataFrame) -> DataFrame:
            fitted = _with_rater_offsets(join_by_item(vector), direction, penalty)
            if not hot_raters:
                return fitted
            hot_fitted = join_hot_by_rater(
                _fit_rater_offsets(join_hot_by_item(vector), direction, penalty)
            )
            return fitted.unionByName(hot_fitted, allowMissingColumns=True)

        items = _solve_item_offsets(
            _aggregate_by_item(initial_fit, num_blocks),
            fit_raters,
            mean,
            penalty,
            tolerance,
        )

    item_offsets = items.select("item", "blocks", "offset")
    residual = centred - F.col("offset")
    raters = _fit_rater_offsets(
        join_by_item(item_offsets), residual, penalty, "block"
    ).drop("block")
    if hot_raters:
        hot_with_offsets = lookup_join(hot_df, item_offsets, ["item"])
        raters = raters.unionByName(
            _fit_rater_offsets(hot_with_offsets, residual, penalty)
        )
    return OffsetModel(
        metrics["mean"],
        raters.select(F.col("rater").alias(rater), "offset"),
        items.select(F.col("item").alias(item), "rows", "total", "offset"),
    )
