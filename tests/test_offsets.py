"""Tests that the offsets solver keeps task and shuffle sizes bounded as the input grows."""

from __future__ import annotations

import re
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.operators import layout, offsets
from reelwright.operators.offsets import OffsetModel, fit_offsets
from tests.support import PlanLog, assert_same_rows


def ratings(spark, num_rows: int) -> DataFrame:
    sizes = {"user": num_rows // 5, "film": 40, "stars": 6}
    columns = (
        F.pmod(F.xxhash64("id", F.lit(name)), F.lit(size))
        for name, size in sizes.items()
    )
    return spark.range(0, num_rows, 1, 2).select(*columns).toDF(*sizes)


def fit(df: DataFrame) -> OffsetModel:
    return fit_offsets(df, "user", "film", "stars", penalty=4.0, tolerance=0.05)


def test_partition_count_scales_with_rating_count(spark, monkeypatch):
    monkeypatch.setattr(layout, "TASK_ROWS", 500)
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    raters_df = fit(ratings(spark, 500 * num_tasks)).raters
    partition_sizes = [
        row["count"]
        for row in raters_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == num_tasks and max(partition_sizes) < 150


def test_splitting_hot_rater_across_blocks_does_not_change_fit(spark, monkeypatch):
    df = ratings(spark, 1_500).withColumn("user", F.greatest("user", F.lit(100)))
    baseline_model = fit(df)
    monkeypatch.setattr(layout, "TASK_ROWS", 500)
    assert layout.find_hot_keys(df, "user", 1_500) == [100]
    split_model = fit(df)
    assert_same_rows(split_model.items, baseline_model.items)
    assert_same_rows(split_model.raters, baseline_model.raters)


def test_solver_iterations_shuffle_only_by_item(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    spark.sparkContext.addJobTag("offset-passes")
    fit(ratings(spark, 1_500))
    spark.sparkContext.removeJobTag("offset-passes")
    shuffle_keys = re.findall(
        r"hashpartitioning\((.*?), \d+\)", PlanLog(spark).of("offset-passes")
    )
    assert {re.sub(r"#\w+", "", keys) for keys in shuffle_keys} == {"item"}


def test_shuffle_volume_per_rating_does_not_grow_with_film_count(spark, monkeypatch):
    shuffle_rows_per_rating = []

    @contextmanager
    def layout_spy(*args):
        with layout.laid_out_in_blocks(*args) as (blocked_df, join):
            shuffle_rows = blocked_df.select("item", "block").distinct().count()
            shuffle_rows_per_rating.append(shuffle_rows / blocked_df.count())
            yield blocked_df, join

    monkeypatch.setattr(layout, "TASK_ROWS", 500)
    monkeypatch.setattr(offsets, "laid_out_in_blocks", layout_spy)
    for rows_per_core in (500, 2_000):
        num_rows = rows_per_core * spark.sparkContext.defaultParallelism
        film_id = F.pmod(F.xxhash64("user", "film"), F.lit(num_rows // 40))
        fit(ratings(spark, num_rows).withColumn("film", film_id))
    small_input_ratio, large_input_ratio = shuffle_rows_per_rating
    assert large_input_ratio < 1.05 * small_input_ratio


@pytest.mark.parametrize("films", [10**2, 10**6, 5 * 10**6, 10**7, 10**9])
def test_block_size_stays_within_limits_for_any_film_count(spark, films):
    block_rows = 10**10 / layout.estimate_block_count(spark, 10**10, films)
    assert (
        block_rows <= layout.MAX_BLOCK_ROWS
        and min(block_rows, films) <= layout.MAX_BLOCK_KEYS
    )
