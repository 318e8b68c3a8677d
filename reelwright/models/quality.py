"""Compute and record model evaluation metrics."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.scratch import create_small_dataframe
from reelwright.sources.warehouse import Transaction

MODEL_QUALITY = "model_quality"


class ModelMetrics(NamedTuple):
    """Model and baseline scores on the test set; scores are null if there are no test rows."""

    metric: str
    test_rows: int
    value: float | None
    baseline: float | None


def evaluate_rmse(
    scored: DataFrame, truth: Column, prediction: Column, baseline: Column
) -> ModelMetrics:
    """Compute the RMSE of the prediction and the baseline over rows with non-null ``truth``."""
    rmse_exprs = [
        F.sqrt(F.avg(F.pow(estimate - truth, 2))) for estimate in (prediction, baseline)
    ]
    return ModelMetrics("rmse", *scored.agg(F.count(truth), *rmse_exprs).first())


def record_metrics(txn: Transaction, model_name: str, metrics: ModelMetrics) -> None:
    """Append a row to the ``model_quality`` table."""
    schema = (
        "model string, metric string, test_rows bigint, value double, baseline double"
    )
    metrics_df = create_small_dataframe(txn.spark, [(model_name, *metrics)], schema)
    txn.append(
        MODEL_QUALITY, metrics_df.withColumn("trained_at", F.current_timestamp())
    )
