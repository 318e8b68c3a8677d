"""Predict a film's revenue as its budget times a multiple estimated from its features."""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.jobs import entry_point
from reelwright.models.features import (
    INTERCEPT,
    TEST_FROM,
    LinearModel,
    clamp,
    impute_budget,
    pre_release_features,
)
from reelwright.models.quality import evaluate_rmse, record_metrics
from reelwright.plans.catalog.cleaning import typed_catalog
from reelwright.scratch import materialize_with_metrics
from reelwright.sources.tables import read_table
from reelwright.sources.warehouse import Warehouse

REVENUE_MODEL = "revenue_model"
# L2 penalty expressed in rows, so regularization weakens as the training set grows.
PENALTY_ROWS = 5.0
# Clamp multiples to [e^-5, e^5] (about 150x either way) so data entry errors cannot skew the fit.
MAX_LOG_MULTIPLE = 5.0


def _clamp_log_multiple(log_multiple: Column) -> Column:
    return clamp(log_multiple, -MAX_LOG_MULTIPLE, MAX_LOG_MULTIPLE)


def _fit(
    train_df: DataFrame,
    row_count: int,
    min_label: float | None,
    max_label: float | None,
) -> LinearModel:
    if min_label == max_label:
        # A constant label or empty training set leaves no variance to explain.
        return LinearModel({INTERCEPT: min_label or 0.0})
    regression = LinearRegression(
        regParam=PENALTY_ROWS / row_count, standardization=False
    )
    return LinearModel.fit(train_df, regression)


@entry_point
def predict_revenue(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    test_from: date = TEST_FROM,
) -> DataFrame:
    """Train on films released before ``test_from`` and predict revenue for the rest.

    Films with unknown revenue are also scored. Log-scale RMSE is recorded against a baseline that
    applies the training set's geometric mean multiple to every budget.
    """
    catalog = typed_catalog(read_table(spark, data_dir, "film_catalog"))
    revenue = F.col("revenue")
    is_train = F.col("earlier")
    label = F.col("label")
    films = catalog.where("budget > 0 AND release_date IS NOT NULL").select(
        "row_pos",
        "id",
        "budget",
        F.when(revenue > 0, revenue).alias("revenue"),
        (F.col("release_date") < test_from).alias("earlier"),
        *pre_release_features(),
    )
    films, stats = materialize_with_metrics(
        films.withColumn(
            "label",
            F.when(is_train, _clamp_log_multiple(F.log(revenue / impute_budget()))),
        ),
        "films",
        rows=F.count(label),
        lowest=F.min(label),
        highest=F.max(label),
        baseline=F.avg(F.when(is_train, F.log(revenue / F.col("budget")))),
    )
    model = _fit(
        films.where(label.isNotNull()), stats["rows"], stats["lowest"], stats["highest"]
    )
    prediction = (impute_budget() * F.exp(_clamp_log_multiple(model.value()))).alias(
        "predicted_revenue"
    )
    scored = films.where(~is_train).select(
        "row_pos", "id", "budget", "revenue", prediction
    )

    metrics = evaluate_rmse(
        scored,
        truth=F.log(revenue),
        prediction=F.log("predicted_revenue"),
        baseline=F.log("budget") + (stats["baseline"] or 0.0),
    )
    with Warehouse(spark, target).change() as txn:
        txn.replace(REVENUE_MODEL, model.to_table(spark))
        record_metrics(txn, "revenue", metrics._replace(metric="log_rmse"))
    return scored
