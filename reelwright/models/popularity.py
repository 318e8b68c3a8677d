"""Predict which newly released low-budget films will become popular."""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.jobs import entry_point
from reelwright.models.features import (
    INTERCEPT,
    TEST_FROM,
    LinearModel,
    pre_release_features,
)
from reelwright.models.quality import ModelMetrics, record_metrics
from reelwright.operators.counts import filter_not_null
from reelwright.plans.catalog.cleaning import typed_catalog
from reelwright.plans.insights.returns import LOW_BUDGET_THRESHOLD
from reelwright.scratch import materialize_with_metrics
from reelwright.sources.tables import read_table
from reelwright.sources.warehouse import Warehouse

POPULARITY_MODEL = "popularity_model"
POPULARITY_THRESHOLD = 5.0
# L2 penalty expressed in rows, so regularization weakens as the training set grows.
PENALTY_ROWS = 1.0
BASELINE_AUC = 0.5


def _fit(train_df: DataFrame, positives: int, negatives: int) -> LinearModel:
    if not positives or not negatives:
        # With a class missing, only the base rate can be estimated.
        return LinearModel({INTERCEPT: math.log((positives + 1) / (negatives + 1))})
    penalty = PENALTY_ROWS / (positives + negatives)
    return LinearModel.fit(
        train_df.withColumn("label", F.col("popular").cast("double")),
        LogisticRegression(regParam=penalty, standardization=False, tol=1e-4),
    )


def _score(model: LinearModel) -> Column:
    return (1 / (1 + F.exp(-model.value()))).alias("score")


def score_popularity(warehouse: Warehouse, catalog: DataFrame) -> DataFrame:
    """Add a ``score`` column to the typed catalog using the model saved in the warehouse."""
    model = LinearModel.from_table(warehouse.read(POPULARITY_MODEL))
    return catalog.select("*", *pre_release_features()).select(
        *catalog.columns, _score(model)
    )


@entry_point
def predict_popular_low_budget(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    test_from: date = TEST_FROM,
) -> DataFrame:
    """Predict the probability that each low-budget film in the test set becomes popular.

    Trains on low-budget films released before ``test_from`` and scores the rest. Saves the model
    for :func:`score_popularity` and records its ROC AUC.
    """
    catalog = typed_catalog(read_table(spark, data_dir, "film_catalog"))
    catalog = filter_not_null(catalog, ["popularity", "release_date"])
    films = catalog.where(F.col("budget").between(1, LOW_BUDGET_THRESHOLD)).select(
        "row_pos",
        "id",
        (F.col("popularity") >= POPULARITY_THRESHOLD).alias("popular"),
        (F.col("release_date") < test_from).alias("earlier"),
        *pre_release_features(),
    )
    is_train = F.col("earlier")
    is_popular = F.col("popular")
    films, counts = materialize_with_metrics(
        films,
        "films",
        hits=F.count_if(is_train & is_popular),
        misses=F.count_if(is_train & ~is_popular),
        later=F.count_if(~is_train),
        later_hits=F.count_if(~is_train & is_popular),
    )
    model = _fit(films.where(is_train), counts["hits"], counts["misses"])
    scored = films.where(~is_train).select("row_pos", "id", "popular", _score(model))

    auc = None
    if 0 < counts["later_hits"] < counts["later"]:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
        auc = evaluator.evaluate(scored.withColumn("label", is_popular.cast("double")))
    with Warehouse(spark, target).change() as txn:
        txn.replace(POPULARITY_MODEL, model.to_table(spark))
        record_metrics(
            txn, "popularity", ModelMetrics("auc", counts["later"], auc, BASELINE_AUC)
        )
    return scored
