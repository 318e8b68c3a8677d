"""Model star ratings as the global mean plus a user bias and a film bias."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.concurrency import together
from reelwright.jobs import entry_point
from reelwright.models.quality import evaluate_rmse, record_metrics
from reelwright.operators.joins import lookup_join
from reelwright.operators.offsets import OffsetModel, fit_offsets
from reelwright.plans.ratings.counts import STAR_SCALE, filter_complete_ratings
from reelwright.sources.tables import read_table
from reelwright.sources.warehouse import Warehouse

RATING_PREDICTIONS = "rating_predictions"
LOWEST, HIGHEST = STAR_SCALE[0], STAR_SCALE[-1]
PENALTIES = (1.0, 4.0, 16.0)
PREDICTION_TOLERANCE = 0.05


def fit_rating_model(
    ratings: DataFrame, penalty: float, tolerance: float
) -> OffsetModel:
    """Fit user and film biases. ``penalty`` is a pseudo-count that shrinks them toward zero."""
    return fit_offsets(ratings, "user_id", "movie_id", "rating", penalty, tolerance)


@entry_point
def rater_adjusted_scores(
    spark: SparkSession, data_dir: str, penalty: float = 10.0
) -> DataFrame:
    """Compute film scores adjusted for user bias and small sample sizes."""
    model = fit_rating_model(
        read_table(spark, data_dir, "film_ratings"), penalty, tolerance=1e-9
    )
    return model.items.select(
        "movie_id",
        F.col("rows").alias("rating_count"),
        (F.col("total") / F.col("rows")).alias("mean_rating"),
        (F.col("offset") + model.mean).alias("adjusted_score"),
    )


def _mean_rating(model: OffsetModel) -> float:
    return (LOWEST + HIGHEST) / 2 if model.mean is None else model.mean


def with_predicted_rating(pairs: DataFrame, model: OffsetModel) -> DataFrame:
    """Predict a rating for each (``user_id``, ``movie_id``) pair. Unseen ids get zero bias."""
    user_biases = model.raters.select("user_id", F.col("offset").alias("leniency"))
    film_biases = model.items.select("movie_id", F.col("offset").alias("merit"))
    joined = lookup_join(pairs, user_biases, ["user_id"], "left").join(
        film_biases, "movie_id", "left"
    )
    prediction = F.zeroifnull("leniency") + F.zeroifnull("merit") + _mean_rating(model)
    clamped = F.greatest(F.lit(LOWEST), F.least(F.lit(HIGHEST), prediction))
    return joined.select(*pairs.columns, clamped.alias("predicted_rating"))


def tune_penalty(history: DataFrame) -> float:
    """Return the value in ``PENALTIES`` with the lowest MSE on an 80/20 train/validation split."""
    is_validation = F.pmod(F.xxhash64("user_id", "movie_id"), F.lit(5)) == 0

    def evaluate_penalty(penalty: float) -> tuple[float, float]:
        model = fit_rating_model(
            history.where(~is_validation), penalty, PREDICTION_TOLERANCE
        )
        scored = with_predicted_rating(
            filter_complete_ratings(history).where(is_validation), model
        )
        squared_error = F.pow(F.col("rating") - F.col("predicted_rating"), 2)
        return scored.agg(F.avg(squared_error)).first()[0] or 0.0, penalty

    return min(
        together(
            history.sparkSession, *(partial(evaluate_penalty, p) for p in PENALTIES)
        )
    )[1]


@entry_point
def predict_feed_ratings(
    spark: SparkSession, data_dir: str, target: str | None = None, penalty: float = 0.0
) -> DataFrame:
    """Train on historical ratings only, predict the ratings in the feed, and record the RMSE.

    Unless a positive ``penalty`` is given, it is also tuned on the history. The baseline always
    predicts the historical mean.
    """
    history = read_table(spark, data_dir, "film_ratings")
    model = fit_rating_model(
        history, penalty or tune_penalty(history), PREDICTION_TOLERANCE
    )
    events = filter_complete_ratings(read_table(spark, data_dir, "rating_feed"))
    events = events.where(F.col("rating").between(LOWEST, HIGHEST))
    events = events.select("event_no", "user_id", "movie_id", "rating").distinct()

    warehouse = Warehouse(spark, target)
    with warehouse.change() as txn:
        txn.replace(RATING_PREDICTIONS, with_predicted_rating(events, model))
        metrics = evaluate_rmse(
            txn.read(RATING_PREDICTIONS),
            truth=F.col("rating"),
            prediction=F.col("predicted_rating"),
            baseline=F.lit(_mean_rating(model)),
        )
        record_metrics(txn, "feed_ratings", metrics)
    return warehouse.read(RATING_PREDICTIONS)
