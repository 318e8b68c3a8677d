"""Pre-release film features and the linear models that use them."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.expressions import literal_map
from reelwright.functions.names import extract_single_quoted_names
from reelwright.rules import MIN_PLAUSIBLE_AMOUNT
from reelwright.scratch import create_small_dataframe

# Films released before this date form the training set; the rest form the test set.
TEST_FROM = date(2015, 1, 1)
TYPICAL_BUDGET = 5_000_000
TYPICAL_RUNTIME = 100
# Feature hashing bounds the model size without dropping any traits (categorical features).
TRAIT_HASH_BUCKETS = 4_000
NUMERIC_FEATURES = ("log_budget", "log_runtime")
INTERCEPT = "intercept"


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp a value to ``[lower, upper]``, preserving nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def impute_budget() -> Column:
    """Return the budget, replacing null or implausibly small values with ``TYPICAL_BUDGET``."""
    budget = F.col("budget")
    return F.when(budget >= MIN_PLAUSIBLE_AMOUNT, budget).otherwise(TYPICAL_BUDGET)


def trait_term(trait: Column) -> Column:
    """Hash a categorical feature such as "genre Drama" to its model term."""
    return F.concat(
        F.lit("trait "), F.pmod(F.xxhash64(trait), F.lit(TRAIT_HASH_BUCKETS))
    )


def pre_release_features() -> list[Column]:
    """Build feature columns from the typed catalog, excluding popularity, votes and revenue."""
    genre_names = extract_single_quoted_names(F.col("genres"))
    genres = F.transform(genre_names, lambda name: F.concat(F.lit("genre "), name))
    language = F.concat(F.lit("language "), "original_language")
    franchise = F.when(F.col("belongs_to_collection") != "", "in a collection")
    traits = F.concat(F.coalesce(genres, F.array()), F.array(language, franchise))
    runtime = F.when(F.col("runtime") > 0, F.col("runtime")).otherwise(TYPICAL_RUNTIME)
    return [
        F.transform(F.array_compact(traits), trait_term).alias("traits"),
        F.log(impute_budget() / TYPICAL_BUDGET).alias("log_budget"),
        clamp(F.log(runtime / TYPICAL_RUNTIME), -1.0, 1.0).alias("log_runtime"),
    ]


@dataclass(frozen=True)
class LinearModel:
    """Weights for the intercept, the two numeric features and each :func:`trait_term` in use.

    The model is stored as a table and scores rows with native Spark expressions.
    """

    weights: dict[str, float]

    @classmethod
    def fit(cls, train_df: DataFrame, estimator: Estimator) -> LinearModel:
        """Train a linear MLlib estimator on :func:`pre_release_features` and a ``label`` column."""
        stages = [
            CountVectorizer(
                inputCol="traits", outputCol="has_trait", vocabSize=TRAIT_HASH_BUCKETS
            ),
            VectorAssembler(
                inputCols=[*NUMERIC_FEATURES, "has_trait"], outputCol="features"
            ),
            estimator,
        ]
        vectorizer, _, model = Pipeline(stages=stages).fit(train_df).stages
        weights = zip(
            [*NUMERIC_FEATURES, *vectorizer.vocabulary],
            model.coefficients.toArray(),
            strict=True,
        )
        return cls(
            {INTERCEPT: model.intercept} | {term: float(w) for term, w in weights}
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> LinearModel:
        return cls(dict(table.collect()))

    def to_table(self, spark: SparkSession) -> DataFrame:
        return create_small_dataframe(
            spark, self.weights.items(), "term string, weight double"
        )

    def value(self) -> Column:
        """Return the linear predictor over :func:`pre_release_features`, ignoring unseen terms."""
        weight_map = literal_map(self.weights)
        base = F.lit(self.weights[INTERCEPT])
        base += sum(
            F.col(name) * self.weights.get(name, 0.0) for name in NUMERIC_FEATURES
        )
        return F.aggregate(
            "traits",
            base,
            lambda acc, term: acc + F.zeroifnull(F.try_element_at(weight_map, term)),
        )
