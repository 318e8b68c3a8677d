"""Film similarity based on audience overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelwright.jobs import entry_point
from reelwright.operators.joins import lookup_join, tiled_join
from reelwright.operators.layout import key_split_count, estimate_task_count
from reelwright.plans.movies.building import read_movies
from reelwright.plans.ratings.counts import HIGH_RATING, filter_complete_ratings
from reelwright.scratch import materialize, materialize_with_metrics
from reelwright.sources.tables import read_table

BASKET_FILMS = 100
TILE_BASKETS = 100


def _assign_baskets(likes: DataFrame, num_partitions: int) -> DataFrame:
    """Deduplicate likes and add a ``basket`` index and the user's other-like count, ``others``."""
    fans = (
        likes.repartition(num_partitions, "kaggle_id", "user_id")
        .distinct()
        .repartition(num_partitions, "user_id")
    )
    user_window = Window.partitionBy("user_id")
    film_index = F.row_number().over(user_window.orderBy("kaggle_id")) - 1
    return fans.withColumns(
        {
            "basket": F.floor(film_index / BASKET_FILMS),
            "others": F.count("*").over(user_window) - 1,
        }
    )


def _count_shared_fans(likes: DataFrame, num_partitions: int) -> DataFrame:
    """Count ``shared_fans`` per overlapping film pair, with fan totals in ``own`` and ``other``.

    Each film is joined to its fans' baskets of liked films, which are exploded into pairs only in
    the task that aggregates them. The partition count scales with the number of pairs. A film with
    too many pairs for one task is salted by ``part``, where each part has the complete counts for
    a subset of the other films.
    """
    fans = materialize(_assign_baskets(likes, num_partitions), "fans")
    audience_sizes = fans.groupBy("kaggle_id").agg(
        F.count("*").alias("own"), F.sum("others").alias("pairs")
    )
    audience_sizes, metrics = materialize_with_metrics(
        audience_sizes, "audiences", pairs=F.sum("pairs")
    )
    audience_sizes = audience_sizes.select(
        "kaggle_id", "own", key_split_count(F.col("pairs")).alias("parts")
    )
    fans = lookup_join(
        fans.where("others > 0").drop("others"), audience_sizes, ["kaggle_id"]
    )
    fans = materialize(fans, "fans")

    film_struct = F.struct(
        F.col("kaggle_id").alias("similar_id"), F.col("own").alias("other")
    )
    baskets = fans.repartition(num_partitions, "user_id", "basket").groupBy(
        "user_id", "basket"
    )
    baskets = materialize(
        baskets.agg(F.collect_list(film_struct).alias("films")), "baskets"
    )
    num_pair_partitions = estimate_task_count(likes.sparkSession, metrics["pairs"] or 0)
    joined = tiled_join(
        fans.drop("basket"), baskets, ["user_id"], TILE_BASKETS, num_pair_partitions
    )

    singleton_arrays = F.transform("films", lambda film: F.array(film))
    film_batches = F.when(F.col("parts") > 1, singleton_arrays).otherwise(
        F.array("films")
    )
    joined = joined.select(
        "kaggle_id", "own", "parts", F.explode(film_batches).alias("films")
    )
    salt = F.pmod(F.xxhash64(F.col("films")[0]["similar_id"]), "parts")
    joined = joined.withColumn("part", salt).repartition(
        num_pair_partitions, "kaggle_id", "part"
    )
    pairs = joined.select("kaggle_id", "part", "own", F.inline("films"))
    pairs = pairs.where("kaggle_id != similar_id")
    return pairs.groupBy(*pairs.columns).agg(F.count("*").alias("shared_fans"))


def _select_most_similar(
    pairs: DataFrame, top_n: int, *partition_cols: str
) -> DataFrame:
    sort_order = F.desc("similarity"), F.desc("shared_fans"), "similar_id"
    rank = F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*sort_order))
    return pairs.withColumn("place", rank).where(F.col("place") <= top_n)


@entry_point
def similar_films(spark: SparkSession, data_dir: str, per_film: int = 10) -> DataFrame:
    """Return the most similar films for each film, by exact Jaccard similarity of their fans.

    A fan is a user who rated the film four stars or more. Ties are broken by most shared fans,
    then by lowest id.
    """
    film_ids = read_movies(spark, data_dir).select("kaggle_id").distinct()
    ratings = filter_complete_ratings(read_table(spark, data_dir, "film_ratings"))
    likes = ratings.where(F.col("rating") >= HIGH_RATING).withColumnRenamed(
        "movie_id", "kaggle_id"
    )
    num_partitions = estimate_task_count(spark, likes.count())
    likes = lookup_join(
        likes, materialize(film_ids, "films"), ["kaggle_id"], "left_semi"
    )

    pairs = _count_shared_fans(likes.select("kaggle_id", "user_id"), num_partitions)
    pairs = pairs.withColumn(
        "similarity", F.expr("shared_fans / (own + other - shared_fans)")
    )
    # Rank each part within its existing partition first, so only its top pairs are shuffled.
    top_per_part = _select_most_similar(pairs, per_film, "kaggle_id", "part")
    ranked = _select_most_similar(top_per_part, per_film, "kaggle_id")
    return ranked.select(
        "kaggle_id", "place", "similar_id", "shared_fans", "similarity"
    )
