"""The incremental counterpart of the daily refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelwright.jobs import entry_point
from reelwright.plans.movies.enriching import (
    publish_enriched,
    with_pivoted_rating_counts,
)
from reelwright.plans.updates.movies import CURRENT_MOVIES, upsert_movies
from reelwright.plans.updates.ratings import update_rating_counts
from reelwright.sources.warehouse import Warehouse


@entry_point
def daily_update(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Apply the new deliveries of all three feeds and publish the movies with their rating counts.

    Only the first run on a target parses the full scrape and reads the rating history.
    """
    warehouse = Warehouse(spark, target)
    upsert_movies(spark, data_dir, warehouse.folder.path)
    counts = update_rating_counts(spark, data_dir, warehouse.folder.path)
    movies = CURRENT_MOVIES.read(warehouse.snapshot())
    return publish_enriched(
        warehouse, with_pivoted_rating_counts(movies, counts, "total")
    )
