"""Profile the raw catalog before any casting or filtering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.jobs import entry_point
from reelwright.operators.columns import stack_cases
from reelwright.operators.counts import value_counts
from reelwright.operators.profile import profile_text_types
from reelwright.plans.catalog.cleaning import is_not_adult
from reelwright.sources.tables import CATALOG_COLUMNS, read_table


@entry_point
def catalog_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each catalog column's nulls and infer a type compatible with all its values."""
    return profile_text_types(
        read_table(spark, data_dir, "film_catalog"), CATALOG_COLUMNS
    )


@entry_point
def catalog_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for the adult flag, and for video and language among non-adult rows."""
    cases = {
        "adult": {"raw_text": F.col("adult"), "counted": F.lit(True)},
        "video": {"raw_text": F.col("video"), "counted": is_not_adult()},
        "original_language": {
            "raw_text": F.col("original_language"),
            "counted": is_not_adult(),
        },
    }
    values = stack_cases(
        read_table(spark, data_dir, "film_catalog"), "column_name", cases
    )
    return value_counts(values.where("counted"), "raw_text", ["column_name"])


@entry_point
def repeated_catalog_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate IMDb ids in the catalog, which fan out into duplicate film rows.

    ``versions`` is 1 if the rows are exact duplicates.
    """
    raw_df = read_table(spark, data_dir, "film_catalog")
    # Compare rows by SHA-256 hash to keep the long text columns out of the shuffle.
    row_hash = F.unhex(F.sha2(F.to_json(F.array(*CATALOG_COLUMNS)), 256))
    versions = (
        raw_df.where(is_not_adult() & F.col("imdb_id").isNotNull())
        .groupBy("imdb_id", "id", row_hash)
        .agg(F.count("*").alias("copies"), F.min("row_pos").alias("first_pos"))
    )
    id_counts = versions.groupBy("imdb_id").agg(
        F.sum("copies").alias("catalog_rows"),
        F.min("first_pos").alias("first_pos"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count("*").alias("versions"),
    )
    return id_counts.where("catalog_rows > 1")
