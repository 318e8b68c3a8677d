"""Schemas and readers for the raw source tables, stored in one folder as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelwright.operators.records import parse_records

# The header of the catalog file.
CATALOG_COLUMNS = (
    "adult",
    "belongs_to_collection",
    "budget",
    "genres",
    "homepage",
    "id",
    "imdb_id",
    "original_language",
    "original_title",
    "overview",
    "popularity",
    "poster_path",
    "production_companies",
    "production_countries",
    "release_date",
    "revenue",
    "runtime",
    "spoken_languages",
    "status",
    "tagline",
    "title",
    "video",
    "vote_average",
    "vote_count",
)
# The header of the ratings file, and the corresponding target column names and types.
RATING_HEADER = ("userId", "movieId", "rating", "timestamp")
RATING_TYPES = {
    "user_id": "bigint",
    "movie_id": "bigint",
    "rating": "double",
    "epoch_seconds": "bigint",
}
RATING_COLUMNS = tuple(RATING_TYPES)

_CATALOG_DDL = ", ".join(f"{name} string" for name in CATALOG_COLUMNS)
_RATING_DDL = ", ".join(
    f"{name} {data_type}" for name, data_type in RATING_TYPES.items()
)

SCHEMAS = {
    "wiki_records": "record_pos bigint, record string",
    "film_catalog": f"row_pos bigint, {_CATALOG_DDL}",
    "film_ratings": f"line_pos bigint, {_RATING_DDL}",
    "wiki_feed": "record_pos bigint, delivered_on date, record string",
    "catalog_feed": f"row_pos bigint, delivered_on date, {_CATALOG_DDL}",
    "rating_feed": f"event_no bigint, delivered_on date, {_RATING_DDL}",
    "source_files": "file_id bigint, file_name string, kind string, file_text string",
    "exchange_rates": "quote_id bigint, currency string, year int, usd_per_unit double",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a source table with its declared schema, which saves a pass over the file footers."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_table_with_inferred_schema(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a source table with the schema inferred from its files, for schema validation jobs."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_records(
    spark: SparkSession, data_dir: str, table_name: str = "wiki_records"
) -> DataFrame:
    """Read a table of scraped pages and parse each ``record`` into ``fields``."""
    return parse_records(read_table(spark, data_dir, table_name))


def read_all_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse pages from the full scrape (null ``delivered_on``) and all deliveries."""
    scrape, feed = (
        read_table(spark, data_dir, name) for name in ("wiki_records", "wiki_feed")
    )
    return parse_records(scrape.unionByName(feed, allowMissingColumns=True))
