"""Link tables for the catalog's genres, companies, countries, languages and collections."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.concurrency import together
from reelwright.functions.literals import extract_literal_objects, extract_literal_value
from reelwright.jobs import entry_point
from reelwright.operators.columns import union_all
from reelwright.plans.catalog.cleaning import typed_catalog
from reelwright.sources.tables import read_table
from reelwright.sources.warehouse import Warehouse

COLLECTION = "belongs_to_collection"
# Maps each column of nested objects to the key that identifies those objects.
ITEM_KEYS = {
    COLLECTION: "id",
    "genres": "id",
    "production_companies": "id",
    "production_countries": "iso_3166_1",
    "spoken_languages": "iso_639_1",
}


def build_link_table(catalog: DataFrame, column_name: str) -> DataFrame:
    """Explode a typed catalog column into one row per object. Unparsable values yield no rows."""
    objects = extract_literal_objects(
        F.col(column_name), in_list=column_name != COLLECTION
    )
    item = F.col("item")
    items = catalog.select(
        "row_pos", "id", F.posexplode(objects).alias("item_no", "item")
    )
    return items.select(
        "row_pos",
        F.lit(column_name).alias("column_name"),
        "item_no",
        F.col("id").alias("kaggle_id"),
        extract_literal_value(item, ITEM_KEYS[column_name]).alias("item_key"),
        extract_literal_value(item, "name").alias("item_name"),
    )


@entry_point
def build_link_tables(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write each column of nested objects to a ``<column>_links`` table for joins and filters."""
    catalog = typed_catalog(read_table(spark, data_dir, "film_catalog"))
    tables = {f"{name}_links": build_link_table(catalog, name) for name in ITEM_KEYS}
    warehouse = Warehouse(spark, target)
    with warehouse.change() as transaction:
        together(
            spark, *(partial(transaction.replace, *table) for table in tables.items())
        )
    return union_all(map(warehouse.snapshot().read, tables))
