"""Build a second movies table with all repairs applied and the source of each measure."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.cells import cell, json_kind
from reelwright.functions.scalars import to_integer
from reelwright.jobs import entry_point
from reelwright.operators.columns import stringify_arrays
from reelwright.operators.joins import lookup_join
from reelwright.operators.records import rename_keys
from reelwright.plans.catalog.repair import repair_split_rows
from reelwright.plans.movies.building import (
    MEASURES,
    MOVIE_COLUMNS,
    OUTPUT_COLUMN_RENAMES,
    is_false_match,
    match_films,
)
from reelwright.plans.updates.deliveries import as_first_delivery
from reelwright.plans.updates.movies import (
    delivered_catalog_rows,
    latest_catalog_rows,
    latest_films,
)
from reelwright.plans.wiki.cleaning import clean_wiki
from reelwright.plans.wiki.recovery import DOLLAR, recover_values
from reelwright.rules import APPROVED_RENAMES, BOX_OFFICE, BUDGET, RULES, RUNNING_TIME
from reelwright.scratch import materialize
from reelwright.sources.tables import read_all_records, read_table
from reelwright.sources.warehouse import Warehouse

REPAIRED_MOVIES = "repaired_movies"
PAGE_KEYS = {
    "runtime": RUNNING_TIME.key,
    "budget": BUDGET.key,
    "revenue": BOX_OFFICE.key,
}


def compute_yearly_exchange_rates(quotes: DataFrame) -> DataFrame:
    """Average the positive, finite quotes into a USD ``rate`` per ``unit`` and ``year``."""
    valid_quotes = quotes.where("usd_per_unit > 0 AND usd_per_unit < double('inf')")
    by_year = valid_quotes.groupBy(
        F.col("currency").alias("unit"), F.col("year").cast("bigint")
    )
    return by_year.agg(F.avg("usd_per_unit")).toDF("unit", "year", "rate")


def _page_year() -> Column:
    year, kind = cell("year"), json_kind(cell("year"))
    is_integer = (kind == "number") & (year.try_cast("double") % 1 == 0)
    return F.when(is_integer, year.try_cast("bigint")).when(
        kind == "string", to_integer(year.cast("string"))
    )


def _recover_measures(records: DataFrame, rates: DataFrame) -> DataFrame:
    """Return the recovered measures per ``page``, flagging those the standard patterns misparsed.

    Amounts are converted at the exchange rate for the page's year, and those without a currency
    are treated as USD. The canonical key takes precedence over its aliases.
    """
    recovered = recover_values(
        records.withColumn("year", _page_year()), ["page", "year"]
    )
    recovered = lookup_join(
        recovered, materialize(rates, "rates"), ["unit", "year"], "left"
    )
    is_base_unit = F.col("unit").isNull() | F.col("unit").isin(DOLLAR, "minutes")
    value = F.col("recovered_number") * F.when(is_base_unit, 1.0).otherwise(
        F.col("rate")
    )
    is_valid = F.col("outcome").isin("recovered", "corrected") & (value > 0)
    is_alias = F.col("source_key") != F.col("field")
    agg_exprs = []
    for name, key in PAGE_KEYS.items():
        rank = F.when(
            is_valid & (F.col("field") == key), F.struct(is_alias, "source_key")
        )
        agg_exprs.append(F.min_by(value, rank).alias(f"{name}_recovered"))
        agg_exprs.append(F.bool_or(F.col("source_key") == key).alias(f"{name}_misread"))
    return recovered.groupBy("page").agg(*agg_exprs)


def _coalesce_measures() -> dict[str, Column]:
    """Take each measure from the first source with a valid value, and record that source."""
    columns = {}
    for name, measure in MEASURES.items():
        catalog = F.col(measure.catalog)
        wiki = F.col(measure.wiki)
        sources = {
            "catalog": F.when(catalog != 0, catalog),
            "wiki": F.when(
                (wiki > 0) & ~F.col(f"{name}_misread").eqNullSafe(True), wiki
            ),
            "recovered": F.col(f"{name}_recovered"),
        }
        origins = [
            F.when(value.isNotNull(), origin) for origin, value in sources.items()
        ]
        columns[measure.catalog] = F.coalesce(*sources.values())
        columns[f"{name}_origin"] = F.coalesce(*origins, F.lit("unknown"))
    return columns


@entry_point
def repair_movies(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    max_gap_days: int = 730,
    renames: Mapping[str, str] = APPROVED_RENAMES,
) -> DataFrame:
    """Write the current movies with split rows repaired, keys renamed and measures recovered.

    A key is renamed unless the page already has the new key. A match is dropped as a false positive
    if its dates are more than ``max_gap_days`` apart. Page values replace both nulls and zeros in
    the catalog.
    """
    records = rename_keys(read_all_records(spark, data_dir), renames)
    records = records.withColumn("page", F.struct("delivered_on", "record_pos"))
    films = latest_films(clean_wiki(records, per=["delivered_on"]))
    rates = compute_yearly_exchange_rates(read_table(spark, data_dir, "exchange_rates"))
    films = films.join(_recover_measures(records, rates), "page", "left")

    catalog = as_first_delivery(read_table(spark, data_dir, "film_catalog"))
    catalog = repair_split_rows(
        catalog.unionByName(read_table(spark, data_dir, "catalog_feed"))
    )
    latest_catalog = latest_catalog_rows(
        materialize(delivered_catalog_rows(catalog), "catalog")
    )

    rules = replace(RULES, false_match_gap_days=max_gap_days)
    matches = (
        match_films(films, latest_catalog, rules)
        .where(~is_false_match(rules))
        .withColumns(_coalesce_measures())
    )
    columns = [
        "row_pos",
        *MOVIE_COLUMNS,
        "rejoined",
        *(f"{name}_origin" for name in MEASURES),
    ]
    warehouse = Warehouse(spark, target)
    with warehouse.change() as txn:
        txn.replace(
            REPAIRED_MOVIES,
            matches.withColumnsRenamed(OUTPUT_COLUMN_RENAMES).select(columns),
        )
    return stringify_arrays(warehouse.read(REPAIRED_MOVIES))
