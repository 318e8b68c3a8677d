"""Recovery of values that the strict parsers miss or parse incorrectly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions import lenient
from reelwright.functions.cells import FIELDS, flatten_text, is_non_null
from reelwright.functions.expressions import built_once, literal_map
from reelwright.jobs import entry_point
from reelwright.operators.columns import alias_columns, with_column_no_pushdown
from reelwright.operators.compare import DECIMALS
from reelwright.plans.wiki.cleaning import why_no_film
from reelwright.rules import (
    BOX_OFFICE,
    BUDGET,
    KEY_ALIASES,
    MAX_PLAUSIBLE_DOLLARS,
    MIN_PLAUSIBLE_AMOUNT,
    RELEASE_DATE,
    RUNNING_TIME,
)
from reelwright.sources.tables import read_all_records

# Film pages also store dates and running times under these keys, which cleaning never parses.
FALLBACK_KEYS = {
    RELEASE_DATE.key: ("Release Date", *KEY_ALIASES["Release Date"]),
    RUNNING_TIME.key: ("Running Time", *KEY_ALIASES["Running Time"]),
}
RECOVERABLE_FIELDS = (BOX_OFFICE, BUDGET, RELEASE_DATE, RUNNING_TIME)
DOLLAR = "USD"


def _extract_free_text_values(
    records: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return one row per non-null free-text cell, with its strict and lenient parser inputs."""
    source_key = F.col("source_key")
    value = F.col("cell")
    separators = {field.key: field.separator for field in RECOVERABLE_FIELDS}
    alias_to_key = {
        alias: key for key, aliases in FALLBACK_KEYS.items() for alias in aliases
    }
    is_film = F.col("is_film")
    selected_fields = F.map_filter(
        FIELDS,
        lambda key, _: key.isin(*separators) | (is_film & key.isin(*alias_to_key)),
    )
    pages = records.withColumn("is_film", why_no_film().isNull())
    cells = pages.select(
        *passthrough_cols, F.explode(selected_fields).alias("source_key", "cell")
    )
    strict_texts = [
        F.when(source_key == key, flatten_text(value, separator))
        for key, separator in separators.items()
    ]
    return cells.where(is_non_null(value)).select(
        *passthrough_cols,
        F.coalesce(literal_map(alias_to_key)[source_key], source_key).alias("field"),
        "source_key",
        F.to_json(value).alias("raw_json"),
        F.coalesce(*strict_texts).alias("fixed_text"),
        lenient.normalize_cell_text(value).alias("text"),
    )


@built_once
def _parse_strict_and_lenient() -> Column:
    """Parse a cell with its field's strict and lenient parsers, returning a struct of results."""
    field, text = F.col("field"), F.col("text")
    strict = {
        f: F.when(field == f.key, f.parse(F.col("fixed_text")))
        for f in RECOVERABLE_FIELDS
    }
    parsed_values = {
        "fixed_amount": F.coalesce(strict[BOX_OFFICE], strict[BUDGET]),
        "fixed_date": strict[RELEASE_DATE],
        "fixed_minutes": strict[RUNNING_TIME],
        "money": F.when(
            field.isin(BOX_OFFICE.key, BUDGET.key), lenient.read_amount(text)
        ),
        "date": F.when(field == RELEASE_DATE.key, lenient.read_date(text)),
        "minutes": F.when(field == RUNNING_TIME.key, lenient.read_minutes(text)),
    }
    return F.struct(*alias_columns(parsed_values))


def recover_values(records: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Return free-text cells whose strict parse result is missing, incorrect or implausible.

    ``outcome`` is ``recovered`` (only lenient parsing succeeded), ``corrected`` (the values differ
    or the currency is not USD), ``implausible`` (the amount is below the minimum or above the USD
    maximum) or ``unreadable``. ``unit`` is a currency, ``minutes`` or a date precision.
    """
    cells = with_column_no_pushdown(
        _extract_free_text_values(records, passthrough_cols),
        "readings",
        _parse_strict_and_lenient(),
    )
    duration_unit = F.when(F.isnotnull("minutes"), "minutes")
    parsed_df = cells.select("*", "readings.*").select(
        *passthrough_cols,
        "field",
        "source_key",
        "raw_json",
        F.coalesce("fixed_amount", F.nullifzero("fixed_minutes")).alias("fixed_number"),
        F.coalesce("money.amount", "minutes").alias("recovered_number"),
        "fixed_date",
        F.col("date.day").alias("recovered_date"),
        F.coalesce("money.currency", "date.precision", duration_unit).alias("unit"),
    )

    def has_value(prefix: str) -> Column:
        return F.isnotnull(f"{prefix}_number") | F.isnotnull(f"{prefix}_date")

    is_money = F.col("field").isin(BOX_OFFICE.key, BUDGET.key)
    amount = F.col("recovered_number")
    is_non_usd = is_money & (F.coalesce("unit", F.lit(DOLLAR)) != DOLLAR)
    is_mismatch = (
        (F.round("fixed_number", DECIMALS) != F.round(amount, DECIMALS))
        | (F.col("fixed_date") != F.col("recovered_date"))
        | is_non_usd
    )
    is_implausible = (amount < MIN_PLAUSIBLE_AMOUNT) | ~is_non_usd & (
        amount > MAX_PLAUSIBLE_DOLLARS
    )
    outcome = (
        F.when(is_money & is_implausible, "implausible")
        .when(has_value("fixed"), F.when(is_mismatch, "corrected"))
        .when(has_value("recovered"), "recovered")
        .otherwise("unreadable")
    )
    return parsed_df.withColumn("outcome", outcome).where("outcome IS NOT NULL")


@entry_point
def recover_unparsed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover amounts, dates and running times that the strict parsers miss or parse incorrectly.

    Covers the full scrape, whose ``delivered_on`` is null, and all deliveries.
    """
    return recover_values(
        read_all_records(spark, data_dir), ["delivered_on", "record_pos"]
    )
