"""Daily checks that scraper output still matches the assumptions of the cleaning rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.cells import cell, is_non_null
from reelwright.jobs import entry_point
from reelwright.operators.columns import stack_cases
from reelwright.operators.records import detect_schema_drift, count_field_shapes
from reelwright.rules import RULES
from reelwright.sources.tables import read_records


@entry_point
def wiki_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift per delivery: new keys, missing keys and unseen value shapes."""
    delivery_shapes = count_field_shapes(
        read_records(spark, data_dir, "wiki_feed"), ["delivered_on"]
    )
    return detect_schema_drift(
        count_field_shapes(read_records(spark, data_dir)),
        delivery_shapes,
        "delivered_on",
    )


@entry_point
def parse_rates_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the parse rate of each free-text field per delivery date to detect format changes."""
    records = read_records(spark, data_dir, "wiki_feed")
    records = records.withColumns(
        {field.column: field.text() for field in RULES.free_text}
    )
    flags_by_field = {
        field.key: {
            "filled": is_non_null(cell(field.key)),
            "parsed": field.is_parsed(F.col(field.column)),
        }
        for field in RULES.free_text
    }
    non_null_count = F.count_if("filled")
    parsed_count = F.count_if("parsed")
    return (
        stack_cases(records, "field", flags_by_field, ["delivered_on"])
        .groupBy("delivered_on", "field")
        .agg(
            F.count("*").alias("records"),
            non_null_count.alias("filled_cells"),
            parsed_count.alias("parsed_cells"),
            F.try_divide(parsed_count, non_null_count).alias("parse_rate"),
        )
    )
