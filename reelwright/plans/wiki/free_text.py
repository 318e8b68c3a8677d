"""Parse free-text amounts, dates and running times, and report values that do not parse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.cells import cell, is_array, json_kind
from reelwright.functions.dates import date_form
from reelwright.functions.durations import extract_duration_parts
from reelwright.functions.patterns import any_of, contains_pattern
from reelwright.jobs import entry_point
from reelwright.operators.columns import alias_columns, stack_cases
from reelwright.operators.profile import aggregate_cases
from reelwright.rules import (
    BOX_OFFICE,
    BUDGET,
    RELEASE_DATE,
    RULES,
    RUNNING_TIME,
    FreeTextField,
)
from reelwright.sources.tables import read_records

MONITORED_FIELDS = [field for field in RULES.free_text if field.forms]


def parse_field_texts(records: DataFrame, field: FreeTextField) -> DataFrame:
    """Return the ``raw_text`` and parsed value of each record that has text for the field."""
    texts = records.select("record_pos", field.text().alias("raw_text"))
    text = F.col("raw_text")
    return texts.where(text.isNotNull()).withColumn(field.column, field.parse(text))


@entry_point
def normalize_box_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse free-text box office amounts into dollars."""
    return parse_field_texts(read_records(spark, data_dir), BOX_OFFICE)


@entry_point
def normalize_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse free-text budgets into dollars, handling ranges and footnote markers."""
    return parse_field_texts(read_records(spark, data_dir), BUDGET)


@entry_point
def normalize_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse free-text release dates and report the format of each."""
    return parse_field_texts(read_records(spark, data_dir), RELEASE_DATE).select(
        "record_pos",
        "raw_text",
        date_form(F.col("raw_text")).alias("date_form"),
        "release_date",
    )


@entry_point
def normalize_running_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse free-text running times into minutes, and include the extracted hours and minutes."""
    return parse_field_texts(read_records(spark, data_dir), RUNNING_TIME).select(
        "record_pos",
        "raw_text",
        *alias_columns(extract_duration_parts(F.col("raw_text"))),
        "running_time",
    )


@entry_point
def non_string_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the free-text cells that are not plain strings and need flattening before parsing."""
    cases = {
        field.key: {"cell": cell(field.key), "flat_text": field.text()}
        for field in RULES.free_text
    }
    value = F.col("cell")
    cells = stack_cases(
        read_records(spark, data_dir), "field", cases, ["record_pos"]
    ).select(
        "record_pos",
        "field",
        json_kind(value).alias("json_kind"),
        F.when(is_array(value), F.size(value.cast("array<variant>"))).alias(
            "item_count"
        ),
        "flat_text",
    )
    return cells.where(~F.col("json_kind").isin("string", "null"))


def _read_monitored_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    texts = {field.column: field.text() for field in MONITORED_FIELDS}
    return read_records(spark, data_dir).select("record_pos", *alias_columns(texts))


@entry_point
def pattern_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the money and duration cells that match each pattern, before any cleaning."""
    cases = {}
    for field in MONITORED_FIELDS:
        text = F.col(field.column)
        counts = [
            F.count_if(contains_pattern(text, regex, True))
            for regex in field.forms.values()
        ]
        counts_by_pattern = F.map_from_arrays(
            F.lit(list(field.forms)), F.array(*counts)
        )
        cases[field.key] = {"cells": F.count(text), "by_form": counts_by_pattern}
    field_stats = aggregate_cases(
        _read_monitored_texts(spark, data_dir), "field", cases
    )
    coverage = field_stats.select(
        "*", F.explode("by_form").alias("form_name", "matching_cells")
    )
    return coverage.select("field", "form_name", "cells", "matching_cells")


@entry_point
def pattern_residue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List money and duration cells that match no pattern, and whether they parse once cleaned."""
    cases = {}
    for field in MONITORED_FIELDS:
        text = F.col(field.column)
        unmatched = ~contains_pattern(
            text, any_of(field.forms.values()), ignore_case=True
        )
        cases[field.key] = {
            "raw_text": text,
            "rescued": F.when(unmatched, field.is_parsed(text)),
        }
    cells = stack_cases(
        _read_monitored_texts(spark, data_dir), "field", cases, ["record_pos"]
    )
    return cells.where(F.col("rescued").isNotNull())
