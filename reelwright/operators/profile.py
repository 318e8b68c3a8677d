"""Data profiles with one row per column or field, each computed in a single table scan."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.functions.scalars import FLAGS, to_integer, to_number
from reelwright.operators.columns import column, alias_columns
from reelwright.operators.records import explode_fields
from reelwright.scratch import create_small_dataframe


def aggregate_cases(
    df: DataFrame, label_col: str, cases: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Compute all aggregates in one pass and return one row per case, even for an empty table."""
    structs = [
        F.struct(F.lit(name).alias(label_col), *alias_columns(aggs))
        for name, aggs in cases.items()
    ]
    return df.agg(F.array(*structs).alias("cases")).select(F.inline("cases"))


def profile_schema(df: DataFrame) -> DataFrame:
    """Return each column's ordinal position, data type, non-null count and null count."""
    cases = {
        name: {
            "column_no": F.lit(index),
            "data_type": F.lit(data_type),
            "filled_rows": F.count(column(name)),
            "null_rows": F.count("*") - F.count(column(name)),
        }
        for index, (name, data_type) in enumerate(df.dtypes)
    }
    return aggregate_cases(df, "column_name", cases)


def profile_text_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the nulls, booleans, integers and numbers in each string column and infer its type."""
    values_by_name = F.map_from_arrays(
        F.lit(list(columns)), F.array(*map(column, columns))
    )
    text = F.col("text")
    aggs = {
        "filled_rows": F.count(text),
        "null_rows": F.count_if(text.isNull()),
        "flag_rows": F.count_if(text.isin(*FLAGS)),
        "integer_rows": F.count(to_integer(text)),
        "number_rows": F.count(to_number(text)),
    }
    values = df.select(F.explode(values_by_name).alias("column_name", "text"))
    counts = values.groupBy("column_name").agg(*alias_columns(aggs))
    columns_df = create_small_dataframe(
        df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    non_null_count = F.col("filled_rows")
    inferred_type = (
        F.when(non_null_count == 0, "empty")
        .when(F.col("flag_rows") == non_null_count, "boolean")
        .when(F.col("integer_rows") == non_null_count, "integer")
        .when(F.col("number_rows") == non_null_count, "number")
        .otherwise("text")
    )
    return (
        columns_df.join(counts, "column_name", "left")
        .fillna(0)
        .withColumn("inferred_type", inferred_type)
    )


def profile_constant_columns(df: DataFrame) -> DataFrame:
    """Return ``null_rows`` and ``is_constant`` for each column, treating null as a distinct value.

    Comparing min and max avoids shuffling distinct values. An empty table has no constant columns.
    """
    row_count, cases = F.count("*"), {}
    for name in df.columns:
        value = column(name)
        non_null_count = F.count(value)
        is_constant = (non_null_count == 0) | (
            (non_null_count == row_count) & (F.min(value) == F.max(value))
        )
        cases[name] = {
            "null_rows": row_count - non_null_count,
            "is_constant": (row_count > 0) & is_constant,
        }
    return aggregate_cases(df, "column_name", cases)


def profile_field_sparsity(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the table without its constant columns, and the profile used to identify them."""
    profile_rows = profile_constant_columns(df).collect()
    schema = "column_name string, null_rows bigint, is_constant boolean"
    pruned_df = df.drop(*(row.column_name for row in profile_rows if row.is_constant))
    return pruned_df, create_small_dataframe(df.sparkSession, profile_rows, schema)


def sparse_fields(
    records: DataFrame, total_rows: int, max_null_percent: int
) -> DataFrame:
    """Return each field's ``null_rows`` count and ``kept`` flag, given records without JSON nulls.

    A field is kept only if it is null or absent in strictly less than ``max_null_percent`` of them.
    """
    total = F.lit(total_rows).cast("bigint")
    null_rows = total - F.count("cell")
    return (
        explode_fields(records)
        .groupBy("field")
        .agg(
            total.alias("total_rows"),
            null_rows.alias("null_rows"),
            (null_rows * 100 < total * max_null_percent).alias("kept"),
        )
    )
