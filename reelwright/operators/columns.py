"""Helpers for validating, reshaping and filling columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from reelwright.errors import MissingColumnsError
from reelwright.functions.cells import LIST_SEPARATOR


def column(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots (e.g. ``rating_4.0``)."""
    return F.col("`" + name.replace("`", "``") + "`")


def require_columns(df: DataFrame, names: Iterable[str], source: str) -> None:
    """Raise :class:`MissingColumnsError` if ``df`` lacks any of these exact column names."""
    missing = sorted(set(names) - set(df.columns))
    if missing:
        raise MissingColumnsError(f"{source} lacks the columns {', '.join(missing)}")


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Convert a name-to-expression mapping into a list of aliased columns."""
    return [expr.alias(name) for name, expr in columns.items()]


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, blocking predicate pushdown so later filters do not recompute it.

    Spark inlines a projected expression into every filter that it pushes below the projection.
    It cannot push such a filter below a generator, so the value is exploded from a one-item array.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def compact_partitions(df: DataFrame) -> DataFrame:
    """Rebalance partitions after a selective filter to avoid writing one small file per task."""
    return df.hint("rebalance")


def stack_cases(
    df: DataFrame,
    label_col: str,
    cases: Mapping[str, Mapping[str, Column]],
    id_cols: Sequence[str] = (),
) -> DataFrame:
    """Expand each row into one row per case, with that case's columns and name (in ``label_col``).

    This lets several similar reports share a single scan and aggregation.
    """
    structs = {
        f"_case_{i}": F.struct(F.lit(name).alias(label_col), *alias_columns(case))
        for i, (name, case) in enumerate(cases.items())
    }
    # Project first: subexpression elimination applies to projections but not to generators.
    return df.select(*id_cols, *alias_columns(structs)).select(
        *id_cols, F.inline(F.array(*structs))
    )


def fill_nulls(df: DataFrame, names: Iterable[str], value: object = 0) -> DataFrame:
    """Replace nulls with ``value`` in the given columns, whose names may contain dots."""
    fill_value = F.lit(value)
    return df.withColumns(
        {name: F.coalesce(column(name), fill_value) for name in names}
    )


def fill_sentinel_from(
    df: DataFrame,
    fallbacks: Mapping[str, str],
    sentinel: object = 0,
    nulls_too: bool = False,
) -> DataFrame:
    """Replace ``sentinel`` in each column with its fallback column's value; drop the fallbacks.

    The fallback is used even if it is null. Nulls are replaced only if ``nulls_too`` is set.
    """
    filled = {}
    for name, fallback in fallbacks.items():
        is_missing = F.coalesce(column(name) == sentinel, F.lit(nulls_too))
        filled[name] = F.when(is_missing, column(fallback)).otherwise(column(name))
    return df.withColumns(filled).drop(*fallbacks.values())


def get_array_columns(df: DataFrame) -> list[str]:
    """Return the names of the array columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, ArrayType)]


def stringify_arrays(df: DataFrame) -> DataFrame:
    """Convert array columns to delimited strings for reports that need a flat schema."""
    return df.withColumns(
        {
            name: F.array_join(column(name), LIST_SEPARATOR)
            for name in get_array_columns(df)
        }
    )
