"""Cast string columns to their target types and report values that fail validation."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.functions.expressions import built_once
from reelwright.operators.columns import column, stack_cases


@dataclass(frozen=True)
class ColumnType:
    """Parsing and validation rules for one string column.

    ``parse`` returns null for unparsable input. Such input invalidates the whole row if the
    column is ``strict``, as does a null if the column is also ``required``.
    """

    parse: Callable[[Column], Column]
    strict: bool = False
    required: bool = False


@dataclass(frozen=True, eq=False)
class TextSchema:
    """Target types for a table's string columns, keyed by column name."""

    types: Mapping[str, ColumnType]

    @property
    @built_once
    def values(self) -> dict[str, Column]:
        """The parsed value of each column."""
        return {
            name: column_type.parse(column(name))
            for name, column_type in self.types.items()
        }

    @property
    @built_once
    def passes(self) -> dict[str, Column]:
        """The validation predicate for each strict column."""
        checks = {}
        for name, column_type in self.types.items():
            if column_type.strict:
                is_parsed = self.values[name].isNotNull()
                checks[name] = (
                    is_parsed
                    if column_type.required
                    else column(name).isNull() | is_parsed
                )
        return checks

    @property
    @built_once
    def is_valid(self) -> Column:
        """True for rows where every strict column passes validation."""
        return reduce(operator.and_, self.passes.values(), F.lit(True))


def cast_strict(df: DataFrame, schema: TextSchema) -> DataFrame:
    """Return the valid rows cast to ``schema``. :func:`find_cast_failures` reports the rest."""
    return df.where(schema.is_valid).withColumns(schema.values)


def find_cast_failures(
    df: DataFrame, schema: TextSchema, keep_cols: Sequence[str]
) -> DataFrame:
    """Return one row per failed strict check, with ``column_name``, ``problem`` and ``raw_text``."""
    cases = {
        name: {"passes": check, "raw_text": column(name)}
        for name, check in schema.passes.items()
    }
    failures = stack_cases(df.where(~schema.is_valid), "column_name", cases, keep_cols)
    failure_reason = F.when(F.col("raw_text").isNull(), "missing").otherwise(
        "unparsable"
    )
    return failures.where("NOT passes").select(
        *keep_cols, "column_name", failure_reason.alias("problem"), "raw_text"
    )


def find_domain_violations(
    df: DataFrame, value_col: str, allowed_values: Sequence[object]
) -> DataFrame:
    """Return the rows where ``value_col`` is null or not in ``allowed_values``."""
    return df.where(
        column(value_col).isNull() | ~column(value_col).isin(*allowed_values)
    )
