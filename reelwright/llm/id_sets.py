"""Filter a wide table by integer id, avoiding a shuffle of that table where possible."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.scratch import materialize


def _block(ids: Column) -> Column:
    return F.shiftright(ids.cast("long"), 6)


def _bit_mask(ids: Column) -> Column:
    bit_index = F.coalesce(F.pmod(ids.cast("long"), F.lit(64)), F.lit(0)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)


class IdSet:
    """The set of values in an integer ``column``, including null, stored as one bitmask per 64 ids.

    Membership is exact, and for dense ids the set is up to 64x smaller than a list. It is
    materialized so Spark knows its size and can broadcast it, falling back to a shuffle join if it
    is too large. If ids are only unique within a group, such as row numbers within a file, pass the
    grouping columns as ``scope``.
    """

    def __init__(
        self, ids: DataFrame, column: str = "doc_id", scope: Sequence[str] = ()
    ):
        self._column, self._scope = column, scope
        blocks = ids.groupBy(*scope, _block(F.col(column)).alias("block"))
        self._masks = materialize(
            blocks.agg(F.bit_or(_bit_mask(F.col(column))).alias("mask")), "ids"
        )

    def rows_in(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose id is in the set."""
        return self._join(df, "left_semi")

    def rows_not_in(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose id is not in the set."""
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        masks, ids = self._masks, df[self._column]
        conditions = [
            *(df[name] == masks[name] for name in self._scope),
            _block(ids).eqNullSafe(masks["block"]),
            masks["mask"].bitwiseAND(_bit_mask(ids)) != 0,
        ]
        return df.join(masks, conditions, how)
