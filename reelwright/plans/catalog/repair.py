"""Repair catalog records that an unquoted newline split across two rows.

An unquoted newline in an overview produces a truncated row, followed by a continuation row that
starts with the rest of the overview and has all later fields shifted left. Cleaning keeps the
truncated row, without title or date, and quarantines the continuation row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.scalars import FLAGS
from reelwright.jobs import entry_point
from reelwright.operators.ordering import with_running_total
from reelwright.operators.validation import find_domain_violations
from reelwright.scratch import materialize
from reelwright.sources.tables import CATALOG_COLUMNS, read_table

_SPLIT_COLUMN_INDEX = CATALOG_COLUMNS.index("overview")
BEFORE_CUT = CATALOG_COLUMNS[:_SPLIT_COLUMN_INDEX]
AFTER_CUT = CATALOG_COLUMNS[_SPLIT_COLUMN_INDEX + 1 :]


def rejoin_split_rows(raw_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Merge each truncated raw row with the continuation row directly after it in its group."""
    position_cols = [*group_cols, "row_pos"]
    row_indices = with_running_total(
        raw_df.select(position_cols), "row_pos", F.lit(1), group_cols
    ).drop("weight_total")
    truncated_df = raw_df.where(
        F.col("adult").isin(*FLAGS) & F.coalesce(*AFTER_CUT).isNull()
    )
    truncated_df = truncated_df.drop(*AFTER_CUT).join(row_indices, position_cols)

    continuation_width = 1 + len(AFTER_CUT)
    shifted_df = find_domain_violations(raw_df, "adult", FLAGS)
    continuation_df = (
        shifted_df.where(F.coalesce(*CATALOG_COLUMNS[continuation_width:]).isNull())
        .join(row_indices, position_cols)
        .select(
            F.col("weight_before") - 1,
            *position_cols,
            *CATALOG_COLUMNS[:continuation_width],
        )
        .toDF("weight_before", *group_cols, "rest_pos", "rest", *AFTER_CUT)
    )
    overview = F.concat_ws("\n", "overview", "rest")
    repaired_df = truncated_df.join(
        continuation_df, [*group_cols, "weight_before"]
    ).withColumn("overview", overview)
    return repaired_df.select(
        *raw_df.drop(*CATALOG_COLUMNS).columns, "rest_pos", *CATALOG_COLUMNS
    )


def repair_split_rows(raw_df: DataFrame) -> DataFrame:
    """Replace the truncated rows in each delivery with repaired rows, flagged as ``rejoined``."""
    raw_df = raw_df.withColumn("delivery", F.concat_ws("", "delivered_on"))
    repaired_df = materialize(
        rejoin_split_rows(raw_df, ["delivery"]).drop("rest_pos"), "rejoined"
    )
    unchanged_df = raw_df.join(repaired_df, ["delivery", "row_pos"], "left_anti")
    flagged_df = repaired_df.withColumn("rejoined", F.lit(True))
    return flagged_df.unionByName(
        unchanged_df.withColumn("rejoined", F.lit(False))
    ).drop("delivery")


@entry_point
def rejoin_split_catalog_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild catalog records that were split across two rows so they can be re-ingested."""
    return rejoin_split_rows(read_table(spark, data_dir, "film_catalog"))
