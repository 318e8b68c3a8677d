"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Sequence
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from reelwright.filesystem import HadoopDirectory
from reelwright.session import is_local


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="reelwright-")


def get_shared_folder(spark: SparkSession) -> HadoopDirectory:
    """Return the checkpoint folder, which is shared by all executors and survives executor loss.

    It may only be left unset in local mode. The session is never modified.
    """
    path = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not path and not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return HadoopDirectory(spark, path or _get_local_temp_folder())


def generate_unique_path(spark: SparkSession, label: str) -> str:
    """Return a unique default output path in the shared folder. Its contents are not cleaned up."""
    return get_shared_folder(spark) / f"reelwright-{label}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder that exists for the lifetime of the application."""
    return get_shared_folder(spark).new_temporary_folder(f"reelwright-{label}")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back.

    This truncates the lineage, survives executor loss, and gives the planner accurate size
    statistics, so the result is broadcast only when it is actually small.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, label)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also compute aggregate metrics in the same pass."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed_df, label), observation.get


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few summary rows, using Arrow to avoid starting Python workers."""
    struct, rows = StructType.fromDDL(schema), list(rows)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(struct.names)
    }
    return spark.createDataFrame(pa.table(columns), struct)
