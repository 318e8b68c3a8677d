"""Find duplicate keys in skewed data, where most keys are unique and a few are hot."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _mark_duplicate_keys(keys: np.ndarray) -> np.ndarray:
    """Return 0 for unique keys, -1 for one row per duplicate key, else a distinct positive salt."""
    order = np.argsort(keys)
    duplicate_positions = np.flatnonzero(np.diff(keys[order]) == 0)
    marks = np.zeros(len(keys), np.int32)
    marks[order[duplicate_positions]] = -1
    marks[order[duplicate_positions + 1]] = duplicate_positions + 1
    return marks


def build_shared_postings(
    df: DataFrame,
    make_postings: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``make_postings`` to ``df`` and keep postings whose ``bucket`` occurs more than once.

    When several postings in a batch share a bucket, one is shuffled to the bucket's partition to be
    counted with those from other batches. The rest are already known to be shared and are salted,
    so a hot bucket sends only one row per batch to any one task.
    """

    def mark_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for postings in map(make_postings, batches):
            marks = _mark_duplicate_keys(postings["bucket"].to_numpy())
            yield postings.append_column("mark", pa.array(marks))

    by_salted_bucket = Window.partitionBy("bucket", F.greatest("mark", F.lit(0)))
    postings = df.mapInArrow(mark_postings, f"{schema}, mark int")
    with_counts = postings.withColumn("met", F.count("*").over(by_salted_bucket))
    return with_counts.where("mark != 0 OR met > 1").drop("mark", "met")
