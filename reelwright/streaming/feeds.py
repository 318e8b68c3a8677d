"""File-based feed streams and exactly-once micro-batch writes to a warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.filesystem import HadoopDirectory
from reelwright.scratch import create_scratch_folder
from reelwright.sources.tables import SCHEMAS, read_table
from reelwright.sources.warehouse import Transaction, Warehouse

FILES_PER_BATCH = 1_000
ROWS_PER_FILE = 250_000


def read_feed(
    spark: SparkSession,
    landing_path: str,
    feed_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from ``landing_path`` using the feed's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[feed_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(landing_path, recursiveFileLookup=True)


def apply_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    process_batch: Callable[[Transaction, DataFrame], None],
) -> None:
    """Call ``process_batch`` for each available micro-batch in its own warehouse transaction.

    The batch ID is committed with the data, so an already committed batch is skipped if Spark
    replays it after a restart. The checkpoint is stored inside the warehouse because the two
    must stay in sync.
    """
    last_batch_key = f"{stream_name}_batch"

    def process_batch_once(batch: DataFrame, batch_id: int) -> None:
        with warehouse.change() as txn:
            if batch_id > txn.note(last_batch_key, -1):
                process_batch(txn, batch)
                txn.set_note(last_batch_key, batch_id)

    writer = stream.writeStream.foreachBatch(process_batch_once).trigger(
        availableNow=True
    )
    writer.start(
        checkpointLocation=warehouse.folder / f"_streams/{stream_name}"
    ).awaitTermination()


def _split_into_waves(
    feed: DataFrame, num_waves: int, files_per_wave: int
) -> DataFrame:
    """Range-partition a feed by delivery date and position (first column), adding a ``wave`` ID."""
    # Include the source file's row index so that even exact duplicates can span partitions.
    indexed_df = feed.withColumn("place", F.col("_metadata.row_index"))
    range_cols = "delivered_on", feed.columns[0], "place"
    wave = F.floor(F.spark_partition_id() / files_per_wave).alias("wave")
    return indexed_df.repartitionByRange(
        num_waves * files_per_wave, *range_cols
    ).select(*feed.columns, wave)


def replay_feed(
    spark: SparkSession,
    data_dir: str,
    feed_name: str,
    process_stream: Callable[[DataFrame], None],
    num_waves: int = 2,
    batches_per_wave: int = 1,
) -> DataFrame:
    """Replay a stored feed into a new landing folder, calling ``process_stream`` after each wave.

    Waves are evenly sized groups of files in delivery order. Returns the landing folder's stream.
    """
    feed = read_table(spark, data_dir, feed_name)
    folder = HadoopDirectory(spark, create_scratch_folder(spark, feed_name))
    row_count = feed.count()
    files_per_batch = 1 + row_count // (num_waves * batches_per_wave * ROWS_PER_FILE)
    if row_count:
        partitioned_df = _split_into_waves(
            feed, num_waves, batches_per_wave * files_per_batch
        )
        partitioned_df.write.partitionBy("wave").parquet(folder / "outbox")
    else:
        # Write an empty file for an empty feed so that its target tables are still created.
        feed.write.parquet(folder / "outbox/wave=0")

    folder.make_folder("landing")
    stream = read_feed(
        spark, folder / "landing", feed_name, min(files_per_batch, FILES_PER_BATCH)
    )
    for wave_index in range(num_waves):
        if folder.exists(f"outbox/wave={wave_index}"):
            folder.rename(f"outbox/wave={wave_index}", f"landing/{wave_index}")
        process_stream(stream)
    return stream
