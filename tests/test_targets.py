"""Tests for read consistency of storage targets across transactions, failures and restarts."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from reelwright.errors import (
    ConcurrentModificationError,
    NoSuchTableError,
    RowCountError,
)
from reelwright.scratch import materialize, get_shared_folder
from tests.support import assert_same_rows


def with_injected_failure(df):
    return df.withColumn("id", F.expr("if(id > 1, raise_error('lost'), id)"))


def test_missing_data_file_fails_audit(spark, warehouse):
    with pytest.raises(RowCountError), warehouse.change() as txn:
        txn.replace("numbers", spark.range(0, 10, 1, 2))
        next(Path(txn.folders("numbers")[0]).glob("part-*")).unlink()
        txn.audit(["numbers"])
    with pytest.raises(NoSuchTableError):
        warehouse.read("numbers")


def test_snapshot_is_isolated_from_later_commits(spark, warehouse):
    with warehouse.change() as txn:
        txn.replace("numbers", spark.range(1))
    old_snapshot = warehouse.snapshot()
    with warehouse.change() as txn:
        txn.replace("numbers", spark.range(2))
    assert old_snapshot.read("numbers").count() == 1
    assert warehouse.unused_folders() == old_snapshot.folders("numbers")


def test_second_commit_of_concurrent_transactions_fails(spark, warehouse):
    with pytest.raises(ConcurrentModificationError), warehouse.change() as outer_txn:
        outer_txn.replace("numbers", spark.range(1))
        with warehouse.change() as inner_txn:
            inner_txn.replace("numbers", spark.range(2))
    assert warehouse.read("numbers").count() == 2


def test_restarted_run_reuses_completed_writes_and_appends_once(spark, warehouse):
    with pytest.raises(KeyboardInterrupt), warehouse.change("run/1") as txn:
        txn.append("numbers", spark.range(4))
        raise KeyboardInterrupt
    for _ in range(2):
        with warehouse.change("run/1") as txn:
            txn.append("numbers", with_injected_failure(spark.range(4)))
    assert warehouse.read("numbers").count() == 4


def test_partitions_are_read_and_dropped_by_value(spark, warehouse):
    df = spark.range(6).select("id", (F.col("id") > 2).cast("int").alias("half"))
    with warehouse.change() as txn:
        txn.append("numbers", df, partition_by="half")
        txn.append("numbers", df.select("half", "id"))
        assert_same_rows(txn.read("numbers"), df.union(df))
        input_files = txn.read("numbers", [1]).inputFiles()
        dropped_folders = txn.folders("numbers", [0])
        txn.drop_partitions("numbers", [0])
    assert {Path(file).parent.name for file in input_files} == {"half=1"}
    assert_same_rows(warehouse.read("numbers"), [(3, 1), (4, 1), (5, 1)] * 2)
    assert warehouse.unused_folders() == sorted(dropped_folders)


def test_transaction_starts_from_latest_snapshot(warehouse):
    for version in range(10):
        with warehouse.change() as txn:
            assert txn.version == version
            txn.set_note("step", version)


def test_append_rejects_schema_mismatch(spark, warehouse):
    with pytest.raises(ValueError, match="columns"), warehouse.change() as txn:
        txn.append("numbers", spark.range(1))
        txn.append("numbers", spark.range(1).withColumn("extra", F.lit(1)))


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in materialize(spark.range(3), "test").inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
