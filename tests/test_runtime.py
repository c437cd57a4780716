"""Tests that scratch tables use the shared checkpoint directory, are cleaned up, and survive shuffle file loss."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.ordered import with_row_number
from tallyhouse.runtime.scratch import (
    RollingCheckpoint,
    materialize,
    materialize_counted,
    scratch_folder,
    temporary_tables,
)
from tallyhouse.runtime.session import run_concurrently


def input_files_exist(df):
    return all(Path(urlparse(file).path).exists() for file in df.inputFiles())


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    materialized_df, count = materialize_counted(spark.range(5))
    assert count == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    context = SimpleNamespace(
        applicationId="on-a-cluster", master=master, getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "rows")


def test_temporary_tables_cleans_up_only_its_own_scope(spark):
    existing_df = materialize(spark.range(1))
    with temporary_tables():
        outer_df = materialize(spark.range(1))
        with temporary_tables():
            inner_df = materialize(spark.range(1))
        assert (input_files_exist(outer_df), input_files_exist(inner_df)) == (
            True,
            False,
        )
    assert (input_files_exist(existing_df), input_files_exist(outer_df)) == (
        True,
        False,
    )


def test_rolling_checkpoint_retains_only_latest_table(spark):
    with temporary_tables():
        checkpoint = RollingCheckpoint()
        first_df, _ = checkpoint.advance(spark.range(3), F.count("*"))
        second_df, count = checkpoint.advance(first_df.union(first_df), F.count("*"))
        assert (input_files_exist(first_df), input_files_exist(second_df), count) == (
            False,
            True,
            6,
        )
    assert not input_files_exist(second_df)


@pytest.mark.usefixtures("many_partitions")
def test_row_numbers_are_stable_after_shuffle_file_loss(spark):
    numbered_df = with_row_number(
        spark.range(5000).repartition(5), [], ["id"], "position"
    )
    rows_before = sorted(numbered_df.collect())
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert (
        sorted(numbered_df.collect())
        == rows_before
        == [(n, n + 1) for n in range(5000)]
    )


def test_concurrent_jobs_preserve_result_order_and_inherit_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("purpose", "test")
    try:
        results = run_concurrently(
            spark, lambda n: (n, context.getLocalProperty("purpose")), range(12)
        )
    finally:
        context.setLocalProperty("purpose", None)
    assert results == [(n, "test") for n in range(12)]
