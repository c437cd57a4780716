"""Tests that StoredTable writes are atomic and applied exactly once."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.model.star import DIM_ACCOUNT, TXN_LOG
from tallyhouse.operators.star import with_month
from tallyhouse.operators.versions import as_versions, changed_since
from tallyhouse.sources.commits import CommitLog
from tallyhouse.sources.stored_table import InputBatch, StoredTable
from tallyhouse.sources.warehouse import current_rows
from tests.building import create_df, after_start, txn
from tests.comparing import collect_sorted
from tests.failing import SimulatedCrash, crash_before_commit


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, tmp_path / "table", TXN_LOG)


@pytest.fixture
def rows(spark):
    return lambda *txns: with_month(as_versions(create_df(spark, "txns", txns)))


def list_table_files(table):
    return sorted(Path(table.root).rglob("*"))


def test_new_table_is_empty_with_declared_schema(table):
    assert table.read().dtypes == list(TXN_LOG.columns.items())
    assert (table.read().count(), table.last_updated()) == (0, None)


def test_append_returns_counts_and_tracks_high_water_mark(table, rows):
    count_if = {"t2": F.expr("transaction_id = 'T2'")}
    first_counts = table.append(
        rows(txn("T1", updated_at=after_start(seconds=1.5)), txn("T2")), count_if
    )
    second_counts = table.append(rows(txn("T3", updated_at=after_start(seconds=1.25))))
    assert (
        table.write_counts()
        == [first_counts, second_counts]
        == [{"rows": 2, "t2": 1}, {"rows": 1}]
    )
    assert (
        table.last_updated()
        == table.read().agg(F.max("updated_at")).first()[0]
        == after_start(seconds=1.5)
    )
    assert table.read().dtypes == list(TXN_LOG.columns.items())


def test_high_water_mark_column_is_configurable(spark, tmp_path, rows):
    table = StoredTable(
        spark, tmp_path, replace(TXN_LOG, changed_at="transaction_date")
    )
    table.append(rows(txn("T1", transaction_date=after_start(days=-3))))
    incoming_df = rows(
        txn("T0", transaction_date=after_start(days=-3)),
        txn("T2", transaction_date=after_start(days=-2)),
    )
    assert collect_sorted(
        changed_since(incoming_df, table.last_updated(), "transaction_date"),
        "transaction_id",
    ) == [("T2",)]


def test_files_are_partitioned_by_month_and_sorted_by_key(table, rows):
    table.append(
        rows(
            *(
                txn(f"T{n}", transaction_date=after_start(days=n * 7 % 40))
                for n in range(60, 0, -1)
            )
        )
    )
    files = list(Path(table.root).rglob("*.parquet"))
    assert {file.parent.name for file in files} == {
        "txn_month=202501",
        "txn_month=202502",
    }
    for file in files:
        keys = [
            (row["transaction_date"], row["transaction_id"])
            for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert keys == sorted(keys)
        assert {f"txn_month={day:%Y%m}" for day, _ in keys} == {file.parent.name}


def test_empty_append_is_noop(table, rows):
    table.append(rows(txn()))
    files_before = list_table_files(table)
    assert table.append(rows()) == {"rows": 0}
    assert list_table_files(table) == files_before


def test_declare_truncates_table_but_preserves_existing_snapshot(table, rows):
    table.append(rows(txn()))
    snapshot_df = table.read()
    table.declare()
    assert (table.read().count(), table.last_updated(), snapshot_df.count()) == (
        0,
        None,
        1,
    )


def test_read_raises_on_schema_mismatch_until_table_is_redeclared(spark, table):
    table.declare()
    mismatched_table = StoredTable(spark, table.root, DIM_ACCOUNT)
    with pytest.raises(ValueError, match="other columns"):
        mismatched_table.read()
    assert mismatched_table.declare().read().dtypes == list(DIM_ACCOUNT.columns.items())


def test_uncommitted_write_is_invisible_and_does_not_advance_high_water_mark(
    table, rows
):
    table.append(rows(txn("T1")))
    with pytest.raises(SimulatedCrash), crash_before_commit():
        table.append(rows(txn("T2", updated_at=after_start(days=1))))
    (uncommitted_dir,) = table.unused_folders()
    assert collect_sorted(
        table.spark.read.parquet(uncommitted_dir), "transaction_id"
    ) == [("T2",)]
    assert (collect_sorted(table.read(), "transaction_id"), table.last_updated()) == (
        [("T1",)],
        after_start(),
    )


def test_input_batch_is_applied_once_per_source(table, rows):
    for batch_key in [("a", 0), ("a", 0), ("a", 1), ("a", 0), ("b", 0)]:
        table.append(rows(txn(f"{batch_key}")), piece=InputBatch(*batch_key))
    table.rewrite(lambda df: df.filter("FALSE"), piece=InputBatch("a", 1))
    assert table.read().count() == 3


def test_partition_rewrite_preserves_files_in_other_partitions(table, rows):
    table.append(rows(txn("T1"), txn("T2", transaction_date=datetime(2025, 2, 1))))
    february_files = [file for file in table.read().inputFiles() if "202502" in file]
    table.rewrite(lambda df: df.withColumn("status", F.lit("FAILED")), [202501])
    assert collect_sorted(table.read(), "transaction_id", "status") == [
        ("T1", "FAILED"),
        ("T2", "SETTLED"),
    ]
    table.rewrite(lambda df: df.filter("FALSE"), [202501])
    assert table.read().inputFiles() == february_files


def test_rewrite_fails_on_concurrent_append_without_losing_rows(table, rows):
    def append_during_rewrite(df):
        table.append(rows(txn("T2")))
        return df

    table.append(rows(txn("T1")))
    with pytest.raises(FileExistsError):
        table.rewrite(append_during_rewrite)
    assert table.read().count() == 2


def test_last_write_wins_when_versions_tie(table, rows):
    table.append(rows(txn(status="PENDING")))
    table.append(rows(txn(status="FAILED")))
    assert collect_sorted(current_rows(table), "status") == [("FAILED",)]


def test_commit_log_returns_latest_commit_as_it_grows(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    assert commit_log.last() == (0, {})
    for version in range(1, 19):
        commit_log.publish(version, {"number": version})
        assert commit_log.last() == (version, {"number": version})
