"""Tests that compaction, merges and backfills modify only the intended data and are atomic on failure."""

import pytest
from pyspark.sql import functions as F
from tallyhouse.jobs.history import (
    ACCOUNT_HISTORY,
    merge_history,
    read_validity_periods,
)
from tallyhouse.jobs.maintenance import (
    TXNS_BY_ID,
    compact,
    merge_by_id,
    backfill_account_owners,
)
from tallyhouse.model.star import FACTS
from tallyhouse.operators import star
from tallyhouse.sources.stored_table import FILE, StoredTable
from tallyhouse.sources.warehouse import current_rows
from tests.building import (
    account,
    change,
    customer,
    create_df,
    key_export,
    after_start,
    txn,
)
from tests.comparing import explain_plan, collect_sorted
from tests.failing import SimulatedCrash, crash_before_commit

FEBRUARY = after_start(days=30)
MARCH = after_start(days=60)


@pytest.fixture
def fact_log(spark, tmp_path):
    """Return a table with two versions each of a January fact for A1 and a February fact for A2."""
    txns = [txn("T1"), txn("T2", account_id="A2", transaction_date=FEBRUARY)]
    versions = [
        change(n, 1, row | {"updated_at": after_start(days=n)})
        for n, row in enumerate(txns * 2)
    ]
    detail_dfs = {name: create_df(spark, name, []) for name in star.DETAIL_COLUMNS}
    accounts_df = create_df(spark, "accounts", [account("A1"), account("A2")])
    table = StoredTable(spark, tmp_path, FACTS)
    table.append(
        star.build_facts(
            create_df(spark, "txn_updates", versions),
            detail_dfs | {"accounts": accounts_df},
        )
    )
    return table


def test_compaction_preserves_current_rows_and_high_water_mark(fact_log):
    expected_rows = collect_sorted(current_rows(fact_log))
    high_water_mark = fact_log.last_updated()
    for months, expected_count in [([202501], 3), (None, 2), (None, 2)]:
        compact(fact_log, months)
        assert fact_log.read().count() == expected_count
        assert (collect_sorted(current_rows(fact_log)), fact_log.last_updated()) == (
            expected_rows,
            high_water_mark,
        )


def test_compacted_partition_skips_shuffle_and_recompaction_until_modified(fact_log):
    compact(fact_log)
    assert "Exchange" not in explain_plan(current_rows(fact_log))

    january_files = {file for file in fact_log.read().inputFiles() if "=202501" in file}
    fact_log.append(
        fact_log.read()
        .filter("transaction_id = 'T2'")
        .withColumn("status", F.lit("REVERSED"))
    )
    assert collect_sorted(current_rows(fact_log), "transaction_id", "status") == [
        ("T1", "SETTLED"),
        ("T2", "REVERSED"),
    ]
    compact(fact_log)
    assert january_files and january_files < set(fact_log.read().inputFiles())


def test_failed_compaction_leaves_table_unchanged(fact_log):
    rows_before = collect_sorted(fact_log.read())
    with pytest.raises(SimulatedCrash), crash_before_commit():
        compact(fact_log)
    assert collect_sorted(fact_log.read()) == rows_before


def test_backfill_updates_only_owner_and_is_idempotent(spark, fact_log):
    accounts_df = create_df(
        spark, "accounts", [account("A1", customer_id="C9"), account("A2")]
    )
    other_columns = collect_sorted(fact_log.read().drop("customer_id"))
    assert set(collect_sorted(backfill_account_owners(fact_log, accounts_df))) == {
        ("T1", "A1", 202501, "C1", "C9")
    }
    assert set(collect_sorted(fact_log.read(), "transaction_id", "customer_id")) == {
        ("T1", "C9"),
        ("T2", "C1"),
    }
    assert collect_sorted(fact_log.read().drop("customer_id")) == other_columns
    files = fact_log.read().inputFiles()
    assert backfill_account_owners(fact_log, accounts_df).count() == 0
    assert fact_log.read().inputFiles() == files


FIRST_BATCH = [
    change(1, 1, txn("moves")),
    change(2, 1, txn("stays")),
    change(3, 1, txn("apart", transaction_date=MARCH)),
]
SECOND_BATCH = [
    change(4, 2, txn("moves", transaction_date=FEBRUARY)),
    change(5, 2, txn("stays", status="FAILED", updated_at=after_start(days=-1))),
]


@pytest.mark.parametrize(
    "batches", [(FIRST_BATCH, SECOND_BATCH, SECOND_BATCH), (SECOND_BATCH, FIRST_BATCH)]
)
def test_merge_moves_updated_row_to_new_partition_regardless_of_batch_order(
    spark, tmp_path, batches
):
    table = StoredTable(spark, tmp_path, TXNS_BY_ID)
    for batch in batches:
        merge_by_id(table, create_df(spark, "txn_updates", batch))
    assert collect_sorted(table.read(), "transaction_id", "txn_month", "change_id") == [
        ("apart", 202503, 3),
        ("moves", 202502, 4),
        ("stays", 202501, 2),
    ]


def test_merge_preserves_duplicates_and_rows_with_null_id_or_date(spark, tmp_path):
    table = StoredTable(spark, tmp_path, TXNS_BY_ID)
    existing = [txn("kept"), txn("replaced")] * 2 + [
        txn(None),
        txn("dated"),
        txn("undated", transaction_date=None),
    ]
    table.append(
        star.with_month(
            create_df(spark, "txn_updates", [change(1, 1, row) for row in existing])
        )
    )
    batch = [
        txn("replaced"),
        txn(None),
        txn("dated", transaction_date=None),
        txn("undated"),
    ] * 2

    for rows in ([], batch):
        merge_by_id(
            table, create_df(spark, "txn_updates", [change(2, 2, row) for row in rows])
        )

    assert collect_sorted(table.read(), "transaction_id", "txn_month", "batch_no") == [
        (None, 202501, 1),
        (None, 202501, 2),
        ("dated", None, 2),
        *[("kept", 202501, 1)] * 2,
        *[("replaced", 202501, 2)] * 2,
        ("undated", 202501, 2),
    ]


def test_merge_is_atomic_and_skips_unaffected_partitions(spark, tmp_path):
    table = StoredTable(spark, tmp_path, TXNS_BY_ID)
    merge_by_id(table, create_df(spark, "txn_updates", FIRST_BATCH))
    rows_before = collect_sorted(table.read())
    march_files = {file for file in table.read().inputFiles() if "=202503" in file}
    with pytest.raises(SimulatedCrash), crash_before_commit():
        merge_by_id(table, create_df(spark, "txn_updates", SECOND_BATCH))
    assert collect_sorted(table.read()) == rows_before
    merge_by_id(table, create_df(spark, "txn_updates", SECOND_BATCH))
    assert march_files and march_files < set(table.read().inputFiles())


def test_single_row_merge_rewrites_only_one_file(spark, tmp_path, many_partitions):
    table = StoredTable(spark, tmp_path, TXNS_BY_ID)
    merge_by_id(
        table,
        create_df(
            spark, "txn_updates", [change(n, 1, txn(f"T{n}")) for n in range(80)]
        ),
    )
    files_before = set(collect_sorted(table.read_located(), FILE))

    merge_by_id(
        table,
        create_df(spark, "txn_updates", [change(99, 2, txn("T7", status="REVERSED"))]),
    )

    files_after = set(collect_sorted(table.read_located(), FILE))
    assert len(files_before) > 2 and len(files_before - files_after) == 1
    assert collect_sorted(table.read().groupBy("status").count()) == [
        ("REVERSED", 1),
        ("SETTLED", 79),
    ]


def test_late_arriving_rows_split_and_remove_validity_periods(spark, tmp_path):
    table = StoredTable(spark, tmp_path, ACCOUNT_HISTORY)

    def merge_and_read_periods(*versions):
        rows = [
            change(n, 1, account(updated_at=after_start(days=day), status=status))
            for n, day, status in versions
        ]
        merge_history(table, create_df(spark, "account_updates", rows))
        return collect_sorted(
            read_validity_periods(table),
            "period_no",
            "status",
            "valid_from",
            "valid_to",
            "is_current",
        )

    single_period = [(1, "ACTIVE", after_start(), None, True)]
    assert merge_and_read_periods((1, 0, "ACTIVE"), (2, 4, "ACTIVE")) == single_period
    assert merge_and_read_periods((3, 2, "DORMANT"), (3, 2, "DORMANT")) == [
        (1, "ACTIVE", after_start(), after_start(days=2), False),
        (2, "DORMANT", after_start(days=2), after_start(days=4), False),
        (3, "ACTIVE", after_start(days=4), None, True),
    ]
    assert merge_and_read_periods((4, 2, "ACTIVE")) == single_period
