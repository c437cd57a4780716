"""Streams neither lose nor duplicate records, regardless of arrival order or point of failure."""

import random
from dataclasses import replace
from datetime import date
from decimal import Decimal
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.jobs.live_volume import IncrementalMonthlyVolume
from tallyhouse.model.star import DIM_ACCOUNT, FACTS
from tallyhouse.sources.stored_table import InputBatch, StoredTable
from tallyhouse.sources.warehouse import current_rows
from tallyhouse.streaming.alerts import FEE_ALERTS, stream_fee_alerts
from tallyhouse.streaming.bursts import AccountBursts
from tallyhouse.streaming.change_rate import ChangeRate
from tallyhouse.streaming.inbox import Inbox
from tallyhouse.streaming.warehouse import (
    stream_accounts,
    stream_facts,
    stream_monthly_volume,
)
from tests.building import (
    START,
    account,
    cashout,
    change,
    create_df,
    after_start,
    txn,
    write_rows,
)
from tests.comparing import collect_sorted
from tests.failing import crash_before_commit


@pytest.fixture
def inbox(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    return Inbox(spark, str(tmp_path / "inbox"), str(tmp_path / "checkpoint"))


@pytest.fixture
def deliver(inbox):
    file_counter = count()
    return lambda *rows, feed="txn_updates": write_rows(
        Path(inbox.folder, f"{next(file_counter)}.parquet"), feed, rows
    )


def test_facts_report_counts_per_batch_and_hide_stale_versions(
    spark, inbox, deliver, make_extract, tmp_path
):
    extract = make_extract(
        accounts=[account()], cashout=[cashout(fee_amount=Decimal(6))]
    )
    table = StoredTable(spark, tmp_path / "facts", FACTS)
    newer = change(
        1,
        1,
        txn(
            transaction_type="CASHOUT",
            status="REVERSED",
            updated_at=after_start(days=1),
        ),
    )
    for batch in ([newer, newer], [change(2, 1, txn()), change(3, 1, txn("T2"))]):
        deliver(*batch)
        stream_facts(inbox, table, extract.related()).awaitTermination()
    assert table.write_counts() == [
        {"rows": 1, "fee_gt_amount": 1},
        {"rows": 2, "fee_gt_amount": 0},
    ]
    assert collect_sorted(current_rows(table), "transaction_id", "status") == [
        ("T1", "REVERSED"),
        ("T2", "SETTLED"),
    ]


def test_stream_with_new_checkpoint_is_not_treated_as_replay(
    spark, inbox, deliver, tmp_path
):
    table = StoredTable(spark, tmp_path / "accounts", DIM_ACCOUNT)
    deliver(change(1, 1, account("A1")), feed="account_updates")
    stream_accounts(inbox, table).awaitTermination()
    deliver(change(2, 1, account("A2")), feed="account_updates")
    stream_accounts(
        replace(inbox, checkpoint=str(tmp_path / "another")), table
    ).awaitTermination()
    assert collect_sorted(current_rows(table), "account_id") == [("A1",), ("A2",)]


def test_running_stream_processes_backlog_in_micro_batches(
    spark, inbox, deliver, tmp_path
):
    table = StoredTable(spark, tmp_path / "accounts", DIM_ACCOUNT)
    for change_id in range(2):
        deliver(change(change_id, 1, account()), feed="account_updates")
    query = stream_accounts(
        replace(inbox, interval="100 milliseconds", max_files_per_batch=1), table
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert table.write_counts() == [{"rows": 1}, {"rows": 1}]


def test_micro_batches_enable_aqe_for_skewed_keys(inbox, deliver):
    sessions = []
    deliver(change(1, 1, txn()))
    inbox.consume(
        {"change_id": "bigint"},
        lambda batch_df, _: sessions.append(batch_df.sparkSession),
    ).awaitTermination()
    assert [session.conf.get("spark.sql.adaptive.enabled") for session in sessions] == [
        "true"
    ]


@pytest.mark.parametrize("commits", [0, 1])
def test_monthly_volume_recovers_from_crash_between_commits(
    spark, inbox, deliver, tmp_path, commits
):
    volume = IncrementalMonthlyVolume(spark, str(tmp_path))
    accounts = create_df(spark, "accounts", [account()])
    deliver(
        change(1, 1, txn("T1")), change(2, 1, txn("T2", transaction_type="DEPOSIT"))
    )
    with pytest.raises(StreamingQueryException), crash_before_commit(after=commits):
        stream_monthly_volume(inbox, volume, accounts).awaitTermination()
    deliver(
        change(3, 1, txn("T2", transaction_type="DEPOSIT", status="REVERSED")),
        change(1, 1, txn("T1")),
    )
    stream_monthly_volume(inbox, volume, accounts).awaitTermination()
    assert collect_sorted(volume.report()) == [(date(2025, 1, 1), "TOPUP", 1, 5)]
    assert collect_sorted(volume.last_restatement()) == [
        (date(2025, 1, 1), "DEPOSIT", 0, 0, -1, -5)
    ]


@pytest.mark.parametrize("commits", [0, 1])
def test_change_rate_counts_exactly_once_despite_crash_and_late_duplicate(
    spark, inbox, deliver, tmp_path, commits
):
    rate = ChangeRate(spark, str(tmp_path))
    deliver(change(5, 1, txn()), change(5, 1, txn()))
    with pytest.raises(StreamingQueryException), crash_before_commit(after=commits):
        rate.follow(inbox).awaitTermination()
    deliver(
        change(5, 1, txn()),
        change(6, 1, txn()),
        change(1, 1, txn(updated_at=after_start(days=-400, minutes=59))),
    )
    rate.follow(inbox).awaitTermination()
    assert collect_sorted(rate.hours()) == [
        (after_start(days=-400), "SETTLED", 1, 5),
        (START, "SETTLED", 2, 10),
    ]


def test_compacted_state_still_deduplicates_changes(spark, tmp_path):
    volume = IncrementalMonthlyVolume(spark, str(tmp_path))
    rate = ChangeRate(spark, str(tmp_path))
    settled = change(1, 1, txn("T1"))
    reversed_ = change(2, 1, txn("T1", status="REVERSED"))
    for job in (volume, rate):
        job.apply(
            create_df(spark, "txn_updates", [settled, reversed_]), InputBatch("test", 0)
        )
        job.compact()
        job.apply(create_df(spark, "txn_updates", [settled]), InputBatch("test", 1))
    assert collect_sorted(volume.report()) == []
    assert collect_sorted(rate.hours(), "status", "changes") == [
        ("REVERSED", 1),
        ("SETTLED", 1),
    ]


def test_alert_is_raised_once_and_never_retracted(spark, inbox, deliver, tmp_path):
    alerts = StoredTable(spark, tmp_path / "alerts", FEE_ALERTS)
    fees = create_df(spark, "cashout", [cashout(fee_amount=Decimal(6))])
    for amounts in ({1: 6, 3: 4, 2: 5}, {4: 9, 5: 1}):
        deliver(
            *(
                change(
                    n, 1, txn(transaction_type="CASHOUT", amount=Decimal(amounts[n]))
                )
                for n in amounts
            )
        )
        stream_fee_alerts(inbox, alerts, fees).awaitTermination()
    assert collect_sorted(alerts.read()) == [("T1", 2, "A1", 5, "ATM", 6)]


def compute_expected_bursts(event_times):
    bursts = []
    for event_time in sorted(event_times):
        if bursts and (event_time - bursts[-1][-1]).total_seconds() <= 600:
            bursts[-1].append(event_time)
        else:
            bursts.append([event_time])
    return [(burst[0], burst[-1], len(burst)) for burst in bursts]


def test_late_transactions_extend_and_merge_bursts(spark, tmp_path):
    rng = random.Random(0)
    bursts = AccountBursts(spark, str(tmp_path))
    event_times = []
    for batch_id in range(4):
        batch_times = [
            after_start(minutes=5 * rng.randrange(150), microseconds=rng.randrange(2))
            for _ in range(25)
        ]
        event_times += batch_times
        txns = create_df(
            spark,
            "txns",
            [txn(transaction_date=event_time) for event_time in batch_times],
        )
        bursts.apply(txns, InputBatch("test", batch_id))
        if batch_id == 1:
            bursts.compact()
        assert collect_sorted(
            bursts.bursts(min_txns=1), "burst_start", "burst_end", "txn_count"
        ) == compute_expected_bursts(event_times)
    bursts.apply(txns, InputBatch("test", batch_id))
    assert sum(row.txn_count for row in bursts.bursts(min_txns=1).collect()) == len(
        event_times
    )
