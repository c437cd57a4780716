"""Run the streaming jobs over an extract.

Each query replays its input through a file source, stops the job partway, restarts it from its
checkpoint, and returns the final stored output.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.jobs.live_volume import IncrementalMonthlyVolume
from tallyhouse.jobs.quarantine import ValidatedRecordStore
from tallyhouse.jobs.refresh import fact_quality
from tallyhouse.model.star import (
    DIM_ACCOUNT,
    DIM_ACCOUNT_COLUMNS,
    DIM_CUSTOMER,
    DIM_CUSTOMER_COLUMNS,
    FACT_COLUMNS,
    FACTS,
)
from tallyhouse.operators import star
from tallyhouse.operators.records import ERROR_TYPES
from tallyhouse.operators.verdicts import ACCEPTED
from tallyhouse.operators.versions import as_versions
from tallyhouse.plans.checks import WITH_CELLS_SQL
from tallyhouse.plans.common import (
    REPORTING_DATE,
    WITH_VERSIONS_SQL,
    dim_customer_sql,
    scratch_table,
)
from tallyhouse.plans.reports import MONTHLY_VOLUME_SQL
from tallyhouse.runtime.scratch import materialize, scratch_folder
from tallyhouse.sources.extract import Extract
from tallyhouse.sources.warehouse import current_rows
from tallyhouse.streaming.alerts import FEE_ALERTS, stream_fee_alerts
from tallyhouse.streaming.bursts import AccountBursts
from tallyhouse.streaming.change_rate import ChangeRate
from tallyhouse.streaming.inbox import SNAPSHOT, replay
from tallyhouse.streaming.validation import stream_records
from tallyhouse.streaming.warehouse import (
    stream_accounts,
    stream_customers,
    stream_facts,
    stream_monthly_volume,
)


def fact_refresh_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all transaction changes, including late arrivals, on top of the snapshot and return the current facts."""
    extract = Extract(spark, folder)
    table = scratch_table(extract, FACTS)
    lookup_tables = extract.related() | {
        "accounts": materialize(extract.current("accounts"))
    }
    table.append(
        star.build_facts(as_versions(extract.table("txns")), lookup_tables),
        fact_quality(),
        SNAPSHOT,
    )
    replay(
        extract.feed("txns"),
        "change_id",
        lambda source: stream_facts(source, table, lookup_tables),
    )
    return current_rows(table).select(*FACT_COLUMNS)


FACT_REFRESH_STREAM_SQL = f"{WITH_VERSIONS_SQL} SELECT * FROM wide_facts"


def dim_customer_stream(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Stream all customer changes on top of the snapshot and return the customer dimension."""
    extract = Extract(spark, folder)
    table = scratch_table(extract, DIM_CUSTOMER)
    table.append(
        star.dim_customer(as_versions(extract.table("customers")), as_of),
        piece=SNAPSHOT,
    )
    replay(
        extract.feed("customers"),
        "change_id",
        lambda source: stream_customers(source, table, as_of),
    )
    return current_rows(table).select(*DIM_CUSTOMER_COLUMNS)


DIM_CUSTOMER_STREAM_SQL = f"{WITH_VERSIONS_SQL} {dim_customer_sql('current_customers')}"


def dim_account_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all account changes and return the account dimension with a change count per account."""
    extract = Extract(spark, folder)
    table = scratch_table(extract, DIM_ACCOUNT)
    table.append(as_versions(extract.table("accounts")), piece=SNAPSHOT)
    replay(
        extract.feed("accounts"),
        "change_id",
        lambda source: stream_accounts(source, table),
    )
    change_counts = (
        table.read()
        .groupBy("account_id")
        .agg(F.count_distinct("change_id").alias("changes"))
    )
    return (
        current_rows(table)
        .select(*DIM_ACCOUNT_COLUMNS)
        .join(change_counts, "account_id")
    )


DIM_ACCOUNT_STREAM_SQL = f"""{WITH_VERSIONS_SQL}
SELECT * EXCLUDE (change_id, batch_no) FROM current_accounts
JOIN (SELECT account_id, count(change_id) AS changes FROM account_history GROUP BY 1) USING (account_id)
"""


def monthly_volume_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Update the monthly volume report from the change stream, retracting reversed or corrected transactions."""
    extract = Extract(spark, folder)
    volume = IncrementalMonthlyVolume(spark, scratch_folder(spark, "volume"))
    accounts = extract.history("accounts")
    volume.apply(
        star.filter_known_accounts(as_versions(extract.table("txns")), accounts),
        SNAPSHOT,
    )
    replay(
        extract.feed("txns"),
        "change_id",
        lambda source: stream_monthly_volume(source, volume, accounts),
    )
    return volume.report()


MONTHLY_VOLUME_STREAM_SQL = MONTHLY_VOLUME_SQL


def fee_anomaly_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Emit one alert per cash-out, on the first change in which its fee exceeds its amount."""
    extract = Extract(spark, folder)
    sink = scratch_table(extract, FEE_ALERTS)
    replay(
        extract.feed("txns"),
        "change_id",
        lambda source: stream_fee_alerts(source, sink, extract.table("cashout")),
    )
    return sink.read()


FEE_ANOMALY_STREAM_SQL = """
SELECT transaction_id, change_id, t.account_id, amount, cashout_channel, fee_amount
FROM txn_updates t JOIN cashout ON cashout_id = reference_number
WHERE transaction_type = 'CASHOUT' AND fee_amount > amount
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY change_id) = 1
"""


def change_rate_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate deduplicated transaction changes by status in hourly tumbling windows."""
    change_rate = ChangeRate(spark, scratch_folder(spark, "rate"))
    replay(Extract(spark, folder).feed("txns"), "change_id", change_rate.follow)
    return change_rate.hours()


CHANGE_RATE_STREAM_SQL = """
SELECT date_trunc('hour', updated_at) AS hour_start, status, count(*) AS changes,
    sum(amount)::DECIMAL(28, 2) AS total_amount
FROM (SELECT DISTINCT * FROM txn_updates) GROUP BY ALL
"""


def csv_validation_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Validate CSV records as they arrive, and count quarantined and valid records per delivery and table."""
    store = ValidatedRecordStore(spark, scratch_folder(spark, "sorted"))
    replay(
        Extract(spark, folder).csv_archive(),
        "record_id",
        lambda source: stream_records(source, store),
    )
    aggs = (
        F.count_if(F.col("verdict") == verdict).alias(verdict)
        for verdict in (*ERROR_TYPES, ACCEPTED)
    )
    return (
        store.verdicts()
        .groupBy("delivery_no", "table_name")
        .agg(*aggs)
        .withColumnRenamed(ACCEPTED, "passed")
    )


CSV_VALIDATION_STREAM_SQL = f"""{WITH_CELLS_SQL},
assessed AS (
    SELECT delivery_no, table_name, CASE WHEN malformed THEN 1
        WHEN record_id IN (SELECT record_id FROM cells WHERE ill_typed) THEN 2
        WHEN record_id IN (
            SELECT record_id FROM violations WHERE cell IS NULL OR rule_kind IN ('domain', 'range', 'row_rule'))
        THEN 3 ELSE 4 END AS verdict
    FROM records)
SELECT delivery_no, table_name, count(*) FILTER (verdict = 1) AS malformed,
    count(*) FILTER (verdict = 2) AS ill_typed, count(*) FILTER (verdict = 3) AS rule_broken,
    count(*) FILTER (verdict = 4) AS passed
FROM assessed GROUP BY ALL
"""


def account_bursts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Detect bursts of three or more transactions on one account, each within ten minutes of the previous one."""
    detector = AccountBursts(spark, scratch_folder(spark, "bursts"))
    replay(Extract(spark, folder).table("txns"), "updated_at", detector.follow)
    return detector.bursts()


ACCOUNT_BURSTS_STREAM_SQL = """
WITH gaps AS (
    SELECT *, epoch_us(transaction_date)
        - epoch_us(lag(transaction_date) OVER (PARTITION BY account_id ORDER BY transaction_date)) AS gap_us
    FROM txns),
numbered AS (
    SELECT *, count(*) FILTER (gap_us > 600000000) OVER (PARTITION BY account_id ORDER BY transaction_date) AS burst
    FROM gaps)
SELECT account_id, min(transaction_date) AS burst_start, max(transaction_date) AS burst_end, count(*) AS txn_count,
    count(*) FILTER (status = 'FAILED') AS failed, sum(amount)::DECIMAL(28, 2) AS total_amount
FROM numbered GROUP BY account_id, burst HAVING count(*) >= 3
"""
