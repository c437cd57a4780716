"""Event sequence queries: ledgers, duplicate charges, point-in-time account status and status transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import timelines
from tallyhouse.plans.common import WITH_VERSIONS_SQL, latest_versions_sql
from tallyhouse.sources.extract import Extract


def account_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return settled transactions as signed postings, with a running total per account and currency."""
    extract = Extract(spark, folder)
    return timelines.account_ledger(
        extract.current("txns"), extract.table("cashout"), extract.table("transfers")
    )


ACCOUNT_LEDGER_SQL = f"""{WITH_VERSIONS_SQL},
settled AS (FROM current_txns WHERE status = 'SETTLED'),
postings AS (
    SELECT transaction_id, 'principal' AS entry, account_id, currency_code, transaction_date,
        if(transaction_type IN ('TOPUP', 'DEPOSIT'), amount, -amount) AS signed_amount
    FROM settled
    UNION ALL SELECT transaction_id, 'fee', t.account_id, currency_code, transaction_date, -fee_amount
    FROM settled t JOIN cashout ON cashout_id = reference_number
    WHERE transaction_type = 'CASHOUT' AND fee_amount > 0
    UNION ALL SELECT transaction_id, 'receipt', destination_account_id, currency_code, transaction_date, amount
    FROM settled JOIN transfers ON transfer_id = reference_number WHERE transaction_type = 'TRANSFER')
SELECT *, sum(signed_amount) OVER (
    PARTITION BY account_id, currency_code ORDER BY transaction_date, transaction_id, entry
)::DECIMAL(28, 2) AS running_total
FROM postings
"""


def duplicate_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Find settled purchases that duplicate a charge on the same card within two minutes, as reversal candidates."""
    extract = Extract(spark, folder)
    return timelines.duplicate_charges(
        extract.current("txns"), extract.table("purchase")
    )


DUPLICATE_CHARGES_SQL = f"""{WITH_VERSIONS_SQL}
SELECT transaction_id, lag(transaction_id) OVER alike AS previous_transaction_id, p.card_id, merchant_name, amount,
    epoch_us(transaction_date) - epoch_us(lag(transaction_date) OVER alike) AS gap_us
FROM current_txns JOIN purchase p ON purchase_id = reference_number
WHERE (status, transaction_type) = ('SETTLED', 'PURCHASE')
WINDOW alike AS (
    PARTITION BY p.card_id, merchant_name, amount, currency_code ORDER BY transaction_date, transaction_id)
QUALIFY gap_us <= 120000000
"""


def inactive_account_txns(spark: SparkSession, folder: str) -> DataFrame:
    """Find settled transactions made while their account was suspended, dormant or closed."""
    extract = Extract(spark, folder)
    return timelines.inactive_account_txns(
        extract.current("txns"), extract.versions("accounts")
    )


INACTIVE_ACCOUNT_TXNS_SQL = f"""{WITH_VERSIONS_SQL}
SELECT transaction_id, t.account_id, transaction_date, amount, a.status AS account_status, a.updated_at AS version_at
FROM current_txns t ASOF JOIN ({latest_versions_sql("account_history", "account_id, updated_at")}) a
    ON a.account_id = t.account_id AND transaction_date >= a.updated_at
WHERE t.status = 'SETTLED' AND a.status != 'ACTIVE'
"""


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize transaction status transitions, such as settlement or reversal, and their mean duration."""
    return timelines.status_transitions(Extract(spark, folder).versions("txns"))


STATUS_TRANSITIONS_SQL = f"""{WITH_VERSIONS_SQL},
steps AS (
    SELECT transaction_type, lag(status) OVER txn AS from_status, status AS to_status, amount,
        epoch_us(updated_at) - epoch_us(lag(updated_at) OVER txn) AS waited
    FROM txn_history WINDOW txn AS (PARTITION BY transaction_id ORDER BY updated_at, change_id NULLS FIRST))
SELECT transaction_type, from_status, to_status, count(*) AS transitions,
    sum(amount)::DECIMAL(28, 2) AS total_amount, avg(waited) / 3.6e9 AS mean_hours
FROM steps WHERE from_status != to_status GROUP BY ALL
"""
