"""Shared query helpers and their SQL equivalents."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.model.star import FACT_KEY, TableLayout
from tallyhouse.operators import star
from tallyhouse.operators.versions import get_latest_versions
from tallyhouse.runtime.scratch import scratch_folder
from tallyhouse.sources.extract import Extract
from tallyhouse.sources.stored_table import StoredTable

# Default as-of date for customer ages and card expiry.
REPORTING_DATE = date(2026, 7, 1)


def current_facts(extract: Extract, *details: str) -> DataFrame:
    """Return facts with all changes applied, joined to the requested detail tables but not the account owner.

    Spark cannot infer that a left join adds no rows, so it would not prune joins to unused detail tables.
    """
    txns_df = star.filter_known_accounts(
        extract.history("txns"), extract.history("accounts"), spread_by="transaction_id"
    )
    detail_tables = {name: extract.table(name) for name in details}
    return star.with_defaults(
        star.with_details(get_latest_versions(txns_df, FACT_KEY), detail_tables)
    )


def owned_facts(extract: Extract, *account_columns: str) -> DataFrame:
    """Return ``current_facts`` without details, enriched with the current account owner and ``account_columns``."""
    txns_df = extract.history("txns")
    accounts_df = extract.current("accounts")
    return get_latest_versions(
        star.with_owner(
            txns_df, accounts_df, *account_columns, spread_by="transaction_id"
        ),
        FACT_KEY,
    )


def scratch_table(extract: Extract, layout: TableLayout) -> StoredTable:
    """Create an empty temporary table scoped to the Spark application."""
    return StoredTable(
        extract.spark, scratch_folder(extract.spark, "table"), layout
    ).declare()


NEWEST_FIRST_SQL = "ORDER BY updated_at DESC, change_id DESC NULLS LAST"


def latest_versions_sql(source: str, key: str) -> str:
    """Build SQL that selects the latest version of each key."""
    return f"SELECT * FROM {source} QUALIFY row_number() OVER (PARTITION BY {key} {NEWEST_FIRST_SQL}) = 1"


def age_sql(as_of: str) -> str:
    """Build a SQL expression for a customer's age in completed years on ``as_of``."""
    before_birthday = (
        f"(month({as_of}), day({as_of})) < (month(date_of_birth), day(date_of_birth))"
    )
    return f"(year({as_of}) - year(date_of_birth) - ({before_birthday})::INT)::INT"


def age_band_sql(as_of: str = f"DATE '{REPORTING_DATE}'") -> str:
    """Build a SQL expression for a customer's age band on ``as_of``."""
    age = age_sql(as_of)
    return f"""CASE WHEN {age} < 25 THEN '18-24' WHEN {age} < 35 THEN '25-34' WHEN {age} < 45 THEN '35-44'
        WHEN {age} < 55 THEN '45-54' WHEN {age} < 65 THEN '55-64' ELSE '65+' END"""


def dim_customer_sql(source: str) -> str:
    """Build SQL that derives the customer dimension from the customer rows in ``source``."""
    space = r"[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+"
    first, last = (
        f"regexp_replace({name}, '^{space}|{space}$', '', 'g')"
        for name in ("first_name", "last_name")
    )
    return f"""
        SELECT customer_id, {first} || ' ' || {last} AS full_name, coalesce(email, '') AS email, phone_number,
            date_of_birth, {age_band_sql()} AS age_band, created_at, updated_at
        FROM {source}"""


def wide_facts_sql(
    source: str, default_text: str = "''", default_fee: str = "0"
) -> str:
    """Build SQL for the 21 fact columns. The transactions in ``source`` must already include ``customer_id``."""

    def coalesce_text(*columns: str) -> str:
        return ", ".join(
            f"coalesce({column}, {default_text}) AS {column}" for column in columns
        )

    return f"""
        SELECT transaction_id, transaction_date, account_id, customer_id, {coalesce_text("card_id")}, reference_number,
            transaction_type, status, amount, currency_code,
            {coalesce_text("description", "merchant_name", "merchant_category", "merchant_country", "cashout_channel")},
            coalesce(fee_amount, {default_fee})::DECIMAL(18, 2) AS fee_amount,
            {coalesce_text("cashout_location", "transfer_method", "destination_account_id")}, settled_at, updated_at
        FROM {source}
        LEFT JOIN (SELECT * EXCLUDE (card_id) FROM purchase) ON purchase_id = reference_number
        LEFT JOIN (SELECT * EXCLUDE (account_id), location AS cashout_location FROM cashout)
            ON cashout_id = reference_number
        LEFT JOIN transfers ON transfer_id = reference_number"""


def _history_sql(snapshot: str, feed: str) -> str:
    return f"FROM (SELECT *, 0 AS batch_no FROM {snapshot} UNION ALL BY NAME SELECT DISTINCT * FROM {feed})"


# Defines the version history, current row and current fact CTEs for the query that follows.
WITH_VERSIONS_SQL = f"""
WITH RECURSIVE
customer_history AS ({_history_sql("customers", "customer_updates")}),
account_history AS ({_history_sql("accounts", "account_updates")}),
txn_history AS ({_history_sql("txns", "txn_updates")}),
current_customers AS ({latest_versions_sql("customer_history", "customer_id")}),
current_accounts AS ({latest_versions_sql("account_history", "account_id")}),
current_txns AS ({latest_versions_sql("txn_history", "transaction_id")}),
fact_log AS (SELECT t.*, customer_id, account_type FROM txn_history t JOIN current_accounts USING (account_id)),
facts AS ({latest_versions_sql("fact_log", "transaction_date, transaction_id")}),
wide_facts AS ({wide_facts_sql("facts")})"""

TXN_MONTH_SQL = (
    "(year(transaction_date) * 100 + month(transaction_date))::INT AS txn_month"
)
MONTH_SQL = "date_trunc('month', transaction_date)::DATE AS month"
