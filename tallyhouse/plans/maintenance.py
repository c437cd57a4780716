"""Table maintenance: versioning, compaction, upserts, backfills and restatements."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import sum_amounts
from tallyhouse.functions.payments import is_settled
from tallyhouse.jobs.deletes import propagate_deletes
from tallyhouse.jobs.history import (
    ACCOUNT_HISTORY,
    merge_history,
    read_validity_periods,
)
from tallyhouse.jobs.live_volume import IncrementalMonthlyVolume
from tallyhouse.jobs.maintenance import (
    TXNS_BY_ID,
    compact,
    merge_by_id,
    backfill_account_owners,
)
from tallyhouse.model.operational import TABLES, TEXT, TXNS
from tallyhouse.model.star import (
    FACT_KEY,
    FACTS,
    TXN_LOG,
    TXN_MONTH,
    TableLayout,
    partition_by_month,
)
from tallyhouse.operators import reconcile, star
from tallyhouse.operators.combine import union_by_name
from tallyhouse.operators.versions import SNAPSHOT_BATCH, with_version_numbers
from tallyhouse.plans.common import (
    MONTH_SQL,
    NEWEST_FIRST_SQL,
    REPORTING_DATE,
    TXN_MONTH_SQL,
    WITH_VERSIONS_SQL,
    age_band_sql,
    age_sql,
    current_facts,
    latest_versions_sql,
    scratch_table,
)
from tallyhouse.runtime.scratch import scratch_folder
from tallyhouse.runtime.session import create_small_df
from tallyhouse.sources.extract import Extract
from tallyhouse.sources.stored_table import InputBatch
from tallyhouse.sources.warehouse import SOURCE_TABLES, Warehouse, read_facts

# Transactions with the account owner's customer_id, but without the detail columns.
OWNED_TXNS = partition_by_month(
    TableLayout(TXNS.columns | {"customer_id": TEXT}, FACT_KEY)
)


def fact_version_log(spark: SparkSession, folder: str) -> DataFrame:
    """Write every batch to an append-only log, then number each fact's versions and flag the latest."""
    extract = Extract(spark, folder)
    log = scratch_table(extract, TXN_LOG)
    for poll in extract.polls("txns"):
        log.append(star.with_month(poll.offered("txns")))
    output_cols = ("batch_no", "change_id", "status", "amount", "updated_at")
    versions = with_version_numbers(
        log.read().select(*FACT_KEY, *output_cols), FACT_KEY
    )
    return versions.select(*FACT_KEY, "version_no", "is_latest", *output_cols)


FACT_VERSION_LOG_SQL = f"""{WITH_VERSIONS_SQL}
SELECT transaction_date, transaction_id,
    row_number() OVER (fact ORDER BY updated_at, change_id NULLS FIRST)::INT AS version_no,
    row_number() OVER (fact {NEWEST_FIRST_SQL}) = 1 AS is_latest,
    batch_no, change_id, status, amount, updated_at
FROM txn_history WINDOW fact AS (PARTITION BY transaction_date, transaction_id)
"""


def fact_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Store every version of every fact, compact the log, and compare each month before and after."""
    extract = Extract(spark, folder)
    log = scratch_table(extract, FACTS)
    log.append(star.build_facts(extract.versions("txns"), extract.related()))
    counts_before = log.read().groupBy(TXN_MONTH).agg(F.count("*").alias("rows_before"))
    compact(log)
    aggs = (
        F.count("*").alias("rows_after"),
        sum_amounts(F.when(is_settled(), F.col("amount"))).alias("settled_amount"),
        F.max("updated_at").alias("last_updated"),
    )
    return counts_before.join(log.read().groupBy(TXN_MONTH).agg(*aggs), TXN_MONTH)


FACT_COMPACTION_SQL = f"""{WITH_VERSIONS_SQL}
SELECT * FROM (SELECT {TXN_MONTH_SQL}, count(*) AS rows_before FROM fact_log GROUP BY 1)
JOIN (
    SELECT {TXN_MONTH_SQL}, count(*) AS rows_after,
        sum(if(status = 'SETTLED', amount, 0))::DECIMAL(28, 2) AS settled_amount, max(updated_at) AS last_updated
    FROM facts GROUP BY 1) USING (txn_month)
"""


def fact_month_range_read(
    spark: SparkSession,
    folder: str,
    start: datetime | None = datetime(2026, 3, 15),
    end: datetime | None = datetime(2026, 6, 15),
    transaction_type: str | None = "PURCHASE",
    status: str | None = "SETTLED",
) -> DataFrame:
    """Store all versions partitioned by month, then read current facts filtered by date range, type and status."""
    extract = Extract(spark, folder)
    log = scratch_table(extract, TXN_LOG)
    log.append(
        star.with_month(
            star.filter_known_accounts(
                extract.versions("txns"), extract.history("accounts")
            )
        )
    )
    facts = star.with_defaults(read_facts(log, start, end, transaction_type, status))
    return facts.select(
        *FACT_KEY, "account_id", "card_id", "amount", "currency_code", "updated_at"
    )


FACT_MONTH_RANGE_READ_SQL = f"""{WITH_VERSIONS_SQL}
SELECT transaction_date, transaction_id, account_id, card_id, amount, currency_code, updated_at
FROM wide_facts
WHERE transaction_date >= TIMESTAMP '2026-03-15' AND transaction_date < TIMESTAMP '2026-06-15'
    AND (status, transaction_type) = ('SETTLED', 'PURCHASE')
"""


def fact_upsert_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each batch by transaction ID, so a date correction moves the row instead of duplicating it."""
    extract = Extract(spark, folder)
    table = scratch_table(extract, TXNS_BY_ID)
    snapshot, *batches = extract.polls("txns")
    table.append(star.with_month(snapshot.offered("txns")))
    for poll in batches:
        merge_by_id(table, poll.arrived("txns"))
    return table.read().selectExpr(*TXNS.columns, TXN_MONTH, "batch_no AS last_batch")


FACT_UPSERT_BY_ID_SQL = f"""{WITH_VERSIONS_SQL}
SELECT * EXCLUDE (change_id, batch_no), {TXN_MONTH_SQL}, batch_no AS last_batch FROM current_txns
"""


def delete_propagation(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Load every version into a warehouse and propagate deletes from the key exports in order.

    Returns each ID's row counts before and after, and the export that deleted it, if any.
    """
    extract = Extract(spark, folder)
    warehouse = Warehouse.in_folder(spark, scratch_folder(spark, "warehouse"))
    warehouse.dim_customer.append(
        star.dim_customer(extract.versions("customers"), as_of)
    )
    warehouse.dim_account.append(extract.versions("accounts"))
    warehouse.fact_transactions.append(
        star.build_facts(extract.versions("txns"), extract.related())
    )

    def read_ids(flag: str) -> list[DataFrame]:
        return [
            table.read().selectExpr(
                f"'{name}' AS table_name",
                f"{TABLES[SOURCE_TABLES[name]].key} AS id",
                f"1 AS {flag}",
            )
            for name, table in warehouse.tables().items()
        ]

    ids_before = read_ids("before")
    removed = [create_small_df(spark, [], "removed_by int")]
    for export_no, export in extract.key_exports().items():
        for name, ids in propagate_deletes(export, warehouse).removed.items():
            removed.append(
                ids.selectExpr(
                    f"'{name}' AS table_name", "id", f"{export_no:d} AS removed_by"
                )
            )
    aggs = (
        "max(removed_by) AS removed_by",
        "count(before) AS rows_before",
        "count(after) AS rows_after",
    )
    return (
        union_by_name([*ids_before, *removed, *read_ids("after")])
        .groupBy("table_name", "id")
        .agg(*map(F.expr, aggs))
    )


DELETE_PROPAGATION_SQL = f"""{WITH_VERSIONS_SQL},
versions(table_name, origin, id, updated_at) AS (
    SELECT 'dim_customer', 'customers', customer_id, updated_at FROM customer_history
    UNION ALL SELECT 'dim_account', 'accounts', account_id, updated_at FROM account_history
    UNION ALL SELECT 'fact_transactions', 'txns', transaction_id, updated_at FROM fact_log),
ids AS (SELECT table_name, origin, id, count(*) AS rows_before, max(updated_at) AS changed FROM versions GROUP BY ALL),
complete AS (
    SELECT export_no, min(exported_at) AS began FROM export_keys WHERE table_name IN ('customers', 'accounts', 'txns')
    GROUP BY 1 HAVING count(DISTINCT table_name) = 3),
removals AS (
    SELECT origin, id, min(export_no) AS removed_by FROM ids JOIN complete ON changed <= began
    ANTI JOIN (SELECT export_no, table_name AS origin, id FROM export_keys) USING (export_no, origin, id) GROUP BY ALL)
SELECT table_name, id, removed_by, rows_before, if(removed_by IS NULL, rows_before, 0) AS rows_after
FROM ids LEFT JOIN removals USING (origin, id)
"""


def dim_account_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 history of each account's owner, type, currency and status, batch by batch."""
    extract = Extract(spark, folder)
    table = scratch_table(extract, ACCOUNT_HISTORY)
    for poll in extract.polls("accounts"):
        merge_history(table, poll.arrived("accounts"))
    return read_validity_periods(table)


DIM_ACCOUNT_HISTORY_SQL = f"""{WITH_VERSIONS_SQL},
opening AS (
    SELECT *, [customer_id, account_type, currency_code, status] AS state
    FROM ({latest_versions_sql("account_history", "account_id, updated_at")})
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY account_id ORDER BY updated_at))
SELECT account_id, (row_number() OVER account)::INT AS period_no, customer_id, account_type, currency_code, status,
    updated_at AS valid_from, lead(updated_at) OVER account AS valid_to, valid_to IS NULL AS is_current
FROM opening WINDOW account AS (PARTITION BY account_id ORDER BY updated_at)
"""


def fact_owner_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Store the snapshot's facts, backfill their current account owners, and return the corrections."""
    extract = Extract(spark, folder)
    table = scratch_table(extract, OWNED_TXNS)
    table.append(
        star.with_month(
            star.with_owner(extract.table("txns"), extract.table("accounts"))
        )
    )
    return backfill_account_owners(table, extract.current("accounts"))


FACT_OWNER_REPAIR_SQL = f"""{WITH_VERSIONS_SQL}
SELECT transaction_id, account_id, {TXN_MONTH_SQL}, a.customer_id AS old_customer_id,
    c.customer_id AS new_customer_id
FROM txns JOIN accounts a USING (account_id) JOIN current_accounts c USING (account_id)
WHERE a.customer_id != c.customer_id
"""


def date_corrected_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Return transactions duplicated in the fact table by a date correction, with the overcounted settled amount."""
    return reconcile.date_corrected_facts(current_facts(Extract(spark, folder)))


DATE_CORRECTED_FACTS_SQL = f"""{WITH_VERSIONS_SQL},
dated AS (
    SELECT *, first(transaction_date) OVER (PARTITION BY transaction_id {NEWEST_FIRST_SQL}) AS current_txn_date
    FROM facts)
SELECT transaction_id, count(*) AS fact_rows, current_txn_date,
    count(DISTINCT date_trunc('month', transaction_date)) > 1 AS crosses_month,
    sum(if(status = 'SETTLED' AND transaction_date != current_txn_date, amount, 0))::DECIMAL(28, 2)
        AS excess_settled_amount
FROM dated GROUP BY ALL HAVING count(*) > 1
"""


def age_band_rebanding(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return customers whose stored age band has become stale since they were last loaded."""
    return reconcile.stale_age_bands(Extract(spark, folder).current("customers"), as_of)


AGE_BAND_REBANDING_SQL = f"""{WITH_VERSIONS_SQL}
SELECT customer_id, updated_at::DATE AS loaded_on, {age_band_sql("updated_at")} AS stored_band,
    {age_sql(f"DATE '{REPORTING_DATE}'")} AS age_years, {age_band_sql()} AS current_band
FROM current_customers WHERE stored_band != current_band
"""


def monthly_volume_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Update a stored monthly volume report incrementally and return each batch's restatements."""
    extract = Extract(spark, folder)
    volume = IncrementalMonthlyVolume(spark, scratch_folder(spark, "volume"))
    accounts = extract.history("accounts")
    restatements = []
    for poll in extract.polls("txns"):
        volume.apply(
            star.filter_known_accounts(poll.arrived("txns"), accounts),
            InputBatch("polls", poll.batch_no),
        )
        restatements.append(
            volume.last_restatement().select(
                F.lit(poll.batch_no).alias("batch_no"), "*"
            )
        )
    return union_by_name(restatements).filter(F.col("batch_no") != SNAPSHOT_BATCH)


MONTHLY_VOLUME_RESTATEMENTS_SQL = f"""{WITH_VERSIONS_SQL},
states AS (
    SELECT b.batch_no, is_after, {MONTH_SQL}, transaction_type, status, amount
    FROM (SELECT DISTINCT batch_no, unnest([0, 1]) AS is_after FROM txn_updates) b
    JOIN fact_log f ON f.batch_no < b.batch_no + is_after
    QUALIFY row_number() OVER (
        PARTITION BY b.batch_no, is_after, transaction_date, transaction_id {NEWEST_FIRST_SQL}) = 1)
SELECT batch_no, month, transaction_type, sum(is_after)::BIGINT AS txn_count,
    sum(if(is_after = 1, amount, 0))::DECIMAL(28, 2) AS total_amount,
    sum(if(is_after = 1, 1, -1))::BIGINT AS count_change,
    sum(if(is_after = 1, amount, -amount))::DECIMAL(28, 2) AS amount_change
FROM states WHERE status = 'SETTLED' GROUP BY ALL HAVING count_change != 0 OR amount_change != 0
"""
