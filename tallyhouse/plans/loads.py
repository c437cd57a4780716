"""Load archived CSV deliveries atomically, with a quarantine for invalid records, or end to end into reports."""

from __future__ import annotations

from collections import defaultdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import TOTAL_TYPE
from tallyhouse.jobs.load import publish, stage_folder
from tallyhouse.jobs.quarantine import ValidatedRecordStore, load_with_quarantine
from tallyhouse.jobs.reporting import run_full_pipeline
from tallyhouse.model.operational import MONEY, TABLES, TEXT, to_ddl
from tallyhouse.operators.records import HEADER_RECORD_NO, assess, drop_headers
from tallyhouse.operators.reports import summary
from tallyhouse.plans.checks import WITH_CELLS_SQL
from tallyhouse.plans.common import REPORTING_DATE, age_band_sql
from tallyhouse.runtime.scratch import scratch_folder
from tallyhouse.runtime.session import run_concurrently, create_small_df
from tallyhouse.sources.csv_files import delivery_folder, write_deliveries
from tallyhouse.sources.extract import Extract
from tallyhouse.sources.operational_store import OperationalStore
from tallyhouse.sources.warehouse import Warehouse

SUMMARY_COLUMNS = {
    "report": "int",
    "group_key": TEXT,
    "n": "bigint",
    "total": TOTAL_TYPE,
}

# Adds a CTE with each delivery's load ``outcome``.
_WITH_OUTCOMES_SQL = f"""{WITH_CELLS_SQL},
faulty AS (
    SELECT delivery_no FROM records WHERE malformed UNION SELECT delivery_no FROM cells WHERE ill_typed
    UNION SELECT delivery_no FROM violations),
outcomes AS (
    SELECT delivery_no, CASE WHEN count(DISTINCT table_name) < 7 THEN 'missing_files'
        WHEN delivery_no IN (FROM faulty) THEN 'rejected' ELSE 'loaded' END AS outcome
    FROM archive GROUP BY 1)"""


def csv_snapshot_load(spark: SparkSession, folder: str) -> DataFrame:
    """Write each delivery to CSV files and load it atomically, in delivery order.

    Returns one row per delivery and table with the load outcome, the delivered record count, and
    the row count visible to readers after the load.
    """
    archive = Extract(spark, folder).csv_archive()
    root = scratch_folder(spark, "load")
    record_counts = _count_delivered_records(archive)
    write_deliveries(archive, f"{root}/csv")
    store = OperationalStore(spark, f"{root}/store")
    staged_loads = run_concurrently(
        spark,
        lambda n: stage_folder(
            store, delivery_folder(f"{root}/csv", n), record_counts[n]
        ),
        record_counts,
    )
    rows = []
    for n, load in zip(record_counts, staged_loads, strict=True):
        publish(store, load)
        visible_counts = store.row_counts()
        rows += [
            (n, table, load.outcome, record_counts[n].get(table), visible_counts[table])
            for table in TABLES
        ]
    return create_small_df(
        spark,
        rows,
        "delivery_no int, table_name string, outcome string, records bigint, visible_rows bigint",
    )


CSV_SNAPSHOT_LOAD_SQL = f"""{_WITH_OUTCOMES_SQL},
delivered AS (SELECT delivery_no, table_name, count(*) FILTER (record_no != 1) AS records FROM archive GROUP BY ALL)
SELECT delivery_no, table_name, outcome, records,
    coalesce(last(if(outcome = 'loaded', records, NULL) IGNORE NULLS)
        OVER (PARTITION BY table_name ORDER BY delivery_no), 0) AS visible_rows
FROM (SELECT *, unnest({list(TABLES)}) AS table_name FROM outcomes)
LEFT JOIN delivered USING (delivery_no, table_name)
"""


def csv_quarantine_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load each delivery's valid records, quarantine the rest, and return every record's validation result."""
    archive = Extract(spark, folder).csv_archive()
    store = ValidatedRecordStore(spark, scratch_folder(spark, "sorted"))
    load_with_quarantine(
        drop_headers(archive), list(_count_delivered_records(archive)), store
    )
    return store.verdicts()


CSV_QUARANTINE_LOAD_SQL = f"""{WITH_CELLS_SQL},
faults AS (
    SELECT record_id, arg_min(verdict, rank) AS verdict FROM (
        SELECT record_id, 1 AS rank, 'malformed' AS verdict FROM records WHERE malformed
        UNION ALL SELECT record_id, 2, 'ill_typed' FROM cells WHERE ill_typed
        UNION ALL SELECT record_id, 3, 'rule_broken' FROM violations
            WHERE cell IS NULL OR rule_kind IN ('domain', 'range', 'row_rule')
        UNION ALL SELECT record_id, 4, 'duplicate' FROM violations WHERE rule_kind IN ('primary_key', 'unique')
        UNION ALL SELECT record_id, 5, 'orphaned' FROM violations WHERE rule_kind = 'foreign_key')
    GROUP BY 1),
links AS MATERIALIZED (
    SELECT c.record_id AS child_id, p.record_id FROM cells c JOIN (
        SELECT delivery_no, table_name || '.' || column_name AS parent, cell, min(record_id) AS record_id
        FROM cells GROUP BY 1, 2, 3) p USING (delivery_no, parent, cell)),
rejected AS (SELECT record_id FROM faults UNION SELECT child_id FROM links JOIN rejected USING (record_id))
SELECT record_id, delivery_no, table_name,
    coalesce(verdict, if(record_id IN (FROM rejected), 'orphaned', 'accepted')) AS verdict
FROM records LEFT JOIN faults USING (record_id)
"""


def csv_to_reports(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Run the full pipeline on the latest valid CSV delivery and return the five reports' groups and totals."""
    archive = Extract(spark, folder).csv_archive()
    root = scratch_folder(spark, "run")
    store = OperationalStore(spark, f"{root}/store")
    warehouse = Warehouse.in_folder(spark, f"{root}/warehouse")
    for delivery_no, counts in reversed(_count_delivered_records(archive).items()):
        delivery = archive.filter(F.col("delivery_no") == delivery_no)
        if len(counts) < len(TABLES) or _has_invalid_record(delivery):
            continue
        csv_dir = scratch_folder(spark, "csv")
        write_deliveries(delivery, csv_dir)
        run = run_full_pipeline(
            delivery_folder(csv_dir, delivery_no),
            store,
            warehouse,
            f"{root}/reports",
            as_of,
            counts,
        )
        if run.load.succeeded:
            return summary(run.reports).select(*SUMMARY_COLUMNS)
    return create_small_df(spark, [], to_ddl(SUMMARY_COLUMNS))


def _loaded_sql(table: str, *columns: str) -> str:
    """Build a subquery that selects the given columns as typed values from the latest valid delivery."""
    value_cols = {
        name: {TEXT: "cell", MONEY: "number"}.get(TABLES[table].columns[name], "moment")
        for name in columns
    }
    projection = ", ".join(
        f"max({col}) FILTER (column_name = '{name}') AS {name}"
        for name, col in value_cols.items()
    )
    return f"""(
        SELECT {projection} FROM cells
        WHERE table_name = '{table}' AND delivery_no = (SELECT max(delivery_no) FROM outcomes WHERE outcome = 'loaded')
        GROUP BY record_id)"""


CSV_TO_REPORTS_SQL = f"""{_WITH_OUTCOMES_SQL},
facts AS (
    SELECT * FROM {_loaded_sql("txns", *TABLES["txns"].columns)}
    JOIN {_loaded_sql("accounts", "account_id", "customer_id")} USING (account_id)
    JOIN {_loaded_sql("customers", "customer_id", "date_of_birth")} USING (customer_id)
    LEFT JOIN {_loaded_sql("purchase", "purchase_id", "merchant_category")} ON purchase_id = reference_number
    LEFT JOIN {_loaded_sql("cashout", "cashout_id", "cashout_channel", "fee_amount")} ON cashout_id = reference_number
    LEFT JOIN {_loaded_sql("transfers", "transfer_id", "destination_account_id")} ON transfer_id = reference_number),
settled AS (FROM facts WHERE status = 'SETTLED'),
lines(report, group_key, amount) AS (
    SELECT 1, strftime(transaction_date, '%Y-%m ') || transaction_type, amount FROM settled
    UNION ALL SELECT 2, merchant_category, amount FROM settled WHERE transaction_type = 'PURCHASE'
    UNION ALL SELECT 3, cashout_channel, coalesce(fee_amount, 0) FROM facts WHERE transaction_type = 'CASHOUT'
    UNION ALL SELECT 4, destination_account_id, amount FROM settled WHERE transaction_type = 'TRANSFER'
    UNION ALL SELECT 5, {age_band_sql()}, amount FROM facts),
totals AS (
    SELECT report, coalesce(group_key, '') AS group_key, count(*) AS n, sum(amount)::DECIMAL(28, 2) AS total
    FROM lines GROUP BY 1, 2)
SELECT * FROM totals
QUALIFY report != 4 OR row_number() OVER (PARTITION BY report ORDER BY total DESC, group_key) <= 10
"""


def _count_delivered_records(archive: DataFrame) -> dict[int, dict[str, int]]:
    """Count data records per delivery and table, in delivery order. Tables without a file are omitted."""
    counts_df = archive.groupBy("delivery_no", "table_name").agg(
        F.count_if(F.col("record_no") != HEADER_RECORD_NO)
    )
    record_counts = defaultdict(dict)
    for delivery_no, table, count in sorted(counts_df.collect()):
        record_counts[delivery_no][table] = count
    return dict(record_counts)


def _has_invalid_record(archive: DataFrame) -> bool:
    """Check for invalid records, stopping at the first, to avoid writing a delivery that would fail to load."""
    return not assess(drop_headers(archive)).filter("fault IS NOT NULL").isEmpty()
