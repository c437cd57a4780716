"""Read-only data quality audits of the operational tables, for issues that declared constraints do not cover."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import TOTAL_TYPE
from tallyhouse.functions.payments import is_expired, is_type
from tallyhouse.functions.times import micros_between
from tallyhouse.model.operational import DETAIL_TYPES
from tallyhouse.model.rules import FOREIGN_KEY, get_referenced_keys, get_rules
from tallyhouse.operators.combine import union_by_name
from tallyhouse.operators.constraints import build_table_entries, count_key_occurrences
from tallyhouse.operators.star import key_by_reference, join_details_by_reference
from tallyhouse.runtime.session import create_small_df

Tables = Mapping[str, DataFrame]

# The value each detail table copies from its transaction, as (detail column, transaction column).
DENORMALIZED_COLUMNS = {
    "purchase": ("card_id", "card_id"),
    "cashout": ("account_id", "account_id"),
    "transfers": ("source_account_id", "account_id"),
}

# Check names reported by the load audit.
MISSING_LABEL = "{} txn missing subtype row"
MISMATCH_LABELS = {
    "purchase": "purchase.card_id <> txn.card_id",
    "cashout": "cashout.account_id <> txn.account_id",
    "transfers": "transfers.source <> txn.account_id",
}


def load_audit(tables: Tables, as_of: date) -> DataFrame:
    """Run the seven post-load audits and return sorted rows of ``audit``, ``check_name`` and count ``n``.

    1. Row count per table.
    2. Transaction count per type.
    3. Transactions missing the detail row for their type.
    4. Detail rows whose card or account differs from the transaction's.
    5. Cash-outs whose fee exceeds the cash-out amount.
    6. Cards that expired before the month of ``as_of``.
    7. Transactions without a card, per type.

    Checks with no matching rows report 0.
    """
    audits = [
        count_table_rows(tables),
        profile_txn_types(tables["txns"]).selectExpr(
            "stack(2, 2, transaction_type, txns, 7, transaction_type, without_card) AS (audit, check_name, n)"
        ),
        check_detail_integrity(tables),
        _count_by_check(
            tables["cashout"],
            {(5, "fee_exceeds_amount"): F.expr("fee_amount > cashout_amount")},
        ),
        _count_by_check(
            tables["cards"], {(6, "expired_cards"): is_expired(F.lit(as_of))}
        ),
    ]
    return union_by_name(audits).orderBy("audit", "check_name")


def count_table_rows(tables: Tables) -> DataFrame:
    """Count the rows in each table (audit 1 of ``load_audit``)."""
    return union_by_name(
        _count_by_check(df, {(1, name): F.lit(True)}) for name, df in tables.items()
    )


def profile_txn_types(txns: DataFrame) -> DataFrame:
    """Count all transactions and those without a card for each type present."""
    return txns.groupBy("transaction_type").agg(
        F.count("*").alias("txns"),
        F.count_if(F.col("card_id").isNull()).alias("without_card"),
    )


def check_detail_integrity(tables: Tables) -> DataFrame:
    """Count missing and mismatched rows per detail table from one join (audits 3 and 4 of ``load_audit``)."""
    checks = {}
    for table, txn_type in DETAIL_TYPES.items():
        checks[3, MISSING_LABEL.format(txn_type)] = is_type(txn_type) & ~_has_detail(
            table
        )
        checks[4, MISMATCH_LABELS[table]] = _is_detail_mismatch(table)
    return _count_by_check(_with_details(tables), checks)


def check_detail_exclusivity(tables: Tables) -> DataFrame:
    """Return transactions with missing, extra or wrong-type detail rows. Some types expect no detail row."""
    detail_count = sum(_has_detail(table).cast("int") for table in DETAIL_TYPES)
    match_count = sum(
        (_has_detail(table) & is_type(txn_type)).cast("int")
        for table, txn_type in DETAIL_TYPES.items()
    )
    problem = (
        F.when((detail_count == 0) & is_type(*DETAIL_TYPES.values()), "missing")
        .when((detail_count > 1) & (match_count == 1), "extra")
        .when(detail_count > match_count, "wrong_type")
    )
    return (
        _with_details(tables)
        .select(
            "transaction_id",
            "transaction_type",
            *(
                _has_detail(table).alias(f"has_{txn_type.lower()}")
                for table, txn_type in DETAIL_TYPES.items()
            ),
            problem.alias("problem"),
        )
        .filter("problem IS NOT NULL")
    )


def find_detail_mismatches(tables: Tables) -> DataFrame:
    """Return detail rows whose card or account differs from the transaction's, with both values."""
    comparisons = [
        F.struct(
            F.lit(table).alias("detail_table"),
            F.col(txn_column).alias("txn_value"),
            F.col(f"{table}_value").alias("detail_value"),
            _is_detail_mismatch(table).alias("found"),
        )
        for table, (_, txn_column) in DENORMALIZED_COLUMNS.items()
    ]
    return (
        _with_details(tables)
        .select("transaction_id", F.inline(F.array(*comparisons)))
        .filter("found")
        .drop("found")
    )


def find_fees_exceeding_amount(cashout: DataFrame, txns: DataFrame) -> DataFrame:
    """Return cash-outs whose fee exceeds the cash-out or transaction amount. The two amounts may differ."""
    return (
        cashout.join(
            txns.selectExpr("reference_number AS cashout_id", "amount AS txn_amount"),
            "cashout_id",
            "left",
        )
        .selectExpr(
            "cashout_id",
            "cashout_channel",
            "fee_amount",
            "cashout_amount",
            "txn_amount",
            "fee_amount > cashout_amount AS above_cashout_amount",
            "(fee_amount > txn_amount) IS TRUE AS above_txn_amount",
        )
        .filter("above_cashout_amount OR above_txn_amount")
    )


def reconcile_cashouts(cashout: DataFrame, txns: DataFrame) -> DataFrame:
    """Return amount, currency and timestamp discrepancies between cash-outs and their transactions."""
    return (
        cashout.join(
            txns.withColumnRenamed("reference_number", "cashout_id"), "cashout_id"
        )
        .select(
            "cashout_id",
            "transaction_id",
            F.expr("cashout_amount - amount").cast(TOTAL_TYPE).alias("amount_gap"),
            F.expr(
                "cashout_currency != currency_code OR fee_currency != currency_code AS currency_differs"
            ),
            micros_between(F.col("transaction_date"), F.col("cashout_date")).alias(
                "time_gap_us"
            ),
        )
        .filter("amount_gap != 0 OR currency_differs OR time_gap_us != 0")
    )


def summarize_orphans(tables: Tables, late_arrivals: Tables) -> DataFrame:
    """Count checked rows, orphans and orphans whose parent never arrives, for each foreign key.

    Tables read at different times can contain orphans caused only by late-arriving parents.
    ``late_arrivals`` maps table names to the rows that arrived after the snapshot.
    """
    foreign_keys = get_rules(FOREIGN_KEY)
    parent_keys = get_referenced_keys(foreign_keys)
    entries = [
        build_table_entries(tables, [*parent_keys, *foreign_keys]).withColumn(
            "is_later", F.lit(False)
        )
    ]
    if late_keys := [key for key in parent_keys if key.table.name in late_arrivals]:
        entries.append(
            build_table_entries(late_arrivals, late_keys).withColumn(
                "is_later", F.lit(True)
            )
        )
    counts_df = (
        count_key_occurrences(
            union_by_name(entries), later_holders=F.count_if("is_later")
        )
        .groupBy("rule")
        .agg(
            F.expr("sum(times) AS checked"),
            F.expr("sum(IF(holders = later_holders, times, 0)) AS orphans"),
            F.expr("count_if(holders = later_holders) AS missing_keys"),
            F.expr("sum(IF(holders = 0, times, 0)) AS unresolved"),
        )
    )
    rules_df = create_small_df(
        counts_df.sparkSession,
        [(rule.number, rule.table.name, rule.field.name) for rule in foreign_keys],
        "rule int, table_name string, column_name string",
    )
    return rules_df.join(counts_df, "rule", "left").drop("rule").fillna(0)


def _with_details(tables: Tables) -> DataFrame:
    """Join transactions to each detail table, adding a presence flag and the denormalized value."""
    details = [
        key_by_reference(
            table, tables[table], f"TRUE AS in_{table}", f"{column} AS {table}_value"
        )
        for table, (column, _) in DENORMALIZED_COLUMNS.items()
    ]
    return join_details_by_reference(tables["txns"], details)


def _has_detail(table: str) -> Column:
    return F.expr(f"in_{table} IS NOT NULL")


def _is_detail_mismatch(table: str) -> Column:
    return _has_detail(table) & F.expr(
        f"{table}_value IS DISTINCT FROM {DENORMALIZED_COLUMNS[table][1]}"
    )


def _count_by_check(
    df: DataFrame, checks: Mapping[tuple[int, str], Column]
) -> DataFrame:
    """Count the rows matching each check in a single pass, returning one labelled row per check."""
    count_exprs = [
        F.struct(
            F.lit(audit).alias("audit"),
            F.lit(name).alias("check_name"),
            F.count_if(condition).alias("n"),
        )
        for (audit, name), condition in checks.items()
    ]
    return df.agg(F.array(*count_exprs).alias("checks")).select(F.inline("checks"))
