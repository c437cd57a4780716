"""Event sequence analyses. To avoid skew, none shuffles all rows of an account, card or id to one task."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import TOTAL_TYPE, sum_amounts
from tallyhouse.functions.payments import is_settled, is_type
from tallyhouse.functions.times import MICROS_PER_HOUR, micros_between
from tallyhouse.model.star import VERSION_ORDER
from tallyhouse.operators.combine import lookup_join, union_by_name
from tallyhouse.operators.ordered import with_previous, with_running_sum
from tallyhouse.operators.star import key_by_reference, with_details

# Transaction types that credit their own account. All others debit it.
INCOMING_TYPES = ("TOPUP", "DEPOSIT")

DOUBLE_CHARGE_WINDOW = timedelta(minutes=2)


def postings(txns: DataFrame, cashout: DataFrame, transfers: DataFrame) -> DataFrame:
    """Return signed ledger entries for settled transactions: principal, cash-out fee and transfer receipt."""
    amount, fee = F.col("amount"), F.col("fee_amount")
    entries = {
        "principal": (
            F.col("account_id"),
            F.when(is_type(*INCOMING_TYPES), amount).otherwise(-amount),
        ),
        "fee": (F.when(is_type("CASHOUT") & (fee > 0), F.col("account_id")), -fee),
        "receipt": (
            F.when(is_type("TRANSFER"), F.col("destination_account_id")),
            amount,
        ),
    }
    entry_structs = [
        F.struct(
            F.lit(entry_type).alias("entry"),
            account.alias("account_id"),
            signed_amount.alias("signed_amount"),
        )
        for entry_type, (account, signed_amount) in entries.items()
    ]
    return (
        with_details(
            txns.filter(is_settled()), {"cashout": cashout, "transfers": transfers}
        )
        .select(
            "transaction_id",
            "currency_code",
            "transaction_date",
            F.inline(F.array(*entry_structs)),
        )
        .filter("account_id IS NOT NULL")
        .select(
            "transaction_id",
            "entry",
            "account_id",
            "currency_code",
            "transaction_date",
            "signed_amount",
        )
    )


def account_ledger(
    txns: DataFrame, cashout: DataFrame, transfers: DataFrame
) -> DataFrame:
    """Return ``postings`` with a running total per account and currency, for account statements."""
    ledger = with_running_sum(
        postings(txns, cashout, transfers),
        group=["account_id", "currency_code"],
        order=["transaction_date", "transaction_id", "entry"],
        name="running_total",
        value=F.col("signed_amount"),
    )
    return ledger.withColumn("running_total", F.col("running_total").cast(TOTAL_TYPE))


def duplicate_charges(
    txns: DataFrame, purchase: DataFrame, max_gap: timedelta = DOUBLE_CHARGE_WINDOW
) -> DataFrame:
    """Find settled purchases with the same card, merchant, amount and currency as a prior one within ``max_gap``."""
    match_cols = ["card_id", "merchant_name", "amount", "currency_code"]
    order_cols = ["transaction_date", "transaction_id"]
    charges = (
        txns.filter(is_settled("PURCHASE"))
        .drop("card_id")
        .join(
            key_by_reference("purchase", purchase, "card_id", "merchant_name"),
            "reference_number",
        )
        .select(*match_cols, *order_cols)
    )
    return (
        with_previous(
            charges, match_cols, order_cols, "previous", F.struct(*order_cols)
        )
        .select(
            "transaction_id",
            F.col("previous.transaction_id").alias("previous_transaction_id"),
            "card_id",
            "merchant_name",
            "amount",
            micros_between(
                F.col("previous.transaction_date"), F.col("transaction_date")
            ).alias("gap_us"),
        )
        .filter(F.col("gap_us") <= max_gap // timedelta(microseconds=1))
    )


def inactive_account_txns(txns: DataFrame, account_history: DataFrame) -> DataFrame:
    """Find settled transactions whose account was not active as of the transaction time.

    This is an as-of join. Versions and transactions are unioned into one timeline per account, and each
    transaction takes the latest preceding version, which avoids a many-to-many join.
    Only transactions at or after the time their account first became inactive are added to the timeline.
    """
    first_inactive = (
        account_history.filter("status != 'ACTIVE'")
        .groupBy("account_id")
        .agg(F.min("updated_at").alias("since"))
    )
    candidate_txns = lookup_join(
        txns.filter(is_settled()), first_inactive, "account_id"
    ).filter("transaction_date >= since")
    timeline = union_by_name(
        [
            account_history.selectExpr(
                "account_id", "updated_at AS time", "change_id", "status"
            ),
            candidate_txns.selectExpr(
                "account_id", "transaction_date AS time", "transaction_id", "amount"
            ),
        ]
    )
    # Versions have a null transaction id, so they sort before transactions with the same timestamp.
    order_cols = ["time", "transaction_id", "change_id"]
    account_version = F.when(
        F.col("transaction_id").isNull(), F.struct("status", "time")
    )
    return (
        with_previous(timeline, ["account_id"], order_cols, "in_force", account_version)
        .filter("transaction_id IS NOT NULL AND in_force.status != 'ACTIVE'")
        .selectExpr(
            "transaction_id",
            "account_id",
            "time AS transaction_date",
            "amount",
            "in_force.status AS account_status",
            "in_force.time AS version_at",
        )
    )


def status_transitions(txn_history: DataFrame) -> DataFrame:
    """Return the count, total amount and mean elapsed hours of each status transition, per transaction type."""
    changed_ids = (
        txn_history.filter("change_id IS NOT NULL").select("transaction_id").distinct()
    )
    versions = txn_history.select(
        "transaction_id", *VERSION_ORDER, "transaction_type", "status", "amount"
    )
    version_pairs = with_previous(
        lookup_join(versions, changed_ids, "transaction_id", "left_semi"),
        group=["transaction_id"],
        order=VERSION_ORDER,
        name="previous",
        value=F.struct("status", "updated_at"),
    )
    elapsed_us = micros_between(F.col("previous.updated_at"), F.col("updated_at"))
    return (
        version_pairs.filter("status != previous.status")
        .groupBy(
            "transaction_type",
            F.col("previous.status").alias("from_status"),
            F.col("status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("transitions"),
            sum_amounts("amount").alias("total_amount"),
            (F.avg(elapsed_us) / MICROS_PER_HOUR).alias("mean_hours"),
        )
    )
