"""The five standard reports.

Inputs are current facts and dimensions (one version per key), or pre-aggregated subtotals of those facts.
Amounts are summed regardless of currency; use ``profiles.value_profile`` to check whether that is safe.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import mean_amount, sum_amounts
from tallyhouse.functions.payments import is_fee_anomaly, is_settled, is_type
from tallyhouse.functions.times import month_start
from tallyhouse.operators.combine import union_by_name
from tallyhouse.runtime.scratch import materialize

# Group key, count, total and extra columns of each standard report, in the order that ``summary`` numbers them.
_SUMMARIES = {
    "monthly_volume": (
        "left(string(month), 7) || ' ' || transaction_type",
        "txn_count",
        "total_amount",
    ),
    "merchant_category_spend": (
        "merchant_category",
        "purchases",
        "total_spend",
        "avg_ticket",
    ),
    "cashout_fee_revenue": (
        "cashout_channel",
        "cashouts",
        "fee_revenue",
        "anomalies_fee_gt_amount AS anomalies",
    ),
    "top_transfer_recipients": (
        "destination_account_id",
        "transfers_received",
        "total_received",
    ),
    "age_band_activity": (
        "age_band",
        "transactions",
        "total_amount",
        "active_customers",
    ),
}

# Subtotal columns: the number of facts aggregated, and how many of those have a fee above their amount.
_FACTS, _ANOMALIES = "_facts", "_anomalies"


def monthly_volume(facts: DataFrame) -> DataFrame:
    """Return the count and total amount of settled transactions, grouped and sorted by month and type."""
    return (
        facts.filter(is_settled())
        .groupBy(month_start("transaction_date").alias("month"), "transaction_type")
        .agg(
            _fact_count(facts).alias("txn_count"),
            sum_amounts("amount").alias("total_amount"),
        )
        .orderBy("month", "transaction_type")
    )


def merchant_category_spend(facts: DataFrame) -> DataFrame:
    """Return the count, spend and average ticket of settled purchases per merchant category, highest spend first."""
    return (
        facts.filter(is_settled("PURCHASE"))
        .groupBy("merchant_category")
        .agg(
            _fact_count(facts).alias("purchases"),
            sum_amounts("amount").alias("total_spend"),
        )
        .withColumn("avg_ticket", mean_amount(F.col("total_spend"), F.col("purchases")))
        .orderBy(F.desc("total_spend"), "merchant_category")
    )


def cashout_fee_revenue(facts: DataFrame) -> DataFrame:
    """Sum cash-out fees per channel across all statuses, highest first, and count fees that exceed the amount."""
    return (
        facts.filter(is_type("CASHOUT"))
        .groupBy("cashout_channel")
        .agg(
            _fact_count(facts).alias("cashouts"),
            sum_amounts("fee_amount").alias("fee_revenue"),
            _anomaly_count(facts).alias("anomalies_fee_gt_amount"),
        )
        .orderBy(F.desc("fee_revenue"), "cashout_channel")
    )


def top_transfer_recipients(facts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top accounts by amount received in settled transfers, breaking ties by ascending id."""
    return (
        facts.filter(is_settled("TRANSFER"))
        .groupBy("destination_account_id")
        .agg(
            _fact_count(facts).alias("transfers_received"),
            sum_amounts("amount").alias("total_received"),
        )
        .orderBy(F.desc("total_received"), "destination_account_id")
        .limit(top_n)
    )


def age_band_activity(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Return active customers, transaction count and total amount per age band, across all types and statuses.

    Facts are pre-aggregated per customer before the join. This avoids skew from high-volume customers
    and turns the distinct count of customers into a plain count.
    """
    per_customer = facts.groupBy("customer_id").agg(
        _fact_count(facts).alias("txns"), sum_amounts("amount").alias("amount")
    )
    return (
        per_customer.join(customers.select("customer_id", "age_band"), "customer_id")
        .groupBy("age_band")
        .agg(
            F.count("*").alias("active_customers"),
            F.sum("txns").alias("transactions"),
            sum_amounts("amount").alias("total_amount"),
        )
        .orderBy("age_band")
    )


def standard_reports(facts: DataFrame, customers: DataFrame) -> dict[str, DataFrame]:
    """Return all five reports, keyed by name. Runs one job over the facts to materialize their shared subtotals."""
    subtotals = materialize(_subtotals(facts), "per")
    per_kind, per_recipient, per_customer = (
        subtotals.filter(F.col("per") == grain)
        for grain in ("kind", "recipient", "customer")
    )
    return {
        "monthly_volume": monthly_volume(per_kind),
        "merchant_category_spend": merchant_category_spend(per_kind),
        "cashout_fee_revenue": cashout_fee_revenue(per_kind),
        "top_transfer_recipients": top_transfer_recipients(per_recipient),
        "age_band_activity": age_band_activity(per_customer, customers),
    }


def summary(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the five standard reports, numbered from 1, into one table. Columns missing from a report are null."""
    return union_by_name(
        reports[name].selectExpr(
            f"{report_no} AS report",
            f"{group_key} AS group_key",
            f"{count_col} AS n",
            f"{total_col} AS total",
            *extra_cols,
        )
        for report_no, (
            name,
            (group_key, count_col, total_col, *extra_cols),
        ) in enumerate(_SUMMARIES.items(), start=1)
    )


def _subtotals(facts: DataFrame) -> DataFrame:
    """Aggregate facts per month and kind, per recipient, and per customer. ``per`` identifies the grouping set."""
    kind_cols = [
        "transaction_type",
        "status",
        "transaction_date",
        "merchant_category",
        "cashout_channel",
    ]
    recipient_cols = ["transaction_type", "status", "destination_account_id"]
    grain = F.when(F.grouping("customer_id") == 0, "customer").when(
        F.grouping("transaction_date") == 0, "kind"
    )
    return (
        facts.withColumn("transaction_date", month_start("transaction_date"))
        .groupingSets(
            [kind_cols, recipient_cols, ["customer_id"]],
            *kind_cols,
            "destination_account_id",
            "customer_id",
        )
        .agg(
            _fact_count(facts).alias(_FACTS),
            _anomaly_count(facts).alias(_ANOMALIES),
            sum_amounts("amount").alias("amount"),
            sum_amounts("fee_amount").alias("fee_amount"),
            grain.otherwise("recipient").alias("per"),
        )
    )


def _fact_count(facts: DataFrame) -> Column:
    return F.sum(_FACTS) if _FACTS in facts.columns else F.count("*")


def _anomaly_count(facts: DataFrame) -> Column:
    return (
        F.sum(_ANOMALIES)
        if _ANOMALIES in facts.columns
        else F.count_if(is_fee_anomaly())
    )
