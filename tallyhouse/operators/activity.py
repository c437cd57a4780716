"""Settled transaction aggregates by account type, merchant and day. Inputs must be deduplicated by key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import coalesce_zero, sum_amounts
from tallyhouse.functions.payments import is_settled
from tallyhouse.functions.times import month_start
from tallyhouse.operators.star import key_by_reference

DAYS_PER_WEEK = 7


def account_type_activity(facts: DataFrame) -> DataFrame:
    """Roll up settled facts by currency (level 1), ``account_type`` (2) and transaction type (3).

    The grand total is omitted because it would sum across currencies.
    """
    rollup_cols = ("currency_code", "account_type", "transaction_type")
    return (
        facts.filter(is_settled())
        .groupBy(*rollup_cols, "account_id")
        .agg(F.count("*").alias("txns"), sum_amounts("amount").alias("amount"))
        .groupingSets([rollup_cols[:1], rollup_cols[:2], rollup_cols], *rollup_cols)
        .agg(
            (len(rollup_cols) - F.bit_count(F.grouping_id())).alias("level"),
            F.sum("txns").alias("txn_count"),
            F.count_distinct("account_id").alias("active_accounts"),
            sum_amounts("amount").alias("total_amount"),
        )
        .select("level", *rollup_cols, "txn_count", "active_accounts", "total_amount")
        .fillna("")
    )


def top_merchants_by_category(
    txns: DataFrame, purchase: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the top merchants by settled spend per month and category, along with the category total.

    The total is ranked as an extra row ahead of the merchants. This lets each task keep only its top
    rows per category before the shuffle, so no task needs every merchant in a category.
    """
    category_cols = ("month", "merchant_category")
    merchant_cols = (*category_cols, "merchant_name")
    category_window = Window.partitionBy(*category_cols)
    rank_window = category_window.orderBy(
        F.desc("is_total"), F.desc("total_spend"), "merchant_name"
    )
    return (
        txns.filter(is_settled("PURCHASE"))
        .join(
            key_by_reference(
                "purchase", purchase, "merchant_category", "merchant_name"
            ),
            "reference_number",
        )
        .withColumn("month", month_start("transaction_date"))
        .groupingSets([category_cols, merchant_cols], *merchant_cols)
        .agg(
            F.grouping("merchant_name").alias("is_total"),
            F.count("*").alias("purchases"),
            sum_amounts("amount").alias("total_spend"),
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n + 1)
        .withColumn("category_spend", F.first("total_spend").over(rank_window))
        .filter("is_total = 0")
        .selectExpr(
            *category_cols,
            "place - 1 AS position",
            "merchant_name",
            "purchases",
            "total_spend",
            "category_spend",
        )
    )


def daily_volume_trend(txns: DataFrame) -> DataFrame:
    """Return daily settled count and amount per type, with the 7-day rolling sum and the amount a week earlier."""
    day_window = Window.partitionBy("transaction_type").orderBy(F.unix_date("day"))
    amount_sum = F.sum("total_amount")
    return (
        txns.filter(is_settled())
        .groupBy(
            "transaction_type", F.col("transaction_date").cast("date").alias("day")
        )
        .agg(
            F.count("*").alias("txn_count"), sum_amounts("amount").alias("total_amount")
        )
        .withColumns(
            {
                "amount_7d": coalesce_zero(
                    amount_sum.over(day_window.rangeBetween(1 - DAYS_PER_WEEK, 0))
                ),
                "amount_week_ago": coalesce_zero(
                    amount_sum.over(
                        day_window.rangeBetween(-DAYS_PER_WEEK, -DAYS_PER_WEEK)
                    )
                ),
            }
        )
    )
