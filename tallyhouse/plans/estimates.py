"""Approximate and ML-based queries. Most are tested against error bounds instead of reference SQL."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import time_literal
from tallyhouse.jobs.reporting import export_report
from tallyhouse.learning import failures, forecast, habits, segments, tariffs
from tallyhouse.model.operational import DETAIL_TYPES
from tallyhouse.operators import merchants, sketches
from tallyhouse.plans.common import owned_facts
from tallyhouse.runtime.scratch import scratch_folder
from tallyhouse.sources.extract import Extract

# Key columns that are prone to skew.
TRAFFIC_KEYS = (
    "txns.account_id",
    "txns.card_id",
    "transfers.destination_account_id",
    "purchase.merchant_name",
)


def active_customers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate active customers per month and trailing quarter from stored monthly sketches."""
    monthly_sketches_df = sketches.monthly_customer_sketches(
        owned_facts(Extract(spark, folder))
    )
    return sketches.active_customers(
        export_report(monthly_sketches_df, scratch_folder(spark, "sketches"))
    )


def amount_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper quantiles of settled amounts per type and currency, since the mean hides skew."""
    return sketches.amount_quantiles(Extract(spark, folder).current("txns"))


def busiest_keys_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters: accounts, cards, recipients and merchants with more than 0.5% of their table's rows."""
    return sketches.heavy_hitters(
        Extract(spark, folder).tables("txns", "transfers", "purchase"), TRAFFIC_KEYS
    )


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers into four segments by their mix of purchases, cash-outs and transfers."""
    extract = Extract(spark, folder)
    return segments.segment_customers(extract.table("txns"), extract.table("accounts"))


def txn_failure_scores(
    spark: SparkSession, folder: str, cut_off: datetime = datetime(2026, 1, 1)
) -> DataFrame:
    """Train a failure model on transactions before ``cut_off`` and score those at or after it."""
    extract = Extract(spark, folder)
    txns_df = extract.table("txns")
    lookup_tables = extract.tables("purchase", "cashout", "cards")
    is_train = F.col("transaction_date") < time_literal(cut_off)
    model_path = scratch_folder(spark, "model")
    failures.train_failure_model(
        failures.build_failure_features(txns_df.filter(is_train), **lookup_tables),
        model_path,
    )
    return failures.predict_failures(
        failures.build_failure_features(txns_df.filter(~is_train), **lookup_tables),
        model_path,
    )


def cashout_fee_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear fee model per cash-out channel and compare each actual fee to the expected fee."""
    return tariffs.compare_fees_to_tariff(Extract(spark, folder).table("cashout"))


CASHOUT_FEE_MODEL_SQL = """
WITH tariffs AS (
    SELECT cashout_channel, regr_intercept(fee_amount, cashout_amount) AS base_fee,
        regr_slope(fee_amount, cashout_amount) AS fee_rate
    FROM cashout WHERE fee_amount > 0 AND fee_amount <= cashout_amount AND fee_currency = cashout_currency
    GROUP BY 1 HAVING count(DISTINCT cashout_amount) > 1)
SELECT cashout_id, cashout_channel, fee_amount, base_fee, fee_rate,
    base_fee + fee_rate * cashout_amount AS expected_fee,
    if(expected_fee > 0, fee_amount / expected_fee, NULL) AS fee_ratio
FROM cashout LEFT JOIN tariffs USING (cashout_channel)
"""


def daily_volume_forecast(
    spark: SparkSession, folder: str, first_day: date = date(2026, 5, 1)
) -> DataFrame:
    """Forecast daily transaction counts per type for four weeks from ``first_day``, alongside actuals."""
    return forecast.forecast_daily_volume(
        Extract(spark, folder).table("txns"), first_day
    )


def unusual_txn_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each transaction for anomalies in amount, hour, channel and payee against its account's baseline."""
    extract = Extract(spark, folder)
    return habits.score_txn_anomalies(
        extract.current("txns"),
        extract.table("accounts"),
        extract.tables(*DETAIL_TYPES),
    )


def merchant_name_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Map each merchant name variant to its canonical merchant."""
    return merchants.resolve_merchant_names(Extract(spark, folder).table("purchase"))
