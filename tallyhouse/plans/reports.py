"""Standard reports and additional aggregations over the current facts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import activity, reports, star
from tallyhouse.plans.common import (
    MONTH_SQL,
    REPORTING_DATE,
    WITH_VERSIONS_SQL,
    age_band_sql,
    current_facts,
    owned_facts,
)
from tallyhouse.sources.extract import Extract


def monthly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Count and sum settled transactions by month and type, excluding those that were later reversed."""
    return reports.monthly_volume(current_facts(Extract(spark, folder)))


MONTHLY_VOLUME_SQL = f"""{WITH_VERSIONS_SQL}
SELECT {MONTH_SQL}, transaction_type, count(*) AS txn_count, sum(amount)::DECIMAL(28, 2) AS total_amount
FROM facts WHERE status = 'SETTLED' GROUP BY ALL ORDER BY ALL
"""


def merchant_category_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Return settled purchase count, spend and average ticket size per merchant category, highest spend first."""
    return reports.merchant_category_spend(
        current_facts(Extract(spark, folder), "purchase")
    )


MERCHANT_CATEGORY_SPEND_SQL = f"""{WITH_VERSIONS_SQL}
SELECT merchant_category, count(*) AS purchases, sum(amount)::DECIMAL(28, 2) AS total_spend,
    ((((total_spend * 200)::HUGEINT + purchases) // (2 * purchases)) * 0.01)::DECIMAL(18, 2) AS avg_ticket
FROM wide_facts WHERE (status, transaction_type) = ('SETTLED', 'PURCHASE') GROUP BY 1 ORDER BY 3 DESC, 1
"""


def cashout_fee_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return fee revenue per cash-out channel, highest first, with a count of fees exceeding the cash-out amount."""
    return reports.cashout_fee_revenue(current_facts(Extract(spark, folder), "cashout"))


CASHOUT_FEE_REVENUE_SQL = f"""{WITH_VERSIONS_SQL}
SELECT cashout_channel, count(*) AS cashouts, sum(fee_amount)::DECIMAL(28, 2) AS fee_revenue,
    count(*) FILTER (fee_amount > amount) AS anomalies_fee_gt_amount
FROM wide_facts WHERE transaction_type = 'CASHOUT' GROUP BY 1 ORDER BY 3 DESC, 1
"""


def top_transfer_recipients(
    spark: SparkSession, folder: str, top: int = 10
) -> DataFrame:
    """Return the top accounts by total amount received in settled transfers."""
    return reports.top_transfer_recipients(
        current_facts(Extract(spark, folder), "transfers"), top
    )


TOP_TRANSFER_RECIPIENTS_SQL = f"""{WITH_VERSIONS_SQL}
SELECT destination_account_id, count(*) AS transfers_received, sum(amount)::DECIMAL(28, 2) AS total_received
FROM wide_facts WHERE (status, transaction_type) = ('SETTLED', 'TRANSFER')
GROUP BY 1 ORDER BY 3 DESC, 1 LIMIT 10
"""


def age_band_activity(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return active customers, transaction count and total amount by the current account owner's age band."""
    extract = Extract(spark, folder)
    return reports.age_band_activity(
        owned_facts(extract), star.dim_customer(extract.current("customers"), as_of)
    )


AGE_BAND_ACTIVITY_SQL = f"""{WITH_VERSIONS_SQL}
SELECT {age_band_sql()} AS age_band, count(DISTINCT customer_id) AS active_customers,
    count(*) AS transactions, sum(amount)::DECIMAL(28, 2) AS total_amount
FROM facts JOIN current_customers USING (customer_id) GROUP BY 1 ORDER BY 1
"""


def account_type_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up settled activity by currency, account type and transaction type, with subtotals within each currency."""
    return activity.account_type_activity(
        owned_facts(Extract(spark, folder), "account_type")
    )


ACCOUNT_TYPE_ACTIVITY_SQL = f"""{WITH_VERSIONS_SQL}
SELECT level, currency_code, if(level > 1, account_type, '') AS account_type,
    if(level > 2, transaction_type, '') AS transaction_type, count(*) AS txn_count,
    count(DISTINCT account_id) AS active_accounts, sum(amount)::DECIMAL(28, 2) AS total_amount
FROM (SELECT *, unnest([1, 2, 3]) AS level FROM facts WHERE status = 'SETTLED') GROUP BY 1, 2, 3, 4
"""


def top_merchants_by_category(
    spark: SparkSession, folder: str, top: int = 5
) -> DataFrame:
    """Return the top merchants by settled spend for each category and month."""
    extract = Extract(spark, folder)
    return activity.top_merchants_by_category(
        extract.current("txns"), extract.table("purchase"), top
    )


TOP_MERCHANTS_BY_CATEGORY_SQL = f"""{WITH_VERSIONS_SQL},
spend AS (
    SELECT {MONTH_SQL}, merchant_category, merchant_name, count(*) AS purchases,
        sum(amount)::DECIMAL(28, 2) AS total_spend
    FROM current_txns JOIN purchase ON purchase_id = reference_number
    WHERE (status, transaction_type) = ('SETTLED', 'PURCHASE') GROUP BY ALL)
SELECT month, merchant_category,
    row_number() OVER (category ORDER BY total_spend DESC, merchant_name)::INT AS position,
    merchant_name, purchases, total_spend, (sum(total_spend) OVER category)::DECIMAL(28, 2) AS category_spend
FROM spend WINDOW category AS (PARTITION BY month, merchant_category) QUALIFY position <= 5
"""


def daily_volume_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily settled volume per type, with a rolling 7-day total and the amount from 7 days earlier."""
    return activity.daily_volume_trend(Extract(spark, folder).current("txns"))


DAILY_VOLUME_TREND_SQL = f"""{WITH_VERSIONS_SQL},
days AS (
    SELECT transaction_type, transaction_date::DATE AS day, count(*) AS txn_count,
        sum(amount)::DECIMAL(28, 2) AS total_amount
    FROM current_txns WHERE status = 'SETTLED' GROUP BY ALL)
SELECT d.*, sum(if(d.day - e.day < 7, e.total_amount, 0))::DECIMAL(28, 2) AS amount_7d,
    sum(if(d.day - e.day = 7, e.total_amount, 0))::DECIMAL(28, 2) AS amount_week_ago
FROM days d JOIN days e ON e.transaction_type = d.transaction_type AND d.day - e.day BETWEEN 0 AND 7
GROUP BY ALL
"""
