"""Customer-level views of the data."""

from __future__ import annotations

import string
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import customers, star
from tallyhouse.plans.common import (
    REPORTING_DATE,
    WITH_VERSIONS_SQL,
    dim_customer_sql,
    owned_facts,
)
from tallyhouse.sources.extract import Extract


def fact_with_customer(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return each current fact with its customer attributes, account type and amount."""
    extract = Extract(spark, folder)
    dim_customer_df = star.dim_customer(extract.current("customers"), as_of)
    return customers.fact_with_customer(
        owned_facts(extract, "account_type"), dim_customer_df
    )


FACT_WITH_CUSTOMER_SQL = f"""{WITH_VERSIONS_SQL}
SELECT transaction_date, transaction_id, transaction_type, status, amount, account_id, account_type,
    customer_id, full_name, age_band
FROM facts JOIN ({dim_customer_sql("current_customers")}) USING (customer_id)
"""


def customer_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize holdings, settled activity, recency and top merchant category in one row per customer."""
    extract = Extract(spark, folder)
    return customers.activity_summary(
        extract.current("customers"),
        extract.current("accounts"),
        extract.table("cards"),
        extract.current("txns"),
        extract.table("purchase"),
    )


_WITH_SETTLED_SQL = f"""{WITH_VERSIONS_SQL},
settled AS (
    SELECT t.*, customer_id FROM current_txns t JOIN current_accounts USING (account_id)
    WHERE t.status = 'SETTLED')"""

CUSTOMER_ACTIVITY_SUMMARY_SQL = f"""{_WITH_SETTLED_SQL},
held AS (SELECT customer_id, count(*) AS n, sum(balance) AS balance FROM current_accounts GROUP BY 1),
issued AS (SELECT customer_id, count(*) AS n FROM cards JOIN current_accounts USING (account_id) GROUP BY 1),
paid AS (
    SELECT customer_id, count(*) AS n, sum(amount) AS amount, max(transaction_date) AS last_txn_at
    FROM settled GROUP BY 1),
favourites AS (
    SELECT customer_id, merchant_category AS top_category
    FROM settled JOIN purchase ON purchase_id = reference_number WHERE transaction_type = 'PURCHASE' GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, merchant_category) = 1)
SELECT customer_id, coalesce(held.n, 0) AS accounts, coalesce(balance, 0)::DECIMAL(28, 2) AS total_balance,
    coalesce(issued.n, 0) AS cards, coalesce(paid.n, 0) AS txn_count,
    coalesce(amount, 0)::DECIMAL(28, 2) AS total_amount, last_txn_at, top_category
FROM current_customers LEFT JOIN held USING (customer_id) LEFT JOIN issued USING (customer_id)
LEFT JOIN paid USING (customer_id) LEFT JOIN favourites USING (customer_id)
"""


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly retention for each sign-up month cohort, based on settled transactions."""
    extract = Extract(spark, folder)
    return customers.cohort_retention(
        *map(extract.current, ("customers", "accounts", "txns"))
    )


CUSTOMER_COHORT_RETENTION_SQL = f"""{_WITH_SETTLED_SQL},
cohorts AS (
    SELECT customer_id, date_trunc('month', created_at)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM current_customers)
SELECT cohort_month, datediff('month', cohort_month, transaction_date)::INT AS months_since,
    count(DISTINCT customer_id) AS active_customers, cohort_size, active_customers / cohort_size AS retention
FROM cohorts JOIN settled USING (customer_id) WHERE months_since >= 0 GROUP BY 1, 2, 4
"""


def duplicate_customer_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers by shared email or phone number to find duplicates the unique email constraint misses."""
    return customers.duplicate_clusters(Extract(spark, folder).table("customers"))


DUPLICATE_CUSTOMER_CLUSTERS_SQL = rf"""
WITH RECURSIVE
contacts AS (
    SELECT customer_id,
        'email ' || translate(email, '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS contact
    FROM customers WHERE email != ''
    UNION ALL
    SELECT customer_id, regexp_replace(phone_number, '\D', '', 'g') AS contact
    FROM customers WHERE length(contact) >= 7),
labels(customer_id, cluster_id) USING KEY (customer_id) AS (
    SELECT customer_id, customer_id FROM customers
    UNION ALL
    SELECT c.customer_id, min(offered)
    FROM (SELECT contact, min(cluster_id) AS offered FROM labels JOIN contacts USING (customer_id) GROUP BY 1)
    JOIN contacts c USING (contact) JOIN recurring.labels known USING (customer_id)
    WHERE offered < known.cluster_id GROUP BY 1)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM labels
"""
