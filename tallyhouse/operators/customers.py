"""Customer activity, retention and duplicate detection. All inputs must have one version per key."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import coalesce_zero, sum_amounts
from tallyhouse.functions.payments import is_settled, is_type
from tallyhouse.functions.times import month_index, month_start
from tallyhouse.model.star import FACT_KEY
from tallyhouse.operators.combine import lookup_join, union_by_name
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.star import key_by_reference, with_owner

# Phone numbers with fewer digits are treated as placeholders.
MIN_PHONE_DIGITS = 7


def fact_with_customer(facts: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Enrich facts with customer name and age band, dropping unmatched rows. Facts must include ``account_type``."""
    fact_cols = (
        *FACT_KEY,
        "transaction_type",
        "status",
        "amount",
        "account_id",
        "account_type",
        "customer_id",
    )
    customer_lookup = dim_customer.select("customer_id", "full_name", "age_band")
    return lookup_join(
        facts.select(*fact_cols),
        customer_lookup,
        "customer_id",
        spread_by="transaction_id",
    )


def activity_summary(
    customers: DataFrame,
    accounts: DataFrame,
    cards: DataFrame,
    txns: DataFrame,
    purchase: DataFrame,
) -> DataFrame:
    """Summarise each customer's holdings, settled activity, last activity date and most frequent merchant category.

    Cards and transactions are pre-aggregated per account before the join to accounts.
    """
    activity = (
        txns.filter(is_settled())
        .join(
            key_by_reference("purchase", purchase, "merchant_category"),
            "reference_number",
            "left",
        )
        .groupBy(
            "account_id",
            F.when(is_type("PURCHASE"), F.col("merchant_category")).alias("category"),
        )
        .agg(
            F.count("*").alias("txn_count"),
            sum_amounts("amount").alias("total_amount"),
            F.max("transaction_date").alias("last_txn_at"),
        )
    )
    card_counts = cards.groupBy("account_id").agg(F.count("*").alias("cards"))
    holdings = accounts.selectExpr(
        "customer_id", "1 AS accounts", "balance AS total_balance"
    )

    additive_cols = ("accounts", "total_balance", "cards", "txn_count", "total_amount")
    agg_exprs = [
        *(F.sum(name).alias(name) for name in additive_cols),
        F.max("last_txn_at").alias("last_txn_at"),
    ]
    top_category = F.expr(
        "min_by(category, struct(-txn_count, category)) FILTER (WHERE category IS NOT NULL)"
    )
    summaries = (
        union_by_name(
            [with_owner(union_by_name([activity, card_counts]), accounts), holdings]
        )
        .groupBy("customer_id", "category")
        .agg(*agg_exprs)
        .groupBy("customer_id")
        .agg(top_category.alias("top_category"), *agg_exprs)
    )
    return customers.join(summaries, "customer_id", "left").select(
        "customer_id",
        F.zeroifnull("accounts").alias("accounts"),
        coalesce_zero("total_balance").alias("total_balance"),
        F.zeroifnull("cards").alias("cards"),
        F.zeroifnull("txn_count").alias("txn_count"),
        coalesce_zero("total_amount").alias("total_amount"),
        "last_txn_at",
        "top_category",
    )


def cohort_retention(
    customers: DataFrame, accounts: DataFrame, txns: DataFrame
) -> DataFrame:
    """Compute monthly retention by signup month, counting customers with a settled transaction as active."""
    cohorts = customers.select(
        "customer_id", month_start("created_at").alias("cohort_month")
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    account_cohorts = lookup_join(
        accounts.select("account_id", "customer_id"), cohorts, "customer_id"
    )
    active_months = txns.filter(is_settled()).select(
        "account_id", month_index("transaction_date").alias("month")
    )
    return (
        lookup_join(active_months.distinct(), account_cohorts, "account_id")
        .withColumn("months_since", F.col("month") - month_index("cohort_month"))
        .filter("months_since >= 0")
        .groupBy("cohort_month", "months_since")
        .agg(F.count_distinct("customer_id").alias("active_customers"))
        .join(cohort_sizes, "cohort_month")
        .withColumn("retention", F.expr("active_customers / cohort_size"))
    )


def duplicate_clusters(customers: DataFrame) -> DataFrame:
    """Cluster customer records that are transitively linked by a shared email or phone number.

    Emails are compared ignoring ASCII case, and phone numbers by their digits only. Customers
    sharing a contact are linked to the lowest customer ID rather than pairwise, so even a widely
    shared number adds only one edge per customer.
    """
    email = F.nullif(
        F.translate("email", string.ascii_uppercase, string.ascii_lowercase), F.lit("")
    )
    digits = F.regexp_replace("phone_number", "[^0-9]", "")
    phone = F.when(F.length(digits) >= MIN_PHONE_DIGITS, digits)
    contacts = customers.select(
        F.col("customer_id").alias("source"),
        F.posexplode(F.array(email, phone)).alias("kind", "contact"),
    ).filter("contact IS NOT NULL")
    contact_groups = contacts.groupBy("kind", "contact").agg(
        F.min("source").alias("target"), F.count("*").alias("holders")
    )
    clusters = connected_components(
        lookup_join(contacts, contact_groups.filter("holders > 1"), ["kind", "contact"])
    )
    return customers.join(
        clusters.withColumnRenamed("node", "customer_id"), "customer_id", "left"
    ).selectExpr(
        "customer_id",
        "coalesce(component, customer_id) AS cluster_id",
        "coalesce(size, 1) AS cluster_size",
    )
