"""Segment customers by clustering their mix of purchases, cash-outs and transfers."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.payments import is_settled, is_type
from tallyhouse.operators.star import with_owner
from tallyhouse.runtime.scratch import materialize, materialize_counted

SHARE_COLUMNS = {
    "purchase_share": "PURCHASE",
    "cashout_share": "CASHOUT",
    "transfer_share": "TRANSFER",
}

# The aggregated shares are repartitioned and sorted by value, so the fit does not depend on file layout.
COMBINATIONS_PER_TASK = 50_000
MAX_ITERATIONS = 100


def compute_spending_mix(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each customer's settled transaction count and the share of each type in ``SHARE_COLUMNS``."""
    account_counts = (
        txns.filter(is_settled())
        .groupBy("account_id")
        .agg(
            F.count("*").alias("txns"),
            *(
                F.count_if(is_type(txn_type)).alias(txn_type)
                for txn_type in SHARE_COLUMNS.values()
            ),
        )
    )
    share_exprs = (
        (F.sum(txn_type) / F.sum("txns")).alias(name)
        for name, txn_type in SHARE_COLUMNS.items()
    )
    return (
        with_owner(account_counts, accounts)
        .groupBy("customer_id")
        .agg(F.sum("txns").alias("txn_count"), *share_exprs)
    )


def segment_customers(
    txns: DataFrame, accounts: DataFrame, num_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Add each customer's k-means ``segment`` to the output of ``compute_spending_mix``.

    Customers are weighted equally. K-means runs on the distinct share combinations, weighted by
    customer count, which gives the same fit from fewer rows.
    """
    spending_mix = materialize(compute_spending_mix(txns, accounts))
    weighted_points, num_combinations = materialize_counted(
        spending_mix.groupBy(*SHARE_COLUMNS).count()
    )
    if num_combinations < 2:
        return spending_mix.withColumn("segment", F.lit(0))
    training_df = weighted_points.repartition(
        1 + num_combinations // COMBINATIONS_PER_TASK, *SHARE_COLUMNS
    ).sortWithinPartitions(*SHARE_COLUMNS)
    features = array_to_vector(F.array(*SHARE_COLUMNS))
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=MAX_ITERATIONS,
        weightCol="count",
        predictionCol="segment",
    )
    model = kmeans.fit(training_df.withColumn("features", features))
    return model.transform(spending_mix.withColumn("features", features)).drop(
        "features"
    )
