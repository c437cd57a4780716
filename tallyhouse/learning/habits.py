"""Score how anomalous each transaction is for its account, to prioritize a review queue.

An account's profile is estimated per transaction type and currency from its other transactions
(leave-one-out). Sparse profiles are smoothed towards the peer group: all accounts of the same type.
Each score component is a surprisal: the negative log-likelihood of one feature of the transaction.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.combine import lookup_join
from tallyhouse.operators.star import with_defaults, with_details
from tallyhouse.runtime.scratch import materialize

# Weight of the peer group prior, as an equivalent number of the account's own transactions.
PEER_WEIGHT = 5.0

# Floor on a feature value's frequency among peers, so that a data quirk alone cannot top the review queue.
MIN_PEER_SHARE = 0.01

HOURS_PER_PERIOD = 6

# Log amounts are modelled as a Student's t-distribution with these degrees of freedom and this minimum scale.
AMOUNT_DEGREES_OF_FREEDOM = 20.0
MIN_AMOUNT_SPREAD = 0.25

_PEER_GROUP_COLUMNS = ("account_type", "transaction_type", "currency_code")
_CATEGORICAL_FEATURES = ("hour", "channel", "payee")
_SUM_COLUMNS = ("rows", "sizes", "squares")


def score_txn_anomalies(
    txns: DataFrame, accounts: DataFrame, details: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each transaction's amount, hour, channel and payee surprisals, their sum, and the top contributor.

    Only above-average amounts count as anomalous. All statistics are sums that are partially
    aggregated before the shuffle, so high-volume accounts do not cause skew.
    """
    features_df = materialize(_build_features(txns, accounts, details))
    group_keys = ("account_id", *_PEER_GROUP_COLUMNS, *_CATEGORICAL_FEATURES)
    account_stats = materialize(
        features_df.groupBy(*group_keys).agg(
            F.count("*").alias("rows"),
            F.sum("size").alias("sizes"),
            F.expr("sum(size * size) AS squares"),
        )
    )
    peer_stats = account_stats.groupBy(
        *_PEER_GROUP_COLUMNS, *_CATEGORICAL_FEATURES
    ).agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
    profiles = lookup_join(
        _aggregate_feature_totals(
            account_stats, ("account_id", *_PEER_GROUP_COLUMNS), "own"
        ),
        _aggregate_feature_totals(peer_stats, _PEER_GROUP_COLUMNS, "peer"),
        [*_PEER_GROUP_COLUMNS, *_CATEGORICAL_FEATURES],
    )

    surprisals = {"amount": _amount_surprisal()} | {
        feature: _feature_surprisal(feature) for feature in _CATEGORICAL_FEATURES
    }
    score_columns = {name: f"{name}_surprise" for name in surprisals}
    top_contributor = F.greatest(
        *(
            F.expr(f"struct({score_columns[name]} AS surprise, '{name}' AS name)")
            for name in score_columns
        )
    )
    return (
        lookup_join(features_df, profiles, group_keys)
        .withColumns(
            {score_columns[name]: surprisal for name, surprisal in surprisals.items()}
        )
        .select(
            "transaction_id",
            "account_id",
            "amount",
            *score_columns.values(),
            sum(map(F.col, score_columns.values())).alias("score"),
            top_contributor["name"].alias("main_reason"),
        )
    )


def _build_features(
    txns: DataFrame, accounts: DataFrame, details: Mapping[str, DataFrame]
) -> DataFrame:
    """Return transactions with their log amount and categorical features.

    The payee feature is a frequency bucket: the floor of log2 of the account's number of payments to
    that payee. Transactions without a payee go in the highest bucket.
    """
    enriched_txns = with_defaults(with_details(txns, details)).selectExpr(
        "transaction_id",
        "account_id",
        "transaction_type",
        "currency_code",
        "amount",
        "log1p(abs(amount)) AS size",
        f"hour(transaction_date) DIV {HOURS_PER_PERIOD} AS hour",
        "cashout_channel || transfer_method || merchant_country AS channel",
        "merchant_name || destination_account_id || cashout_location AS paid_to",
    )
    enriched_txns = materialize(enriched_txns)
    frequency_bucket_sql = "IF(paid_to = '', 64, floor(log2(count(*))))"
    payees = enriched_txns.groupBy("account_id", "paid_to").agg(
        F.expr(f"{frequency_bucket_sql} AS payee")
    )
    payees_with_account_type = lookup_join(
        payees, accounts.select("account_id", "account_type"), "account_id", "left"
    )
    return lookup_join(
        enriched_txns,
        payees_with_account_type.fillna("", "account_type"),
        ["account_id", "paid_to"],
    ).drop("paid_to")


def _aggregate_feature_totals(
    stats_df: DataFrame, group_keys: Sequence[str], prefix: str
) -> DataFrame:
    """For each feature combination, return its group's totals and the group's row count for each feature value.

    The payee count is cumulative over the same and lower frequency buckets. A rare payee is therefore
    anomalous for an account with a few regular payees, but not for one that mostly has one-off payees.

    Each group has one row per feature combination, not per transaction, so the window partitions stay small.
    """
    group_window = Window.partitionBy(*group_keys)
    feature_windows = {
        feature: Window.partitionBy(*group_keys, feature)
        for feature in _CATEGORICAL_FEATURES
    } | {"payee": group_window.orderBy("payee")}
    return stats_df.select(
        *group_keys,
        *_CATEGORICAL_FEATURES,
        *(
            F.sum(name).over(group_window).alias(f"{prefix}_{name}")
            for name in _SUM_COLUMNS
        ),
        *(
            F.sum("rows").over(feature_windows[feature]).alias(f"{prefix}_{feature}")
            for feature in _CATEGORICAL_FEATURES
        ),
    )


def _smoothed_mean(
    stat_name: str, current_value: Column | float, min_peer_mean: float = 0.0
) -> Column:
    """Return the account's leave-one-out mean of a statistic, shrunk towards the peer group mean."""
    peer_mean = F.greatest(
        F.col(f"peer_{stat_name}") / F.col("peer_rows"), F.lit(min_peer_mean)
    )
    return (F.col(f"own_{stat_name}") - current_value + PEER_WEIGHT * peer_mean) / (
        F.col("own_rows") - 1 + PEER_WEIGHT
    )


def _feature_surprisal(feature: str) -> Column:
    return F.log(1 / _smoothed_mean(feature, 1.0, MIN_PEER_SHARE))


def _amount_surprisal() -> Column:
    log_amount = F.col("size")
    mean = _smoothed_mean("sizes", log_amount)
    variance = F.greatest(
        _smoothed_mean("squares", log_amount * log_amount) - mean * mean,
        F.lit(MIN_AMOUNT_SPREAD**2),
    )
    excess = F.greatest(log_amount - mean, F.lit(0.0))
    return (
        (AMOUNT_DEGREES_OF_FREEDOM + 1)
        / 2
        * F.log1p(excess * excess / variance / AMOUNT_DEGREES_OF_FREEDOM)
    )
