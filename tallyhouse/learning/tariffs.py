"""Estimate each cash-out channel's tariff from the fees charged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.combine import lookup_join
from tallyhouse.runtime.scratch import materialize


def fit_channel_tariffs(cashout: DataFrame) -> DataFrame:
    """Fit ``fee = base_fee + fee_rate * amount`` per channel by least squares.

    Waived fees, fees above the amount and fees in another currency are excluded because they do not
    reflect the tariff. Channels with fewer than two distinct amounts cannot be fitted and are dropped.
    """
    return (
        cashout.filter(
            "fee_amount > 0 AND fee_amount <= cashout_amount AND fee_currency = cashout_currency"
        )
        .groupBy("cashout_channel")
        .agg(
            F.regr_intercept("fee_amount", "cashout_amount").alias("base_fee"),
            F.regr_slope("fee_amount", "cashout_amount").alias("fee_rate"),
            (F.min("cashout_amount") < F.max("cashout_amount")).alias("has_line"),
        )
        .filter("has_line")
        .drop("has_line")
    )


def compare_fees_to_tariff(cashout: DataFrame) -> DataFrame:
    """Return each cash-out with its channel's tariff, the expected fee, and the ratio of charged to expected fee."""
    return (
        lookup_join(
            cashout,
            materialize(fit_channel_tariffs(cashout)),
            "cashout_channel",
            "left",
        )
        .withColumn("expected_fee", F.expr("base_fee + fee_rate * cashout_amount"))
        .withColumn(
            "fee_ratio", F.expr("IF(expected_fee > 0, fee_amount / expected_fee, NULL)")
        )
        .select(
            "cashout_id",
            "cashout_channel",
            "fee_amount",
            "base_fee",
            "fee_rate",
            "expected_fee",
            "fee_ratio",
        )
    )
