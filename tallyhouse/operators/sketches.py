"""Approximate aggregations using bounded-size sketches. Each task shuffles one sketch per group, not raw values.

A large table has too many tasks for a single task to merge all their sketches. They are
therefore merged in two stages: first within each salt bucket (``lane``), then across buckets.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import from_cents, to_cents
from tallyhouse.functions.payments import is_settled
from tallyhouse.functions.times import month_start
from tallyhouse.operators.combine import union_by_name

NUM_SALT_BUCKETS = 256

# 2^15 HyperLogLog registers: a standard error of 0.6%.
DISTINCT_PRECISION = 15

# KLL sketch size: with 99% confidence, the rank error is below 0.02% of the row count.
QUANTILE_PRECISION = 16_384

# Number of counters in a frequent-items sketch: the count error is below 0.03% of the row count.
FREQUENT_COUNTERS = 10_000


def monthly_customer_sketches(facts: DataFrame) -> DataFrame:
    """Return the fact count and a mergeable HyperLogLog sketch of ``customers`` per month."""
    return (
        _with_salt(facts)
        .groupBy(month_start("transaction_date").alias("month"), "lane")
        .agg(
            F.count("*").alias("txns"),
            F.hll_sketch_agg("customer_id", DISTINCT_PRECISION).alias("sketch"),
        )
        .groupBy("month")
        .agg(
            F.sum("txns").alias("txn_count"),
            F.hll_union_agg("sketch").alias("customers"),
        )
    )


def active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and trailing three-month active customers using only the sketches."""
    is_same_month = F.col("months_later") == 0
    return (
        sketches.withColumn("months_later", F.explode(F.lit([0, 1, 2])))
        .groupBy(F.add_months("month", "months_later").alias("month"))
        .agg(
            F.sum(F.when(is_same_month, F.col("txn_count"))).alias("txn_count"),
            F.max(F.when(is_same_month, F.hll_sketch_estimate("customers"))).alias(
                "active_customers"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "active_customers_3m"
            ),
        )
        .filter("txn_count IS NOT NULL")
    )


def amount_quantiles(
    txns: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of settled amounts per type and currency. Each result is an amount present in the data.

    The sketch stores integer cents. ``percentile_approx`` would convert amounts to doubles,
    losing precision beyond 15 digits.
    """
    group_cols = ("transaction_type", "currency_code")
    sketch = F.kll_sketch_agg_bigint(to_cents(F.col("amount")), QUANTILE_PRECISION)
    quantile_cents = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit([percent / 100 for percent in percentiles])
    )
    return (
        _with_salt(txns.filter(is_settled()))
        .groupBy(*group_cols, "lane")
        .agg(F.count("*").alias("txns"), sketch.alias("sketch"))
        .groupBy(*group_cols)
        .agg(
            F.sum("txns").alias("txn_count"),
            F.kll_merge_agg_bigint("sketch", QUANTILE_PRECISION).alias("sketch"),
        )
        .select(
            "*",
            F.explode(
                F.map_from_arrays(F.lit(list(percentiles)), quantile_cents)
            ).alias("percentile", "cents"),
        )
        .select(
            *group_cols,
            "percentile",
            "txn_count",
            from_cents(F.col("cents")).alias("amount"),
        )
    )


def heavy_hitters(
    tables: Mapping[str, DataFrame], columns: Sequence[str], min_share: float = 0.005
) -> DataFrame:
    """Find values that occur in more than ``min_share`` of the non-null rows, for each ``table.column`` in ``columns``.

    The threshold is set 10% below ``min_share``, so that estimation error cannot cause false negatives.
    """
    threshold = 0.9 * min_share
    max_candidates = math.ceil(1 / threshold)
    num_counters = max(FREQUENT_COUNTERS, 40 * max_candidates)

    def build_sketches(qualified_name: str) -> DataFrame:
        table, column = qualified_name.split(".")
        return (
            _with_salt(tables[table].select(column).dropna())
            .groupBy("lane")
            .agg(
                F.count("*").alias("rows"),
                F.expr(f"approx_top_k_accumulate({column}, {num_counters}) AS sketch"),
            )
            .withColumn("column_name", F.lit(qualified_name))
        )

    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {2 * max_candidates}) AS busiest"
    return (
        union_by_name(map(build_sketches, columns))
        .groupBy("column_name")
        .agg(F.sum("rows").alias("total_rows"), F.expr(top_k_expr))
        .selectExpr(
            "column_name", "total_rows", "inline(busiest) AS (value, estimated_rows)"
        )
        .filter(F.col("estimated_rows") > F.col("total_rows") * threshold)
        .select("column_name", "value", "total_rows", "estimated_rows")
    )


def _with_salt(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "lane", F.pmod(F.spark_partition_id(), F.lit(NUM_SALT_BUCKETS))
    )
