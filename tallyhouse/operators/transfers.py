"""Account-to-account transfer analyses. Only settled transfers count, and the sender is the transaction's account."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import TOTAL_TYPE, sum_amounts
from tallyhouse.functions.payments import is_settled
from tallyhouse.functions.times import micros_between, month_start
from tallyhouse.operators import graph
from tallyhouse.operators.combine import lookup_join
from tallyhouse.operators.ordered import with_row_number, with_running_sum
from tallyhouse.operators.star import key_by_reference


def settled_transfers(txns: DataFrame, transfers: DataFrame) -> DataFrame:
    """Join settled TRANSFER transactions to their details. A non-null ``settled_at`` does not imply settlement."""
    details = key_by_reference(
        "transfers",
        transfers,
        "destination_account_id",
        "transfer_method",
        "settled_at",
    )
    return txns.filter(is_settled("TRANSFER")).join(details, "reference_number")


def transfer_links(txns: DataFrame, transfers: DataFrame) -> DataFrame:
    """Return settled transfers as graph edges from ``source`` to ``target``, excluding self-loops."""
    column_mapping = {"account_id": "source", "destination_account_id": "target"}
    return (
        settled_transfers(txns, transfers)
        .withColumnsRenamed(column_mapping)
        .filter("source != target")
    )


def inflow_ranking(facts: DataFrame) -> DataFrame:
    """Rank receiving accounts by total received, highest first, with transfer and distinct sender counts."""
    inflows = (
        facts.filter(is_settled("TRANSFER"))
        .groupBy("destination_account_id")
        .agg(
            F.count("*").alias("transfers_received"),
            F.count_distinct("account_id").alias("senders"),
            sum_amounts("amount").alias("total_received"),
        )
    )
    order_cols = [F.desc("total_received"), "destination_account_id"]
    return with_row_number(inflows, [], order_cols, "position").orderBy("position")


def pair_netting(edges: DataFrame) -> DataFrame:
    """Sum transfers in each direction per account pair, month and currency, with the net sent by the smaller id."""
    is_a_to_b = F.col("source") < F.col("target")
    return (
        edges.groupBy(
            month_start("transaction_date").alias("month"),
            "currency_code",
            F.least("source", "target").alias("account_a"),
            F.greatest("source", "target").alias("account_b"),
        )
        .agg(
            F.count("*").alias("transfers"),
            sum_amounts(F.when(is_a_to_b, F.col("amount"))).alias("a_to_b"),
            sum_amounts(F.when(~is_a_to_b, F.col("amount"))).alias("b_to_a"),
        )
        .withColumn("net_amount", F.expr("a_to_b - b_to_a").cast(TOTAL_TYPE))
    )


def settlement_delay(settled_df: DataFrame) -> DataFrame:
    """Compute the exact median, 95th percentile and maximum settlement delay per method and month.

    Negative delays are counted separately. Spark's exact percentiles hold a whole group in one task's
    memory, so this builds a histogram of delays and finds each rank with a distributed running count.
    """
    group_cols = ["transfer_method", "month"]
    delay = micros_between(F.col("transaction_date"), F.col("settled_at"))
    histogram = settled_df.groupBy(
        "transfer_method",
        month_start("transaction_date").alias("month"),
        F.when(delay >= 0, delay).alias("delay"),
    ).agg(F.count("*").alias("times"))
    valid_count = F.when(F.col("delay").isNotNull(), F.col("times"))
    cumulative = with_running_sum(
        histogram, group_cols, ["delay"], "up_to", valid_count, group_total="measured"
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("up_to") * 100 >= F.col("measured") * percent, F.col("delay"))
        )

    return cumulative.groupBy(*group_cols).agg(
        F.sum("times").alias("transfers"),
        F.expr("sum(IF(delay IS NULL, times, 0)) AS negative_delays"),
        percentile(50).alias("median_us"),
        percentile(95).alias("p95_us"),
        F.max("delay").alias("max_us"),
    )


def components(edges: DataFrame) -> DataFrame:
    """Return each account's connected component in the transfer graph, with the component's size and total amount."""
    members = graph.connected_components(edges)
    sent_totals = edges.groupBy(F.col("source").alias("node")).agg(
        sum_amounts("amount").alias("sent")
    )
    component_totals = (
        members.join(sent_totals, "node")
        .groupBy("component")
        .agg(sum_amounts("sent").alias("component_amount"))
    )
    return lookup_join(members, component_totals, "component").selectExpr(
        "node AS account_id",
        "component AS component_id",
        "size AS component_size",
        "component_amount",
    )


def importance(edges: DataFrame) -> DataFrame:
    """Compute each account's PageRank in the transfer graph, which also reflects transfers to its senders."""
    return graph.page_rank(edges).withColumnRenamed("node", "account_id")


def downstream_accounts(edges: DataFrame, seed_accounts: DataFrame) -> DataFrame:
    """Return the seed accounts and all accounts reachable from them, with the hop count and nearest origin."""
    reachable = graph.reachable_nodes(
        edges, seed_accounts.selectExpr("account_id AS node")
    )
    return reachable.selectExpr("node AS account_id", "hops", "origin AS origin_id")
