"""Tests that range-partitioned window operators match native windows, even when a group spans many partitions."""

import random

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.ordered import (
    with_previous,
    with_row_number,
    with_running_sum,
)
from tallyhouse.plans.catalog import QUERIES
from tallyhouse.runtime.session import create_small_df
from tests.awkward import generate_edge_case_tables
from tests.comparing import assert_matches_sql, collect_sorted

pytestmark = pytest.mark.usefixtures("many_partitions")

GROUP_WINDOW_SQL = "PARTITION BY key ORDER BY step"
PRECEDING_ROWS_SQL = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame with one hot key, a null key and long runs of null values."""
    rng = random.Random(0)
    keys = ["busy"] * 14 + ["a", "c", "z", None]
    steps = rng.sample(range(600), 600)
    values = [
        (rng.choice(keys), step, None if 100 < step < 450 else rng.randrange(-9, 9))
        for step in steps
    ]
    return create_small_df(spark, values, "key string, step int, value int")


def test_running_sum_and_group_total(rows):
    expected_df = rows.selectExpr(
        "*",
        f"zeroifnull(sum(value) OVER ({GROUP_WINDOW_SQL}))",
        "sum(value) OVER (PARTITION BY key)",
    )
    assert collect_sorted(
        with_running_sum(rows, ["key"], ["step"], "running", F.col("value"), "whole")
    ) == collect_sorted(expected_df)


def test_previous_value_is_forward_filled_across_all_null_partitions(rows):
    expected_df = rows.selectExpr(
        "*", f"last(value) IGNORE NULLS OVER ({GROUP_WINDOW_SQL} {PRECEDING_ROWS_SQL})"
    )
    assert collect_sorted(
        with_previous(rows, ["key"], ["step"], "previous", F.col("value"))
    ) == collect_sorted(expected_df)


def test_row_number_is_global_without_group_keys(rows):
    numbered_df = with_row_number(rows, [], [F.desc("step")], "position")
    assert collect_sorted(numbered_df, "position", "step") == [
        (n + 1, 599 - n) for n in range(600)
    ]


def test_hot_key_is_distributed_across_tasks(rows):
    numbered_df = with_row_number(rows, ["key"], ["step"], "position").withColumn(
        "task", F.spark_partition_id()
    )
    assert len({row.task for row in numbered_df.collect() if row.key == "busy"}) >= 3


@pytest.mark.parametrize(
    "name",
    [
        "account_ledger",
        "duplicate_charges",
        "inactive_account_txns",
        "status_transitions",
        "transfer_settlement_delay",
    ],
)
def test_window_queries_match_sql_across_partitions(spark, make_extract, name):
    folder = make_extract(**generate_edge_case_tables(seed=2)).folder
    assert (
        assert_matches_sql(QUERIES[name].run(spark, folder), QUERIES[name].sql, folder)
        > 0
    )
