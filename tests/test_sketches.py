"""Tests that estimates stay within their error bounds on inputs that exceed sketch capacity."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.operators import sketches
from tallyhouse.plans import estimates
from tallyhouse.plans.common import MONTH_SQL, WITH_VERSIONS_SQL
from tests.building import create_df, txn
from tests.comparing import connect, collect_sorted


@pytest.fixture(scope="module")
def sample(data_dir):
    return str(data_dir / "sf0.1")


def test_active_customers_per_month_and_quarter(spark, sample):
    exact = connect(sample).sql(
        f"""{WITH_VERSIONS_SQL}, dated AS (SELECT {MONTH_SQL}, customer_id FROM facts)
        SELECT month, count(*), count(DISTINCT customer_id), (
            SELECT count(DISTINCT customer_id) FROM dated e WHERE datediff('month', e.month, d.month) BETWEEN 0 AND 2)
        FROM dated d GROUP BY month ORDER BY month"""
    )
    estimated = collect_sorted(estimates.active_customers_approx(spark, sample))
    for actual, expected in zip(estimated, exact.fetchall(), strict=True):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.03, abs=2)


def test_rolling_quarter_spans_three_calendar_months_including_empty_ones(spark):
    facts_df = spark.range(300_000).selectExpr(
        "string(id % 200000) AS customer_id",
        "make_date(2025, array(1, 2, 4)[int(id / 100000)], 9) AS transaction_date",
    )
    estimated = collect_sorted(
        sketches.active_customers(sketches.monthly_customer_sketches(facts_df))
    )
    assert [row[:2] for row in estimated] == [
        (date(2025, month, 1), 100_000) for month in (1, 2, 4)
    ]
    assert [row[3] for row in estimated] == pytest.approx(
        [100_000, 200_000, 200_000], rel=0.03
    )


def test_quantiles_are_input_values_within_rank_tolerance(spark, sample):
    amounts = defaultdict(list)
    settled_sql = "SELECT transaction_type, currency_code, amount FROM current_txns WHERE status = 'SETTLED' ORDER BY 3"
    for *group, amount in (
        connect(sample).sql(f"{WITH_VERSIONS_SQL} {settled_sql}").fetchall()
    ):
        amounts[tuple(group)].append(amount)
    estimated = collect_sorted(estimates.amount_quantiles_approx(spark, sample))
    assert len(estimated) == 3 * len(amounts)
    for *group, percentile, count, amount in estimated:
        sorted_amounts = amounts[tuple(group)]
        min_rank = bisect_left(sorted_amounts, amount) + 1
        max_rank = bisect_right(sorted_amounts, amount)
        tolerance = 0.001 * count + 1
        assert count == len(sorted_amounts) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_quantiles_preserve_decimal_precision(spark):
    amount = Decimal("9999999999999999.97")
    assert (
        collect_sorted(
            sketches.amount_quantiles(create_df(spark, "txns", [txn(amount=amount)])),
            "amount",
        )
        == [(amount,)] * 3
    )


def test_heavy_hitters_are_detected_in_high_cardinality_column(spark):
    df = spark.range(400_000).selectExpr(
        """CASE WHEN id % 2 = 0 THEN NULL WHEN id % 6 = 1 THEN 'a third' WHEN id % 396 = 3 THEN 'just above'
            WHEN id % 504 = 5 THEN 'below' ELSE string(id) END AS key"""
    )
    heavy_hitters = {
        row.value: row
        for row in sketches.heavy_hitters({"rows": df}, ["rows.key"]).collect()
    }
    assert {row.total_rows for row in heavy_hitters.values()} == {200_000}
    assert {
        value: row.estimated_rows for value, row in heavy_hitters.items()
    } == pytest.approx({"a third": 66_667, "just above": 1011}, abs=200)


def test_sample_heavy_hitters_are_within_error_bounds(spark, sample):
    heavy_hitters = estimates.busiest_keys_approx(spark, sample).collect()
    for name in estimates.TRAFFIC_KEYS:
        table, column = name.split(".")
        exact = dict(
            connect(sample)
            .sql(f"SELECT {column}, count({column}) FROM {table} GROUP BY 1")
            .fetchall()
        )
        total_rows = sum(exact.values())
        estimated = {
            row.value: row.estimated_rows
            for row in heavy_hitters
            if row.column_name == name
        }
        assert {
            value for value in exact if exact[value] > 0.005 * total_rows
        } <= estimated.keys()
        assert all(exact[value] >= 0.004 * total_rows for value in estimated)
        assert estimated == pytest.approx(
            {value: exact[value] for value in estimated}, abs=0.001 * total_rows
        )
