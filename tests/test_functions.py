"""Edge case tests for column expressions."""

from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.functions.money import from_cents, mean_amount, to_cents, sum_amounts
from tallyhouse.functions.payments import is_expired
from tallyhouse.functions.times import (
    hour_start,
    micros_between,
    month_key,
    month_start,
    second_start,
)
from tallyhouse.runtime.session import create_small_df

MAX_AMOUNT = Decimal("9999999999999999.99")


def evaluate(spark, column, schema, rows):
    return [
        row[0] for row in create_small_df(spark, rows, schema).select(column).collect()
    ]


def test_card_is_valid_through_its_expiry_month(spark):
    cases = {
        (2025, 12): True,
        (2026, 6): True,
        (2026, 7): False,
        (2027, 1): False,
        (None, 1): None,
    }
    schema = "expiry_year smallint, expiry_month smallint"
    assert evaluate(spark, is_expired(F.lit(date(2026, 7, 31))), schema, cases) == list(
        cases.values()
    )


def test_timestamp_truncation_ignores_session_time_zone(spark):
    dst_gap_timestamp = datetime(2026, 3, 8, 2, 30, 15, 999_999)
    truncations = F.struct(
        month_start("t"), month_key("t"), hour_start("t"), second_start(F.col("t"))
    )
    assert evaluate(spark, truncations, "t timestamp_ntz", [[dst_gap_timestamp]]) == [
        (
            date(2026, 3, 1),
            202603,
            datetime(2026, 3, 8, 2),
            datetime(2026, 3, 8, 2, 30, 15),
        )
    ]


@given(st.lists(st.tuples(st.datetimes(), st.datetimes()), min_size=30))
def test_micros_between_is_exact(spark, pairs):
    pairs = [*pairs, (datetime(2026, 3, 8, 1, 30), datetime(2026, 3, 8, 2, 30))]
    durations = evaluate(
        spark,
        micros_between(F.col("a"), F.col("b")),
        "a timestamp_ntz, b timestamp_ntz",
        pairs,
    )
    assert durations == [
        (end - start) // timedelta(microseconds=1) for start, end in pairs
    ]


@given(
    st.lists(
        st.tuples(
            st.decimals(-MAX_AMOUNT, MAX_AMOUNT, places=2), st.integers(1, 10**6)
        ),
        min_size=30,
    )
)
def test_mean_rounds_half_away_from_zero(spark, cases):
    cases = [*cases, (Decimal("0.25"), 2), (Decimal("-0.25"), 2), (MAX_AMOUNT * 3, 3)]
    means = evaluate(
        spark, mean_amount(F.col("a"), F.col("n")), "a decimal(28,2), n bigint", cases
    )
    assert means == [
        (total / count).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for total, count in cases
    ]


def test_mean_avoids_double_rounding(spark):
    just_below_half_a_cent = [(Decimal("4999999999999.99"), 10**15)]
    mean = mean_amount(F.col("a"), F.col("n"))
    assert evaluate(
        spark, mean, "a decimal(28,2), n bigint", just_below_half_a_cent
    ) == [0]


def test_amounts_preserve_18_digit_precision(spark):
    rows = [[MAX_AMOUNT], [MAX_AMOUNT]]
    assert evaluate(
        spark, from_cents(to_cents(F.col("a"))), "a decimal(18,2)", rows
    ) == [MAX_AMOUNT, MAX_AMOUNT]
    assert evaluate(spark, sum_amounts("a"), "a decimal(18,2)", rows) == [
        MAX_AMOUNT * 2
    ]
    assert evaluate(spark, sum_amounts("a"), "a decimal(18,2)", []) == [0]
