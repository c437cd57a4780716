"""Exact sums and means. Amounts have up to 18 digits, which exceeds double precision, so they stay decimal."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.model.operational import MONEY

TOTAL_TYPE = "decimal(28,2)"


def sum_amounts(amount: Column | str) -> Column:
    """Sum amounts or subtotals, returning 0 if there are none."""
    return coalesce_zero(F.sum(amount))


def coalesce_zero(amount: Column | str) -> Column:
    """Replace null with 0 and cast to ``TOTAL_TYPE``."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL_TYPE)


def mean_amount(total: Column, count: Column) -> Column:
    """Return ``total / count`` to the nearest cent, rounding half away from zero.

    Uses integer division on cents, because decimal division would cause double rounding.
    """
    cents = F.call_function("div", F.abs(total) * 200 + count, count * 2)
    return from_cents(F.when(total < 0, -cents).otherwise(cents))


def to_cents(amount: Column) -> Column:
    """Convert an amount to integer cents without loss of precision."""
    return (amount * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a decimal amount. The inverse of ``to_cents``."""
    return (cents.cast("decimal(20,0)") / 100).cast(MONEY)
