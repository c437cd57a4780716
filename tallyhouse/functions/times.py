"""Arithmetic on timestamps without a time zone.

``date_trunc``, ``timestampdiff`` and ``unix_micros`` first interpret a timestamp in the session time
zone, which can shift it at DST transitions. These helpers are independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.model.operational import TIME

EPOCH = datetime(1970, 1, 1)
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND


def time_literal(moment: datetime) -> Column:
    """Return a timestamp literal that supports predicate pushdown into Parquet scans."""
    return F.lit(moment.isoformat(" ")).cast(TIME)


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(timestamp, "month")


def month_key(timestamp: Column | str) -> Column:
    """Return the month as a YYYYMM integer."""
    return F.year(timestamp) * 100 + F.month(timestamp)


def month_index(timestamp: Column | str) -> Column:
    """Return a sequential index that increases by one each month."""
    return F.year(timestamp) * 12 + F.month(timestamp)


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    zero = F.lit(0)
    return F.make_timestamp_ntz(
        F.year(timestamp),
        F.month(timestamp),
        F.dayofmonth(timestamp),
        F.hour(timestamp),
        zero,
        zero,
    )


def second_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the second."""
    extractors = (F.year, F.month, F.dayofmonth, F.hour, F.minute, F.second)
    return F.make_timestamp_ntz(*(extract(timestamp) for extract in extractors))


def micros_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    seconds = (end - start).cast("decimal(18,6)")
    return (seconds * MICROS_PER_SECOND).cast("bigint")
