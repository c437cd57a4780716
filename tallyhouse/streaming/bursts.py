"""Detect bursts of rapid transactions per account using gap-based sessionization."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.money import TOTAL_TYPE, sum_amounts
from tallyhouse.functions.times import EPOCH, micros_between, time_literal
from tallyhouse.model.operational import TEXT, TIME, feed_columns
from tallyhouse.model.star import WRITE_NO, TableLayout
from tallyhouse.operators.combine import lookup_join, union_by_name
from tallyhouse.operators.versions import get_latest_versions
from tallyhouse.runtime.scratch import materialize_measured, temporary_tables
from tallyhouse.sources.stored_table import InputBatch, StoredTable
from tallyhouse.streaming.inbox import Inbox

MAX_GAP = timedelta(minutes=10)

_KEY = ("account_id", "burst_start")
_AGGREGATE_COLUMNS = {
    "txn_count": "bigint",
    "failed": "bigint",
    "total_amount": TOTAL_TYPE,
}

# Versioned log of bursts of any size. Null aggregates mark a tombstone for a burst merged into an earlier one.
BURST_LOG = TableLayout(
    {"account_id": TEXT, "burst_start": TIME, "burst_end": TIME}
    | _AGGREGATE_COLUMNS
    | {WRITE_NO: "int"}
)


class AccountBursts:
    """Sessionizes each account's transactions into bursts with gaps of at most ``max_gap``.

    A transaction can extend a burst or merge two, however late it arrives. Transactions are pre-aggregated
    by account and time bucket of width ``max_gap``, since a bucket cannot contain two bursts. This bounds
    an account's rows in a single task by the time range rather than by its transaction volume.
    """

    def __init__(self, spark: SparkSession, root: str, max_gap: timedelta = MAX_GAP):
        self._log = StoredTable(spark, root, BURST_LOG)
        self._max_gap = max_gap

    def follow(self, inbox: Inbox) -> StreamingQuery:
        """Start a streaming query over the transactions arriving in the inbox."""
        return inbox.consume(
            feed_columns("txns", "account_id", "transaction_date", "status", "amount"),
            self.apply,
        )

    @temporary_tables()
    def apply(self, txns: DataFrame, batch: InputBatch) -> None:
        """Merge transactions into the stored bursts, writing only the bursts that change."""
        incoming, min_start = materialize_measured(
            self._slots(txns), F.min("burst_start")
        )
        if min_start is None:
            return
        # burst_end never decreases, so this filter cannot drop a newer version while keeping an older one.
        recent = self._log.read().filter(
            F.col("burst_end") >= time_literal(min_start) - F.lit(self._max_gap)
        )
        existing = _current_bursts(
            lookup_join(
                recent,
                incoming.select("account_id").distinct(),
                "account_id",
                "left_semi",
            )
        )
        intervals = union_by_name(
            [
                existing.withColumn("is_new", F.lit(False)),
                incoming.withColumn("is_new", F.lit(True)),
            ]
        )
        self._log.append(self._changed(intervals), piece=batch)

    def bursts(self, min_txns: int = 3) -> DataFrame:
        """Return bursts with at least ``min_txns`` transactions, including those that are still open."""
        return (
            self._log.read(_current_bursts)
            .filter(F.col("txn_count") >= min_txns)
            .drop(WRITE_NO)
        )

    def compact(self) -> None:
        """Drop superseded versions and merge small files. Run periodically while the stream is stopped."""
        self._log.compact(_current_bursts)

    def _slots(self, txns: DataFrame) -> DataFrame:
        epoch_micros = micros_between(time_literal(EPOCH), F.col("transaction_date"))
        bucket_start = epoch_micros - F.pmod(
            epoch_micros, F.lit(self._max_gap // timedelta(microseconds=1))
        )
        return (
            txns.groupBy("account_id", bucket_start.alias("slot"))
            .agg(
                F.min("transaction_date").alias("burst_start"),
                F.max("transaction_date").alias("burst_end"),
                F.count("*").alias("txn_count"),
                F.count_if(F.col("status") == "FAILED").alias("failed"),
                sum_amounts("amount").alias("total_amount"),
            )
            .drop("slot")
        )

    def _changed(self, intervals: DataFrame) -> DataFrame:
        """Return a version for each new or updated burst, and a tombstone for each stored burst merged into it."""
        window = Window.partitionBy("account_id").orderBy("burst_start", "is_new")
        prev_max_end = F.max("burst_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        starts_burst = prev_max_end.isNull() | (
            F.col("burst_start") > prev_max_end + F.lit(self._max_gap)
        )
        sessionized = intervals.withColumn(
            "opening", F.when(starts_burst, F.col("burst_start"))
        ).withColumn(
            "opening",
            F.max("opening").over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
        )
        agg_cols = ", ".join(_AGGREGATE_COLUMNS)
        null_aggs = ", ".join(["NULL"] * len(_AGGREGATE_COLUMNS))
        interval_and_tombstone_sql = f"""stack(2,
            opening, is_new, {agg_cols},
            IF(is_new OR burst_start = opening, NULL, burst_start), TRUE, {null_aggs}) AS (start, changed, {agg_cols})"""
        return (
            sessionized.selectExpr(
                "account_id", "burst_end", interval_and_tombstone_sql
            )
            .filter("start IS NOT NULL")
            .groupBy("account_id", F.col("start").alias("burst_start"))
            .agg(
                F.bool_or("changed").alias("changed"),
                F.max("burst_end").alias("burst_end"),
                *(F.sum(name).alias(name) for name in _AGGREGATE_COLUMNS),
            )
            .filter("changed")
        )


def _current_bursts(versions: DataFrame) -> DataFrame:
    return get_latest_versions(versions, _KEY, [WRITE_NO]).filter(
        "txn_count IS NOT NULL"
    )
