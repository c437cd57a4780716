"""Monitor the transaction change feed in hourly event-time windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.money import TOTAL_TYPE, sum_amounts
from tallyhouse.functions.times import hour_start
from tallyhouse.model.operational import TEXT, TIME, feed_columns
from tallyhouse.model.star import TableLayout
from tallyhouse.runtime.scratch import materialize_measured, temporary_tables
from tallyhouse.sources.stored_table import InputBatch, StoredTable
from tallyhouse.streaming.inbox import Inbox

HOURLY_CHANGES = TableLayout(
    {
        "hour_start": TIME,
        "status": TEXT,
        "changes": "bigint",
        "total_amount": TOTAL_TYPE,
    }
)
SEEN_CHANGES = TableLayout({"change_id": "bigint"}, key=("change_id",))


class ChangeRate:
    """Change count and total amount by ``updated_at`` hour and status. Each change is counted once, however late."""

    def __init__(self, spark: SparkSession, root: str):
        self._hours = StoredTable(spark, f"{root}/hours", HOURLY_CHANGES)
        self._counted = StoredTable(spark, f"{root}/counted", SEEN_CHANGES)

    def follow(self, inbox: Inbox) -> StreamingQuery:
        """Start a streaming query that counts the changes arriving in the inbox."""
        return inbox.consume(
            feed_columns("txns", "change_id", "updated_at", "status", "amount"),
            self.apply,
        )

    @temporary_tables()
    def apply(self, changes: DataFrame, batch: InputBatch) -> None:
        """Add previously unseen changes to the hourly totals.

        Change ids increase monotonically, so filtering on the batch's id range skips nearly all earlier files.
        The totals are committed before the ids, so a batch can be safely retried after a failure.
        """
        incoming, (min_id, max_id) = materialize_measured(
            changes.distinct(), F.struct(F.min("change_id"), F.max("change_id"))
        )
        seen_ids = self._counted.read().filter(
            F.col("change_id").between(min_id, max_id)
        )
        new_changes = incoming.join(seen_ids, "change_id", "left_anti")
        deltas = new_changes.select(
            hour_start("updated_at"), "status", F.lit(1), "amount"
        ).toDF(*HOURLY_CHANGES.columns)

        def merge_totals(hourly_totals: DataFrame) -> DataFrame:
            grouped = hourly_totals.unionByName(deltas).groupBy("hour_start", "status")
            return grouped.agg(
                F.sum("changes").alias("changes"),
                sum_amounts("total_amount").alias("total_amount"),
            )

        self._hours.rewrite(merge_totals, piece=batch)
        self._counted.append(new_changes, piece=batch)

    def hours(self) -> DataFrame:
        """Return the hourly totals, including windows that are still open."""
        return self._hours.read()

    def compact(self) -> None:
        """Compact the small files of seen change ids. Run periodically while the stream is stopped."""
        self._counted.compact(lambda ids: ids.repartitionByRange("change_id"))
