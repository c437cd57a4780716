"""A materialized monthly volume report, updated incrementally instead of recomputed from all facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import TOTAL_TYPE, sum_amounts
from tallyhouse.functions.payments import is_settled
from tallyhouse.functions.times import month_start
from tallyhouse.model.operational import DATE, TEXT, feed_columns
from tallyhouse.model.star import (
    FACT_KEY,
    TXN_MONTH,
    VERSION_ORDER,
    TableLayout,
    partition_by_month,
)
from tallyhouse.operators.combine import union_by_name
from tallyhouse.operators.star import with_month
from tallyhouse.operators.versions import get_latest_versions, version_struct
from tallyhouse.runtime.scratch import materialize_measured, temporary_tables
from tallyhouse.sources.stored_table import InputBatch, StoredTable

_REPORT_INPUT_COLUMNS = ("transaction_type", "status", "amount")

VERSIONS_LAYOUT = partition_by_month(
    TableLayout(
        feed_columns("txns", *FACT_KEY, *VERSION_ORDER, *_REPORT_INPUT_COLUMNS),
        FACT_KEY,
    )
)

REPORT_LAYOUT = TableLayout(
    {
        "month": DATE,
        "transaction_type": TEXT,
        "txn_count": "bigint",
        "total_amount": TOTAL_TYPE,
        "count_change": "bigint",
        "amount_change": TOTAL_TYPE,
    }
)


class IncrementalMonthlyVolume:
    """Maintains the report, plus a version log with only the columns needed to retract a version later."""

    def __init__(self, spark: SparkSession, root: str):
        self._versions = StoredTable(spark, f"{root}/versions", VERSIONS_LAYOUT)
        self._report = StoredTable(spark, f"{root}/report", REPORT_LAYOUT)

    @temporary_tables()
    def apply(self, changes: DataFrame, batch: InputBatch) -> None:
        """Add the latest versions to the report and retract the versions they supersede.

        Stale and duplicate changes have no effect. The report is committed first because its deltas
        are computed against the previous version log: if the job fails between the two commits,
        replaying the batch skips the report and appends the missing versions.
        """
        incoming_df, months = materialize_measured(
            with_month(changes).select(*VERSIONS_LAYOUT.columns),
            F.collect_set(TXN_MONTH),
        )
        existing_df = self._versions.read().filter(F.col(TXN_MONTH).isin(months))
        deltas_df = _compute_deltas(
            existing_df.join(
                incoming_df.select(*FACT_KEY), list(FACT_KEY), "left_semi"
            ),
            incoming_df,
        )
        self._report.rewrite(
            lambda report_df: _apply_deltas(report_df, deltas_df), piece=batch
        )
        self._versions.append(incoming_df, piece=batch)

    def report(self) -> DataFrame:
        """Return the count and total amount of settled transactions, grouped and sorted by month and type."""
        report_df = self._report.read().filter("txn_count > 0")
        return report_df.drop("count_change", "amount_change").orderBy(
            "month", "transaction_type"
        )

    def last_restatement(self) -> DataFrame:
        """Return the groups changed by the last batch, with their new totals and deltas."""
        return self._report.read().filter("count_change != 0 OR amount_change != 0")

    def compact(self) -> None:
        """Drop superseded versions and merge small files. Call periodically between batches."""
        self._versions.compact(
            lambda versions_df: get_latest_versions(versions_df, FACT_KEY)
        )


def _compute_deltas(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return signed deltas that retract each changed fact's previous latest version and add its new one."""
    version = version_struct(*_REPORT_INPUT_COLUMNS)
    return (
        union_by_name([existing_df.withColumn("stored", F.lit(True)), incoming_df])
        .groupBy(*FACT_KEY)
        .agg(
            F.max(F.when(F.col("stored"), version)).alias("old"),
            F.max(version).alias("new"),
        )
        .selectExpr(
            "transaction_date", "stack(2, -1, old, 1, new) AS (count_change, content)"
        )
        .select(
            month_start("transaction_date").alias("month"), "count_change", "content.*"
        )
        .filter(is_settled())
        .selectExpr(
            "month",
            "transaction_type",
            "count_change",
            "count_change * amount AS amount_change",
        )
    )


def _apply_deltas(report_df: DataFrame, deltas_df: DataFrame) -> DataFrame:
    return (
        union_by_name([report_df.drop("count_change", "amount_change"), deltas_df])
        .groupBy("month", "transaction_type")
        .agg(
            F.sum(F.coalesce("txn_count", "count_change")).alias("txn_count"),
            sum_amounts(F.coalesce("total_amount", "amount_change")).alias(
                "total_amount"
            ),
            F.zeroifnull(F.sum("count_change")).alias("count_change"),
            sum_amounts("amount_change").alias("amount_change"),
        )
    )
