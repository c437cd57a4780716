"""Jobs that rewrite stored rows. Each commits atomically, so an interrupted job leaves the previous state readable."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.model.operational import feed_columns
from tallyhouse.model.star import FACT_KEY, TXN_MONTH, TableLayout, partition_by_month
from tallyhouse.operators.combine import lookup_join, prefilter_by_keys
from tallyhouse.operators.star import with_month
from tallyhouse.operators.versions import get_latest_versions, version_struct
from tallyhouse.runtime.scratch import materialize_measured, temporary_tables
from tallyhouse.sources.stored_table import (
    FILE,
    MAX_BROADCAST_IDS,
    Additions,
    StoredTable,
)
from tallyhouse.sources.warehouse import visible_versions

# A transaction table that physically holds one row per id.
TXNS_BY_ID = partition_by_month(TableLayout(feed_columns("txns"), FACT_KEY))


def compact(table: StoredTable, months: Collection[int] | None = None) -> None:
    """Compact a version log, or the given month partitions, dropping superseded versions.

    Query results and the watermark are unchanged. Until a partition is written to again,
    it is read without version resolution and skipped by later compactions.
    """
    table.compact(
        lambda versions_df: visible_versions(versions_df, table.layout), months
    )


@temporary_tables()
def merge_by_id(table: StoredTable, changes: DataFrame) -> None:
    """Upsert transactions into a ``TXNS_BY_ID`` table, replacing existing rows only with newer versions.

    A corrected date moves the row to its new month partition. Only files that contain a replaced row
    are rewritten; inserted and moved rows go to new files. The merge is idempotent and independent
    of batch order.
    """
    key = "transaction_id"
    existing_df = prefilter_by_keys(table.read_located(), key, changes, key).select(
        key,
        version_struct().alias("stored_version"),
        F.col(TXN_MONTH).alias("stored_month"),
        FILE,
    )
    target_file = F.when(F.col(TXN_MONTH) == F.col("stored_month"), F.col(FILE))
    upserts_df, (affected_files, replaced_count, new_file_row_count) = (
        materialize_measured(
            with_month(get_latest_versions(changes, [key]))
            .join(existing_df, key, "left")
            .filter(
                F.col("stored_version").isNull()
                | (version_struct() > F.col("stored_version"))
            ),
            F.struct(
                F.collect_set(FILE), F.count(FILE), F.count_if(target_file.isNull())
            ),
        )
    )

    def drop_replaced_rows(df: DataFrame) -> DataFrame:
        replaced_ids_df = upserts_df.filter(F.col(FILE).isNotNull()).select(key)
        return df.join(
            (
                F.broadcast(replaced_ids_df)
                if replaced_count <= MAX_BROADCAST_IDS
                else replaced_ids_df
            ),
            key,
            "left_anti",
        )

    table.rewrite_files(
        drop_replaced_rows,
        affected_files,
        Additions(upserts_df.withColumn(FILE, target_file), new_file_row_count),
    )


def backfill_account_owners(table: StoredTable, accounts_df: DataFrame) -> DataFrame:
    """Backfill stored facts with each account's current owner and return the corrected rows.

    A refresh looks up the owner only when a transaction changes, so older facts keep the previous
    owner. ``accounts_df`` must have one row per account. Only affected month partitions are rewritten.
    """
    owners_df = accounts_df.selectExpr("account_id", "customer_id AS new_customer_id")
    existing_df = table.read().selectExpr(
        "transaction_id", "account_id", TXN_MONTH, "customer_id AS old_customer_id"
    )
    corrections_df, months = materialize_measured(
        lookup_join(existing_df, owners_df, "account_id").filter(
            "old_customer_id != new_customer_id"
        ),
        F.collect_set(TXN_MONTH),
    )
    new_owners_df = corrections_df.select("account_id", "new_customer_id").distinct()

    def update_owners(df: DataFrame) -> DataFrame:
        joined_df = lookup_join(df, new_owners_df, "account_id", "left")
        return joined_df.withColumn(
            "customer_id", F.coalesce("new_customer_id", "customer_id")
        )

    table.rewrite(update_owners, months)
    return corrections_df
