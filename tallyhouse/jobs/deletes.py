"""Propagate hard deletes to the warehouse using a full export of source keys, since watermarks cannot detect them."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import time_literal
from tallyhouse.model.operational import TABLES
from tallyhouse.operators.combine import lookup_join
from tallyhouse.runtime.scratch import materialize
from tallyhouse.runtime.session import run_concurrently
from tallyhouse.sources.stored_table import FILE, StoredTable
from tallyhouse.sources.warehouse import SOURCE_TABLES, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DeleteResult:
    """The result of propagating deletes from a key export.

    Attributes:
        missing_tables: Source tables with no keys in the export. If there are any, nothing was deleted.
        removed: The deleted ``id`` values for each warehouse table.
    """

    missing_tables: list[str] = field(default_factory=list)
    removed: dict[str, DataFrame] = field(default_factory=dict)


def propagate_deletes(export_df: DataFrame, warehouse: Warehouse) -> DeleteResult:
    """Delete from a file-based warehouse all versions of the ids that are missing from a key export.

    ``export_df`` has one row of ``table_name``, ``id`` and ``exported_at`` per source key. Ids updated
    after the export started are retained, since the export may have missed them. Deletes do not
    cascade. Each table is updated in a single commit, and an interrupted run is safe to retry.
    """
    source_keys_df = export_df.filter(F.col("table_name").isin(*SOURCE_TABLES.values()))
    export_starts = dict(
        source_keys_df.groupBy("table_name").agg(F.min("exported_at")).collect()
    )
    if missing_tables := [
        source_table
        for source_table in SOURCE_TABLES.values()
        if source_table not in export_starts
    ]:
        log.warning("Nothing is removed, because the export lacks %s", missing_tables)
        return DeleteResult(missing_tables=missing_tables)

    def delete_from_table(name: str) -> DataFrame:
        source_table = TABLES[SOURCE_TABLES[name]]
        keys_df = source_keys_df.filter(
            F.col("table_name") == source_table.name
        ).select(F.col("id").alias(source_table.key))
        return _delete_missing_ids(
            warehouse.tables()[name],
            keys_df,
            source_table.key,
            min(export_starts.values()),
        )

    return DeleteResult(
        removed=dict(
            zip(
                SOURCE_TABLES,
                run_concurrently(
                    export_df.sparkSession, delete_from_table, SOURCE_TABLES
                ),
                strict=True,
            )
        )
    )


def _delete_missing_ids(
    table: StoredTable, source_keys_df: DataFrame, key: str, export_start: datetime
) -> DataFrame:
    """Delete and return ids missing from the export and unchanged since it started. Only affected files are rewritten."""
    unmatched_df = lookup_join(
        table.read_located(), source_keys_df.distinct(), key, "left_anti"
    )
    locations_df = materialize(
        unmatched_df.groupBy(key)
        .agg(
            F.max(table.layout.changed_at).alias("last_change"),
            F.collect_set(FILE).alias("files"),
        )
        .filter(F.col("last_change") <= time_literal(export_start))
        .select(key, F.explode("files").alias(FILE))
    )
    table.remove(locations_df, key)
    return locations_df.select(key).distinct().toDF("id")
