"""Load a delivery's valid records and quarantine the rest, for cases where an all-or-nothing load is too strict."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.model.operational import TABLES, TEXT
from tallyhouse.model.star import TableLayout
from tallyhouse.operators.combine import union_by_name
from tallyhouse.operators.records import IDENTITY_COLUMNS, typed_rows
from tallyhouse.operators.verdicts import ACCEPTED, with_verdict
from tallyhouse.runtime.scratch import temporary_tables
from tallyhouse.runtime.session import run_concurrently
from tallyhouse.sources.stored_table import InputBatch, StoredTable

QUARANTINE = "quarantine"


class ValidatedRecordStore:
    """Seven typed tables for accepted records and a quarantine table for rejected ones, all partitioned by delivery.

    Args:
        record_id_type: Spark type of ``record_id``, which is kept on every stored row for lineage.
    """

    def __init__(self, spark: SparkSession, root: str, record_id_type: str = "bigint"):
        self.spark = spark
        lineage_columns = {"record_id": record_id_type, "delivery_no": "int"}
        schemas = {name: table.columns for name, table in TABLES.items()}
        schemas[QUARANTINE] = {"table_name": TEXT, "verdict": TEXT, "content": TEXT}
        self.tables = {
            name: StoredTable(
                spark,
                f"{root}/{name}",
                TableLayout(lineage_columns | schema, partition="delivery_no"),
            )
            for name, schema in schemas.items()
        }

    def replace(self, validated_df: DataFrame, deliveries: Collection[int]) -> None:
        """Overwrite the given delivery partitions with records that have a ``verdict`` column."""

        def overwrite_partitions(name: str) -> None:
            self.tables[name].rewrite(
                lambda _: _select_accepted_rows(validated_df, name), deliveries
            )

        run_concurrently(self.spark, overwrite_partitions, self.tables)

    def append(self, validated_df: DataFrame, piece: InputBatch) -> None:
        """Append records that have a ``verdict`` column. Tables that already committed the batch skip it."""

        def append_to_table(name: str) -> None:
            self.tables[name].append(
                _select_accepted_rows(validated_df, name), piece=piece
            )

        run_concurrently(self.spark, append_to_table, self.tables)

    def verdicts(self) -> DataFrame:
        """Return the identity columns and ``verdict`` of every stored record."""
        accepted_dfs = (
            self.tables[name]
            .read()
            .withColumns({"table_name": F.lit(name), "verdict": F.lit(ACCEPTED)})
            for name in TABLES
        )
        return union_by_name(
            df.select(*IDENTITY_COLUMNS, "verdict")
            for df in (*accepted_dfs, self.tables[QUARANTINE].read())
        )


@temporary_tables()
def load_with_quarantine(
    records: DataFrame, deliveries: Collection[int], target: ValidatedRecordStore
) -> None:
    """Load ``deliveries``, quarantining invalid records so that each delivery's tables satisfy all declared constraints.

    Tables are committed independently. Rerunning a delivery overwrites its rows, which also completes
    an interrupted run.
    """
    target.replace(
        with_verdict(records.filter(F.col("delivery_no").isin(list(deliveries)))),
        deliveries,
    )


def _select_accepted_rows(validated_df: DataFrame, table_name: str) -> DataFrame:
    is_accepted = F.col("verdict") == ACCEPTED
    if table_name == QUARANTINE:
        return validated_df.filter(~is_accepted)
    return typed_rows(
        validated_df.filter(is_accepted), TABLES[table_name], "record_id", "delivery_no"
    )
