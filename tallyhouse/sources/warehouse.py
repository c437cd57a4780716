"""Star schema tables and helpers for reading their current rows."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.payments import is_type
from tallyhouse.functions.times import month_key, time_literal
from tallyhouse.model.star import (
    DIM_ACCOUNT,
    DIM_CUSTOMER,
    FACTS,
    TXN_MONTH,
    VERSION_ORDER,
    WRITE_NO,
    TableLayout,
)
from tallyhouse.operators.versions import get_latest_versions
from tallyhouse.sources.database import Database, DatabaseTable
from tallyhouse.sources.stored_table import StoredTable

VersionLog = StoredTable | DatabaseTable

LAYOUTS = {
    "dim_customer": DIM_CUSTOMER,
    "dim_account": DIM_ACCOUNT,
    "fact_transactions": FACTS,
}

# The operational source table for each warehouse table.
SOURCE_TABLES = {
    "dim_customer": "customers",
    "dim_account": "accounts",
    "fact_transactions": "txns",
}


@dataclass(frozen=True)
class Warehouse:
    """Three append-only tables. Writers append versions; ``current_rows`` selects the latest for each key."""

    dim_customer: VersionLog
    dim_account: VersionLog
    fact_transactions: VersionLog

    @classmethod
    def in_folder(cls, spark: SparkSession, root: str) -> Warehouse:
        """Open a warehouse of Parquet tables under ``root``. A table that was never written reads as empty."""
        return cls(
            **{
                name: StoredTable(spark, f"{root}/{name}", layout)
                for name, layout in LAYOUTS.items()
            }
        )

    @classmethod
    def in_database(cls, database: Database) -> Warehouse:
        """Open a warehouse in a relational database. Its tables must be declared before the first refresh."""
        return cls(
            **{
                name: DatabaseTable(database, name, layout)
                for name, layout in LAYOUTS.items()
            }
        )

    def tables(self) -> dict[str, VersionLog]:
        """Return the three tables, keyed by name."""
        return {name: getattr(self, name) for name in LAYOUTS}

    def declare(self) -> Warehouse:
        """Create the three tables, dropping any existing data."""
        for table in self.tables().values():
            table.declare()
        return self


def visible_versions(versions: DataFrame, layout: TableLayout) -> DataFrame:
    """Deduplicate to the latest version of each key.

    The partition column is functionally dependent on the key. It is added to the deduplication key so
    that Spark can push partition filters below this step and prune files. It comes first so that the
    output order matches the storage order.
    """
    key_cols = [layout.partition, *layout.key] if layout.partition else layout.key
    return get_latest_versions(versions, key_cols, (*VERSION_ORDER, WRITE_NO))


def current_rows(table: VersionLog) -> DataFrame:
    """Read the latest stored version of each key."""
    return table.read(lambda versions: visible_versions(versions, table.layout))


def read_facts(
    table: VersionLog,
    start: datetime | None = None,
    end: datetime | None = None,
    transaction_type: str | None = None,
    status: str | None = None,
) -> DataFrame:
    """Read current facts in the date range ``[start, end)``, filtered by type and status.

    All filters are optional. Month partitions outside the range are pruned. The type and status
    filters apply to the latest version, so a reversed purchase no longer counts as settled.
    """
    facts = current_rows(table)
    txn_date = F.col("transaction_date")
    txn_month = F.col(TXN_MONTH)
    if start is not None:
        lower_bound = time_literal(start)
        facts = facts.filter(
            (txn_date >= lower_bound) & (txn_month >= month_key(lower_bound))
        )
    if end is not None:
        upper_bound = time_literal(end - timedelta(microseconds=1))
        facts = facts.filter(
            (txn_date <= upper_bound) & (txn_month <= month_key(upper_bound))
        )
    if transaction_type is not None:
        facts = facts.filter(is_type(transaction_type))
    if status is not None:
        facts = facts.filter(F.col("status") == status)
    return facts
