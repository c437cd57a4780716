"""Readers for a Parquet extract of the operational system: a snapshot and its change feeds."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.model.operational import (
    ARCHIVE_COLUMNS,
    FEEDS,
    KEY_EXPORT_COLUMNS,
    TABLES,
    to_ddl,
    feed_columns,
)
from tallyhouse.model.star import FACT_JOIN_KEYS
from tallyhouse.operators.combine import union_by_name
from tallyhouse.operators.versions import (
    SNAPSHOT_BATCH,
    as_versions,
    changed_since,
    get_latest_versions,
)
from tallyhouse.sources.source import Source


@dataclass(frozen=True)
class Extract:
    """Reads ``<folder>/<name>.parquet`` with the declared schemas. Only the tables being read need to exist."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read the snapshot of an operational table."""
        return self._read(name, TABLES[name].columns)

    def tables(self, *names: str) -> dict[str, DataFrame]:
        """Read the named snapshot tables, or all seven by default."""
        return {name: self.table(name) for name in names or TABLES}

    def feed(self, name: str) -> DataFrame:
        """Read a table's change feed: row images of inserts and updates since the snapshot, including duplicates."""
        return self._read(FEEDS[name], feed_columns(name))

    def history(self, name: str) -> DataFrame:
        """Return all row versions of a table: the union of its snapshot and change feed."""
        return as_versions(self.table(name)).unionByName(self.feed(name))

    def versions(self, name: str) -> DataFrame:
        """Return ``history`` with the change feed deduplicated, for jobs that store or count versions."""
        return as_versions(self.table(name)).unionByName(self.feed(name).distinct())

    def current(self, name: str) -> DataFrame:
        """Return the latest version of each row in a table."""
        return get_latest_versions(self.history(name), [TABLES[name].key])

    def related(self) -> dict[str, DataFrame]:
        """Return the current accounts and the detail tables, which are joined to transactions to build facts."""
        return {
            name: self.current(name) if name in FEEDS else self.table(name)
            for name in FACT_JOIN_KEYS
        }

    def csv_archive(self) -> DataFrame:
        """Read the raw records of CSV deliveries, including headers. Records of unknown tables are ignored."""
        return self._read("csv_records", ARCHIVE_COLUMNS).filter(
            F.col("table_name").isin(*TABLES)
        )

    def key_exports(self) -> dict[int, DataFrame]:
        """Return the full exports of source keys by export number, in ascending order."""
        keys_df = self._read("export_keys", KEY_EXPORT_COLUMNS)
        export_numbers = sorted(
            row.export_no for row in keys_df.select("export_no").distinct().collect()
        )
        return {
            export_no: keys_df.filter(F.col("export_no") == export_no)
            for export_no in export_numbers
        }

    def polls(self, *names: str) -> list[Poll]:
        """Return a ``Poll`` for the snapshot, then one per batch in the named tables' feeds, in order."""
        batches_df = union_by_name(
            self.feed(name).select("batch_no") for name in names
        ).distinct()
        batch_numbers = sorted(row.batch_no for row in batches_df.collect())
        return [Poll(self, batch_no) for batch_no in (SNAPSHOT_BATCH, *batch_numbers)]

    def _read(self, name: str, columns: dict[str, str]) -> DataFrame:
        return self.spark.read.schema(to_ddl(columns)).parquet(
            f"{self.folder}/{name}.parquet"
        )


@dataclass(frozen=True)
class Poll(Source):
    """Refresh source that reads a single change feed batch or the snapshot."""

    extract: Extract
    batch_no: int = SNAPSHOT_BATCH

    def arrived(self, table: str) -> DataFrame:
        """Return the rows in this batch, including duplicates."""
        if self.batch_no == SNAPSHOT_BATCH:
            return as_versions(self.extract.table(table))
        return self.extract.feed(table).filter(F.col("batch_no") == self.batch_no)

    def offered(self, table: str) -> DataFrame:
        """Return the row versions in this batch, with duplicate change records removed."""
        return (
            self.arrived(table)
            if self.batch_no == SNAPSHOT_BATCH
            else self.arrived(table).distinct()
        )

    def known(self, table: str) -> DataFrame:
        """Return the latest version of each row as of this batch."""
        if self.batch_no == SNAPSHOT_BATCH or table not in FEEDS:
            return self.extract.table(table)
        history_df = self.extract.history(table).filter(
            F.col("batch_no") <= self.batch_no
        )
        return get_latest_versions(history_df, [TABLES[table].key])

    def changes(self, table: str, since: datetime) -> DataFrame:
        return changed_since(self.offered(table), since)

    def related(self, since: datetime) -> dict[str, DataFrame]:
        return {table: self.known(table) for table in FACT_JOIN_KEYS}


class UnfilteredBatchSource(Poll):
    """Batch source that returns all rows, even those with a placeholder ``updated_at`` older than any watermark."""

    def changes(self, table: str, since: datetime) -> DataFrame:
        return self.offered(table)


@dataclass(frozen=True)
class LatestStateSource(Source):
    """Refresh source that reads the latest version of each row, regardless of which batch delivered it."""

    extract: Extract

    def changes(self, table: str, since: datetime) -> DataFrame:
        return changed_since(self.extract.current(table), since)

    def related(self, since: datetime) -> dict[str, DataFrame]:
        return self.extract.related()
