"""Snapshot storage that replaces all seven operational tables atomically."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.model.operational import TABLES
from tallyhouse.runtime.session import run_concurrently
from tallyhouse.sources.commits import CommitLog
from tallyhouse.sources.extract import Extract


class Snapshot(NamedTuple):
    """A staged snapshot and the per-table row counts observed during the write."""

    name: str
    row_counts: dict[str, int]


class OperationalStore:
    """Stores table snapshots under ``root``. Readers see the snapshot referenced by the latest commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)
        self._commits = CommitLog(spark, self.root)

    def stage(self, tables: Mapping[str, DataFrame]) -> Snapshot:
        """Write a snapshot without making it visible to readers."""
        name = f"snapshot-{uuid.uuid4().hex}"

        def write_table(table: str) -> int:
            observation = Observation()
            df = tables[table].observe(observation, F.count("*").alias("rows"))
            df.write.parquet(f"{self.root}/{name}/{table}.parquet")
            return observation.get["rows"]

        return Snapshot(
            name,
            dict(
                zip(
                    TABLES,
                    run_concurrently(self.spark, write_table, TABLES),
                    strict=True,
                )
            ),
        )

    def publish(self, snapshot: Snapshot) -> None:
        """Commit a staged snapshot, making it the current one."""
        version, _ = self._commits.last()
        self._commits.publish(
            version + 1, {"snapshot": snapshot.name, "row_counts": snapshot.row_counts}
        )

    def current(self) -> Extract:
        """Return the published snapshot. It remains readable and unchanged after newer snapshots are published."""
        _, commit = self._commits.last()
        if not commit:
            raise FileNotFoundError(f"Nothing has been loaded into {self.root}")
        return Extract(self.spark, f"{self.root}/{commit['snapshot']}")

    def row_counts(self) -> dict[str, int]:
        """Return the row count of each published table, or zeros before the first load."""
        return self._commits.last()[1].get("row_counts", dict.fromkeys(TABLES, 0))
