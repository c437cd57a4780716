"""Atomically load a folder of CSV files into the operational store."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from tallyhouse.model.operational import TABLES
from tallyhouse.operators.record_checks import VIOLATION_TYPES, findings
from tallyhouse.operators.records import assess, typed_rows_from_assessed
from tallyhouse.runtime.scratch import materialize, temporary_tables
from tallyhouse.sources.csv_files import find_table_files, read_records
from tallyhouse.sources.operational_store import OperationalStore, Snapshot

log = logging.getLogger(__name__)

LOADED = "loaded"
REJECTED = "rejected"
MISSING_FILES = "missing_files"


@dataclass(frozen=True)
class LoadResult:
    """The result of validating a folder.

    Attributes:
        missing_tables: Tables without a file. If there are any, nothing was read.
        records: Record count for each table.
        problems: Violation counts by type for each table that failed validation. Use the functions
            in ``record_checks`` to list individual violations.
        snapshot: The staged tables, if validation passed.
    """

    missing_tables: list[str] = field(default_factory=list)
    records: dict[str, int] = field(default_factory=dict)
    problems: dict[str, dict[str, int]] = field(default_factory=dict)
    snapshot: Snapshot | None = None

    @property
    def succeeded(self) -> bool:
        """Whether the folder passed validation."""
        return self.snapshot is not None

    @property
    def outcome(self) -> str:
        """The load status: ``LOADED``, ``MISSING_FILES`` or ``REJECTED``."""
        if self.succeeded:
            return LOADED
        return MISSING_FILES if self.missing_tables else REJECTED

    def __str__(self) -> str:
        return f"{self.outcome}: {self.missing_tables or self.problems or self.records}"


def load_folder(
    store: OperationalStore,
    folder: str,
    control_totals: Mapping[str, int] | None = None,
) -> LoadResult:
    """Replace the store's seven tables with those in ``folder``, only if all validation checks pass.

    Args:
        control_totals: Expected record count for each table, as reported by the sender. Any
            mismatch, for example after an incomplete transfer, rejects the delivery.
    """
    return publish(store, stage_folder(store, folder, control_totals))


@temporary_tables()
def stage_folder(
    store: OperationalStore,
    folder: str,
    control_totals: Mapping[str, int] | None = None,
) -> LoadResult:
    """Validate the files and stage typed tables without exposing them to readers. First phase of ``load_folder``."""
    files = find_table_files(store.spark, folder)
    if missing_tables := [table for table in TABLES if table not in files]:
        return LoadResult(missing_tables=missing_tables)

    assessed_df = materialize(
        assess(read_records(store.spark, files).drop("record_id"), keep_values=True),
        "table_name",
    )
    record_counts = dict.fromkeys(TABLES, 0)
    violations = {}
    for summary in findings(assessed_df).collect():
        record_counts[summary.table_name] = summary.records
        if violation_counts := {
            violation_type: summary[violation_type]
            for violation_type in VIOLATION_TYPES
            if summary[violation_type]
        }:
            violations[summary.table_name] = violation_counts
    for table, expected_count in (control_totals or {}).items():
        if expected_count != record_counts[table]:
            violations.setdefault(table, {})["control_total_gap"] = (
                record_counts[table] - expected_count
            )
    if violations:
        return LoadResult(records=record_counts, problems=violations)

    snapshot = store.stage(
        {
            name: typed_rows_from_assessed(assessed_df, table)
            for name, table in TABLES.items()
        }
    )
    if snapshot.row_counts != record_counts:
        raise RuntimeError(
            f"Read the records {record_counts}, but wrote the rows {snapshot.row_counts}"
        )
    return LoadResult(records=record_counts, snapshot=snapshot)


def publish(store: OperationalStore, result: LoadResult) -> LoadResult:
    """Publish the staged snapshot if validation passed. Second phase of ``load_folder``.

    Folders can be staged concurrently, then published in order.
    """
    if result.succeeded:
        store.publish(result.snapshot)
    log.log(logging.INFO if result.succeeded else logging.WARNING, "%s", result)
    return result
