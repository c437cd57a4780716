"""Export and publish reports, and run the end-to-end pipeline from CSV files to reports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.load import LoadResult, load_folder
from tallyhouse.jobs.refresh import TableRun, rebuild, refresh
from tallyhouse.operators.audits import load_audit
from tallyhouse.operators.reports import standard_reports
from tallyhouse.runtime.files import UniqueFolder
from tallyhouse.runtime.scratch import temporary_tables
from tallyhouse.runtime.session import run_concurrently
from tallyhouse.sources.commits import CommitLog
from tallyhouse.sources.extract import UnfilteredBatchSource
from tallyhouse.sources.operational_store import OperationalStore
from tallyhouse.sources.source import Source
from tallyhouse.sources.warehouse import Warehouse, current_rows


@dataclass(frozen=True)
class PipelineResult:
    """Result of ``run_full_pipeline``. If the load failed, only ``load`` is populated."""

    load: LoadResult
    refreshed: list[TableRun] = field(default_factory=list)
    reports: dict[str, DataFrame] = field(default_factory=dict)


def export_report(report: DataFrame, folder: str) -> DataFrame:
    """Write a report as Parquet to a new folder and read it back. The output files preserve its sort order."""
    report.write.parquet(folder)
    return report.sparkSession.read.schema(report.schema).parquet(folder)


def export_reports(
    reports: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Export the reports concurrently, each to a subfolder named after it."""
    spark = next(iter(reports.values())).sparkSession
    exported = run_concurrently(
        spark, lambda name: export_report(reports[name], f"{folder}/{name}"), reports
    )
    return dict(zip(reports, exported, strict=True))


def publish_reports(
    reports: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Atomically replace the reports that ``read_published_reports`` returns for a folder.

    Each version is written to its own subfolder and becomes current once it is committed.
    """
    spark = next(iter(reports.values())).sparkSession
    version_folder = UniqueFolder(spark, folder, "edition-")
    commit_log = CommitLog(spark, folder)
    exported = export_reports(reports, version_folder.path)
    commit_log.publish(
        commit_log.last()[0] + 1,
        {"edition": version_folder.name, "reports": list(reports)},
    )
    return exported


def read_published_reports(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the latest committed reports in a folder. Return an empty dict if none have been published."""
    _, commit = CommitLog(spark, folder).last()
    return {
        name: spark.read.parquet(f"{folder}/{commit['edition']}/{name}")
        for name in commit.get("reports", [])
    }


def build_warehouse_reports(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Build the five standard reports from the current warehouse rows."""
    return standard_reports(
        current_rows(warehouse.fact_transactions), current_rows(warehouse.dim_customer)
    )


def refresh_and_publish(
    runs: Iterable[tuple[Source, date]], warehouse: Warehouse, reports_folder: str
) -> dict[str, DataFrame]:
    """Refresh the warehouse from each source for its load date, then publish the five reports. Idempotent.

    The reports show owners and age bands as of the time each row was loaded.
    """
    for source, load_date in runs:
        refresh(source, warehouse, load_date)
    with temporary_tables():
        return publish_reports(build_warehouse_reports(warehouse), reports_folder)


def run_full_pipeline(
    csv_folder: str,
    store: OperationalStore,
    warehouse: Warehouse,
    reports_folder: str,
    as_of: date,
    control_totals: Mapping[str, int] | None = None,
) -> PipelineResult:
    """Load a batch of CSV files, rebuild the warehouse, and publish the load audit and reports. Idempotent."""
    load_result = load_folder(store, csv_folder, control_totals)
    if not load_result.succeeded:
        return PipelineResult(load_result)
    snapshot = store.current()
    table_runs = rebuild(UnfilteredBatchSource(snapshot), warehouse, as_of)
    with temporary_tables():
        reports = {
            "load_audit": load_audit(snapshot.tables(), as_of)
        } | build_warehouse_reports(warehouse)
        return PipelineResult(
            load_result, table_runs, publish_reports(reports, reports_folder)
        )
