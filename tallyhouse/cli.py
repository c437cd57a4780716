"""The command line. A source or warehouse is given as a folder, or as a URL that starts with ``jdbc:``."""

from __future__ import annotations

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import maintenance, reporting
from tallyhouse.jobs import refresh as refreshing
from tallyhouse.jobs.load import load_folder
from tallyhouse.operators.audits import load_audit
from tallyhouse.operators.record_checks import all_checks
from tallyhouse.plans.catalog import QUERIES
from tallyhouse.runtime.scratch import materialize
from tallyhouse.runtime.session import build_session
from tallyhouse.sources.csv_files import find_table_files, read_records
from tallyhouse.sources.database import Database, DatabaseSource
from tallyhouse.sources.extract import Poll
from tallyhouse.sources.operational_store import OperationalStore
from tallyhouse.sources.warehouse import Warehouse

MAX_DISPLAY_ROWS = 100
EXIT_FAILURE = 1

Arguments = argparse.Namespace


def load(spark: SparkSession, args: Arguments) -> int:
    """Load a folder of CSV files into the operational store, all or nothing."""
    result = load_folder(OperationalStore(spark, args.store), args.csv_folder)
    print(result)
    return 0 if result.succeeded else EXIT_FAILURE


def check(spark: SparkSession, args: Arguments) -> int:
    """List every fault in a folder of CSV files, by file and line. Fails if there is any."""
    files = find_table_files(spark, args.csv_folder)
    if not files:
        raise FileNotFoundError(f"There are no table files in {args.csv_folder}")
    faults = {
        name: materialize(found)
        for name, found in all_checks(materialize(read_records(spark, files))).items()
    }
    _output_results(faults, args)
    return 0 if all(found.isEmpty() for found in faults.values()) else EXIT_FAILURE


def audit(spark: SparkSession, args: Arguments) -> int:
    """Run the post-load audits on the operational store or database."""
    source = _open_source(spark, args)
    tables = (
        source.tables()
        if isinstance(source, DatabaseSource)
        else source.extract.tables()
    )
    return _output_results({"load_audit": load_audit(tables, args.as_of)}, args)


def rebuild(spark: SparkSession, args: Arguments) -> int:
    """Create the warehouse tables, or replace their contents, with everything from the source."""
    print(
        *refreshing.rebuild(
            _open_source(spark, args),
            _open_warehouse(spark, args, may_be_new=True),
            args.as_of,
        ),
        sep="\n",
    )
    return 0


def refresh(spark: SparkSession, args: Arguments) -> int:
    """Append the source's new and changed rows to the warehouse."""
    warehouse = _open_warehouse(spark, args, may_be_new=True)
    look_back = timedelta(hours=args.look_back_hours)
    print(
        *refreshing.refresh(
            _open_source(spark, args), warehouse, args.as_of, look_back
        ),
        sep="\n",
    )
    return 0


def status(spark: SparkSession, args: Arguments) -> int:
    """Count the ids on which the warehouse and the source agree and disagree."""
    return _output_results(
        {
            "sync_status": refreshing.sync_status(
                _open_source(spark, args), _open_warehouse(spark, args)
            )
        },
        args,
    )


def compact(spark: SparkSession, args: Arguments) -> int:
    """Rewrite the tables in a warehouse folder without their superseded versions."""
    for table in (
        _open_existing_warehouse(spark, args.warehouse_folder).tables().values()
    ):
        maintenance.compact(table)
    return 0


def report(spark: SparkSession, args: Arguments) -> int:
    """Produce the five standard reports from the warehouse."""
    return _output_results(
        reporting.build_warehouse_reports(_open_warehouse(spark, args)), args
    )


def query(spark: SparkSession, args: Arguments) -> int:
    """Run a ready-made query on an extract."""
    return _output_results(
        {args.name: QUERIES[args.name].run(spark, args.extract)}, args
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(
        logging.INFO if args.verbose else logging.ERROR
    )
    try:
        return args.command(SparkSession.getActiveSession() or build_session(), args)
    except FileNotFoundError as error:
        print(error, file=sys.stderr)
        return EXIT_FAILURE


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument("--verbose", action="store_true", help="log every write")
    commands = parser.add_subparsers(required=True)
    options = {
        "name": {"choices": QUERIES, "metavar": "name"},
        "--out": {
            "help": "new folder for the whole result as Parquet; without it, the first rows are shown"
        },
        "--as-of": {
            "type": date.fromisoformat,
            "default": date.today(),
            "help": "day for ages and card expiry",
        },
        "--look-back-hours": {
            "type": float,
            "default": 0.0,
            "help": "how far before the mark to start",
        },
        "--source-options": {
            "type": _json_file,
            "default": {},
            "help": "JSON file of the source's JDBC options",
        },
        "--warehouse-options": {
            "type": _json_file,
            "default": {},
            "help": "JSON file of the warehouse's JDBC options",
        },
        "--txns-table": {
            "default": "txns",
            "help": "name of the transaction table in a source database",
        },
    }

    def add(command: Callable, *arguments: str, **description) -> None:
        sub = commands.add_parser(
            command.__name__,
            help=command.__doc__,
            description=command.__doc__,
            **description,
        )
        sub.set_defaults(command=command)
        for argument in arguments:
            sub.add_argument(argument, **options.get(argument, {}))

    both_ends = (
        "source",
        "warehouse",
        "--source-options",
        "--warehouse-options",
        "--txns-table",
    )
    listing = "queries:\n" + "\n".join(
        f"  {name}: {entry.summary}" for name, entry in QUERIES.items()
    )
    add(load, "csv_folder", "store")
    add(check, "csv_folder", "--out")
    add(audit, "source", "--source-options", "--txns-table", "--as-of", "--out")
    add(rebuild, *both_ends, "--as-of")
    add(refresh, *both_ends, "--as-of", "--look-back-hours")
    add(status, *both_ends, "--out")
    add(compact, "warehouse_folder")
    add(report, "warehouse", "--warehouse-options", "--out")
    add(
        query,
        "name",
        "extract",
        "--out",
        epilog=listing,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    return parser


def _open_source(spark: SparkSession, args: Arguments) -> DatabaseSource | Poll:
    if args.source.startswith("jdbc:"):
        return DatabaseSource(
            Database(spark, args.source, args.source_options), {"txns": args.txns_table}
        )
    return Poll(OperationalStore(spark, args.source).current())


def _open_warehouse(
    spark: SparkSession, args: Arguments, may_be_new: bool = False
) -> Warehouse:
    if args.warehouse.startswith("jdbc:"):
        return Warehouse.in_database(
            Database(spark, args.warehouse, args.warehouse_options)
        )
    return (
        Warehouse.in_folder(spark, args.warehouse)
        if may_be_new
        else _open_existing_warehouse(spark, args.warehouse)
    )


def _open_existing_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """The warehouse in a folder. A mistyped path must not pass for a warehouse without rows."""
    warehouse = Warehouse.in_folder(spark, folder)
    if not any(table.exists() for table in warehouse.tables().values()):
        raise FileNotFoundError(f"There is no warehouse in {folder}")
    return warehouse


def _output_results(results: dict[str, DataFrame], args: Arguments) -> int:
    if args.out:
        reporting.export_reports(results, args.out)
        return 0
    for name, rows in results.items():
        print(name)
        rows.show(MAX_DISPLAY_ROWS, truncate=False)
    return 0


def _json_file(path: str) -> dict[str, str]:
    return json.loads(Path(path).read_text())
