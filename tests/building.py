"""Factories for valid test rows, and helpers to convert them to DataFrames, extracts and CSV files.

All names, contact details and card numbers are synthetic.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model.operational import (
    ARCHIVE_COLUMNS,
    FEEDS,
    KEY_EXPORT_COLUMNS,
    TABLES,
    to_ddl,
    feed_columns,
)
from tallyhouse.runtime.session import create_small_df

Rows = Sequence[Mapping]

START = datetime(2025, 1, 10, 12)
AS_OF = date(2026, 7, 1)

COLUMNS = (
    {name: table.columns for name, table in TABLES.items()}
    | {feed: feed_columns(name) for name, feed in FEEDS.items()}
    | {"csv_records": ARCHIVE_COLUMNS, "export_keys": KEY_EXPORT_COLUMNS}
)

_ARROW_TYPES = {
    "string": pa.string(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def after_start(**duration: float) -> datetime:
    """Return ``START`` plus the given duration."""
    return START + timedelta(**duration)


def customer(key: str = "C1", **changes) -> dict:
    values = [
        key,
        "Ada",
        "Example",
        f"{key}@example.test",
        "000",
        date(1990, 5, 5),
        START,
        START,
    ]
    return _row("customers", values, changes)


def account(key: str = "A1", **changes) -> dict:
    return _row(
        "accounts",
        [key, "C1", f"N-{key}", "CURRENT", "QRM", Decimal(10), "ACTIVE", START, START],
        changes,
    )


def card(key: str = "K1", **changes) -> dict:
    return _row(
        "cards",
        [
            key,
            "A1",
            f"0000-{key}",
            "DEBIT",
            12,
            2030,
            "made-up",
            "ACTIVE",
            START,
            START,
        ],
        changes,
    )


def txn(key: str = "T1", **changes) -> dict:
    values = [
        key,
        "A1",
        None,
        f"R-{key}",
        "TOPUP",
        Decimal(5),
        "QRM",
        START,
        START,
        "SETTLED",
        None,
    ]
    return _row("txns", values, changes)


def purchase(key: str = "R-T1", **changes) -> dict:
    return _row(
        "purchase", [key, "K1", "Corner Shop", "Grocery", None, None, None], changes
    )


def cashout(key: str = "R-T1", **changes) -> dict:
    return _row(
        "cashout",
        [key, "A1", "ATM", Decimal(1), "QRM", Decimal(5), "QRM", START, None],
        changes,
    )


def transfer(key: str = "R-T1", **changes) -> dict:
    return _row("transfers", [key, "A1", "A2", "ACH", START, None], changes)


def change(change_id: int, batch_no: int, row: Mapping) -> dict:
    """Build a change feed record from a row."""
    return {"change_id": change_id, "batch_no": batch_no, **row}


def valid_tables() -> dict[str, list[dict]]:
    """Return seven tables that pass validation, with one transaction for each type that has a detail table."""
    return {
        "customers": [
            customer("C1", first_name='Ada "the\r\nfirst",'),
            customer("C2", email=None, last_name=""),
        ],
        "accounts": [
            account("A1"),
            account("A2", customer_id="C2", balance=Decimal("9999999999999999.99")),
        ],
        "cards": [card("K1")],
        "txns": [
            txn(
                "T1",
                transaction_type="PURCHASE",
                card_id="K1",
                description="one\n\ntwo",
            ),
            txn(
                "T2",
                transaction_type="CASHOUT",
                description="NULL",
                updated_at=after_start(microseconds=1),
            ),
            txn("T3", transaction_type="TRANSFER", description=""),
        ],
        "purchase": [purchase("R-T1")],
        "cashout": [cashout("R-T2")],
        "transfers": [transfer("R-T3", note="back\\slash 🙂")],
    }


def create_df(spark: SparkSession, table_name: str, rows: Rows) -> DataFrame:
    """Create a DataFrame with the schema of the given table or feed."""
    return create_small_df(
        spark,
        [[row[column] for column in COLUMNS[table_name]] for row in rows],
        to_ddl(COLUMNS[table_name]),
    )


def write_rows(path: Path, table_name: str, rows: Rows) -> None:
    """Write the rows of a table or feed to a single Parquet file."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in COLUMNS[table_name].items()}
    )
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_extract(output_dir: Path, tables: Mapping[str, Rows]) -> str:
    for name in COLUMNS:
        write_rows(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


def csv_record(values: Sequence) -> str:
    """Format values as a CSV record, quoting fields only where needed."""

    def format_field(value: object) -> str:
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"'
            if value == "" or set(text) & set('",\r\n')
            else text
        )

    return ",".join(map(format_field, values))


def write_csv_folder(
    output_dir: Path, tables: Mapping[str, Rows], line_sep: str = "\r\n"
) -> str:
    """Write each table as ``<name>.csv`` with a BOM and a header."""
    output_dir.mkdir()
    for name, rows in tables.items():
        records = [
            csv_record(list(TABLES[name].columns)),
            *(csv_record(list(row.values())) for row in rows),
        ]
        (output_dir / f"{name}.csv").write_bytes(
            "".join(record + line_sep for record in records).encode("utf-8-sig")
        )
    return str(output_dir)


def build_archive(
    deliveries: Mapping[int, Mapping[str, Sequence[Mapping | str]]],
) -> list[dict]:
    """Build CSV archive records with one file per table in each delivery. Rows may be mappings or raw CSV text."""
    records = []
    for delivery_no, tables in deliveries.items():
        for name, rows in tables.items():
            contents = [
                row if isinstance(row, str) else csv_record(list(row.values()))
                for row in rows
            ]
            for record_no, content in enumerate(
                ["\N{BYTE ORDER MARK}header", *contents], start=1
            ):
                values = [
                    len(records) + 1,
                    delivery_no,
                    name,
                    f"{name}.csv",
                    record_no,
                    content,
                ]
                records.append(_row("csv_records", values, {}))
    return records


def key_export(number: int, started_at: datetime, **ids: Sequence[str]) -> list[dict]:
    """Build key export rows from the IDs given for each table."""
    entries = [(table, key) for table, keys in ids.items() for key in keys]
    return [
        _row("export_keys", [number * 10_000 + i, number, started_at, *entry], {})
        for i, entry in enumerate(entries)
    ]


def _row(table_name: str, values: Sequence, changes: Mapping) -> dict:
    assert changes.keys() <= COLUMNS[table_name].keys()
    return dict(zip(COLUMNS[table_name], values, strict=True)) | dict(changes)
