"""Compare a DataFrame with the result of a DuckDB query on the same Parquet files."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from tallyhouse.model.operational import FEEDS, TABLES

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect(extract_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in an extract."""
    connection = duckdb.connect()
    for name in (*TABLES, *FEEDS.values(), "csv_records", "export_keys"):
        path = Path(extract_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows with nulls first, ignoring double values because their last digits may vary."""

    def sort_key(row: tuple) -> list:
        return [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_matches_sql(
    df: DataFrame, sql: str, extract_dir: str | Path, ordered: bool = False
) -> int:
    """Assert that column names, types and rows match the SQL result, and return the row count.

    Doubles are compared with a relative tolerance of 1e-9; all other values must match exactly.
    """
    with connect(extract_dir) as connection:
        result = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
            for dtype in result.types
        ]
        assert df.dtypes == list(zip(result.columns, types, strict=True))
        expected = result.fetchall()
    actual = [tuple(row) for row in df.collect()]
    if not ordered:
        actual = sort_rows(actual)
        expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
    assert len(actual) == len(expected)
    return len(actual)


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the ``explain`` output. After an action on the DataFrame, it includes the final adaptive plan."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )
