"""Strict parsing of CSV records and their cells.

Spark's CSV parser tolerates malformed quoting and its casts accept strings such as ``2025`` as a
date, so neither reliably detects invalid records. These expressions do.

Records from all tables are parsed in one pass, so cells are named by position: ``cell_5`` is the
sixth cell's text, and ``money_5`` is its parsed value in tables with an amount at that position. Most
expressions are SQL strings, so the checks for all columns can be composed into a single expression.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.model.operational import (
    DATE,
    MONEY,
    SMALLINT,
    TABLES,
    TEXT,
    TIME,
    Table,
)

CELL_COLUMNS = tuple(
    f"cell_{position}"
    for position in range(max(len(table.fields) for table in TABLES.values()))
)

# A cell is either quoted, with inner quotes doubled, or unquoted. Possessive quantifiers prevent
# backtracking, so matching takes linear time and constant stack space regardless of cell length.
_CELL_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+'

# Each type's column name prefix and the regex its text must match, ignoring surrounding spaces.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_FORMATS = {
    SMALLINT: ("number", r"[+-]?[0-9]+"),
    MONEY: ("money", r"[+-]?[0-9]+(?:\.[0-9]+)?"),
    DATE: ("date", _DATE_PATTERN),
    TIME: (
        "time",
        _DATE_PATTERN
        + r"[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?",
    ),
}


def split_raw_cells(record: Column) -> Column:
    """Split a record into raw cells, returning null for malformed quoting or invalid UTF-8."""
    is_plain = ~(record.contains('"') | record.contains("\r") | record.contains("\n"))
    has_valid_quoting = record.rlike(
        rf"\A(?:{_CELL_PATTERN})(?:,(?:{_CELL_PATTERN}))*+\z"
    )
    return (
        F.when(~F.is_valid_utf8(record), None)
        .when(is_plain, F.split(record, ","))
        .when(
            has_valid_quoting,
            F.regexp_extract_all(
                F.concat(record, F.lit(",")), F.lit(f"({_CELL_PATTERN}),")
            ),
        )
    )


def unquote_sql(raw_cell: str) -> str:
    """Return SQL that unquotes a raw cell without trimming. An empty cell is null if unquoted and '' if quoted."""
    unescaped = f"""replace(substr({raw_cell}, 2, length({raw_cell}) - 2), '""', '"')"""
    return f"""CASE WHEN startswith({raw_cell}, '"') THEN {unescaped} WHEN {raw_cell} != '' THEN {raw_cell} END"""


def cell_text(table: Table, column: str) -> str:
    """Return the name of the positional cell column that holds the text of ``column``."""
    return CELL_COLUMNS[table.position(column)]


def cell_value(table: Table, column: str) -> str:
    """Return SQL for a column's typed value, which is null if invalid. Requires the ``parse_cell_exprs`` columns."""
    field = table.field(column)
    cell_col = cell_text(table, column)
    if field.type != TEXT:
        return _value_column_name(table.position(column), field.type)
    text_expr = f"rpad({cell_col}, {field.length})" if field.padded else cell_col
    return f"IF(length({cell_col}) <= {field.length}, {text_expr}, NULL)"


def parse_cell_exprs(tables: Collection[Table]) -> list[str]:
    """Return SQL expressions that parse each non-text cell, plus a ``lengths`` array of maximum text lengths."""

    def cast_expr(position: int, data_type: str, table_names: list[str]) -> str:
        cell_col = CELL_COLUMNS[position]
        pattern = _TYPE_FORMATS[data_type][1]
        condition = rf"table_name IN ({', '.join(map(repr, table_names))}) AND {cell_col} RLIKE r'\A *+{pattern} *+\z'"
        return f"IF({condition}, try_cast({cell_col} AS {data_type}), NULL) AS {_value_column_name(position, data_type)}"

    def max_lengths_expr(table: Table) -> str:
        return (
            f"array({', '.join(str(field.length or 'NULL') for field in table.fields)})"
        )

    value_exprs = [
        cast_expr(*typed_position, table_names)
        for typed_position, table_names in _get_typed_positions(tables).items()
    ]
    return [*value_exprs, f"{case_by_table(max_lengths_expr, tables)} AS lengths"]


def invalid_cell_exprs(tables: Collection[Table]) -> list[str]:
    """Return a SQL predicate for each of ``CELL_COLUMNS`` that is true if the cell is non-null and invalid."""
    typed_positions = _get_typed_positions(tables)

    def invalid_expr(position: int) -> str:
        parse_failures = [
            f"{_value_column_name(index, data_type)} IS NULL"
            for index, data_type in typed_positions
            if index == position
        ]
        too_long = f"(length({CELL_COLUMNS[position]}) <= get(lengths, {position})) IS NOT TRUE"
        return " AND ".join(
            [f"{CELL_COLUMNS[position]} IS NOT NULL", *parse_failures, too_long]
        )

    return [invalid_expr(position) for position in range(len(CELL_COLUMNS))]


def case_by_table(
    build_expr: Callable[[Table], str], tables: Collection[Table] = TABLES.values()
) -> str:
    """Return a SQL CASE expression that branches on the record's ``table_name``."""
    branches = " ".join(
        f"WHEN '{table.name}' THEN {build_expr(table)}" for table in tables
    )
    return f"CASE table_name {branches} END"


def _get_typed_positions(tables: Collection[Table]) -> dict[tuple[int, str], list[str]]:
    """Map each non-text (position, type) pair to the names of the tables that have such a column."""
    table_names = defaultdict(list)
    for table in tables:
        for position, field in enumerate(table.fields):
            if field.type != TEXT:
                table_names[position, field.type].append(table.name)
    return table_names


def _value_column_name(position: int, data_type: str) -> str:
    return f"{_TYPE_FORMATS[data_type][0]}_{position}"
