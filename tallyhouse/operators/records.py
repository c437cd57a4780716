"""Parse raw CSV records into cells, validation errors and typed rows.

A records DataFrame has the columns ``record_id``, ``delivery_no``, ``table_name`` and ``content``,
and no header rows. It may contain multiple tables and deliveries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import csv_cells
from tallyhouse.functions.csv_cells import CELL_COLUMNS, case_by_table
from tallyhouse.model.operational import TABLES, Table
from tallyhouse.model.rules import (
    KEY_KINDS,
    LOCAL_KINDS,
    RANGE,
    ROW_RULE,
    Rule,
    get_rules,
    get_rule_tables,
)
from tallyhouse.operators.constraints import (
    CSV_CELL_ACCESSOR,
    all_entries_expr,
    violated_rules_expr,
    violation_expr,
    key_entries_expr,
    explode_entries,
)

IDENTITY_COLUMNS = ("record_id", "delivery_no", "table_name")
HEADER_RECORD_NO = 1

# Record-level error types, most severe first.
ERROR_TYPES = ("malformed", "ill_typed", "rule_broken")

_ALL_TABLES = tuple(TABLES.values())


def drop_headers(archive: DataFrame) -> DataFrame:
    """Return the archive's data records for known tables. A header repeated mid-file is treated as data."""
    data = _filter_by_tables(archive, _ALL_TABLES).filter(
        F.col("record_no") != HEADER_RECORD_NO
    )
    return data.select(*IDENTITY_COLUMNS, "content")


def with_cells(records: DataFrame, tables: Sequence[Table] = _ALL_TABLES) -> DataFrame:
    """Filter records to ``tables`` and split their content into ``CELL_COLUMNS``.

    A record is ``malformed`` if it has invalid quoting or the wrong cell count. All its cells are then null.
    """
    expected_count = case_by_table(lambda table: str(len(table.fields)), tables)
    base_cols = [*records.columns, "malformed"]
    split_df = (
        _filter_by_tables(records, tables)
        .withColumn(
            "raw", F.explode(F.array(csv_cells.split_raw_cells(F.col("content"))))
        )
        .withColumn(
            "malformed", F.expr(f"array_size(raw) IS DISTINCT FROM {expected_count}")
        )
        .selectExpr(
            *base_cols,
            *(
                f"IF(malformed, NULL, get(raw, {index})) AS {name}"
                for index, name in enumerate(CELL_COLUMNS)
            ),
        )
    )
    return select_with_barrier(
        split_df,
        *base_cols,
        *(f"{csv_cells.unquote_sql(name)} AS {name}" for name in CELL_COLUMNS),
    )


def with_values(records: DataFrame, tables: Sequence[Table] = _ALL_TABLES) -> DataFrame:
    """Apply ``with_cells``, then add typed values and ``misfits``, an array flagging cells that fail type validation."""
    parsed = select_with_barrier(
        with_cells(records, tables), "*", *csv_cells.parse_cell_exprs(tables)
    )
    return select_with_barrier(
        parsed,
        "*",
        f"array({', '.join(csv_cells.invalid_cell_exprs(tables))}) AS misfits",
    )


def parse_for_rules(records: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the well-formed records that the rules apply to, with typed values only if the rules need them."""
    parse = (
        with_values
        if any(rule.kind in (RANGE, ROW_RULE) for rule in rules)
        else with_cells
    )
    return parse(records, get_rule_tables(rules)).filter("NOT malformed")


def record_entries(records: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the constraint entries of well-formed records for the given rules, with ``IDENTITY_COLUMNS``."""
    tables = get_rule_tables(rules)
    entries_expr = case_by_table(
        lambda table: key_entries_expr(table, rules, CSV_CELL_ACCESSOR), tables
    )
    parsed = parse_for_rules(records, rules)
    if any(rule.kind in LOCAL_KINDS for rule in rules):
        violated_rules = case_by_table(
            lambda table: violated_rules_expr(table, rules, CSV_CELL_ACCESSOR), tables
        )
        parsed = select_with_barrier(
            parsed.selectExpr("*", f"{entries_expr} AS keys"),
            "*",
            f"{violated_rules} AS broken",
        )
        entries_expr = all_entries_expr("keys", "broken")
    return explode_entries(parsed, entries_expr, *IDENTITY_COLUMNS)


def assess(records: DataFrame, keep_values: bool = False) -> DataFrame:
    """Add record-level validation results, so that downstream steps need not parse the records again.

    ``fault`` is the first of ``ERROR_TYPES`` that applies, or null. ``keys`` lists the record's entries for
    the key rules. With ``keep_values``, the parsed cells replace ``content``, for ``typed_rows_from_assessed``.
    """

    def any_violation_expr(table: Table) -> str:
        return " OR ".join(
            violation_expr(rule, CSV_CELL_ACCESSOR)
            for rule in get_rules(*LOCAL_KINDS, table=table)
        )

    error_expr = f"""CASE WHEN malformed THEN 'malformed' WHEN array_contains(misfits, TRUE) THEN 'ill_typed'
        WHEN {CELL_COLUMNS[0]} IS NULL OR {case_by_table(any_violation_expr)} THEN 'rule_broken' END"""
    keys_expr = case_by_table(
        lambda table: key_entries_expr(table, get_rules(*KEY_KINDS), CSV_CELL_ACCESSOR)
    )
    with_errors = select_with_barrier(
        with_values(records), "*", f"{error_expr} AS fault"
    )
    with_keys = select_with_barrier(
        with_errors, "*", f"IF(malformed, NULL, {keys_expr}) AS keys"
    )
    if keep_values:
        return with_keys.drop("content", "malformed", "lengths", "misfits")
    return with_keys.select(*records.columns, "fault", "keys")


def typed_rows_from_assessed(assessed: DataFrame, table: Table) -> DataFrame:
    """Return the same result as ``typed_rows``, reusing the parsed values retained by ``assess``."""
    return _filter_by_tables(assessed, [table]).selectExpr(*_cell_value_exprs(table))


def typed_rows(records: DataFrame, table: Table, *extra_exprs: str) -> DataFrame:
    """Parse one table's records into typed columns, preceded by the SQL expressions in ``extra_exprs``.

    Cells map to columns by position. Invalid cells are null, as are all cells of a malformed record.
    """
    return with_values(records, [table]).selectExpr(
        *extra_exprs, *_cell_value_exprs(table)
    )


def typed_scan(records: DataFrame, table: Table) -> DataFrame:
    """Return ``typed_rows`` with each record's id, delivery and ``state``: malformed, ill_typed or ok."""
    state_expr = "CASE WHEN malformed THEN 'malformed' WHEN array_contains(misfits, TRUE) THEN 'ill_typed' ELSE 'ok' END"
    return typed_rows(
        records, table, "record_id", "delivery_no", f"{state_expr} AS state"
    )


def select_with_barrier(df: DataFrame, *exprs: str) -> DataFrame:
    """Run ``selectExpr`` through a single-row generator to stop Spark from collapsing adjacent projections.

    Otherwise an expensive expression is inlined into every filter that references its column, and all
    the parsing ends up in one generated method that is too large for the JVM to compile.
    """
    return df.selectExpr(f"inline(array(struct({', '.join(exprs)})))")


def _cell_value_exprs(table: Table) -> list[str]:
    return [
        f"{csv_cells.cell_value(table, column)} AS {column}" for column in table.columns
    ]


def _filter_by_tables(records: DataFrame, tables: Sequence[Table]) -> DataFrame:
    return records.filter(F.col("table_name").isin(*(table.name for table in tables)))
