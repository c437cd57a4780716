"""Data quality checks for delivered CSV records. Each delivery is validated independently.

Only ``check_types`` and ``findings`` include malformed records. The declared rules apply to
well-formed records, and keys are compared by exact cell text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.csv_cells import CELL_COLUMNS, case_by_table
from tallyhouse.model.rules import (
    DOMAIN,
    FOREIGN_KEY,
    NOT_NULL,
    PRIMARY_KEY,
    RANGE,
    ROW_RULE,
    RULES,
    UNIQUE,
    Rule,
    get_referenced_keys,
    get_rules,
    get_rule_tables,
)
from tallyhouse.operators import constraints
from tallyhouse.operators.combine import union_by_name
from tallyhouse.operators.constraints import CSV_CELL_ACCESSOR, rule_attribute
from tallyhouse.operators.records import (
    ERROR_TYPES,
    IDENTITY_COLUMNS,
    parse_for_rules,
    record_entries,
    with_values,
)

_DELIVERY_KEY = ("delivery_no",)
_CELL_ARRAY = f"array({', '.join(CELL_COLUMNS)})"

# Violation counts that ``findings`` reports alongside the record count. All are zero for a valid delivery.
VIOLATION_TYPES = (*ERROR_TYPES, "bad_keys", "bad_references")


def check_types(records: DataFrame) -> DataFrame:
    """Return cells that violate their column's type or length, plus one row per malformed record."""
    column_names = case_by_table(
        lambda table: f"array({', '.join(map(repr, table.columns))})"
    )
    return (
        with_values(records)
        .filter("malformed OR array_contains(misfits, TRUE)")
        .selectExpr(
            "*", "posexplode(IF(malformed, array(TRUE), misfits)) AS (place, found)"
        )
        .filter("found")
        .selectExpr(
            *IDENTITY_COLUMNS,
            f"IF(malformed, '*', {column_names}[place]) AS column_name",
            "IF(malformed, 'malformed', IF(lengths[place] IS NULL, 'bad_value', 'too_long')) AS problem",
            f"{_CELL_ARRAY}[place] AS cell",
        )
    )


def check_not_null(records: DataFrame) -> DataFrame:
    """Return unquoted empty cells in NOT NULL columns."""
    return _find_violating_cells(records, get_rules(NOT_NULL)).select(
        *IDENTITY_COLUMNS, _column_name()
    )


def check_domains(records: DataFrame) -> DataFrame:
    """Return cells that do not exactly match one of their column's allowed values."""
    return _find_violating_cells(records, get_rules(DOMAIN)).select(
        *IDENTITY_COLUMNS, _column_name(), "cell"
    )


def check_ranges(records: DataFrame) -> DataFrame:
    """Return cells whose typed value is outside their column's allowed range."""
    return _find_violating_cells(records, get_rules(RANGE)).select(
        *IDENTITY_COLUMNS, _column_name(), "cell"
    )


def check_row_rules(records: DataFrame) -> DataFrame:
    """Return records updated before their start time, and transfers to the sending account."""
    rule_name = rule_attribute(
        lambda rule: (
            "updated_before_start" if rule.field.not_before else "self_transfer"
        )
    )
    return _find_violating_cells(records, get_rules(ROW_RULE)).select(
        *IDENTITY_COLUMNS, rule_name.alias("rule"), "cell", "other_cell"
    )


def check_primary_keys(records: DataFrame) -> DataFrame:
    """Return null or duplicate primary keys. One variant means exact duplicates; more means conflicting records."""
    key_cols = ("delivery_no", "table_name", "key_value")
    variants = _fingerprint_records(records).groupBy(*key_cols, "fingerprint")
    return (
        variants.agg(
            F.count("*").alias("records"), F.min("record_id").alias("record_id")
        )
        .groupBy(*key_cols)
        .agg(
            F.sum("records").alias("records"),
            F.count("*").alias("variants"),
            F.min("record_id").alias("first_record_id"),
        )
        .filter("records > 1 OR key_value IS NULL")
    )


def check_unique_keys(records: DataFrame) -> DataFrame:
    """Return records that violate a unique constraint. The value is omitted because it may be sensitive."""
    rules = get_rules(UNIQUE)
    first_record_id = F.min("record_id").alias("first_record_id")
    duplicates = constraints.find_duplicate_entries(
        record_entries(records, rules), rules, _DELIVERY_KEY, first_record_id
    )
    return duplicates.select(
        *IDENTITY_COLUMNS, _column_name(), "holders", "first_record_id"
    )


def check_foreign_keys(records: DataFrame) -> DataFrame:
    """Return foreign key cells with no well-formed parent record, ignoring other errors in either record."""
    rules = get_rules(FOREIGN_KEY)
    parents = record_entries(records, get_referenced_keys(rules))
    return constraints.find_orphan_entries(
        record_entries(records, rules), parents, rules, _DELIVERY_KEY
    ).select(
        *IDENTITY_COLUMNS,
        _column_name(),
        F.col("value").alias("cell"),
        rule_attribute(lambda rule: rule.key.table.name).alias("parent_table"),
    )


def all_checks(records: DataFrame) -> dict[str, DataFrame]:
    """Return each check's result, keyed by name. Together they cover every reason a load rejects records."""
    checks = (
        check_types,
        check_not_null,
        check_domains,
        check_ranges,
        check_row_rules,
        check_primary_keys,
        check_unique_keys,
        check_foreign_keys,
    )
    return {check.__name__: check(records) for check in checks}


def constraint_report(records: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count checked records and violations for each declared rule and each ``delivery_no`` in ``deliveries``."""
    return constraints.build_constraint_report(
        record_entries(records, RULES), deliveries.select(*_DELIVERY_KEY).distinct()
    )


def findings(assessed: DataFrame) -> DataFrame:
    """Count assessed ``records`` and each of ``VIOLATION_TYPES`` per delivery and table."""
    group_cols = ("delivery_no", "table_name")
    record_counts = assessed.groupBy(*group_cols).agg(
        F.count("*").alias("records"),
        *(F.count_if(F.col("fault") == error).alias(error) for error in ERROR_TYPES),
    )
    is_foreign_key = rule_attribute(lambda rule: rule.kind) == FOREIGN_KEY
    key_violations = constraints.count_violations(
        constraints.explode_entries(assessed, "keys", *_DELIVERY_KEY), _DELIVERY_KEY
    ).select(
        *_DELIVERY_KEY,
        rule_attribute(lambda rule: rule.table.name).alias("table_name"),
        F.when(~is_foreign_key, F.col("violations")).alias("bad_keys"),
        F.when(is_foreign_key, F.col("violations")).alias("bad_references"),
    )
    sums = (
        F.zeroifnull(F.sum(column)).alias(column)
        for column in ("records", *VIOLATION_TYPES)
    )
    return (
        union_by_name([record_counts, key_violations]).groupBy(*group_cols).agg(*sums)
    )


def delivery_diff(records: DataFrame, files: DataFrame) -> DataFrame:
    """Return the keys that each delivery added, removed or changed relative to the previous delivery.

    ``files`` lists the ``table_name`` values in each ``delivery_no``. A table is compared only
    if it is in both deliveries. Exact duplicates, quoting and row order are ignored.
    """
    # There are at most two comparison rows per delivery and table, so an unpartitioned window and a broadcast are safe.
    delivery_window = Window.orderBy("delivery_no")
    comparisons = (
        files.groupBy("delivery_no")
        .agg(F.collect_set("table_name").alias("tables"))
        .select(
            "delivery_no",
            F.lag("delivery_no").over(delivery_window).alias("previous_no"),
            F.array_intersect("tables", F.lag("tables").over(delivery_window)).alias(
                "tables"
            ),
        )
        .selectExpr("delivery_no", "previous_no", "explode(tables) AS table_name")
        .selectExpr(
            "delivery_no",
            "table_name",
            "explode(array(previous_no, delivery_no)) AS seen_in",
        )
    )
    return (
        _fingerprint_records(records)
        .filter("key_value IS NOT NULL")
        .withColumnRenamed("delivery_no", "seen_in")
        .join(F.broadcast(comparisons), ["table_name", "seen_in"])
        .groupBy("delivery_no", "table_name", "key_value", "fingerprint")
        .agg(
            F.expr("any(seen_in != delivery_no) AS old"),
            F.expr("any(seen_in = delivery_no) AS new"),
        )
        .groupBy("delivery_no", "table_name", "key_value")
        .agg(
            F.expr(
                """CASE WHEN NOT any(old) THEN 'added' WHEN NOT any(new) THEN 'removed'
                        WHEN any(old != new) THEN 'changed' END AS change"""
            )
        )
        .filter("change IS NOT NULL")
    )


def _find_violating_cells(records: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per record and violated row-level rule, with its ``cell`` and the compared ``other_cell``."""

    def get_other_cell_index(rule: Rule) -> int:
        return rule.table.position(
            rule.field.not_before or rule.field.differs_from or rule.field.name
        )

    violated_rules = case_by_table(
        lambda table: constraints.violated_rules_expr(table, rules, CSV_CELL_ACCESSOR),
        get_rule_tables(rules),
    )
    cells = F.expr(_CELL_ARRAY)
    return (
        parse_for_rules(records, rules)
        .selectExpr("*", f"explode({violated_rules}) AS rule")
        .filter("rule IS NOT NULL")
        .withColumn(
            "cell",
            cells[rule_attribute(lambda rule: rule.table.position(rule.field.name))],
        )
        .withColumn("other_cell", cells[rule_attribute(get_other_cell_index)])
    )


def _fingerprint_records(records: DataFrame) -> DataFrame:
    """Reduce well-formed records to their key and a SHA-256 of their cells, to avoid shuffling long text."""
    return parse_for_rules(records, get_rules(PRIMARY_KEY)).selectExpr(
        *IDENTITY_COLUMNS,
        f"{CELL_COLUMNS[0]} AS key_value",
        f"unhex(sha2(to_json({_CELL_ARRAY}), 256)) AS fingerprint",
    )


def _column_name() -> Column:
    return rule_attribute(lambda rule: rule.field.name).alias("column_name")
