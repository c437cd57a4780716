"""Validate typed tables or CSV records against the declared constraint rules.

Rows are converted to entries of (rule number, value). The value is the row's key or foreign key
as text, or null for a violation of a local (row-level) rule. Entries from all tables share one
schema, so all key rules are validated in a single shuffle that carries only keys and
pre-aggregates skewed keys on the map side.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.csv_cells import cell_text, cell_value
from tallyhouse.model.operational import Table
from tallyhouse.model.rules import (
    DOMAIN,
    FOREIGN_KEY,
    KEY_KINDS,
    LOCAL_KINDS,
    NOT_NULL,
    PRIMARY_KEY,
    RANGE,
    RULES,
    Rule,
    get_referenced_keys,
    get_rule_tables,
)
from tallyhouse.operators.combine import lookup_join, union_by_name


class ColumnAccessor(NamedTuple):
    """SQL expression builders for a column's raw text and typed value."""

    text: Callable[[Table, str], str]
    value: Callable[[Table, str], str]


TYPED_COLUMN_ACCESSOR = ColumnAccessor(
    lambda table, column: column, lambda table, column: column
)
CSV_CELL_ACCESSOR = ColumnAccessor(cell_text, cell_value)


def find_violating_rows(tables: Mapping[str, DataFrame], rule: Rule) -> DataFrame:
    """Return the rows of a typed table that violate a rule, including every occurrence of a duplicate key."""
    df = tables[rule.table.name]
    column = rule.field.name
    if rule.kind in LOCAL_KINDS:
        return df.filter(violation_expr(rule, TYPED_COLUMN_ACCESSOR))
    non_null_df = df.filter(F.col(column).isNotNull())
    if rule.kind == FOREIGN_KEY:
        parent_keys = tables[rule.key.table.name].select(
            F.col(rule.key.field.name).alias(column)
        )
        return lookup_join(non_null_df, parent_keys.distinct(), column, "left_anti")
    duplicates = lookup_join(
        non_null_df,
        non_null_df.groupBy(column).count().filter("count > 1"),
        column,
        "left_semi",
    )
    return (
        duplicates.unionByName(df.filter(F.col(column).isNull()))
        if rule.kind == PRIMARY_KEY
        else duplicates
    )


def build_table_constraint_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run ``build_constraint_report`` on typed tables, such as a Parquet snapshot or database tables."""
    entries = build_table_entries(tables, RULES)
    return build_constraint_report(
        entries, scopes=entries.sparkSession.range(1, numPartitions=1).select()
    )


def build_constraint_report(entries: DataFrame, scopes: DataFrame) -> DataFrame:
    """Count checked and violating rows for each row of ``scopes`` and every rule, including passing rules.

    The columns of ``scopes`` split the entries into independently validated groups, such as deliveries.
    """
    scope_cols = scopes.columns
    all_rules = scopes.withColumn(
        "rule", F.explode(F.sequence(F.lit(0), F.lit(len(RULES) - 1)))
    )
    labels = {
        "table_name": rule_attribute(lambda rule: rule.table.name),
        "rule_kind": rule_attribute(lambda rule: rule.kind),
        "column_name": rule_attribute(lambda rule: rule.field.name),
    }
    table_row_count = F.max(F.when(F.col("rule_kind") == PRIMARY_KEY, F.col("entries")))
    return (
        all_rules.join(
            count_violations(entries, scope_cols), [*scope_cols, "rule"], "left"
        )
        .withColumns(labels)
        .select(
            *scope_cols,
            *labels,
            F.zeroifnull(
                table_row_count.over(Window.partitionBy(*scope_cols, "table_name"))
            ).alias("checked"),
            F.zeroifnull("violations").alias("violations"),
        )
    )


def count_violations(entries: DataFrame, scope_cols: Sequence[str] = ()) -> DataFrame:
    """Count entries and violations per scope and rule, omitting rules with no entries."""
    is_foreign_key = rule_attribute(lambda rule: rule.kind == FOREIGN_KEY)
    is_violation = F.when(is_foreign_key, F.expr("holders = 0")).otherwise(
        F.expr("times > 1 OR value IS NULL")
    )
    return (
        count_key_occurrences(entries, scope_cols)
        .groupBy(*scope_cols, "rule")
        .agg(
            F.sum("times").alias("entries"),
            F.sum(F.when(is_violation, F.col("times")).otherwise(0)).alias(
                "violations"
            ),
        )
    )


def count_key_occurrences(
    entries: DataFrame, scope_cols: Sequence[str] = (), **extra_aggs: Column
) -> DataFrame:
    """Count each value's occurrences per scope and rule (``times``) and in the rule's key (``holders``).

    A key and the foreign keys referencing it are counted in one aggregation to avoid a join.
    ``extra_aggs`` are computed over the same entries.
    """
    slots = range(max(len(_rules_sharing_key(rule)) for rule in RULES))
    slot_counts = F.expr(
        f"array({', '.join(f'count_if(slot = {slot})' for slot in slots)}) AS uses"
    )
    rule_in_slot = rule_attribute(
        lambda key: [rule.number for rule in _rules_sharing_key(key)], "key"
    )[F.col("slot")]
    return (
        entries.withColumns(
            {
                "key": key_rule_number(),
                "slot": rule_attribute(
                    lambda rule: _rules_sharing_key(rule).index(rule)
                ),
            }
        )
        .groupBy(*scope_cols, "key", "value")
        .agg(
            slot_counts,
            *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
        )
        .selectExpr("*", "uses[0] AS holders", "posexplode(uses) AS (slot, times)")
        .filter("times > 0")
        .select(
            *scope_cols,
            rule_in_slot.alias("rule"),
            "value",
            "times",
            "holders",
            *extra_aggs,
        )
    )


def find_duplicate_entries(
    entries: DataFrame,
    keys: Sequence[Rule],
    scope_cols: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Return entries of ``keys`` with duplicate values, adding their count (``holders``) and ``extra_aggs``."""
    key_entries = filter_entries_by_rules(entries, keys)
    group_cols = ["value", "rule", *scope_cols]
    duplicates = (
        key_entries.groupBy(*group_cols)
        .agg(F.count("*").alias("holders"), *extra_aggs)
        .filter("holders > 1")
    )
    return lookup_join(key_entries, duplicates, group_cols)


def find_orphan_entries(
    children: DataFrame,
    parents: DataFrame,
    foreign_keys: Sequence[Rule],
    scope_cols: Sequence[str],
) -> DataFrame:
    """Return entries of ``foreign_keys`` that have no matching key in ``parents``."""
    parent_keys = (
        filter_entries_by_rules(parents, get_referenced_keys(foreign_keys))
        .selectExpr("value", "rule AS key", *scope_cols)
        .distinct()
    )
    child_entries = filter_entries_by_rules(children, foreign_keys).withColumn(
        "key", key_rule_number()
    )
    return lookup_join(
        child_entries, parent_keys, parent_keys.columns, "left_anti"
    ).drop("key")


def build_table_entries(
    tables: Mapping[str, DataFrame], rules: Sequence[Rule]
) -> DataFrame:
    """Convert typed tables to (``table_name``, ``rule``, ``value``) entries for the given rules."""

    def build_entries(table: Table) -> DataFrame:
        entries_sql = all_entries_expr(
            key_entries_expr(table, rules, TYPED_COLUMN_ACCESSOR),
            violated_rules_expr(table, rules, TYPED_COLUMN_ACCESSOR),
        )
        return explode_entries(
            tables[table.name], entries_sql, f"'{table.name}' AS table_name"
        )

    return union_by_name(map(build_entries, get_rule_tables(rules)))


def key_entries_expr(
    table: Table, rules: Sequence[Rule], accessor: ColumnAccessor
) -> str:
    """Build a SQL array of a row's entries for the table's key rules. Nulls pass, except in a primary key."""

    def entry_expr(rule: Rule) -> str:
        text = accessor.text(table, rule.field.name)
        rule_number = (
            rule.number
            if rule.kind == PRIMARY_KEY
            else f"IF({text} IS NULL, NULL, {rule.number})"
        )
        return f"struct({rule_number} AS rule, {text} AS value)"

    return f"array({', '.join(entry_expr(rule) for rule in rules if rule.table == table and rule.kind in KEY_KINDS)})"


def violated_rules_expr(
    table: Table, rules: Sequence[Rule], accessor: ColumnAccessor
) -> str:
    """Build a SQL array with one element per local rule of the table: its number if violated, otherwise null."""
    local_rules = [
        rule for rule in rules if rule.table == table and rule.kind in LOCAL_KINDS
    ]
    return f"array({', '.join(f'IF({violation_expr(rule, accessor)}, {rule.number}, NULL)' for rule in local_rules)})"


def all_entries_expr(key_entries_sql: str, violated_rules_sql: str) -> str:
    """Build a SQL array of a row's key entries plus one entry per violated local rule."""
    local_entries_sql = f"CAST(arrays_zip({violated_rules_sql}, array()) AS array<struct<rule: int, value: string>>)"
    return f"concat({key_entries_sql}, {local_entries_sql})"


def explode_entries(
    df: DataFrame, entries_sql: str, *passthrough_cols: str
) -> DataFrame:
    """Explode an array of entries into one row per entry, retaining ``passthrough_cols``."""
    return df.selectExpr(*passthrough_cols, f"inline({entries_sql})").filter(
        "rule IS NOT NULL"
    )


def filter_entries_by_rules(entries: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Filter entries to the given rules. The table name predicate lets Spark prune the other tables."""
    table_names = [table.name for table in get_rule_tables(rules)]
    return entries.filter(
        f"table_name IN ({_to_sql_literals(table_names)}) AND rule IN ({_to_sql_literals([r.number for r in rules])})"
    )


def violation_expr(rule: Rule, accessor: ColumnAccessor) -> str:
    """Build a SQL predicate for rows that violate a local rule. As in SQL CHECK, null comparisons pass."""
    table, field = rule.table, rule.field
    text = accessor.text(table, field.name)
    value = accessor.value(table, field.name)
    if rule.kind == NOT_NULL:
        return f"{text} IS NULL"
    if rule.kind == DOMAIN:
        return f"{text} NOT IN ({_to_sql_literals(field.allowed)})"
    if rule.kind == RANGE:
        return f"NOT ({value} {field.bound})"
    if field.not_before:
        return f"{value} < {accessor.value(table, field.not_before)}"
    return f"{text} = {accessor.text(table, field.differs_from)}"


def rule_attribute(getter: Callable[[Rule], object], column: str = "rule") -> Column:
    """Look up a rule attribute, such as its column name, by the rule number in ``column``."""
    return F.expr(
        f"array({_to_sql_literals([getter(rule) for rule in RULES])})[{column}]"
    )


def key_rule_number() -> Column:
    """Return the rule number of the key that an entry belongs to or references."""
    return rule_attribute(lambda rule: rule.key.number)


def _rules_sharing_key(rule: Rule) -> list[Rule]:
    """Return the rule's key followed by the foreign keys referencing it, or just the rule if it is local."""
    return [rule] if rule.kind in LOCAL_KINDS else [rule.key, *rule.key.foreign_keys]


def _to_sql_literals(constants: Sequence) -> str:
    """Format declared names, numbers or lists of them as comma-separated SQL literals."""
    return ", ".join(
        f"array({_to_sql_literals(item)})" if isinstance(item, list) else repr(item)
        for item in constants
    )
