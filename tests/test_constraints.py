"""Tests that every constraint is declared, passes on valid tables and detects a violating row."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.model import rules
from tallyhouse.model.operational import DATE, MONEY, SMALLINT, TABLES
from tallyhouse.model.rules import RULES, get_rules
from tallyhouse.operators import record_checks
from tallyhouse.operators.constraints import (
    build_table_constraint_report,
    find_violating_rows,
)
from tallyhouse.operators.records import drop_headers
from tests.building import build_archive, create_df, after_start, valid_tables
from tests.comparing import collect_sorted

OUT_OF_BOUNDS = {DATE: date(1900, 1, 1), MONEY: Decimal("-0.01"), SMALLINT: 13}


def make_violating_row(rule):
    """Return a copy of a valid row modified to violate the rule. The copy also duplicates that row's keys."""
    row = valid_tables()[rule.table.name][0]
    field = rule.field
    invalid_values = {
        rules.PRIMARY_KEY: None,
        rules.NOT_NULL: None,
        rules.UNIQUE: row[field.name],
        rules.FOREIGN_KEY: f"{row[field.name]} ",
        rules.DOMAIN: str(row[field.name]).lower(),
        rules.RANGE: OUT_OF_BOUNDS.get(field.type),
        rules.ROW_RULE: (
            row[field.differs_from]
            if field.differs_from
            else after_start(microseconds=-1)
        ),
    }
    return row | {field.name: invalid_values[rule.kind]}


def create_dfs(spark, tables):
    return {name: create_df(spark, name, rows) for name, rows in tables.items()}


@pytest.fixture(scope="module")
def broken_tables():
    tables = valid_tables()
    for rule in RULES:
        tables[rule.table.name].append(make_violating_row(rule))
    return tables


@pytest.fixture(scope="module")
def broken_report(spark, broken_tables):
    return collect_sorted(
        build_table_constraint_report(create_dfs(spark, broken_tables))
    )


def test_schema_declares_87_rules_on_60_columns():
    assert sum(len(table.fields) for table in TABLES.values()) == 60
    assert Counter(rule.kind for rule in RULES) == {
        "primary_key": 7,
        "not_null": 45,
        "unique": 4,
        "foreign_key": 11,
        "domain": 8,
        "range": 7,
        "row_rule": 5,
    }


def test_valid_tables_pass_every_rule(spark):
    report = build_table_constraint_report(create_dfs(spark, valid_tables())).collect()
    assert len(report) == len(RULES)
    assert all(
        row.violations == 0 and row.checked == len(valid_tables()[row.table_name])
        for row in report
    )


def test_every_rule_detects_its_violating_row(broken_report):
    for _, kind, _, _, violations in broken_report:
        assert (
            violations > 1
            if kind in (rules.PRIMARY_KEY, rules.UNIQUE)
            else violations == 1
        )


def test_raw_records_and_typed_tables_produce_same_report(
    spark, broken_tables, broken_report
):
    records_df = create_df(spark, "csv_records", build_archive({1: broken_tables}))
    report_df = record_checks.constraint_report(drop_headers(records_df), records_df)
    assert collect_sorted(report_df.drop("delivery_no")) == broken_report


@pytest.mark.parametrize("kind", [*rules.KEY_KINDS, *rules.LOCAL_KINDS])
def test_violating_rows_match_report_counts(spark, broken_tables, broken_report, kind):
    rule = get_rules(kind, table=TABLES["txns"])[-1]
    violating_rows = collect_sorted(
        find_violating_rows(create_dfs(spark, broken_tables), rule)
    )
    assert tuple(make_violating_row(rule).values()) in violating_rows
    assert (
        "txns",
        kind,
        rule.field.name,
        len(broken_tables["txns"]),
        len(violating_rows),
    ) in broken_report
