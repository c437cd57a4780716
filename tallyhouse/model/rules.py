"""Numbered registry of validation rules for the operational tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from tallyhouse.model.operational import TABLES, Field, Table

PRIMARY_KEY = "primary_key"
UNIQUE = "unique"
FOREIGN_KEY = "foreign_key"
NOT_NULL = "not_null"
DOMAIN = "domain"
RANGE = "range"
ROW_RULE = "row_rule"

# Key rules compare values across rows. All other kinds are row-level checks.
KEY_KINDS = (PRIMARY_KEY, UNIQUE, FOREIGN_KEY)
LOCAL_KINDS = (NOT_NULL, DOMAIN, RANGE, ROW_RULE)


@dataclass(frozen=True)
class Rule:
    """A validation rule on a single column. ``number`` is its index in ``RULES``."""

    number: int
    kind: str
    table: Table
    field: Field

    @property
    def column(self) -> str:
        """Qualified column name, as ``table.column``."""
        return f"{self.table.name}.{self.field.name}"

    @property
    def key(self) -> Rule:
        """The referenced primary or unique key rule for a foreign key, otherwise this rule."""
        if self.kind != FOREIGN_KEY:
            return self
        return next(
            rule
            for rule in get_rules(PRIMARY_KEY, UNIQUE)
            if rule.column == self.field.references
        )

    @property
    def foreign_keys(self) -> list[Rule]:
        """Foreign key rules that reference this key."""
        return [
            rule
            for rule in get_rules(FOREIGN_KEY)
            if rule.field.references == self.column
        ]


def _iter_rule_kinds(table: Table, field: Field) -> Iterator[str]:
    if field.name == table.key:
        yield PRIMARY_KEY
    elif not field.nullable:
        yield NOT_NULL
    if field.unique:
        yield UNIQUE
    if field.references:
        yield FOREIGN_KEY
    if field.allowed:
        yield DOMAIN
    if field.bound:
        yield RANGE
    if field.not_before or field.differs_from:
        yield ROW_RULE


_DECLARED_RULES = [
    (kind, table, field)
    for table in TABLES.values()
    for field in table.fields
    for kind in _iter_rule_kinds(table, field)
]
RULES = tuple(Rule(number, *spec) for number, spec in enumerate(_DECLARED_RULES))


def get_rules(*kinds: str, table: Table | None = None) -> list[Rule]:
    """Return the rules of the given kinds, optionally filtered by table."""
    return [
        rule for rule in RULES if rule.kind in kinds and table in (None, rule.table)
    ]


def get_rule_tables(rules: Iterable[Rule]) -> list[Table]:
    """Return the distinct tables that the rules apply to."""
    return list(dict.fromkeys(rule.table for rule in rules))


def get_referenced_keys(foreign_keys: Iterable[Rule]) -> list[Rule]:
    """Return the distinct keys referenced by the given foreign keys."""
    return list(dict.fromkeys(rule.key for rule in foreign_keys))
