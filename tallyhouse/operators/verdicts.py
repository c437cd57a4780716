"""Determine which records of an invalid delivery can be loaded without violating any declared rule."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.model.operational import TABLES
from tallyhouse.model.rules import FOREIGN_KEY, PRIMARY_KEY, UNIQUE, Rule, get_rules
from tallyhouse.operators.constraints import (
    find_orphan_entries,
    find_duplicate_entries,
    explode_entries,
)
from tallyhouse.operators.records import IDENTITY_COLUMNS, assess
from tallyhouse.runtime.scratch import materialize

ACCEPTED = "accepted"

_DELIVERY_KEY = ("delivery_no",)


def with_verdict(records: DataFrame) -> DataFrame:
    """Add ``verdict``, in order of precedence: the record-level error, 'duplicate', 'orphaned' or 'accepted'.

    A duplicate shares its primary key or a unique value with any other well-formed record. An orphan
    references a parent that is not accepted, so rejection cascades from customers down to the detail
    tables. The cascade shuffles only ids and keys; the record content is joined once, at the end.
    """
    assessed = materialize(assess(records), "table_name")
    entries = explode_entries(assessed, "keys", *IDENTITY_COLUMNS, "fault")
    valid_entries = entries.filter("fault IS NULL")

    duplicates = find_duplicate_entries(
        entries, get_rules(PRIMARY_KEY, UNIQUE), _DELIVERY_KEY
    )
    rejected = _materialize_rejections(duplicates.filter("fault IS NULL"), "duplicate")
    for foreign_keys in _foreign_key_levels():
        parents = valid_entries.join(rejected, "record_id", "left_anti")
        orphans = find_orphan_entries(
            valid_entries, parents, foreign_keys, _DELIVERY_KEY
        )
        rejected = rejected.unionByName(
            _materialize_rejections(
                orphans.join(rejected, "record_id", "left_anti"), "orphaned"
            )
        )

    verdict = F.coalesce("fault", "verdict", F.lit(ACCEPTED))
    return assessed.join(rejected, "record_id", "left").select(
        *records.columns, verdict.alias("verdict")
    )


def _materialize_rejections(entries: DataFrame, reason: str) -> DataFrame:
    return materialize(entries.select("record_id").distinct()).withColumn(
        "verdict", F.lit(reason)
    )


def _foreign_key_levels() -> list[list[Rule]]:
    """Group foreign keys by dependency depth, so each level can be checked together once its parents are validated."""
    depth: dict[str, int] = {}
    rules_by_level = defaultdict(list)
    for table in TABLES.values():
        foreign_keys = get_rules(FOREIGN_KEY, table=table)
        depth[table.name] = max(
            (depth[rule.key.table.name] + 1 for rule in foreign_keys), default=0
        )
        rules_by_level[depth[table.name]] += foreign_keys
    return [
        rules_by_level[level]
        for level in sorted(rules_by_level)
        if rules_by_level[level]
    ]
