"""Tests for incremental refresh: high-water marks, warehouse schemas and prefiltering of related tables."""

import re
from datetime import datetime
from pathlib import Path

import pytest

from tallyhouse.functions.times import EPOCH
from tallyhouse.model.operational import TRANSACTION_STATUSES
from tallyhouse.operators import star
from tallyhouse.operators.reports import monthly_volume
from tallyhouse.operators.versions import high_water_mark
from tallyhouse.runtime.scratch import scratch_folder
from tallyhouse.sources.warehouse import Warehouse
from tests.building import (
    account,
    cashout,
    change,
    customer,
    after_start,
    valid_tables,
    txn,
)
from tests.comparing import explain_plan, collect_sorted
from tests.failing import SimulatedCrash


def new_warehouse(spark):
    return Warehouse.in_folder(spark, scratch_folder(spark, "warehouse"))


@pytest.fixture
def facts(spark):
    return new_warehouse(spark).fact_transactions


def test_high_water_mark_truncates_to_seconds_and_ignores_placeholder_timestamps():
    assert high_water_mark(after_start(seconds=1.999)) == after_start(seconds=1)
    assert high_water_mark(None) == high_water_mark(datetime(1970, 12, 31)) == EPOCH


def test_warehouse_tables_exclude_sensitive_card_columns(spark):
    for table in new_warehouse(spark).tables().values():
        assert not {"card_number", "cvv_hash"} & set(table.layout.columns)


def test_batch_prefilters_all_related_tables_without_changing_facts(
    make_extract, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    extract = make_extract(**valid_tables())
    batch_df = extract.table("txns").filter("transaction_id != 'T2'")
    facts_df = star.build_batch_facts(batch_df, extract.related())
    assert len(
        re.findall("BroadcastHashJoin.*LeftSemi", explain_plan(facts_df))
    ) >= len(extract.related())
    assert (
        collect_sorted(facts_df)
        == collect_sorted(star.build_facts(batch_df, extract.related()))
        != []
    )


def test_broadcast_filter_is_reused_across_related_tables(make_extract, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    extract = make_extract(**valid_tables())
    plan = explain_plan(
        star.build_batch_facts(extract.table("txns"), extract.related())
    )
    assert len(re.findall("- BroadcastExchange", plan)) == 1


def test_key_filters_are_pushed_down_only_for_small_batches(make_extract, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    extract = make_extract(**valid_tables())
    for row_count, expect_pushdown in [(3, True), (star.MAX_LISTED_ROWS + 1, False)]:
        plan = explain_plan(
            star.build_batch_facts(extract.table("txns"), extract.related(), row_count)
        )
        for key in ("account_id", "purchase_id", "cashout_id", "transfer_id"):
            assert (
                bool(re.search(rf"PushedFilters: .*(In|EqualTo)\({key},", plan))
                == expect_pushdown
            )


@pytest.mark.parametrize(
    "condition, expected",
    [("TRUE", 4), ("reference_number IS NULL", 1), ("amount < 0", 0)],
)
def test_prefilter_preserves_facts_with_null_duplicate_or_shared_keys(
    make_extract, condition, expected
):
    txns = [txn(), txn(), txn("T2", reference_number="A1")]
    txns += [txn("T3", reference_number=None), txn("T4", account_id=None)]
    extract = make_extract(
        accounts=[account(), account(None)],
        txns=txns,
        cashout=map(cashout, ("R-T1", "A1", None)),
    )
    batch_df = extract.table("txns").filter(condition)
    related_dfs = extract.related()
    fact_rows = collect_sorted(
        star.build_batch_facts(batch_df, related_dfs, batch_df.count())
    )
    assert (
        fact_rows == collect_sorted(star.build_facts(batch_df, related_dfs))
        and len(fact_rows) == expected
    )
