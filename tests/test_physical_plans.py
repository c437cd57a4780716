"""Tests that physical plans contain the optimizations the jobs rely on at scale."""

import re
from datetime import datetime
from itertools import pairwise

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from tallyhouse.jobs.maintenance import TXNS_BY_ID, compact, merge_by_id
from tallyhouse.learning.failures import build_failure_features
from tallyhouse.model.operational import DETAIL_TYPES
from tallyhouse.model.rules import RULES
from tallyhouse.model.star import (
    TXN_MONTH,
    TableLayout,
    partition_by_month,
    version_log_layout,
)
from tallyhouse.operators import combine
from tallyhouse.operators.combine import lookup_join, prefilter_by_keys
from tallyhouse.operators.customers import fact_with_customer
from tallyhouse.operators.records import assess, record_entries, drop_headers
from tallyhouse.operators.star import dim_customer, with_details, with_month
from tallyhouse.plans import maintenance, reports
from tallyhouse.plans.common import current_facts, owned_facts
from tallyhouse.sources import stored_table
from tallyhouse.sources.extract import Extract, Poll
from tallyhouse.sources.stored_table import FILE, StoredTable
from tests.building import (
    AS_OF,
    account,
    card,
    change,
    customer,
    create_df,
    key_export,
    txn,
)
from tests.comparing import explain_plan, collect_sorted


@pytest.fixture
def extract(spark, data_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    return Extract(spark, str(data_dir / "sf0.001"))


def test_high_water_mark_and_batch_filters_are_pushed_down(extract):
    plan = explain_plan(Poll(extract, 2).changes("txns", datetime(2026, 6, 9)))
    assert re.search(
        r"PushedFilters: .*EqualTo\(batch_no,2\), GreaterThan\(updated_at,2026-06-09",
        plan,
    )


def test_report_prunes_columns_and_drops_old_versions_before_shuffle(spark, extract):
    plan = explain_plan(reports.monthly_volume(spark, extract.folder))
    read_schemas = " ".join(re.findall(r"ReadSchema: (.*)", plan))
    assert not re.search(
        "description|reference_number|card_id|balance|merchant", read_schemas
    )
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_date_range_prunes_month_partitions(spark, extract):
    plan = explain_plan(
        maintenance.fact_month_range_read(
            spark, extract.folder, end=datetime(2026, 6, 1)
        )
    )
    assert re.search(
        r"PartitionFilters: [^\]]*txn_month#\d+ >= 202603[^\]]*txn_month#\d+ <= 202605",
        plan,
    )


def test_top_n_reports_avoid_full_sort(spark, extract):
    assert "TakeOrderedAndProject" in explain_plan(
        reports.top_transfer_recipients(spark, extract.folder)
    )
    assert re.search(
        r"row_number\(\), 6, Partial",
        explain_plan(reports.top_merchants_by_category(spark, extract.folder)),
    )


@pytest.fixture
def nothing_is_small(configure):
    """Disable auto-broadcast and lower AQE thresholds so Spark plans small inputs like large ones."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.shuffle.partitions": "32",
        }
    )


def test_detail_joins_split_skewed_partitions(spark, extract, nothing_is_small):
    versions_df = spark.range(60_000, numPartitions=6).selectExpr(
        "string(IF(id % 3 = 0, 0, id)) AS reference_number", "xxhash64(id) AS change_id"
    )
    joined_df = with_details(versions_df, extract.tables(*DETAIL_TYPES))
    assert len(joined_df.collect()) == 60_000
    final_plan = explain_plan(joined_df).partition("Initial Plan")[0]
    assert final_plan.count("skew=true") == final_plan.count("Join") > 0


def test_skewed_month_is_written_by_multiple_tasks_in_disjoint_ranges(
    spark, tmp_path, nothing_is_small
):
    table = StoredTable(
        spark, tmp_path, partition_by_month(TableLayout({"id": "bigint"}, ("id",)))
    )
    df = spark.range(60_000, numPartitions=6).selectExpr(
        "xxhash64(id) AS id", f"202501 AS {TXN_MONTH}"
    )

    def assert_disjoint():
        ranges = collect_sorted(
            table.read_located().groupBy(FILE).agg(F.min("id"), F.max("id")).drop(FILE)
        )
        assert len(ranges) >= 6 and all(
            previous[1] < current[0] for previous, current in pairwise(ranges)
        )

    table.append(df)
    assert_disjoint()
    table.append(df)
    table.compact(lambda versions_df: versions_df.distinct())
    assert_disjoint()


@pytest.mark.parametrize(
    "words, most_passed", [(combine.BLOOM_WORDS, 1000), (128, 3000), (1, 50_000)]
)
def test_prefilter_has_no_false_negatives_and_shuffles_only_bloom_filter(
    spark, monkeypatch, words, most_passed
):
    monkeypatch.setattr(combine, "BLOOM_WORDS", words)
    df = spark.range(50_000).selectExpr("string(id) AS key")
    filtered_df = prefilter_by_keys(
        df,
        "key",
        spark.range(0, 50_000, 50).selectExpr("string(id) AS wanted"),
        "wanted",
    )
    assert explain_plan(filtered_df).count("hashpartitioning") == 1
    keys = {int(row.key) for row in filtered_df.collect()}
    assert keys >= set(range(0, 50_000, 50)) and len(keys) <= most_passed


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_splits_hot_key_unlike_plain_join(spark, nothing_is_small, how):
    df = spark.range(60_000, numPartitions=6).selectExpr(
        "string(IF(id % 3 = 0, 0, id)) AS key", "xxhash64(id) AS v"
    )
    lookup_df = (
        spark.range(50_000)
        .selectExpr("string(id % 40000) AS key")
        .groupBy("key")
        .count()
    )
    joined_dfs = (
        df.join(lookup_df, "key", how),
        lookup_join(df, lookup_df, "key", how),
    )
    plain_df, balanced_df = (
        joined_df.groupBy("key").agg(F.max(F.struct("*"))) for joined_df in joined_dfs
    )
    assert sorted(plain_df.collect()) == sorted(balanced_df.collect())
    assert "skew=true" in explain_plan(balanced_df)
    assert "skew=true" not in explain_plan(plain_df)


@pytest.fixture
def segment_plans(monkeypatch):
    """Capture the physical plan of each DataFrame written to a table segment."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, **options):
        if "/segment=" in path:
            plans.append(explain_plan(writer._df))
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def test_remove_uses_shuffle_join_for_file_over_broadcast_id_limit(
    spark, tmp_path, monkeypatch, nothing_is_small, segment_plans
):
    monkeypatch.setattr(stored_table, "MAX_BROADCAST_IDS", 5)
    table = StoredTable(
        spark, tmp_path, partition_by_month(TableLayout({"id": "bigint"}, ("id",)))
    )
    table.append(
        spark.range(300).selectExpr("id", f"202501 + id DIV 100 AS {TXN_MONTH}")
    )
    segment_plans.clear()
    table.remove(table.read_located().filter("id < 150 OR id = 299"), "id")
    assert collect_sorted(table.read(), "id") == [(n,) for n in range(150, 299)]
    assert {"Broadcast" in plan for plan in segment_plans} == {True, False}


@pytest.mark.parametrize(
    "most_ids, join", [(100, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_merge_distributes_new_rows_without_range_partitioning(
    spark, tmp_path, monkeypatch, nothing_is_small, segment_plans, most_ids, join
):
    monkeypatch.setattr(
        "tallyhouse.jobs.maintenance.MAX_BROADCAST_IDS", most_ids, raising=False
    )
    monkeypatch.setattr(stored_table, "ROWS_PER_PART", 20, raising=False)
    table = StoredTable(spark, tmp_path, TXNS_BY_ID)
    table.append(
        with_month(
            create_df(
                spark, "txn_updates", [change(n, 1, txn(f"T{n:03}")) for n in range(20)]
            )
        )
    )

    merge_by_id(
        table,
        create_df(
            spark,
            "txn_updates",
            [change(100 + n, 2, txn(f"T{n:03}")) for n in range(10, 120)],
        ),
    )

    assert collect_sorted(table.read(), "transaction_id", "batch_no") == [
        (f"T{n:03}", 1 + (n >= 10)) for n in range(120)
    ]
    assert "rangepartitioning" not in segment_plans[-1] and re.search(
        f"{join}.*LeftAnti", segment_plans[-1]
    )
    assert max(collect_sorted(table.read_located().groupBy(FILE).count(), "count")) < (
        40,
    )


@pytest.mark.parametrize(
    "busy_versions, shuffles", [(0, ["range"]), (5000, ["range", "hash"])]
)
def test_compaction_shuffles_once_unless_key_is_skewed(
    spark, tmp_path, monkeypatch, segment_plans, busy_versions, shuffles
):
    monkeypatch.setattr(combine, "ROWS_PER_PART", 1000)
    layout = partition_by_month(
        version_log_layout({"id": "bigint", "updated_at": "timestamp_ntz"}, ("id",))
    )
    table = StoredTable(spark, tmp_path, layout)
    versions_df = spark.range(-busy_versions, 200).selectExpr(
        "greatest(id, 0) DIV 2 AS id", "id AS change_id"
    )
    table.append(
        versions_df.selectExpr(
            "*", "'2025-01-10' AS updated_at", "1 AS batch_no", f"202501 AS {TXN_MONTH}"
        )
    )
    compact(table)
    assert collect_sorted(table.read(), "id", "change_id") == [
        (n, 2 * n + 1) for n in range(100)
    ]
    assert (
        re.findall("Exchange (hash|range)partitioning", segment_plans[-1]) == shuffles
    )


@pytest.fixture
def small_parts(monkeypatch, nothing_is_small, many_partitions, configure):
    """Treat keys with a few hundred rows as hot while keeping them below the AQE skew join threshold."""
    monkeypatch.setattr(combine, "ROWS_PER_PART", 200)
    configure({"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m"})


def max_partition_rows(df):
    return max(df.rdd.glom().map(len).collect())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join_with_balanced_partitions(
    spark, small_parts, how
):
    key_expr = "CASE id % 4 WHEN 0 THEN '0' WHEN 1 THEN 'unknown' WHEN 2 THEN NULL ELSE string(id) END"
    df = spark.range(12_000, numPartitions=2).selectExpr(f"{key_expr} AS key", "id")
    lookup_df = spark.range(6002, numPartitions=2).selectExpr(
        "string(nullif(id % 6000, 1)) AS key", "id AS value"
    )
    salted_df = lookup_join(df, lookup_df, "key", how, spread_by="id")
    assert collect_sorted(salted_df) == collect_sorted(df.join(lookup_df, "key", how))
    assert max_partition_rows(salted_df) < 2500


@pytest.mark.parametrize("facts_of", [owned_facts, current_facts])
def test_hot_account_join_is_salted_and_avoids_sort_merge(
    make_extract, small_parts, facts_of
):
    txns = [txn(f"T{n}", account_id="A1" if n else "unknown") for n in range(3000)]
    facts_df = facts_of(make_extract(accounts=[account()], txns=txns))
    assert facts_df.count() == 2999
    assert "SortMergeJoin" not in explain_plan(facts_df)
    assert re.search(
        r"hashpartitioning\(cast\(account_id.*_part", explain_plan(facts_df)
    )


def test_hot_customer_facts_are_distributed_across_tasks(spark, small_parts):
    txns_df = create_df(spark, "txns", [txn(f"T{n}") for n in range(3000)])
    facts_df = txns_df.selectExpr(
        "*", "'C1' AS customer_id", "'BUSINESS' AS account_type"
    )
    enriched_df = fact_with_customer(
        facts_df, dim_customer(create_df(spark, "customers", [customer()]), AS_OF)
    )
    assert [row.full_name for row in enriched_df.collect()] == ["Ada Example"] * 3000
    assert max_partition_rows(enriched_df) < 1000


def test_transactions_with_hot_or_null_card_id_are_distributed_across_tasks(
    spark, small_parts
):
    txns_df = create_df(
        spark,
        "txns",
        [txn(f"T{n}", card_id="K1" if n % 2 else None) for n in range(4000)],
    )
    detail_dfs = (create_df(spark, name, []) for name in ("purchase", "cashout"))
    features_df = build_failure_features(
        txns_df, *detail_dfs, create_df(spark, "cards", [card()])
    )
    assert (
        collect_sorted(features_df, "card_type")
        == [(None,)] * 2000 + [("DEBIT",)] * 2000
    )
    assert max_partition_rows(features_df) < 1000


@pytest.mark.parametrize(
    "parse", [assess, lambda records_df: record_entries(records_df, RULES)]
)
def test_records_are_split_once_and_codegen_stays_under_jit_limit(
    extract, configure, parse
):
    configure({"spark.sql.adaptive.enabled": "false"})
    parsed_df = parse(drop_headers(extract.csv_archive()))
    assert explain_plan(parsed_df).count("split(") == 1
    method_sizes = [
        int(size)
        for size in re.findall(
            r"maxMethodCodeSize:(\d+)", explain_plan(parsed_df, "codegen")
        )
    ]
    assert 0 < max(method_sizes) < 8000
