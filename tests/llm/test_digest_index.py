"""Tests for exact deduplication and its persistent digest index."""

import hashlib

import pyarrow.parquet as pq
import pytest

from tallyhouse.llm.digest_index import DigestIndex
from tests.comparing import explain_plan
from tests.llm.samples import corpus, edge_case_rows, sort_rows, collect_sorted


@pytest.mark.parametrize("installments", [1, 3])
def test_keeps_largest_id_among_duplicates(spark, tmp_path, installments):
    rows = (
        [(i, f"text {i % 7}") for i in range(40)]
        + [(50, "Text 1"), (None, "text 1")]
        + edge_case_rows()
    )
    expected = []
    for doc_id, text in rows:
        group_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        expected.append((doc_id, keep_id, len(group_ids), doc_id == keep_id, digest))

    result_df = DigestIndex(spark, str(tmp_path)).add(corpus(spark, rows), installments)

    assert collect_sorted(
        result_df, "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    ) == sort_rows(expected)


def test_reopened_index_retains_digests_and_add_is_idempotent(spark, tmp_path):
    initial_index = DigestIndex(spark, str(tmp_path), buckets=3)
    initial_index.add(corpus(spark, [(1, "old"), (2, "older")]))
    initial_index.close()

    index = DigestIndex(spark, str(tmp_path))
    for _ in range(2):
        result_df = index.add(corpus(spark, [(7, "old"), (8, "new"), (9, "new")]))
        assert collect_sorted(result_df, "doc_id", "keep_id", "kept") == [
            (7, 1, False),
            (8, 9, False),
            (9, 9, True),
        ]
    assert (index.buckets, index.entries().count()) == (3, 3)


def test_anti_join_does_not_shuffle_index(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=5)
    index.add(corpus(spark, [(1, "old")]))

    plan = explain_plan(
        index.unseen(spark.range(9).selectExpr("id AS doc_id", "unhex(id) AS digest"))
    )

    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1, "only the new digests move"


def test_compaction_writes_one_sorted_file_per_bucket_and_is_idempotent(
    spark, tmp_path
):
    index = DigestIndex(spark, str(tmp_path / "grown"), buckets=2)
    index.add(corpus(spark, [(i, f"text {i}") for i in range(90)]), installments=3)

    for _ in range(2):
        compacted = index.compact_into(str(tmp_path / "compacted"), buckets=5)

    file_digests = [
        pq.read_table(file)["digest"].to_pylist()
        for file in (tmp_path / "compacted").glob("*.parquet")
    ]
    assert len(file_digests) == 5 and all(
        digests == sorted(digests) for digests in file_digests
    )
    assert collect_sorted(compacted.entries(), "digest", "keep_id") == collect_sorted(
        index.entries(), "digest", "keep_id"
    )
    assert collect_sorted(
        compacted.add(corpus(spark, [(100, "text 7"), (101, "new")])), "keep_id"
    ) == [(101,), (7,)]


def test_add_handles_empty_input(spark, tmp_path):
    assert (
        DigestIndex(spark, str(tmp_path)).add(corpus(spark, []), installments=2).count()
        == 0
    )
