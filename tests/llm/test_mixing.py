"""Tests for source mixing: target sizes, epochs and weighted sampling."""

from collections import Counter

import pytest

from tallyhouse.llm.mixing import plan_source_mix, with_size_and_quality
from tallyhouse.llm.queries import build_source_weights
from tallyhouse.runtime.session import create_small_df
from tests.llm.samples import (
    corpus,
    edge_case_rows,
    sort_rows,
    random_text,
    collect_sorted,
)

MEASURED_SCHEMA = "source string, size long, quality double"


def create_weights_df(spark, **weights):
    return create_small_df(spark, weights.items(), "source string, weight double")


def test_source_shortfall_is_redistributed_to_other_sources(spark, many_partitions):
    sources = ["B"] * 2 + ["a"] * 20 + ["é"] * 100 + [None] * 178
    docs_df = corpus(
        spark,
        [(i, "", source, 10, 1.0) for i, source in enumerate(sources)],
        MEASURED_SCHEMA,
    )

    plan = plan_source_mix(docs_df, build_source_weights(docs_df)).collect()

    # Of the 3,000-word budget, sources B and a are capped at 60 and 600. The other two split the remaining 2,340 1:5.
    targets = {"B": 60, "a": 600, "é": 390, None: 1950}
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert Counter((row.source, row.copies) for row in plan) == {
        ("B", 3): 2,
        ("a", 3): 20,
        ("é", 1): 39,
        ("é", 0): 61,
        (None, 2): 17,
        (None, 1): 161,
    }


def test_sampling_is_quality_weighted_and_deterministic(spark):
    docs_df = corpus(
        spark,
        [(i, "", "web", 1, 0.9 if i % 2 else 0.1) for i in range(6000)],
        MEASURED_SCHEMA,
    )
    weights_df = create_weights_df(spark, web=1)

    sampled = collect_sorted(
        plan_source_mix(docs_df, weights_df, budget=400).filter("copies = 1"), "doc_id"
    )

    assert len(sampled) == 400
    assert sum(doc_id % 2 for (doc_id,) in sampled) == pytest.approx(358, abs=20)
    assert (
        collect_sorted(
            plan_source_mix(docs_df.repartition(5), weights_df, budget=400).filter(
                "copies = 1"
            ),
            "doc_id",
        )
        == sampled
    )


def test_mix_plan_covers_edge_case_rows(spark):
    rows = [
        (doc_id, text, [None, "a"][i % 2])
        for i, (doc_id, text) in enumerate(edge_case_rows())
    ]
    rows.append((1, "", "wordless"))
    docs_df = corpus(spark, rows, "source string")

    plan = plan_source_mix(
        with_size_and_quality(docs_df), build_source_weights(docs_df)
    ).collect()

    expected_sizes = [
        (doc_id, len((text or "").encode().split())) for doc_id, text, _ in rows
    ]
    assert sort_rows((row.doc_id, row.size) for row in plan) == sort_rows(
        expected_sizes
    )
    for source in (None, "a", "wordless"):
        source_rows = [row for row in plan if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(row.taken <= 3 * row.size for row in source_rows)


def test_handles_null_metrics_and_missing_weights(spark):
    docs_df = corpus(
        spark,
        [(1, "", "a", 4, None), (2, "", "a", None, -1.0), (3, "", "b", 4, 1.0)],
        MEASURED_SCHEMA,
    )
    assert collect_sorted(
        plan_source_mix(docs_df, create_weights_df(spark, a=2)), "doc_id", "taken"
    ) == [(1, 8), (2, 0), (3, 0)]


def test_spam_and_repetitive_text_score_lower_than_prose(spark):
    docs_df = corpus(
        spark, [(1, random_text(1, 50)), (2, "buy$$$ now!!! " * 25), (3, "la " * 50)]
    )
    prose, spam, repetitive = (
        quality
        for _, quality in collect_sorted(
            with_size_and_quality(docs_df), "doc_id", "quality"
        )
    )
    assert prose == 1 and max(spam, repetitive) < 0.1


def test_plan_source_mix_handles_empty_input(spark):
    docs_df = corpus(spark, [], MEASURED_SCHEMA)
    assert plan_source_mix(docs_df, build_source_weights(docs_df)).count() == 0
