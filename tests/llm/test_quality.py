"""Tests for quality rule statistics, the isolation forest and threshold calibration. Low-quality text is synthetic."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.isolation import IsolationForest
from tallyhouse.llm.quality import evaluate_quality
from tallyhouse.llm.thresholds import best_threshold
from tallyhouse.runtime.session import create_small_df
from tests.llm.samples import (
    corpus,
    edge_case_rows,
    sort_rows,
    random_text,
    collect_sorted,
    with_clashing_columns,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD = r"[^\x20\x09-\x0D]+"


def reference_statistics(doc_id, text):
    words = re.findall(WORD, text)
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    trigram_starts = {}
    for i in range(len(words) - 2):
        trigram_starts.setdefault(tuple(words[i : i + 3]), []).append(i)
    n_repeat_words = len(
        {
            i + n
            for starts in trigram_starts.values()
            if len(starts) > 1
            for i in starts
            for n in range(3)
        }
    )
    n_dup_lines = sum(line in lines[:i] for i, line in enumerate(lines))
    failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        n_dup_lines,
        n_repeat_words,
        failed,
    )


def test_statistics_match_reference_implementation(spark):
    rng = random.Random(0)
    chars = [
        "a",
        "b",
        "é",
        "🙂",
        "#",
        "<",
        "\xa0",
        "\x1c",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\t",
        "\x0b",
    ]
    rows = [
        (i, "".join(rng.choices(chars, k=3 * i))) for i in range(150)
    ] + edge_case_rows()

    result_df = evaluate_quality(corpus(spark, rows))

    assert collect_sorted(result_df, *BASE_COLUMNS) == sort_rows(
        reference_statistics(doc_id, text or "") for doc_id, text in rows
    )
    assert result_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_rejects_noisy_text_missed_by_base_rules_and_keeps_prose_of_any_length(spark):
    noise_fns = {
        0: lambda text: text.replace(" ", " | "),
        1: lambda text: text.replace(" ", "$$$ ").upper(),
    }
    rows = [(i, noise_fns.get(i % 40, str)(random_text(i, 60 + i))) for i in range(400)]
    labels = [(i, int(i % 40 > 1)) for i in range(200)] + [(0, 1), (2, None), (None, 0)]

    result_df = evaluate_quality(
        corpus(spark, [*rows, (402, random_text(1, 40_000))]),
        with_clashing_columns(
            create_small_df(spark, labels, "doc_id long, quality int")
        ),
    )

    assert {row.doc_id for row in result_df.filter("NOT kept").collect()} == {
        i for i in range(400) if i % 40 < 2
    }


@pytest.mark.parametrize("copies", [0, 1, 5])
def test_keeps_all_rows_when_documents_are_identical(spark, copies):
    assert (
        collect_sorted(
            evaluate_quality(corpus(spark, [(1, random_text(1, 70))] * copies)), "kept"
        )
        == [(True,)] * copies
    )


def test_outliers_have_highest_anomaly_scores():
    points = np.vstack(
        [np.random.default_rng(0).normal(size=(1000, 3)), [[9, 9, 0], [-8, 7, 8]]]
    )
    scores = IsolationForest.grow(
        points, np.ones(3), trees=100, rows_per_tree=256, seed=0
    ).anomaly(points)
    assert set(np.argsort(scores)[-2:]) == {1000, 1001} and np.median(scores) < 0.5


def test_best_threshold_minimizes_misclassifications(spark, many_partitions):
    rng = random.Random(1)
    rows = [
        (score, rng.random() < score)
        for score in (rng.randrange(50) / 50 for _ in range(400))
    ]

    def count_errors(threshold):
        return sum((score >= threshold) != label for score, label in rows)

    labeled_df = create_small_df(
        spark, [*rows, (0.5, None), (None, True)], "value double, label boolean"
    )
    assert count_errors(
        best_threshold(labeled_df, F.col("value"), F.col("label"))
    ) == min(count_errors(n / 50) for n in range(51))
