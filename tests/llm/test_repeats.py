"""Tests for repeated substring removal and its index against brute-force references."""

import os
import random
import re
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import repeats
from tallyhouse.llm.repeats import remove_repeated_substrings
from tallyhouse.llm.run_index import (
    RunIndex,
    matching_statistics,
    build_suffix_array,
    to_symbols,
)
from tests.llm.samples import corpus, edge_case_rows, sort_rows, random_text

passage_lists = st.lists(
    st.text("ab\x00", min_size=1, max_size=24).map(str.encode), min_size=1, max_size=6
)


def encode_passages(passages):
    return to_symbols(
        np.frombuffer(b"".join(passages), np.uint8), np.cumsum([0, *map(len, passages)])
    )


def reference_removal(rows, length):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is not None, row[0])):
        content = (text or "").encode()
        removal_mask = bytearray(len(content))
        for start in range(len(content) - length + 1):
            if content[start : start + length] in seen:
                removal_mask[start : start + length] = b"\x01" * length
            seen.add(content[start : start + length])
        retained_bytes = bytes(
            byte for byte, removed in zip(content, removal_mask) if not removed
        )
        results[doc_id, text] = (
            doc_id,
            len(content),
            [run.span() for run in re.finditer(b"\x01+", removal_mask)],
            retained_bytes,
        )
    return sort_rows(results[row] for row in rows)


def run_removal(spark, rows, length):
    results = remove_repeated_substrings(corpus(spark, rows), length).collect()
    return sort_rows(
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in results
    )


@settings(max_examples=300)
@given(passage_lists)
def test_matching_statistics_point_to_preceding_suffix(passages):
    text = encode_passages(passages)
    text_with_sentinels = [
        int(symbol) or pos - len(text) for pos, symbol in enumerate(text)
    ]
    suffix_array = sorted(range(len(text)), key=lambda pos: text_with_sentinels[pos:])

    pointers, lengths = matching_statistics(text, 9)

    assert build_suffix_array(text).tolist() == suffix_array
    for prev_pos, pos in zip(suffix_array, suffix_array[1:]):
        lcp_length = len(
            os.path.commonprefix(
                [text_with_sentinels[prev_pos:], text_with_sentinels[pos:]]
            )
        )
        assert lengths[pos] == min(lcp_length, 9)
        assert pointers[pos] == prev_pos or not lcp_length


def test_each_duplicate_passage_adds_one_index_symbol():
    passage = random_text(1, 150).encode()
    single_size, repeated_size = (
        len(RunIndex.build(encode_passages([passage] * copies)).symbols)
        for copies in (1, 50)
    )
    assert repeated_size == single_size + 49


@pytest.mark.parametrize("length", [100, 6])
def test_removal_matches_brute_force_reference(spark, many_partitions, length):
    rng = random.Random(length)
    bases = [random_text(seed, 400) for seed in range(6)] + [random_text(9004, 40_000)]
    rows = []
    for doc_id in rng.sample(range(20_000), 60):
        slice_starts = [
            (base, rng.randrange(len(base))) for base in rng.sample(bases, 3)
        ]
        rows.append(
            (
                doc_id,
                "é".join(
                    base[start : start + rng.choice([99, 100, 101, 2000])]
                    for base, start in slice_starts
                ),
            )
        )
    rows += [
        (-1, "a" * 101),
        (-2, "xy" * 20_000),
        (-3, "q" * 100),
        (-4, "z" * 60),
        (-5, "z" * 60),
        *edge_case_rows(),
    ]
    rows = [row for row in rows if row[0] != 9007 or length == 100]

    assert run_removal(spark, rows, length) == reference_removal(rows, length)


def test_splitting_skewed_bucket_preserves_result(spark, many_partitions, monkeypatch):
    materialize_spy = mock.Mock(wraps=repeats.materialize_measured)
    monkeypatch.setattr(repeats, "materialize_measured", materialize_spy)
    rng = random.Random(3)
    words = random_text(3, 60).split()
    rows = [
        (
            doc_id,
            " ".join(
                word if rng.random() > 0.03 else rng.choice("xyz") for word in words
            ),
        )
        for doc_id in range(1500)
    ]
    rows += [
        (
            2000 + seed,
            f"{random_text(seed, 4)}{random_text(4, 30)[:97]}{random_text(seed + 5000, 4)}",
        )
        for seed in range(1000)
    ]

    assert run_removal(spark, rows, 100) == reference_removal(rows, 100)
    assert materialize_spy.call_count > 2


@pytest.mark.parametrize(
    "rows", [[], [(1, "short"), (2, None)], [(1, random_text(1, 100))]]
)
def test_corpus_without_repeats_is_unchanged(spark, rows):
    assert run_removal(spark, rows, 100) == reference_removal(rows, 100)
