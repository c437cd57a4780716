"""Tests for SimHash grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tallyhouse.llm.simhash import find_similarity_edges, find_near_duplicates
from tallyhouse.runtime.session import create_small_df
from tests.llm.samples import corpus, edge_case_rows, sort_rows, random_text

ALL_BITS = 2**64 - 1


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3]
        for start in range(max(len(words) - 2, 1 if words else 0))
    ]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components |= dict.fromkeys(merged, merged)
    return components


def close_pairs(fingerprints, max_distance):
    return [
        pair
        for pair in combinations(fingerprints, 2)
        if ((pair[0] ^ pair[1]) & ALL_BITS).bit_count() <= max_distance
    ]


def test_groups_match_pairwise_comparison(spark):
    rows = [
        (10 * base + edit, f"{random_text(base, 600)} {random_text(edit, 2 * edit)}")
        for base in range(8)
        for edit in range(8)
    ]
    rows += [
        (100, "two WORDS"),
        (101, "Two\twords"),
        (102, "É x y"),
        (103, "é x y"),
        *edge_case_rows(),
    ]
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    distinct_fingerprints = {value for _, value in fingerprints}
    components = reference_components(
        distinct_fingerprints, close_pairs(distinct_fingerprints, 3)
    )
    expected = [
        (
            doc_id,
            value,
            min(
                other_id
                for other_id, other_value in fingerprints
                if other_value in components[value]
            ),
        )
        for doc_id, value in fingerprints
    ]

    actual = find_near_duplicates(corpus(spark, rows)).collect()

    assert sort_rows(
        (row.doc_id, row.fingerprint & ALL_BITS, row.component_id) for row in actual
    ) == sort_rows(expected)
    assert (
        len({row.doc_key for row in actual if row.kept})
        == len(set(components.values()))
        < len(distinct_fingerprints)
    )


@pytest.mark.parametrize(("distance", "bucket_size"), [(3, 40), (1, 8)])
def test_splitting_skewed_buckets_preserves_components(spark, distance, bucket_size):
    rng = random.Random(distance)
    varying_bits = [*rng.sample(range(63), 20), 63]
    fingerprints = {
        sum(1 << bit for bit in rng.sample(varying_bits, rng.randint(1, 7))) - 2**63
        for _ in range(250)
    }

    edges = find_similarity_edges(
        create_small_df(spark, zip(fingerprints), "fingerprint long"),
        distance,
        bucket_size,
    ).collect()

    assert reference_components(fingerprints, set(edges)) == reference_components(
        fingerprints, close_pairs(fingerprints, distance)
    )


def test_empty_corpus_has_no_groups(spark):
    assert find_near_duplicates(corpus(spark, [])).count() == 0
