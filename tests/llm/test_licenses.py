"""Tests for the suffix automaton against a brute-force search, and for license detection in synthetic files."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.license_texts import TEMPLATES
from tallyhouse.llm.licenses import LicenseScanner, with_licenses
from tallyhouse.llm.suffix_automaton import SuffixAutomaton
from tests.llm.samples import corpus, edge_case_rows, random_text

SCANNER = LicenseScanner()


def reference_matches(sequences, text, min_length):
    for start in range(len(text)):
        for sequence_index, sequence in enumerate(sequences):
            for offset in range(len(sequence)):
                length = max(
                    n
                    for n in range(len(text) - start + 1)
                    if sequence.startswith(text[start:][:n], offset)
                )
                if length >= min_length and not (
                    start and offset and text[start - 1] == sequence[offset - 1]
                ):
                    yield start, sequence_index, offset, length


def scan_spans(text):
    return SCANNER.scan(text.encode())[2]


@settings(max_examples=400)
@given(
    st.lists(st.text("abc", max_size=10), max_size=4),
    st.text("abcd", max_size=20),
    st.integers(1, 3),
)
def test_automaton_finds_all_maximal_matches(sequences, text, min_length):
    assert SuffixAutomaton(sequences).maximal_matches(text, min_length) == list(
        reference_matches(sequences, text, min_length)
    )


@pytest.mark.parametrize("label", TEMPLATES)
def test_distinguishes_similar_license_notices(label):
    commented_notice = TEMPLATES[label].upper().replace("\n", "\n// ")
    ((start, _, detected, coverage),) = scan_spans(
        f"{random_text(1, 30)}\n// {commented_notice}\n{random_text(2, 30)}"
    )
    assert (start, detected, coverage) == (30, label, 1.0)


def test_matches_are_chained_across_small_edits_only():
    edited = (
        TEMPLATES["mit"]
        .replace("associated documentation files", "manuals")
        .replace("merge,", "merge, print,")
    )
    fragmented = TEMPLATES["mit"].replace("\n", f" {random_text(1, 40)} ")
    reversed_lines = "\n".join(TEMPLATES["mit"].split("\n")[::-1])

    spans = scan_spans(f"{edited} {edited}")
    assert [(label, 0.9 < coverage < 1) for _, _, label, coverage in spans] == [
        ("mit", True)
    ] * 2
    assert scan_spans(fragmented) == scan_spans(reversed_lines) == []


def test_finds_all_license_mentions_by_whole_word_match(spark):
    text = "CC BY-NC, under the MIT licenses; underé the MIT license. Under the MIT\nLicense: cc_by_nc"
    rows = [(1, f"{random_text(1, 30_000)} {text}"), *edge_case_rows()]

    results = with_licenses(corpus(spark, rows)).collect()

    assert [
        (mention.start - 30_000, mention.label)
        for row in results
        for mention in row.mentions
    ] == [
        (0, "cc-by-nc"),
        (11, "mit"),
        (15, "cc-by-nc"),
    ]
    assert len(results) == len(rows) and not any(row.spans for row in results)
    assert {row.doc_id for row in results if row.n_words == 0} == {9001, 9002, 9003}


def test_with_licenses_handles_empty_input(spark):
    assert with_licenses(corpus(spark, [])).collect() == []
