"""Tests for text normalization, toxic term matching and lexicon learning. The insults are synthetic test data."""

import pytest

from tallyhouse.llm.folding import normalize_texts
from tallyhouse.llm.toxicity import (
    DEFAULT_LEXICON,
    Lexicon,
    learn_lexicon,
    score_toxicity,
)
from tallyhouse.runtime.session import create_small_df
from tests.llm.samples import (
    corpus,
    edge_case_rows,
    random_text,
    collect_sorted,
    with_clashing_columns,
)


def create_labels_df(spark, rows):
    return with_clashing_columns(create_small_df(spark, rows, "doc_id long, toxic int"))


@pytest.mark.parametrize(
    "disguise",
    [
        "IDIOT!!",
        "1d10t",
        "іdіоt",
        "id\u0336iøt",
        "id\u200biot",
        "!d!ot",
        "ｉｄｉｏｔ",
        "𝐢𝐝𝐢𝐨𝐭$$$",
    ],
)
def test_normalizes_obfuscated_words(disguise):
    assert normalize_texts([f"you\n {disguise}, you", "", "$"]) == [
        " you idiot you ",
        " ",
        " ",
    ]


def test_normalization_preserves_composed_and_decomposed_accents():
    assert normalize_texts(["AÑO an\u0303o ano"]) == [" año año ano "]


@pytest.mark.parametrize(
    ("text", "hits"),
    [
        ("$cum, scum", ["scum", "scum"]),
        ("Pond   SCUM is no scum", ["scum"]),
        ("viscum and dumbbells", []),
        ("idiotic idiot-proof", ["idiot*"]),
        ("k1ll\nyourself", ["kill yourself"]),
    ],
)
def test_terms_match_whole_words_and_skip_exceptions(text, hits):
    assert DEFAULT_LEXICON.hits(*normalize_texts([text])) == hits


def test_scores_increase_with_term_weight_and_decrease_with_text_length(spark):
    rows = [
        (1, "you moron"),
        (2, "you jerk"),
        (3, f"{random_text(1, 5000, 'bcfgh')} you moron"),
        (4, None),
        (5, ""),
    ]
    high_weight, low_weight, long_text, null, empty = dict(
        collect_sorted(score_toxicity(corpus(spark, rows)), "doc_id", "score")
    ).values()
    assert 1 > high_weight > low_weight > 0.5 > long_text > null == empty == 0


def test_learned_stems_match_unseen_forms_without_flagging_duplicated_text(spark):
    def make_text(doc_id):
        insult = f" zwyxq{random_text(doc_id, 1)}" if doc_id % 4 == 0 else ""
        return random_text(0 if doc_id % 40 == 0 else doc_id, 100) + insult * 2

    rows = [(doc_id, make_text(doc_id)) for doc_id in range(300)] + [
        (301, random_text(0, 100)),
        *edge_case_rows(),
    ]
    labels_df = create_labels_df(
        spark,
        [(n, int(n % 4 == 0)) for n in range(200)] + [(0, 0), (1, None), (None, 1)],
    )
    docs_df = corpus(spark, rows)

    lexicon = learn_lexicon(docs_df, labels_df, starter=Lexicon({}))
    scores = collect_sorted(
        score_toxicity(docs_df, lexicon, labels_df), "doc_id", "score"
    )

    assert len(scores) == len(rows)
    assert {doc_id for doc_id, score in scores if score >= 0.5} == set(range(0, 300, 4))


@pytest.mark.parametrize("rows", [[], [(1, "fine")]])
def test_learns_no_terms_without_toxic_examples(spark, rows):
    docs_df = corpus(spark, rows)
    labels_df = create_labels_df(spark, [(1, 0)])
    assert learn_lexicon(docs_df, labels_df) == DEFAULT_LEXICON
    assert collect_sorted(score_toxicity(docs_df, Lexicon({}), labels_df), "score") == [
        (0.0,)
    ] * len(rows)
