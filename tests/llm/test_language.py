"""Tests for language identification, using synthetic languages that each have their own alphabet."""

from itertools import product

import numpy as np
import pytest

from tallyhouse.llm import language
from tallyhouse.llm.language import viterbi_decode, fit_language_model, with_language
from tests.llm.samples import corpus, edge_case_rows, random_text, collect_sorted

ALPHABETS = {"aa": "aeiklmnst", "bb": "aouprzñdg", "cy": "абвгдежзик"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, random_text(seed, 300, letters), lang)
        for seed in range(10)
        for lang, letters in ALPHABETS.items()
    ]
    rows += [(20, "unlabelled words", None), (21, None, "zz"), (22, "123", "zz")]
    return fit_language_model(corpus(spark, rows, "lang string"))


def detect_language(spark, model, text):
    return with_language(corpus(spark, [(1, text)]), model).first()


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_score_matches_brute_force_optimum(monkeypatch, seed):
    monkeypatch.setattr(language, "WORDS_PER_CURSOR", 1 + seed % 5)
    rng = np.random.default_rng(seed)
    lengths = np.append(rng.integers(0, 7, 5), 1)
    scores = -4 * rng.random((3, lengths.sum()))
    scores[0, rng.random(lengths.sum()) < 0.2] = -np.inf

    labels = viterbi_decode(scores, lengths, 1.5)

    for word_indices in np.split(np.arange(lengths.sum()), np.cumsum(lengths)[:-1]):
        paths = [
            labels[word_indices],
            *(
                np.array(path, int)
                for path in product(range(3), repeat=len(word_indices))
            ),
        ]
        path_scores = [
            scores[path, word_indices].sum() - 1.5 * np.count_nonzero(np.diff(path))
            for path in paths
        ]
        assert path_scores[0] == pytest.approx(max(path_scores))


def test_mixed_text_is_split_into_spans(spark, model):
    first, second, third = (
        random_text(99, n, ALPHABETS[lang])
        for n, lang in [(20, "aa"), (50, "bb"), (1, "cy")]
    )
    text = f"🙂 {first}. {second.upper()}, {third}!"

    prediction = detect_language(spark, model, text)

    spans = [(text[span.start : span.end], span.lang) for span in prediction.spans]
    assert spans == [(first, "aa"), (second.upper(), "bb"), (third, "cy")]
    assert prediction.lang_pred == "bb" and 0.6 < prediction.score < 0.8


def test_single_foreign_word_in_same_script_does_not_split_span(spark, model):
    base_text = random_text(5, 20, ALPHABETS["aa"])
    assert (
        len(detect_language(spark, model, f"{base_text} pruzgod {base_text}").spans)
        == 1
    )


def test_unknown_script_falls_back_to_known_language_with_zero_score(spark, model):
    prediction = detect_language(spark, model, "日本語のテキスト")
    assert (prediction.lang_pred, prediction.score) == ("aa", 0.0)


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [*edge_case_rows(), (1, "12 ... 🙂 ा")]

    predictions = collect_sorted(
        with_language(corpus(spark, rows), model), "doc_id", "lang_pred", "score"
    )

    assert model.languages == tuple(ALPHABETS) and len(predictions) == len(rows)
    assert {doc_id for doc_id, lang, _ in predictions if lang == "und"} == {
        1,
        9001,
        9002,
        9003,
    }
    assert all(0 <= score <= 1 for _, _, score in predictions)


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    empty_df = corpus(spark, [], "lang string")
    empty_model = fit_language_model(empty_df)
    assert with_language(empty_df, empty_model).count() == 0
    assert detect_language(spark, empty_model, "some words").lang_pred == "und"


def test_supports_up_to_max_languages_and_rejects_more(spark):
    alphabets = [
        "".join(chr(0x4E00 + 5 * i + offset) for offset in range(5)) for i in range(20)
    ]
    rows = [
        (i, random_text(i, 3000, alphabets[i % 20]), f"l{i % 20}") for i in range(40)
    ]
    docs_df = corpus(spark, rows, "lang string").coalesce(1)

    assert (
        with_language(docs_df, fit_language_model(docs_df, max_languages=20))
        .filter("lang_pred = lang")
        .count()
        == 40
    )
    with pytest.raises(ValueError, match="20 language labels"):
        fit_language_model(docs_df, max_languages=19)
