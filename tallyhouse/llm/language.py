"""Language identification that labels the spans of mixed-language text.

A word's script determines its candidate languages, which are scored by character trigrams. The
Viterbi algorithm then finds the best label sequence, with a penalty for each language switch.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import text_bytes
from tallyhouse.llm.scripts import NUM_SCRIPT_IDS, Words
from tallyhouse.llm.workers import (
    SLICE_BYTES,
    decoded,
    find_run_starts,
    ship_package,
    slice_by_bytes,
    with_text_fields,
)

UNDETERMINED = "und"

TRIGRAM_BITS = 18
TRIGRAM_SLOTS = 1 << TRIGRAM_BITS

# A language is a candidate for the scripts that make up at least this share of its letters.
LEAST_SCRIPT_SHARE = 0.01

# Interpolation weight for smoothing each language's trigram probabilities towards the mean of all languages.
SMOOTHING = 0.01

# Cap on how much a single word can lower a candidate's score, in the same units as the switch penalty.
MAX_WORD_EVIDENCE = 5.0

WORDS_PER_CURSOR = 250

# Each word is scored for every language, so models with more languages than this use smaller text slices.
LANGUAGES_PER_SLICE = 8

_RESULT = "lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log probabilities of hashed trigrams, and a mask of the scripts each language uses (``writes``).

    The model takes one megabyte per language, regardless of corpus size.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    writes: np.ndarray

    def word_scores(self, words: Words) -> np.ndarray:
        """Return a language-by-word score matrix: 0 for the best language, and -inf for a script mismatch."""
        slots = _hash_trigrams(words.letters)
        # Divide by 3 because every letter appears in three trigrams.
        scores = (
            np.stack(
                [
                    np.add.reduceat(row.take(slots), words.start)
                    for row in self.log_probabilities
                ]
            )
            / 3
        )
        candidates = self.writes | ~self.writes.any(axis=0)
        script_penalty = (
            np.where(candidates, 0, -np.inf)
            .astype(np.float32)
            .take(words.script, axis=1)
        )
        return (
            np.maximum(
                scores - (scores + script_penalty).max(axis=0), -MAX_WORD_EVIDENCE
            )
            + script_penalty
        )


def fit_language_model(docs: DataFrame, max_languages: int = 256) -> LanguageModel:
    """Fit a model from trigram and script counts over all rows with a non-null ``lang``, including duplicates.

    The model is sent to every executor, so more than ``max_languages`` distinct labels raises ``ValueError``.
    """
    ship_package(docs.sparkSession)
    labelled_docs = docs.select(
        F.col("lang").cast("string"), text_bytes().alias("text")
    ).filter("lang IS NOT NULL")
    if (
        num_languages := labelled_docs.select("lang").distinct().count()
    ) > max_languages:
        raise ValueError(
            f"There are {num_languages} language labels, at a megabyte each. Merge some, or raise max_languages"
        )
    partial_counts = labelled_docs.mapInArrow(_count, "lang string, slot long, n long")
    totals = partial_counts.groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()

    languages = tuple(sorted(totals["lang"].unique().to_pylist()))
    counts = np.zeros((len(languages), TRIGRAM_SLOTS + NUM_SCRIPT_IDS), np.float32)
    language_indices = pc.index_in(totals["lang"], pa.array(languages, pa.string()))
    counts[language_indices.to_numpy(), totals["slot"].to_numpy()] = totals[
        "n"
    ].to_numpy()
    freqs = counts / counts[:, TRIGRAM_SLOTS:].sum(axis=1, keepdims=True)
    trigram_freqs = freqs[:, :TRIGRAM_SLOTS]
    script_freqs = freqs[:, TRIGRAM_SLOTS:]
    background_freqs = (
        trigram_freqs.sum(axis=0) / max(len(languages), 1) + 1 / TRIGRAM_SLOTS
    )
    log_probabilities = np.log(
        (1 - SMOOTHING) * trigram_freqs + SMOOTHING * background_freqs
    )
    log_probabilities[:, 0] = 0
    return LanguageModel(
        languages, log_probabilities, script_freqs >= LEAST_SCRIPT_SHARE
    )


def with_language(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 8.0
) -> DataFrame:
    """Add ``lang_pred``, a confidence ``score`` from 0 to 1, and language ``spans`` as code point offsets.

    The prediction is the language whose spans contain the most letters, with ties broken alphabetically.
    The score is its share of the letters multiplied by its probability on those spans. Letters in a
    script that no known language uses lower the score.

    Texts that are null or contain no letters are labelled ``und``, with score 0 and no spans. If the
    model has no languages, this applies to every text.
    """
    slice_bytes = (
        SLICE_BYTES
        * LANGUAGES_PER_SLICE
        // max(len(model.languages), LANGUAGES_PER_SLICE)
    )
    return with_text_fields(
        docs,
        partial(_detect_languages, model=model, switch_penalty=switch_penalty),
        _RESULT,
        slice_bytes,
    )


def viterbi_decode(
    scores: np.ndarray, lengths: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return the Viterbi label of each word, for concatenated texts with the word counts in ``lengths``.

    The texts are decoded as one sequence, with no switch penalty at text boundaries. Multiple cursors
    process chunks of it in parallel, each from an initial guess. A cursor continues into the next chunk and
    corrects it until the values converge, so the result is exact and long texts take no more iterations
    than short ones.
    See Maleki et al., "Parallelizing dynamic programming through rank convergence" (2014).
    """
    num_words = scores.shape[1]
    transition_scores = np.full(num_words + 1, -switch_penalty, scores.dtype)
    transition_scores[np.cumsum([0, *lengths])] = 0

    # Column n + 1 holds the best path scores up to word n, relative to their maximum.
    path_scores = np.full((len(scores), num_words + 1), np.nan, scores.dtype)
    cursors = np.arange(0, num_words, WORDS_PER_CURSOR)
    while len(cursors):
        next_scores = np.fmax(
            path_scores.take(cursors, axis=1), transition_scores[cursors]
        ) + scores.take(cursors, axis=1)
        next_scores -= next_scores.max(axis=0)
        cursors += 1
        changed = (next_scores != path_scores.take(cursors, axis=1)).any(axis=0)
        path_scores[:, cursors] = next_scores
        cursors = cursors[changed & (cursors < num_words)]

    best_labels = path_scores[:, 1:].argmax(axis=0)
    labels = np.full(num_words + 1, -1)
    cursors = np.arange(num_words - 1, -1, -WORDS_PER_CURSOR)
    while len(cursors):
        next_labels = labels[cursors + 1]
        keep_label = (next_labels >= 0) & (
            path_scores[next_labels, cursors + 1] > transition_scores[cursors + 1]
        )
        updated_labels = np.where(keep_label, next_labels, best_labels[cursors])
        changed = updated_labels != labels[cursors]
        labels[cursors] = updated_labels
        cursors = cursors[changed & (cursors > 0)] - 1
    return labels[:num_words]


def _hash_trigrams(letters: np.ndarray) -> np.ndarray:
    """Hash the trigram centred on each letter to a slot. Slot 0 is reserved for non-letters."""
    hashes = np.zeros(len(letters), np.uint32)
    hashes[1:-1] = (letters[:-2] * 0x9E3779B1 + letters[1:-1]) * 0x85EBCA77 + letters[
        2:
    ]
    hashes ^= hashes >> 15
    hashes *= 0xC2B2AE3D
    hashes >>= 32 - TRIGRAM_BITS
    return (np.maximum(hashes, 1) * (letters > 0)).astype(np.intp)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one partition's counts by language and slot. Slots after the trigrams hold letter counts per script."""
    counts: dict[str, np.ndarray] = defaultdict(
        lambda: np.zeros(TRIGRAM_SLOTS + NUM_SCRIPT_IDS, np.int64)
    )
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            for texts in slice_by_bytes(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                words = Words(decoded(texts))
                trigram_counts = np.bincount(
                    _hash_trigrams(words.letters), minlength=TRIGRAM_SLOTS
                )
                script_counts = np.bincount(
                    words.script, words.end - words.start, NUM_SCRIPT_IDS
                )
                counts[language][1:] += np.append(
                    trigram_counts[1:], script_counts.astype(np.int64)
                )
    for language, slot_counts in counts.items():
        slots = np.flatnonzero(slot_counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(slots)),
                "slot": slots,
                "n": slot_counts[slots],
            }
        )


def _detect_languages(
    texts: pa.Array, model: LanguageModel, switch_penalty: float
) -> list[tuple]:
    words = Words(
        [text if any(map(str.isalpha, text)) else "" for text in decoded(texts)]
    )
    if not model.languages or not len(words.start):
        return [(UNDETERMINED, 0.0, [])] * len(texts)
    scores = model.word_scores(words)
    labels = viterbi_decode(scores, words.per_text, switch_penalty)

    text_indices = np.repeat(np.arange(len(texts)), words.per_text)
    text_language_keys = text_indices * len(model.languages) + labels
    word_lengths = words.end - words.start
    known_script_lengths = word_lengths * model.writes.any(axis=0)[words.script]
    letter_counts = np.bincount(
        text_language_keys, known_script_lengths, len(texts) * len(model.languages)
    ).reshape(len(texts), -1)
    predictions = letter_counts.argmax(axis=1)
    letter_share = letter_counts.max(axis=1) / np.maximum(
        np.bincount(text_indices, word_lengths, len(texts)), 1
    )

    matches_prediction = labels == predictions[text_indices]
    log_likelihoods = np.stack(
        [
            np.bincount(
                text_indices[matches_prediction], row[matches_prediction], len(texts)
            )
            for row in scores
        ]
    )
    likelihoods = np.exp(log_likelihoods - log_likelihoods.max(axis=0))
    confidence = (
        letter_share
        * likelihoods[predictions, np.arange(len(texts))]
        / likelihoods.sum(axis=0)
    )

    spans: list[list[tuple]] = [[] for _ in range(len(texts))]
    run_starts = find_run_starts(text_language_keys)
    for start, end in zip(run_starts, [*run_starts[1:], len(text_language_keys)]):
        text_offset = words.text_starts[text_indices[start]]
        span = (
            words.start[start] - text_offset,
            words.end[end - 1] - text_offset,
            model.languages[labels[start]],
        )
        spans[text_indices[start]].append(span)
    return [
        (
            model.languages[language_index] if text_spans else UNDETERMINED,
            score,
            text_spans,
        )
        for language_index, score, text_spans in zip(
            predictions.tolist(), confidence.tolist(), spans
        )
    ]
