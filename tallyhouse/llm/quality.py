"""Filter documents by quality using two fixed rules, followed by an isolation forest over text statistics."""

from __future__ import annotations

import string
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.isolation import IsolationForest
from tallyhouse.llm.thresholds import best_threshold
from tallyhouse.llm.workers import iter_text_chunks, with_text_fields
from tallyhouse.runtime.scratch import materialize
from tallyhouse.runtime.session import create_small_df

REPEAT_WINDOW = 3
DEFAULT_THRESHOLD = 0.65
MIN_FEATURE_WEIGHT = 0.02

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_plain_words",
    "n_capitals",
    "n_punctuation",
)

# Isolation forest features. All are ratios, so length alone does not make a document an outlier.
FEATURE_EXPRS = (
    "word_chars / n_words",
    "n_symbols / n_words",
    "n_dup_lines / n_lines",
    "n_repeat_words / n_words",
    "n_plain_words / n_words",
    "n_capitals / word_chars",
    "n_punctuation / word_chars",
)

_SYMBOLS = b"#*$%&|<>"
_PUNCTUATION = b".,;:?'\"()-"
_WHITESPACE_AND_CONTINUATION_BYTES = string.whitespace.encode() + bytes(
    range(0x80, 0xC0)
)
_NON_ASCII_AS_LETTER = bytes(range(0x80)) + b"a" * 0x80


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the counts in ``STATISTIC_COLUMNS``, splitting words on ASCII whitespace.

    ``word_chars`` counts code points in words, and ``n_symbols`` counts the characters ``#*$%&|<>``.
    ``n_lines`` counts non-blank lines, of which ``n_dup_lines`` duplicate an earlier line.
    ``n_repeat_words`` counts words covered by a repeated word trigram. Plain words contain only letters
    and sentence punctuation. All counts are 0 for a text without words.
    """

    def compute_batch(texts: pa.Array) -> list[tuple]:
        return [_compute_statistics(text) for text in texts.to_pylist()]

    return with_text_fields(
        docs, compute_batch, ", ".join(f"{name} long" for name in STATISTIC_COLUMNS)
    )


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame | None = None,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    n_trees: int = 200,
    rows_per_tree: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``STATISTIC_COLUMNS``, ``base_failed``, ``anomaly`` and ``kept`` for each input row.

    A document fails the base rules if it is too short (including null and empty texts) or too repetitive.
    The rest get an ``anomaly`` score from an isolation forest trained on a hash-based sample of ``n_trees``
    times ``rows_per_tree`` of them, and are kept if the score is below a threshold. Trees are small to
    limit masking: low-quality documents form clusters that are hard to isolate in large trees.

    All documents in ``labels`` (``doc_id`` and ``quality``, 0 or 1) are used for calibration. The forest
    splits more often on features correlated with the labels, and the threshold minimizes misclassifications.
    If labels are missing or uninformative, features are weighted equally and ``DEFAULT_THRESHOLD`` applies.
    Null labels are ignored, and duplicate labels resolve to the lower quality. Identical texts get
    identical results.
    """
    too_short = F.col("n_words") < max(min_words, 1)
    base_failed = too_short | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    doc_stats = with_statistics(docs.select("doc_id", "text")).drop("text")
    doc_stats = materialize(doc_stats.withColumn("base_failed", base_failed))

    doc_labels = (
        create_small_df(docs.sparkSession, [], "doc_id long, quality int")
        if labels is None
        else labels
    )
    doc_labels = doc_labels.groupBy("doc_id").agg(
        F.max(~F.col("quality").cast("boolean")).alias("bad")
    )
    passing_docs = doc_stats.filter("NOT base_failed")
    features = F.when(~F.col("base_failed"), F.array(*map(F.expr, FEATURE_EXPRS)))
    sample = passing_docs.orderBy(
        F.xxhash64(F.lit(seed), "doc_id", *STATISTIC_COLUMNS)
    ).limit(n_trees * rows_per_tree)
    train_matrix = _as_matrix(
        sample.select(features).toArrow().column(0).combine_chunks()
    )
    forest = IsolationForest.grow(
        train_matrix,
        _compute_feature_weights(passing_docs.join(doc_labels, "doc_id")),
        n_trees,
        rows_per_tree,
        seed,
    )

    scored = materialize(
        doc_stats.withColumn("anomaly", _anomaly_score(forest, features))
    )
    threshold = (
        best_threshold(
            scored.join(doc_labels, "doc_id"), F.col("anomaly"), F.col("bad")
        )
        or DEFAULT_THRESHOLD
    )
    return scored.withColumn(
        "kept", ~F.col("base_failed") & (F.col("anomaly") < threshold)
    )


def _compute_feature_weights(labelled: DataFrame) -> np.ndarray:
    """Return each feature's split sampling weight, based on its R-squared against the labels."""
    r2_scores = labelled.agg(
        *(
            F.regr_r2(F.col("bad").cast("int"), F.expr(feature))
            for feature in FEATURE_EXPRS
        )
    ).first()
    # Round to remove floating-point differences caused by summation order across tasks.
    return MIN_FEATURE_WEIGHT + np.nan_to_num(np.array(r2_scores, float)).round(3)


def _compute_statistics(text: bytes) -> tuple[int, ...]:
    def count_bytes(byte_values: bytes) -> int:
        return len(text) - len(text.translate(None, byte_values))

    # Use the position of each word's first occurrence as its id.
    words = chain.from_iterable(map(bytes.split, iter_text_chunks(text)))
    word_ids = np.fromiter(map({}.setdefault, words, count()), np.int64)
    lines = [line for line in text.split(b"\n") if line.strip()]
    normalized_text = text.translate(_NON_ASCII_AS_LETTER, _PUNCTUATION)
    return (
        len(word_ids),
        len(text) - count_bytes(_WHITESPACE_AND_CONTINUATION_BYTES),
        count_bytes(_SYMBOLS),
        len(lines) - len(set(lines)),
        _count_repeated_words(word_ids),
        len(lines),
        sum(
            sum(map(bytes.isalpha, chunk.split()))
            for chunk in iter_text_chunks(normalized_text)
        ),
        count_bytes(string.ascii_uppercase.encode()),
        count_bytes(string.punctuation.encode()),
    )


def _count_repeated_words(word_ids: np.ndarray) -> int:
    """Count words covered by repeated n-grams, extending n-grams one word at a time and pruning unique ones."""
    starts = np.arange(len(word_ids) - REPEAT_WINDOW + 1)
    ngram_ids = word_ids[starts]
    for offset in range(1, REPEAT_WINDOW):
        extended_ids = ngram_ids * len(word_ids) + word_ids[starts + offset]
        _, ngram_ids, occurrences = np.unique(
            extended_ids, return_inverse=True, return_counts=True
        )
        is_repeated = occurrences[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
        if not len(starts):
            return 0
    return int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum()) + REPEAT_WINDOW


def _as_matrix(features: pa.ListArray) -> np.ndarray:
    """Convert feature lists to a matrix with one row per non-null list."""
    return (
        features.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(-1, len(FEATURE_EXPRS))
    )


def _anomaly_score(forest: IsolationForest, features: Column) -> Column:
    def score_batch(rows: pa.Array) -> pa.Array:
        null_mask = rows.is_null().to_numpy(zero_copy_only=False)
        scores = np.zeros(len(rows))
        scores[~null_mask] = forest.anomaly(_as_matrix(rows))
        return pa.array(scores, mask=null_mask)

    return F.arrow_udf(score_batch, "double")(features)
