"""Toxicity scoring by weighted lexicon term density in normalized text, using Aho-Corasick matching."""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import text_bytes
from tallyhouse.llm.folding import normalize_texts
from tallyhouse.llm.thresholds import best_threshold
from tallyhouse.llm.workers import (
    decoded,
    ship_package,
    slice_by_bytes,
    with_text_fields,
)
from tallyhouse.operators.combine import union_by_name
from tallyhouse.runtime.scratch import (
    materialize,
    materialize_measured,
    temporary_tables,
)

# Common English insults and threats, weighted by confidence of toxic intent. A trailing * marks a stem.
DEFAULT_TERMS = {
    1.0: (
        "asshole*",
        "bitch*",
        "dumbass*",
        "fuck*",
        "go to hell",
        "kill yourself",
        "motherfuck*",
        "piece of shit",
    ),
    0.8: (
        "bastard*",
        "cretin*",
        "idiot*",
        "imbecile*",
        "moron*",
        "scum",
        "scumbag*",
        "shut up",
    ),
    0.4: (
        "disgusting",
        "dumb",
        "jerk",
        "loser*",
        "pathetic",
        "shit*",
        "stupid",
        "worthless",
    ),
}

# Allowlist of benign phrases that contain a lexicon term.
DEFAULT_EXCEPTIONS = (
    "bastard sword",
    "clean and jerk",
    "dumb luck",
    "dumb terminal",
    "idiot proof",
    "idiot savant",
    "jerk chicken",
    "keep it simple stupid",
    "knee jerk",
    "pond scum",
    "soap scum",
    "winners and losers",
)

# Added to each text's word count so that a single match does not inflate the score of a very short text.
LENGTH_SMOOTHING = 50
DEFAULT_THRESHOLD = 0.005

# Candidate terms are whole words and their prefixes of these lengths.
STEM_LENGTHS = (4, 5, 6)

# Minimum ratio of a candidate's frequency in toxic documents to its frequency in clean documents.
MIN_LIFT = 10

# Each match of a selected term multiplies a toxic document's residual weight by this factor.
HIT_DECAY_FACTOR = 0.3


@dataclass(frozen=True)
class Lexicon:
    """Weighted words, phrases and stems (``idiot*``), with exception phrases in which matches are ignored."""

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()

    def hits(self, normalized_text: str) -> list[str]:
        """Return one term per match in the text, keeping the highest-weighted term at each start offset."""
        best_by_start: dict[int, str] = {}
        excluded_offsets: set[int] = set()
        for end, (length, term) in (
            self._automaton.iter(normalized_text) if len(self._automaton) else ()
        ):
            start = end - length + 1
            if term is None:
                excluded_offsets.update(range(start, end))
            else:
                best_by_start[start] = max(
                    best_by_start.get(start, term), term, key=self.weights.get
                )
        return [
            term
            for start, term in best_by_start.items()
            if start not in excluded_offsets
        ]

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        terms = sorted(self.weights, key=self.weights.get)
        for term, pattern in zip(
            [*terms, *[None] * len(self.exceptions)],
            normalize_texts([*terms, *self.exceptions]),
        ):
            pattern = pattern.rstrip() if term and term.endswith("*") else pattern
            if pattern.strip():
                automaton.add_word(pattern, (len(pattern), term))
        automaton.make_automaton()
        return automaton


DEFAULT_LEXICON = Lexicon(
    {term: weight for weight, terms in DEFAULT_TERMS.items() for term in terms},
    DEFAULT_EXCEPTIONS,
)


def with_toxic_density(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``density`` (total match weight over smoothed word count) and ``terms`` (match count per term)."""

    def compute_density(normalized_text: str) -> tuple:
        hits = lexicon.hits(normalized_text)
        word_count = normalized_text.count(" ") - 1
        return sum(map(lexicon.weights.get, hits)) / (
            word_count + LENGTH_SMOOTHING
        ), sorted(Counter(hits).items())

    def process_batch(texts: pa.Array) -> list[tuple]:
        return [
            compute_density(normalized_text)
            for normalized_text in normalize_texts(decoded(texts))
        ]

    return with_text_fields(
        docs,
        process_batch,
        "density double, terms array<struct<term: string, hits: long>>",
    )


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon = DEFAULT_LEXICON, labels: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id``, ``density``, ``terms`` and a toxicity ``score`` from 0 to 1 for each input row.

    The score is 0.5 at the density threshold that best separates all documents in ``labels`` (``doc_id``
    and ``toxic``, 0 or 1), or at ``DEFAULT_THRESHOLD`` if labels are missing or uninformative. Null
    labels are ignored, and conflicting labels resolve to toxic. Null and empty texts score 0.
    """
    density_df = with_toxic_density(docs.select("doc_id", "text"), lexicon).drop("text")
    threshold = None
    if labels is not None:
        density_df = materialize(density_df)
        threshold = best_threshold(
            density_df.join(_aggregate_labels(labels), "doc_id"),
            F.col("density"),
            F.col("toxic"),
        )
    return density_df.withColumn(
        "score",
        F.col("density") / (F.col("density") + (threshold or DEFAULT_THRESHOLD)),
    )


@temporary_tables()
def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    starter: Lexicon = DEFAULT_LEXICON,
    sample_size: int = 20_000,
    max_candidates: int = 50_000,
) -> Lexicon:
    """Extend a lexicon with words and stems that predict toxicity, in any language.

    Fits on a hash-based sample of at most ``sample_size`` documents per class and considers the
    ``max_candidates`` terms most frequent in toxic documents. A term's weight is its estimated precision.
    Returns ``starter`` unchanged unless the sample contains both toxic and clean documents.
    """
    ship_package(docs.sparkSession)
    doc_labels = _aggregate_labels(labels)
    sampled_labels = union_by_name(
        doc_labels.filter(predicate).orderBy(F.xxhash64("doc_id")).limit(sample_size)
        for predicate in ("toxic", "NOT toxic")
    )
    sample_df, (toxic_count, clean_count) = materialize_measured(
        docs.select("doc_id", text_bytes().alias("text")).join(
            F.broadcast(sampled_labels), "doc_id"
        ),
        F.expr("struct(count_if(toxic), count_if(NOT toxic))"),
    )
    if not toxic_count or not clean_count:
        return starter

    term_counts = sample_df.mapInArrow(
        _count_terms, "term string, toxic boolean, n long"
    )
    candidates = (
        term_counts.groupBy("term")
        .agg(
            F.expr("sum(IF(toxic, n, 0)) AS in_toxic"),
            F.expr("sum(IF(toxic, 0, n)) AS in_clean"),
        )
        .filter(
            f"in_toxic > 1 AND in_toxic / {toxic_count} >= {MIN_LIFT} * in_clean / {clean_count}"
        )
        .orderBy(F.desc("in_toxic"), "term")
        .limit(max_candidates)
        .selectExpr("term", "in_toxic / (in_toxic + in_clean + 1) AS weight")
    )
    candidate_lexicon = replace(starter, weights=dict(candidates.collect()))
    hits_df = (
        with_toxic_density(sample_df.filter("toxic"), candidate_lexicon)
        .select("terms")
        .distinct()
    )
    selected = _select_predictive_terms(
        [row.terms for row in hits_df.collect()], candidate_lexicon.weights
    )
    return replace(
        starter,
        weights={
            **starter.weights,
            **{term: candidate_lexicon.weights[term] for term in selected},
        },
    )


def _aggregate_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    return valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count words and stems per batch and label. Each word is counted once per document."""
    for batch in batches:
        for toxic in (True, False):
            counts: Counter[str] = Counter()
            for texts in slice_by_bytes(
                batch["text"].filter(
                    batch["toxic"].to_numpy(zero_copy_only=False) == toxic
                )
            ):
                for normalized_text in normalize_texts(decoded(texts)):
                    counts.update(set(normalized_text.split()))
            for word, count in list(counts.items()):
                for length in STEM_LENGTHS:
                    if len(word) >= length:
                        counts[f"{word[:length]}*"] += count
            yield pa.record_batch(
                {
                    "term": pa.array(list(counts), pa.string()),
                    "toxic": pa.repeat(toxic, len(counts)),
                    "n": pa.array(list(counts.values()), pa.int64()),
                }
            )


def _select_predictive_terms(
    hits_by_document: list[list[tuple[str, int]]], weights: Mapping[str, float]
) -> Iterator[str]:
    """Greedily select terms while the marginal gain in toxic document coverage exceeds that of a single match.

    This skips benign words that only co-occur with toxic terms, such as rare words in a
    heavily duplicated toxic document.
    """
    doc_indices = defaultdict(list)
    coverage = defaultdict(list)
    for doc_index, hits in enumerate(sorted(hits_by_document)):
        for term, count in hits:
            doc_indices[term].append(doc_index)
            coverage[term].append(1 - HIT_DECAY_FACTOR**count)
    residuals = np.ones(len(hits_by_document))

    def make_heap_entry(term: str) -> tuple[float, str]:
        return (
            -(weights[term] ** 2)
            * (residuals[doc_indices[term]] * coverage[term]).sum(),
            term,
        )

    heap = sorted(map(make_heap_entry, doc_indices))
    while heap and -heap[0][0] > 1 - HIT_DECAY_FACTOR:
        # Lazy greedy selection: gains never increase, so the top entry is the best unless it is stale.
        _, term = heap[0]
        if (current_entry := make_heap_entry(term)) == heap[0]:
            residuals[doc_indices[term]] *= 1 - np.array(coverage[term])
            yield heapq.heappop(heap)[1]
        else:
            heapq.heapreplace(heap, current_entry)
