"""Mix sources according to target weights, using quality-weighted document sampling.

See Efraimidis and Spirakis, "Weighted random sampling with a reservoir" (2006).
"""

from __future__ import annotations

import operator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import doc_key
from tallyhouse.llm.workers import iter_text_chunks, with_text_fields
from tallyhouse.operators.combine import lookup_join
from tallyhouse.operators.ordered import with_running_sum
from tallyhouse.runtime.scratch import materialize, materialize_measured

MIN_QUALITY = 1e-6

_MARKUP_CHARS = b"!#$%&*<>|"
_UNIFORM_BITS = 52


def with_size_and_quality(docs: DataFrame) -> DataFrame:
    """Add ``size`` (word count) and a cheap heuristic ``quality`` score from 0 to 1.

    The score penalizes markup characters per word and consecutive duplicate words.
    """

    def compute_batch(texts: pa.Array) -> list[tuple]:
        return [_compute_size_and_quality(text) for text in texts.to_pylist()]

    return with_text_fields(docs, compute_batch, "size long, quality double")


def plan_source_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute the ``copies`` of each document needed to fill a budget split across sources by weight.

    ``docs`` must also have ``source``, ``size`` and ``quality``. ``weights`` has one ``weight`` per ``source``.
    The budget uses the same unit as ``size`` and defaults to the corpus size. Each source is capped at
    ``max_epochs`` times its size, and any shortfall is redistributed among the other sources.

    Each source contributes full epochs first. To fill the remainder, its documents are sorted by an
    exponential key divided by quality, and whole documents are selected while that moves the total closer
    to the target. A source therefore misses its target by at most half a document. Sampling keys are
    hash-based, so reruns are deterministic.

    Returns one row per input row with ``doc_id``, ``size``, ``source_size``, the source's ``target``,
    ``taken`` (size times copies), ``copies``, ``source`` and ``doc_key``. Null is treated as its own source,
    and sources without a positive weight contribute nothing. A null size becomes 0, and a null or
    non-positive quality becomes ``MIN_QUALITY``. Duplicate rows share a sampling key but count separately.
    """
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_key"), 64 - _UNIFORM_BITS)
        + 0.5
    ) / 2**_UNIFORM_BITS
    keyed_docs = materialize(
        docs.select(
            "doc_id", "source", "size", "quality", doc_key().alias("doc_key")
        ).withColumns(
            {
                "size": F.zeroifnull("size").cast("long"),
                "group": _source_join_key(),
                "draw": -F.log(uniform) / F.greatest("quality", F.lit(MIN_QUALITY)),
            }
        )
    )
    targets = _allocate_budget(keyed_docs, weights, budget, max_epochs)
    running_totals = with_running_sum(
        keyed_docs, ["group"], ["draw", "doc_key"], "so_far", F.col("size")
    )

    epochs = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    in_partial_epoch = F.col("so_far") - F.col("size") / 2 < F.col(
        "target"
    ) - epochs * F.col("source_size")
    return (
        lookup_join(running_totals, targets, "group")
        .withColumn("copies", epochs + in_partial_epoch.cast("long"))
        .selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "copies",
            "source",
            "doc_key",
        )
    )


def _compute_size_and_quality(text: bytes) -> tuple[int, float]:
    n_words, n_repeats, last_word = 0, 0, []
    for chunk in iter_text_chunks(text):
        words = last_word + chunk.split()
        n_words += len(words) - len(last_word)
        n_repeats += sum(map(operator.eq, words, words[1:]))
        last_word = words[-1:]
    n_markup_chars = len(text) - len(text.translate(None, _MARKUP_CHARS))
    return n_words, (n_words - n_repeats) / max(n_words + 4 * n_markup_chars, 1)


def _source_join_key() -> Column:
    """Return a null-safe join key for ``source``."""
    return F.to_json(F.struct(F.col("source").cast("string").alias("source")))


def _allocate_budget(
    docs: DataFrame, weights: DataFrame, budget: float | None, max_epochs: int
) -> DataFrame:
    """Return each source's size and target, raising the share per unit weight until no more sources hit their cap."""
    valid_weights = (
        weights.filter("weight > 0")
        .groupBy(_source_join_key().alias("group"))
        .agg(F.max("weight").alias("weight"))
    )
    sizes = docs.groupBy("group").agg(F.sum("size").alias("source_size"))
    sources, corpus_size = materialize_measured(
        sizes.join(valid_weights, "group", "left").withColumn(
            "weight", F.zeroifnull("weight").cast("double")
        ),
        F.sum("source_size"),
    )
    budget = (corpus_size or 0) if budget is None else budget
    cap = max_epochs * F.col("source_size")
    share = 0.0
    while True:
        is_capped = F.col("weight") * share > cap
        capped_size, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, F.col("weight")))
        ).first()
        next_share = (
            (budget - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else share
        )
        if next_share <= share:
            return sources.select(
                "group",
                "source_size",
                F.least(cap, F.col("weight") * share).alias("target"),
            )
        share = next_share
