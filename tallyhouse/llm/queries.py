"""Predefined queries, each applying one operator to a full table of the corpus in ``folder``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import in_fold, read_table
from tallyhouse.llm.digest_index import deduplicate
from tallyhouse.llm.language import fit_language_model, with_language
from tallyhouse.llm.license_texts import BASE_PHRASES
from tallyhouse.llm.licenses import with_licenses
from tallyhouse.llm.mixing import plan_source_mix, with_size_and_quality
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.quality import evaluate_quality
from tallyhouse.llm.quotes import format_chatml, link_quotes
from tallyhouse.llm.repeats import remove_repeated_substrings
from tallyhouse.llm.simhash import find_near_duplicates
from tallyhouse.llm.toxicity import learn_lexicon, score_toxicity
from tallyhouse.operators.ordered import with_row_number

TOKENIZER_NAME = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (5, 2, 1)


def get_tokenizer_path() -> str:
    """Return the default tokenizer's path, based on the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def build_source_weights(docs: DataFrame) -> DataFrame:
    """Build the default mix by assigning ``SOURCE_WEIGHTS`` round-robin to sources sorted by name, nulls last."""
    ranked_sources = with_row_number(
        docs.select("source").distinct(), [], [F.asc_nulls_last("source")], "number"
    )
    weight_index = (F.col("number") - 1) % len(SOURCE_WEIGHTS)
    return ranked_sources.select(
        "source",
        F.get(F.lit(list(SOURCE_WEIGHTS)), weight_index.cast("int")).alias("weight"),
    )


def chat_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Return each message in ``conversations`` with quotes removed, plus its reply-order position and ChatML."""
    return link_quotes(read_table(spark, folder, "conversations")).withColumn(
        "markup", format_chatml()
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicates(
        read_table(spark, folder, "documents"), shingle_words=3, max_distance=3
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate substrings of 100+ bytes and return each document's removal counts and remaining-text digest."""
    return remove_repeated_substrings(
        read_table(spark, folder, "documents"), min_length=100
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(removed) AS long) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and token id checksum."""
    return pack_documents(
        read_table(spark, folder, "documents"),
        get_tokenizer_path(),
        sequence_length=1024,
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a lexicon and threshold fitted without the 20% ``held_out`` fold."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(0, 5)
    labels = read_table(spark, folder, "labels").filter(~held_out)
    return score_toxicity(docs, learn_lexicon(docs, labels), labels).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's rule statistics, and whether the rules and the isolation forest let it stay."""
    results = evaluate_quality(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return results.select("doc_id", *count_columns, "base_failed", "kept", "anomaly")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return how many words each document contributes to the default mix, using the corpus size as the budget."""
    docs = read_table(spark, folder, "documents")
    return plan_source_mix(
        with_size_and_quality(docs), build_source_weights(docs), max_epochs=3
    ).drop("doc_key")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's first and last base phrase positions and all detected licences.

    ``score`` is 1 if any phrase matches, otherwise the highest template coverage, or 0 if nothing matches.
    """

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    base_mentions = F.filter(
        "mentions", lambda mention: mention.phrase.isin(*BASE_PHRASES)
    )
    return with_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_mentions).cast("long").alias("n_base"),
        F.array_min(base_mentions.start).alias("first_word"),
        F.array_max(base_mentions.start).alias("last_word"),
        format_labels(base_mentions.label).alias("base_labels"),
        format_labels(F.concat("mentions.label", "spans.label")).alias("labels"),
        F.greatest(
            (F.size("mentions") > 0).cast("double"), F.array_max("spans.coverage")
        ).alias("score"),
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Load the documents into a new digest index and report which one is kept for each distinct text."""
    return deduplicate(read_table(spark, folder, "documents")).drop("doc_key")


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and span count with a model fitted without the 25% ``held_out`` fold."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", in_fold(2, 4))
    predictions = with_language(docs, fit_language_model(docs.filter("NOT held_out")))
    return predictions.selectExpr(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        "CAST(size(spans) AS long) AS n_spans",
    )
