"""Resolve merchant name variants to a canonical name, so that spend reports do not split a merchant."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.combine import lookup_join, union_by_name
from tallyhouse.operators.graph import connected_components
from tallyhouse.runtime.scratch import materialize

# Legal entity suffixes to strip during name normalization.
LEGAL_FORMS = ("co", "company", "corp", "gmbh", "inc", "limited", "llc", "ltd", "plc")

# Fuzzy match thresholds for names at the same terminal: maximum edit distance and minimum characters per edit.
MAX_TYPOS = 2
CHARACTERS_PER_TYPO = 3

# Maps lowercase accented Latin letters to their base letters.
_UNACCENTED_LETTERS = {
    letter: parts[0]
    for letter in map(chr, range(0xC0, 0x250))
    if letter.islower() and len(parts := unicodedata.normalize("NFD", letter)) > 1
}


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name and strip accents, punctuation, branch numbers and legal entity suffixes."""
    unaccented = F.translate(
        F.lower(name),
        "".join(_UNACCENTED_LETTERS),
        "".join(_UNACCENTED_LETTERS.values()),
    )
    cleaned = F.trim(
        F.regexp_replace(unaccented, r"(?:# *[0-9]+|[^\p{L}\p{M}\p{N}])++", " ")
    )
    return F.regexp_replace(
        cleaned, rf"(?: (?:[0-9]+|{'|'.join(LEGAL_FORMS)})\b)++\z", ""
    )


def resolve_merchant_names(purchases: DataFrame) -> DataFrame:
    """Map each distinct ``merchant_name`` to a canonical ``merchant``, the most frequent spelling in its cluster.

    Spellings are clustered if they are equal after ``normalize_name``, if one is a truncation of the other,
    or if they fuzzy match at the same terminal. Similarity alone is not enough, as different merchants
    often differ by one letter. Candidates are matched on shared join keys, avoiding an all-pairs comparison.
    """
    name_counts = materialize(
        purchases.groupBy("merchant_name", "merchant_category", "terminal_id")
        .agg(F.count("*").alias("purchases"))
        .withColumn(
            "name",
            F.coalesce(
                F.nullif(normalize_name("merchant_name"), F.lit("")), "merchant_name"
            ),
        )
    )
    components = connected_components(
        union_by_name(
            [_truncated_name_links(name_counts), _terminal_fuzzy_links(name_counts)]
        )
    )
    spellings = (
        lookup_join(
            name_counts,
            components.selectExpr("node AS name", "component"),
            "name",
            "left",
        )
        .groupBy("merchant_name", F.coalesce("component", "name").alias("component"))
        .agg(F.sum("purchases").alias("purchases"))
    )
    merchants = spellings.groupBy("component").agg(
        _most_frequent("merchant_name").alias("merchant"),
        F.count("*").alias("spellings"),
        F.sum("purchases").alias("merchant_purchases"),
    )
    return lookup_join(spellings, merchants, "component").drop("component")


def _truncated_name_links(name_counts: DataFrame) -> DataFrame:
    """Return edges from each truncated name to its unambiguous completion, of any length, in the same category.

    Multiple completions count as one if they all start with the shortest, which is the case
    when the last in sort order starts with the first.
    """
    names = name_counts.selectExpr(
        "name AS source", "lower(trim(merchant_category)) AS category"
    ).distinct()
    completions = (
        names.filter("length(source) > 1")
        .selectExpr(
            "source AS target",
            "category",
            "explode(sequence(1, length(source) - 1)) AS kept",
        )
        .groupBy(F.expr("left(target, kept) AS source"), "category")
        .agg(F.min("target").alias("target"), F.max("target").alias("last"))
    )
    return names.join(
        completions.filter("startswith(last, target)"), ["source", "category"]
    ).select("source", "target")


def _terminal_fuzzy_links(name_counts: DataFrame) -> DataFrame:
    """Return edges from each name to its terminal's most frequent name, if they match by prefix or edit distance."""
    terminal_names = name_counts.filter("terminal_id != ''")
    most_frequent_names = terminal_names.groupBy("terminal_id").agg(
        _most_frequent("name").alias("target")
    )
    source, target = F.col("source"), F.col("target")
    max_edits_for_length = (
        F.greatest(F.length(source), F.length(target)) / CHARACTERS_PER_TYPO
    )
    is_fuzzy_match = F.levenshtein(source, target, MAX_TYPOS).between(
        1, max_edits_for_length
    )
    return (
        lookup_join(
            terminal_names.withColumnRenamed("name", "source"),
            most_frequent_names,
            "terminal_id",
        )
        .filter((source != target) & (F.least(source, target) != ""))
        .filter(source.startswith(target) | target.startswith(source) | is_fuzzy_match)
        .select(source, target)
    )


def _most_frequent(column: str) -> Column:
    return F.min_by(column, F.struct(-F.col("purchases"), column))
