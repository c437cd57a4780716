"""Read a corpus and join document selection and sampling results back to the source rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table from the corpus in ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``. Assignment is deterministic, and null ids are in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def doc_key() -> Column:
    """Return a composite key of id and text hash, which identifies documents even with null or duplicate ids."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_bytes()).alias("text_hash"),
    )


def select_documents(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_key`` is in ``selected_keys``, with their columns unchanged.

    Rows are deduplicated by id and text. If duplicates differ in their other columns, the row whose
    values sort first when cast to string is kept.
    """
    return _join_plan(
        docs, selected_keys.select("doc_key", F.lit(1).alias("copies"))
    ).select("row.*")


def repeat_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Select documents as in ``select_documents``, replicating each by the sum of its ``copies`` in ``plan``.

    Each partition is sorted in pseudo-random order, because adjacent copies would otherwise be
    packed into the same training sequence.
    """
    replicated_docs = _join_plan(docs, plan).selectExpr(
        "key", "row", "posexplode(array_repeat(0, int(copies)))"
    )
    return replicated_docs.sortWithinPartitions(F.xxhash64("key", "pos")).select(
        "row.*"
    )


def _join_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the ``key``, deduplicated ``row`` and total ``copies`` for each document in the plan."""
    # Cast the key to string so its type matches on both sides and the join can reuse the aggregation's shuffle.
    copy_counts = plan.groupBy(F.col("doc_key").cast("string").alias("key")).agg(
        F.sum("copies").alias("copies")
    )
    keyed_docs = docs.select(
        doc_key().cast("string").alias("key"), F.struct("*").alias("row")
    )
    first_row = F.min_by("row", F.col("row").dropFields("text").cast("string"))
    return (
        keyed_docs.groupBy("key").agg(first_row.alias("row")).join(copy_counts, "key")
    )
