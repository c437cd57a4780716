"""Exact deduplication against a persistent index of digests. No Python runs on the executors."""

from __future__ import annotations

import hashlib
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import doc_key, text_bytes
from tallyhouse.operators.combine import lookup_join
from tallyhouse.runtime.files import Folder
from tallyhouse.runtime.scratch import materialize, scratch_folder

_BUCKETS_FILE = "_buckets"


class DigestIndex:
    """Maps the SHA-256 digest of every text seen so far to the id of its retained document (``keep_id``).

    The index is a Parquet table in ``folder``, bucketed and sorted by digest. New digests are repartitioned
    to match the buckets for a sort-merge join, so the index itself is never shuffled. The table is
    append-only, and an interrupted load can safely be rerun. Callers must ensure a single writer at a time.

    ``buckets`` only applies when the index is created, and defaults to the number of shuffle partitions.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        self._spark = spark
        index_folder = Folder(spark, folder)
        if not index_folder.has(_BUCKETS_FILE):
            index_folder.publish_text(
                _BUCKETS_FILE,
                str(buckets or spark.conf.get("spark.sql.shuffle.partitions")),
            )
        self.buckets = int(index_folder.read_text(_BUCKETS_FILE))
        self.table = (
            f"digest_index_{hashlib.sha256(index_folder.uri.encode()).hexdigest()[:24]}"
        )
        location = index_folder.uri.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT) USING parquet
                CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'"""
        )
        spark.catalog.refreshTable(self.table)

    def close(self) -> None:
        """Drop the table from the catalog. Its data files and previously returned results are unaffected."""
        self._spark.sql(f"DROP TABLE IF EXISTS {self.table}")

    def entries(self) -> DataFrame:
        """Return one row of ``digest`` and ``keep_id`` per distinct text."""
        return self._spark.table(self.table)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the new index entries for the given ``digest`` and ``doc_id`` rows, partitioned like the index."""
        # Materialize first, or Spark might join before aggregating and send all duplicates of a text to one task.
        return self._absent(
            materialize(digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id")))
        )

    def add(self, docs: DataFrame, installments: int = 1) -> DataFrame:
        """Insert the digests of new texts into the index and flag whether each input row is kept.

        A text that is already indexed keeps its existing document. Among new duplicates, the largest
        ``doc_id`` is kept. A large backlog can be split into ``installments`` batches, in descending id
        order, so that a failure loses only one batch. The result does not depend on the number of batches.

        Returns ``doc_id``, ``keep_id``, ``group_size`` (number of input rows with that text), ``kept``,
        ``text_sha256`` and ``doc_key`` for each input row. Null text is treated as empty, and null ids
        rank lowest. Identical rows each count towards ``group_size`` and get the same ``kept`` value.
        """
        digest = F.unhex(F.sha2(text_bytes(), 256)).alias("digest")
        digests = materialize(
            docs.select(
                F.col("doc_id").cast("long"), doc_key().alias("doc_key"), digest
            )
        )
        for batch in _split_by_id_desc(digests, installments):
            self.unseen(batch).write.insertInto(self.table)

        hex_digest = F.lower(F.hex("digest")).alias("text_sha256")
        group_sizes = (
            digests.groupBy("digest")
            .agg(F.count("*").alias("group_size"))
            .repartition(self.buckets, "digest")
        )
        groups = group_sizes.join(self.entries().hint("merge"), "digest").select(
            hex_digest, "keep_id", "group_size"
        )
        return lookup_join(
            digests.select("doc_id", "doc_key", hex_digest), groups, "text_sha256"
        ).selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "doc_id <=> keep_id AS kept",
            "text_sha256",
            "doc_key",
        )

    def compact_into(self, folder: str, buckets: int | None = None) -> DigestIndex:
        """Compact the entries into the index in another folder. ``buckets`` defaults to the current bucket count.

        Every load adds a file to each bucket, and buckets grow with the corpus. A new index gets one
        sorted file per bucket. Entries already in the target are kept, so an interrupted copy can be rerun.
        """
        target = DigestIndex(self._spark, folder, buckets or self.buckets)
        target._absent(self.entries()).write.insertInto(target.table)
        return target

    def _absent(self, entries: DataFrame) -> DataFrame:
        return entries.repartition(self.buckets, "digest").join(
            self.entries().hint("merge"), "digest", "left_anti"
        )


def deduplicate(docs: DataFrame, installments: int = 2) -> DataFrame:
    """Run ``DigestIndex.add`` on a corpus using a new temporary index that lasts until the application exits."""
    spark = docs.sparkSession
    with closing(DigestIndex(spark, scratch_folder(spark, "digests"))) as index:
        return index.add(docs, installments)


def _split_by_id_desc(df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split rows into roughly equal batches by ``doc_id`` range, in descending order with null ids last."""
    if num_batches < 1:
        raise ValueError("There must be at least one installment")
    if num_batches == 1:
        return [df]
    boundaries = (
        df.agg(
            F.percentile_approx(
                "doc_id", [i / num_batches for i in range(1, num_batches)], 100
            )
        ).first()[0]
        or []
    )
    batch_index = sum(
        (F.when(F.col("doc_id") > boundary, 1).otherwise(0) for boundary in boundaries),
        F.lit(0),
    )
    return [df.filter(batch_index == index) for index in range(len(boundaries), -1, -1)]
