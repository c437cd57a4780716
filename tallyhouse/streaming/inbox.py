"""Read incoming Parquet files as a stream.

The jobs in this package set no watermark, because late changes must still be processed. They keep
their state in stored tables, so it is not limited by executor memory. Each table records its last
committed micro-batch, which makes writes idempotent when a batch is replayed after a
restart.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.times import time_literal
from tallyhouse.model.operational import to_ddl
from tallyhouse.runtime.scratch import scratch_folder
from tallyhouse.sources.stored_table import InputBatch

# Batch identifier for the initial snapshot loaded into a table before its stream starts.
SNAPSHOT = InputBatch("snapshot", 0)

# Spark sets this property to the query id, which is stable across restarts from the same checkpoint.
_STREAM_ID = "sql.streaming.queryId"


@dataclass(frozen=True)
class Inbox:
    """A landing directory used as the file source of one streaming job.

    Attributes:
        checkpoint: Directory on shared storage that tracks the files already read. Each job needs its own.
        interval: Trigger interval, such as ``"1 minute"``. If unset, the job processes all
            available files and stops; restarting it resumes from the checkpoint.
        max_files_per_batch: Splits a backlog into micro-batches of at most this many files.
    """

    spark: SparkSession
    folder: str
    checkpoint: str
    interval: str | None = None
    max_files_per_batch: int | None = None

    def consume(
        self,
        columns: Mapping[str, str],
        handler: Callable[[DataFrame, InputBatch], object],
    ) -> StreamingQuery:
        """Start a stream that reads the declared ``columns`` and passes each micro-batch to ``handler``."""
        reader = self.spark.readStream.schema(to_ddl(columns))
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            handler(
                batch_df,
                InputBatch(
                    self.spark.sparkContext.getLocalProperty(_STREAM_ID), batch_id
                ),
            )

        writer = reader.parquet(self.folder).writeStream.option(
            "checkpointLocation", self.checkpoint
        )
        return writer.foreachBatch(process_batch).trigger(**trigger).start()


def replay(
    df: DataFrame,
    arrival_col: str,
    start_job: Callable[[Inbox], StreamingQuery],
    num_batches: int = 2,
) -> None:
    """Replay a static DataFrame through a streaming job, as batches of files ordered by ``arrival_col``.

    The job stops after each batch and resumes from its checkpoint for the next.
    """
    start, end = df.agg(F.min(arrival_col), F.max(arrival_col)).first()
    if start is None:
        return
    root = scratch_folder(df.sparkSession, "replay")
    inbox = Inbox(df.sparkSession, f"{root}/inbox", f"{root}/checkpoint")
    to_literal = time_literal if isinstance(start, datetime) else F.lit
    for batch_no in range(1, num_batches + 1):
        in_batch = F.col(arrival_col) <= to_literal(
            start + (end - start) * batch_no // num_batches
        )
        df.filter(in_batch).write.mode("append").parquet(inbox.folder)
        start_job(inbox).awaitTermination()
        df = df.filter(~in_batch)
