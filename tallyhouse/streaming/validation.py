"""Validate CSV records as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.jobs.quarantine import ValidatedRecordStore
from tallyhouse.model.operational import ARCHIVE_COLUMNS
from tallyhouse.operators.records import IDENTITY_COLUMNS, assess, drop_headers
from tallyhouse.operators.verdicts import ACCEPTED
from tallyhouse.runtime.scratch import materialize, temporary_tables
from tallyhouse.sources.stored_table import InputBatch
from tallyhouse.streaming.inbox import Inbox


def stream_records(inbox: Inbox, target: ValidatedRecordStore) -> StreamingQuery:
    """Write valid records as typed rows, and quarantine invalid ones with their raw text and rejection reason.

    Only row-level checks run here. Uniqueness and referential integrity checks need the full delivery,
    so they are left to ``load_with_quarantine``.
    """

    @temporary_tables()
    def process_batch(raw_df: DataFrame, batch: InputBatch) -> None:
        verdict = F.coalesce("fault", F.lit(ACCEPTED)).alias("verdict")
        validated_df = assess(drop_headers(raw_df)).select(
            *IDENTITY_COLUMNS, "content", verdict
        )
        target.append(materialize(validated_df, "table_name"), batch)

    return inbox.consume(ARCHIVE_COLUMNS, process_batch)
