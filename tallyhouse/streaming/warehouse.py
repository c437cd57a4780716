"""Incrementally update the star schema and the monthly report from change streams.

Every change is appended as a version, however late it arrives, and readers select the latest.
Arrival order therefore does not matter, and no watermark is needed.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.jobs.live_volume import IncrementalMonthlyVolume
from tallyhouse.jobs.refresh import fact_quality
from tallyhouse.model.operational import feed_columns
from tallyhouse.operators import star
from tallyhouse.runtime.scratch import materialize, temporary_tables
from tallyhouse.sources.stored_table import InputBatch, StoredTable
from tallyhouse.streaming.inbox import Inbox


def stream_customers(
    inbox: Inbox, table: StoredTable, as_of: date | None = None
) -> StreamingQuery:
    """Upsert customer changes into the dimension. Age bands use ``as_of``, defaulting to the processing date."""

    def process_batch(changes: DataFrame, batch: InputBatch) -> None:
        table.append(
            star.dim_customer(changes.distinct(), as_of or date.today()), piece=batch
        )

    return inbox.consume(feed_columns("customers"), process_batch)


def stream_accounts(inbox: Inbox, table: StoredTable) -> StreamingQuery:
    """Upsert account changes into the dimension."""

    def process_batch(changes: DataFrame, batch: InputBatch) -> None:
        table.append(changes.distinct(), piece=batch)

    return inbox.consume(feed_columns("accounts"), process_batch)


def stream_facts(
    inbox: Inbox, table: StoredTable, lookups: Mapping[str, DataFrame]
) -> StreamingQuery:
    """Append transaction changes to the fact table, enriched with owners and details from the static ``lookups``.

    Every micro-batch reads ``lookups``, so pass materialized tables rather than expensive views.
    Row and fee anomaly counts for each micro-batch are logged and available from ``table.write_counts()``.
    """

    @temporary_tables()
    def process_batch(changes: DataFrame, batch: InputBatch) -> None:
        table.append(
            star.build_batch_facts(materialize(changes.distinct()), lookups),
            fact_quality(),
            batch,
        )

    return inbox.consume(feed_columns("txns"), process_batch)


def stream_monthly_volume(
    inbox: Inbox, volume: IncrementalMonthlyVolume, accounts: DataFrame
) -> StreamingQuery:
    """Apply transaction changes for known ``accounts`` to a stored monthly report."""

    def process_batch(changes: DataFrame, batch: InputBatch) -> None:
        volume.apply(star.filter_known_accounts(changes, accounts), batch)

    return inbox.consume(feed_columns("txns"), process_batch)
