"""Raise one alert per cash-out as soon as a change event shows its fee exceeding its amount."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.payments import is_fee_anomaly
from tallyhouse.model.operational import MONEY, TEXT, feed_columns
from tallyhouse.model.star import TableLayout
from tallyhouse.operators.star import key_by_reference
from tallyhouse.sources.stored_table import InputBatch, StoredTable
from tallyhouse.streaming.inbox import Inbox

FEE_ALERTS = TableLayout(
    {
        "transaction_id": TEXT,
        "change_id": "bigint",
        "account_id": TEXT,
        "amount": MONEY,
        "cashout_channel": TEXT,
        "fee_amount": MONEY,
    }
)


def stream_fee_alerts(
    inbox: Inbox, alerts: StoredTable, cashout: DataFrame
) -> StreamingQuery:
    """Append each cash-out's first anomalous change to a ``FEE_ALERTS`` table. Alerts are never retracted."""
    fees = key_by_reference("cashout", cashout, "cashout_channel", "fee_amount")

    def process_batch(changes: DataFrame, batch: InputBatch) -> None:
        first_anomalies = (
            changes.join(fees, "reference_number")
            .filter(is_fee_anomaly())
            .groupBy("transaction_id")
            .agg(F.min_by(F.struct(*FEE_ALERTS.columns), "change_id").alias("first"))
            .join(alerts.read(), "transaction_id", "left_anti")
        )
        alerts.append(first_anomalies.select("first.*"), piece=batch)

    required_cols = (
        "change_id",
        "transaction_id",
        "account_id",
        "reference_number",
        "transaction_type",
        "amount",
    )
    return inbox.consume(feed_columns("txns", *required_cols), process_batch)
