"""Transaction and card predicates shared across jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_settled(transaction_type: str | None = None) -> Column:
    """Check whether the transaction is settled and, if a type is given, of that type."""
    settled = F.col("status") == "SETTLED"
    return settled if transaction_type is None else settled & is_type(transaction_type)


def is_type(*transaction_types: str) -> Column:
    """Check whether the transaction has one of the given types."""
    return F.col("transaction_type").isin(*transaction_types)


def is_fee_anomaly() -> Column:
    """Check whether the transaction is a cash-out whose fee exceeds its amount."""
    return is_type("CASHOUT") & (F.col("fee_amount") > F.col("amount"))


def is_expired(as_of: Column | str) -> Column:
    """Check whether the card's expiry month is before the month of ``as_of``, regardless of its recorded status."""
    year = F.col("expiry_year")
    month = F.col("expiry_month")
    return (year < F.year(as_of)) | ((year == F.year(as_of)) & (month < F.month(as_of)))
