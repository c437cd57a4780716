"""Star schema with one wide fact table and two SCD Type 1 dimensions."""

from __future__ import annotations

from dataclasses import dataclass, replace

from tallyhouse.model.operational import (
    ACCOUNTS,
    CHANGE_COLUMNS,
    DATE,
    DETAIL_TYPES,
    MONEY,
    TEXT,
    TIME,
    TXNS,
)

# Columns that order row versions from oldest to newest, listed by precedence.
# Nulls sort first, so a CDC record wins a tie with a snapshot row, which has no change ID.
VERSION_ORDER = ("updated_at", "change_id")

# The key includes the date, so all versions of a fact share a monthly partition that can be read or
# compacted independently. The trade-off is that correcting a date leaves two fact rows.
FACT_KEY = ("transaction_date", "transaction_id")

# Tables joined to build a fact, mapped to the transaction column used as the join key.
FACT_JOIN_KEYS = {"accounts": "account_id"} | dict.fromkeys(
    DETAIL_TYPES, "reference_number"
)

# Partition column of transaction tables: year * 100 + month of the transaction date.
TXN_MONTH = "txn_month"

# Sequence number of the write that stored a version. Breaks VERSION_ORDER ties (last write wins).
WRITE_NO = "write_no"

DIM_CUSTOMER_COLUMNS = {
    "customer_id": TEXT,
    "full_name": TEXT,
    "email": TEXT,
    "phone_number": TEXT,
    "date_of_birth": DATE,
    "age_band": TEXT,
    "created_at": TIME,
    "updated_at": TIME,
}

DIM_ACCOUNT_COLUMNS = ACCOUNTS.columns

# Card numbers and CVV hashes are intentionally excluded: the warehouse must never store them.
FACT_COLUMNS = {
    "transaction_id": TEXT,
    "transaction_date": TIME,
    "account_id": TEXT,
    "customer_id": TEXT,
    "card_id": TEXT,
    "reference_number": TEXT,
    "transaction_type": TEXT,
    "status": TEXT,
    "amount": MONEY,
    "currency_code": TEXT,
    "description": TEXT,
    "merchant_name": TEXT,
    "merchant_category": TEXT,
    "merchant_country": TEXT,
    "cashout_channel": TEXT,
    "fee_amount": MONEY,
    "cashout_location": TEXT,
    "transfer_method": TEXT,
    "destination_account_id": TEXT,
    "settled_at": TIME,
    "updated_at": TIME,
}


@dataclass(frozen=True)
class TableLayout:
    """Storage layout of a table.

    Attributes:
        columns: Mapping of column name to Spark type.
        key: Columns that identify a row and define the sort order within files.
        partition: Optional integer partition column.
        changed_at: Timestamp column whose maximum is the table's watermark, if the column exists.
    """

    columns: dict[str, str]
    key: tuple[str, ...] = ()
    partition: str | None = None
    changed_at: str = "updated_at"


def version_log_layout(columns: dict[str, str], key: tuple[str, ...]) -> TableLayout:
    """Build the layout of an append-only table in which the latest version of a key supersedes older ones."""
    return TableLayout(columns | CHANGE_COLUMNS | {WRITE_NO: "int"}, key)


def partition_by_month(layout: TableLayout) -> TableLayout:
    """Return a copy of the layout partitioned by transaction month."""
    return replace(
        layout, columns=layout.columns | {TXN_MONTH: "int"}, partition=TXN_MONTH
    )


DIM_CUSTOMER = version_log_layout(DIM_CUSTOMER_COLUMNS, ("customer_id",))
DIM_ACCOUNT = version_log_layout(DIM_ACCOUNT_COLUMNS, ("account_id",))
FACTS = partition_by_month(version_log_layout(FACT_COLUMNS, FACT_KEY))

# Transactions in the source schema, without customer or detail enrichment.
TXN_LOG = partition_by_month(version_log_layout(TXNS.columns, FACT_KEY))
