"""Schemas of the seven operational tables, including column types and constraints."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

TEXT = "string"
SMALLINT = "smallint"
MONEY = "decimal(18,2)"
DATE = "date"
TIME = "timestamp_ntz"


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    Attributes:
        length: Maximum length of a string column, in characters.
        padded: Whether shorter values are space-padded to ``length``.
        references: Foreign key target, as ``table.column``.
        allowed: Allowed values; empty means unrestricted.
        bound: SQL comparison that the value must satisfy, such as ``> 0``.
        not_before: Timestamp column in the same row that this value must not precede.
        differs_from: Column in the same row that this value must not equal.
    """

    name: str
    type: str
    length: int | None = None
    padded: bool = False
    nullable: bool = False
    unique: bool = False
    references: str | None = None
    allowed: tuple[str, ...] = ()
    bound: str | None = None
    not_before: str | None = None
    differs_from: str | None = None


@dataclass(frozen=True)
class Table:
    """A table schema whose first column is the primary key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        """Name of the primary key column."""
        return self.fields[0].name

    @property
    def columns(self) -> dict[str, str]:
        """Mapping of column name to Spark type, in schema order."""
        return {field.name: field.type for field in self.fields}

    @property
    def filled(self) -> list[str]:
        """Names of the non-nullable columns."""
        return [field.name for field in self.fields if not field.nullable]

    def position(self, column: str) -> int:
        """Return the zero-based index of a column."""
        return list(self.columns).index(column)

    def field(self, column: str) -> Field:
        """Return the definition of a column."""
        return self.fields[self.position(column)]


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format columns as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {type_name}" for name, type_name in columns.items())


# Allowed values for enum columns.
ACCOUNT_TYPES = ("CURRENT", "SAVINGS", "SALARY", "BUSINESS")
ACCOUNT_STATUSES = ("ACTIVE", "SUSPENDED", "DORMANT", "CLOSED")
CARD_TYPES = ("DEBIT", "CREDIT", "PREPAID")
CARD_STATUSES = ("ACTIVE", "BLOCKED", "EXPIRED")
TRANSACTION_TYPES = ("PURCHASE", "CASHOUT", "TRANSFER", "TOPUP", "DEPOSIT")
TRANSACTION_STATUSES = ("PENDING", "SETTLED", "FAILED", "REVERSED")
CASHOUT_CHANNELS = ("ATM", "AGENT", "BRANCH", "MOBILE_WALLET")
TRANSFER_METHODS = ("INTERNAL", "IBFT", "ACH", "BRANCH", "MOBILE_APP")


def _id_field(name: str, **constraints) -> Field:
    return Field(name, TEXT, 200, **constraints)


def _currency_field(name: str) -> Field:
    return Field(name, TEXT, 3, padded=True)


CUSTOMERS = Table(
    "customers",
    (
        _id_field("customer_id"),
        Field("first_name", TEXT, 100),
        Field("last_name", TEXT, 100),
        Field("email", TEXT, 255, nullable=True, unique=True),
        Field("phone_number", TEXT, 30),
        Field("date_of_birth", DATE, bound="> DATE '1900-01-01'"),
        Field("created_at", TIME),
        Field("updated_at", TIME, not_before="created_at"),
    ),
)

ACCOUNTS = Table(
    "accounts",
    (
        _id_field("account_id"),
        _id_field("customer_id", references="customers.customer_id"),
        Field("account_number", TEXT, 34, unique=True),
        Field("account_type", TEXT, 50, allowed=ACCOUNT_TYPES),
        _currency_field("currency_code"),
        Field("balance", MONEY, bound=">= 0"),
        Field("status", TEXT, 20, allowed=ACCOUNT_STATUSES),
        Field("opened_at", TIME),
        Field("updated_at", TIME, not_before="opened_at"),
    ),
)

CARDS = Table(
    "cards",
    (
        _id_field("card_id"),
        _id_field("account_id", references="accounts.account_id"),
        Field("card_number", TEXT, 19, unique=True),
        Field("card_type", TEXT, 20, allowed=CARD_TYPES),
        Field("expiry_month", SMALLINT, bound="BETWEEN 1 AND 12"),
        Field("expiry_year", SMALLINT, bound="BETWEEN 2000 AND 2100"),
        Field("cvv_hash", TEXT, 255),
        Field("status", TEXT, 20, allowed=CARD_STATUSES),
        Field("issued_at", TIME),
        Field("updated_at", TIME, not_before="issued_at"),
    ),
)

TXNS = Table(
    "txns",
    (
        _id_field("transaction_id"),
        _id_field("account_id", references="accounts.account_id"),
        _id_field("card_id", nullable=True, references="cards.card_id"),
        _id_field("reference_number", unique=True),
        Field("transaction_type", TEXT, 30, allowed=TRANSACTION_TYPES),
        Field("amount", MONEY, bound="> 0"),
        _currency_field("currency_code"),
        Field("transaction_date", TIME),
        Field("updated_at", TIME, not_before="transaction_date"),
        Field("status", TEXT, 20, allowed=TRANSACTION_STATUSES),
        Field("description", TEXT, 255, nullable=True),
    ),
)

PURCHASE = Table(
    "purchase",
    (
        _id_field("purchase_id", references="txns.reference_number"),
        _id_field("card_id", references="cards.card_id"),
        Field("merchant_name", TEXT, 255),
        Field("merchant_category", TEXT, 100),
        Field("merchant_country", TEXT, 100, nullable=True),
        Field("auth_code", TEXT, 50, nullable=True),
        Field("terminal_id", TEXT, 50, nullable=True),
    ),
)

CASHOUT = Table(
    "cashout",
    (
        _id_field("cashout_id", references="txns.reference_number"),
        _id_field("account_id", references="accounts.account_id"),
        Field("cashout_channel", TEXT, 30, allowed=CASHOUT_CHANNELS),
        Field("fee_amount", MONEY, bound=">= 0"),
        _currency_field("fee_currency"),
        Field("cashout_amount", MONEY, bound="> 0"),
        _currency_field("cashout_currency"),
        Field("cashout_date", TIME),
        Field("location", TEXT, 255, nullable=True),
    ),
)

TRANSFERS = Table(
    "transfers",
    (
        _id_field("transfer_id", references="txns.reference_number"),
        _id_field("source_account_id", references="accounts.account_id"),
        _id_field(
            "destination_account_id",
            references="accounts.account_id",
            differs_from="source_account_id",
        ),
        Field("transfer_method", TEXT, 30, allowed=TRANSFER_METHODS),
        Field("settled_at", TIME),
        Field("note", TEXT, 255, nullable=True),
    ),
)

# In dependency order: each table follows the tables it references.
TABLES = {
    table.name: table
    for table in (CUSTOMERS, ACCOUNTS, CARDS, TXNS, PURCHASE, CASHOUT, TRANSFERS)
}

# Transaction type for each detail table. Detail tables are keyed by the transaction's reference number.
DETAIL_TYPES = {"purchase": "PURCHASE", "cashout": "CASHOUT", "transfers": "TRANSFER"}

# CDC feed for each table that has one. Each record is a full row image plus CHANGE_COLUMNS:
# an ID that increases in arrival order, and the number of the polling batch that delivered it.
FEEDS = {
    "customers": "customer_updates",
    "accounts": "account_updates",
    "txns": "txn_updates",
}
CHANGE_COLUMNS = {"change_id": "bigint", "batch_no": "int"}

# Schema of the CSV delivery archive, with one row per record. Record 1 of each file is the header.
ARCHIVE_COLUMNS = {
    "record_id": "bigint",
    "delivery_no": "int",
    "table_name": TEXT,
    "file_name": TEXT,
    "record_no": "int",
    "content": TEXT,
}

# Schema of full key exports from the source system, with one row per exported ID.
KEY_EXPORT_COLUMNS = {
    "entry_id": "bigint",
    "export_no": "int",
    "exported_at": TIME,
    "table_name": TEXT,
    "id": TEXT,
}


def feed_columns(table: str, *names: str) -> dict[str, str]:
    """Return the column types of a table's CDC feed, restricted to ``names`` if given."""
    columns = CHANGE_COLUMNS | TABLES[table].columns
    return {name: columns[name] for name in names or columns}
