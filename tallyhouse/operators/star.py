"""Transform operational tables into star schema facts and dimensions.

Columns that these functions do not use, such as the version columns of a feed, pass through.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.people import age_band, full_name
from tallyhouse.functions.times import month_key
from tallyhouse.model.operational import TABLES
from tallyhouse.model.star import FACT_JOIN_KEYS, TXN_MONTH
from tallyhouse.operators.combine import lookup_join, prefilter_by_keys, union_by_name

# Fact columns selected from each detail table.
DETAIL_COLUMNS = {
    "purchase": ("merchant_name", "merchant_category", "merchant_country"),
    "cashout": ("cashout_channel", "fee_amount", "location AS cashout_location"),
    "transfers": ("transfer_method", "destination_account_id", "settled_at"),
}

# String columns of a fact that default to '' when the source has no value.
BLANK_IF_ABSENT = (
    "card_id",
    "description",
    "merchant_name",
    "merchant_category",
    "merchant_country",
    "cashout_channel",
    "cashout_location",
    "transfer_method",
    "destination_account_id",
)

# Maximum batch size, in rows, for which join keys are pushed down as an IN filter.
MAX_LISTED_ROWS = 100


def dim_customer(customers: DataFrame, as_of: date) -> DataFrame:
    """Build the customer dimension with a full name, '' for a missing email, and the age band on ``as_of``."""
    return customers.withColumns(
        {
            "full_name": full_name("first_name", "last_name"),
            "email": F.coalesce("email", F.lit("")),
            "age_band": age_band("date_of_birth", F.lit(as_of)),
        }
    ).drop("first_name", "last_name")


def build_facts(txns: DataFrame, lookup_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build fact rows for storage: apply ``denormalize_txns``, fill defaults and add the month partition column."""
    return with_month(with_defaults(denormalize_txns(txns, lookup_tables)))


def build_batch_facts(
    batch: DataFrame,
    lookup_tables: Mapping[str, DataFrame],
    row_count: int | None = None,
) -> DataFrame:
    """Run ``build_facts`` on a batch of any size, prefiltering the lookup tables to minimize the shuffle.

    One filter covers the batch's account ids and references, so it is built and broadcast once for all tables.
    If ``row_count`` shows that the batch is small, its keys are also pushed down to the scans for file skipping.

    The batch is evaluated more than once, so it must be deterministic.
    """
    join_keys_df = batch.select(*dict.fromkeys(FACT_JOIN_KEYS.values()))
    if row_count is not None and row_count <= MAX_LISTED_ROWS:
        key_rows = join_keys_df.collect()
        lookup_tables = {
            name: lookup_tables[name].filter(
                F.col(TABLES[name].key).isin(
                    {row[join_key] for row in key_rows} - {None}
                )
            )
            for name, join_key in FACT_JOIN_KEYS.items()
        }
    key_values = join_keys_df.select(
        F.explode(F.array(*join_keys_df.columns)).alias("_link")
    )
    return build_facts(
        batch,
        {
            name: prefilter_by_keys(
                lookup_tables[name], TABLES[name].key, key_values, "_link"
            )
            for name in FACT_JOIN_KEYS
        },
    )


def denormalize_txns(
    txns: DataFrame, lookup_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Join transactions to the accounts and all detail tables in ``lookup_tables``, dropping unknown accounts."""
    return with_details(
        with_owner(txns, lookup_tables["accounts"]),
        {name: lookup_tables[name] for name in DETAIL_COLUMNS},
    )


def with_owner(
    txns: DataFrame,
    accounts: DataFrame,
    *account_columns: str,
    spread_by: str | None = None,
) -> DataFrame:
    """Add the account's ``customer_id`` and ``account_columns``. Rows with no matching account are dropped.

    ``accounts`` must have one row per account. ``spread_by`` is passed to ``lookup_join``.
    """
    owners = accounts.select("account_id", "customer_id", *account_columns)
    return lookup_join(txns, owners, "account_id", spread_by=spread_by)


def filter_known_accounts(
    txns: DataFrame, account_versions: DataFrame, spread_by: str | None = None
) -> DataFrame:
    """Return the rows that ``with_owner`` would keep, for jobs that do not need the owner."""
    return lookup_join(
        txns,
        account_versions.select("account_id").distinct(),
        "account_id",
        "left_semi",
        spread_by,
    )


def with_details(txns: DataFrame, details: Mapping[str, DataFrame]) -> DataFrame:
    """Add the fact columns of the given detail tables, null where a transaction has no matching detail.

    The only join key is the reference number, regardless of transaction type.
    """
    return join_details_by_reference(
        txns,
        [
            key_by_reference(name, df, *DETAIL_COLUMNS[name])
            for name, df in details.items()
        ],
    )


def join_details_by_reference(
    txns: DataFrame, details: Sequence[DataFrame]
) -> DataFrame:
    """Left join ``key_by_reference`` results to the transactions, leaving nulls where no detail matches.

    The details are first merged into one row per reference. The wide transactions are then shuffled
    once, in a single join where Spark can split skewed partitions, which it cannot do in chained joins.
    """
    if not details:
        return txns
    merged = union_by_name(details)
    if len(details) > 1:
        agg_exprs = (
            F.first(name, ignorenulls=True).alias(name)
            for name in merged.columns
            if name != "reference_number"
        )
        merged = (
            merged.repartition("reference_number")
            .groupBy("reference_number")
            .agg(*agg_exprs)
        )
    return lookup_join(txns, merged, "reference_number", "left")


def with_defaults(df: DataFrame) -> DataFrame:
    """Fill null strings with '' and null fees with 0, for the fact columns present in ``df``."""
    defaults = dict.fromkeys(BLANK_IF_ABSENT, "") | {"fee_amount": 0}
    return df.fillna({name: defaults[name] for name in df.columns if name in defaults})


def key_by_reference(table_name: str, df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` from a detail table, with its key aliased to the join key ``reference_number``."""
    return df.selectExpr(f"{TABLES[table_name].key} AS reference_number", *columns)


def with_month(txns: DataFrame) -> DataFrame:
    """Add the month partition column for stored transactions."""
    return txns.withColumn(TXN_MONTH, month_key("transaction_date"))
