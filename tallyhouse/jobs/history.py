"""SCD Type 2 history of each account's owner, type, currency and status. The dimension keeps only the latest values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.model.operational import TEXT, TIME
from tallyhouse.model.star import TableLayout
from tallyhouse.operators.combine import lookup_join, prefilter_by_keys, union_by_name
from tallyhouse.operators.ordered import with_previous, with_row_number
from tallyhouse.operators.versions import get_latest_versions
from tallyhouse.runtime.scratch import (
    materialize,
    materialize_counted,
    materialize_measured,
    temporary_tables,
)
from tallyhouse.sources.stored_table import FILE, StoredTable

ACCOUNT_KEY = "account_id"
TRACKED_COLUMNS = ("customer_id", "account_type", "currency_code", "status")

_VERSION_COLUMNS = {
    ACCOUNT_KEY: TEXT,
    "valid_from": TIME,
    "change_id": "bigint",
} | dict.fromkeys(TRACKED_COLUMNS, TEXT)

# Store every version, since late-arriving rows can make any of them start a period. Only period starts have a ``period_no``.
ACCOUNT_HISTORY = TableLayout(
    _VERSION_COLUMNS | {"period_no": "int", "valid_to": TIME},
    (ACCOUNT_KEY, "valid_from"),
)


@temporary_tables()
def merge_history(table: StoredTable, changes: DataFrame) -> None:
    """Merge account versions into an ``ACCOUNT_HISTORY`` table in a single commit.

    Validity periods are recomputed for the changed accounts, so a late-arriving row may split, shift
    or remove periods. The merge is idempotent and independent of batch order.
    """
    incoming_df, row_count = materialize_counted(
        changes.withColumnRenamed("updated_at", "valid_from").select(*_VERSION_COLUMNS)
    )
    if not row_count:
        return
    account_ids_df = incoming_df.select(ACCOUNT_KEY).distinct()
    existing_df, affected_files = materialize_measured(
        lookup_join(
            prefilter_by_keys(
                table.read_located(), ACCOUNT_KEY, incoming_df, ACCOUNT_KEY
            ),
            account_ids_df,
            ACCOUNT_KEY,
            "left_semi",
        ),
        F.collect_set(FILE),
    )
    merged_df = _with_validity_periods(
        get_latest_versions(
            union_by_name([existing_df.select(*_VERSION_COLUMNS), incoming_df]),
            [ACCOUNT_KEY, "valid_from"],
            ["change_id"],
        )
    )
    table.rewrite_files(
        lambda df: union_by_name(
            [lookup_join(df, account_ids_df, ACCOUNT_KEY, "left_anti"), merged_df]
        ),
        affected_files,
    )


def read_validity_periods(table: StoredTable) -> DataFrame:
    """Return each account's validity periods as ``[valid_from, valid_to)`` intervals with no gaps or overlaps."""
    periods_df = table.read().filter("period_no IS NOT NULL")
    return periods_df.selectExpr(
        ACCOUNT_KEY,
        "period_no",
        *TRACKED_COLUMNS,
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def _with_validity_periods(versions_df: DataFrame) -> DataFrame:
    """Assign a period to each version that differs from the previous one. Skewed accounts are split across tasks."""
    state = F.struct(*TRACKED_COLUMNS)
    lagged_df = with_previous(
        versions_df, [ACCOUNT_KEY], ["valid_from"], "before", state
    )
    flagged_df = materialize(
        lagged_df.select(
            *_VERSION_COLUMNS, (~state.eqNullSafe(F.col("before"))).alias("opens")
        )
    )
    period_starts_df = with_row_number(
        flagged_df.filter("opens"), [ACCOUNT_KEY], ["valid_from"], "period_no"
    )
    period_ends_df = period_starts_df.selectExpr(
        ACCOUNT_KEY, "period_no - 1 AS period_no", "valid_from AS valid_to"
    )
    return union_by_name(
        [
            flagged_df.filter("NOT opens"),
            period_starts_df.join(period_ends_df, [ACCOUNT_KEY, "period_no"], "left"),
        ]
    ).drop("opens")
