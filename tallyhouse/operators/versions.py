"""Row versioning: deduplicate to the latest version and select changes for incremental loads."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.times import EPOCH, time_literal
from tallyhouse.model.star import VERSION_ORDER
from tallyhouse.operators.ordered import with_row_number

SNAPSHOT_BATCH = 0

# Stored timestamps before this year are placeholders, not actual change times.
FIRST_REAL_YEAR = 1971


def as_versions(snapshot_df: DataFrame) -> DataFrame:
    """Align snapshot rows with the change feed schema, using a null change ID and the earliest batch number."""
    return snapshot_df.withColumns(
        {"change_id": F.lit(None).cast("bigint"), "batch_no": F.lit(SNAPSHOT_BATCH)}
    )


def version_struct(*payload: Column | str) -> Column:
    """Build a struct that sorts from oldest to latest version and includes ``payload``, for use with ``max``."""
    return F.struct(*VERSION_ORDER, *payload)


def get_latest_versions(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str] = VERSION_ORDER
) -> DataFrame:
    """Return the latest version of each key.

    Each task keeps only its local latest version per key before the shuffle, so skewed keys
    are not a bottleneck. Filter on non-key columns only after deduplicating: filtering out
    a reversal first would make the superseded settled version the latest.
    """
    latest_first = Window.partitionBy(*key_cols).orderBy(
        *(F.desc(column) for column in order_cols)
    )
    return (
        df.withColumn("_rank", F.row_number().over(latest_first))
        .filter("_rank = 1")
        .drop("_rank")
    )


def with_version_numbers(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Add ``version_no``, numbering each key's versions from the oldest, and an ``is_latest`` flag."""
    numbered_df = with_row_number(
        df, key_cols, VERSION_ORDER, "version_no", group_size="_versions"
    )
    return numbered_df.withColumns(
        {
            "is_latest": F.expr("version_no = _versions"),
            "version_no": F.col("version_no").cast("int"),
        }
    ).drop("_versions")


def high_water_mark(last_updated: datetime | None) -> datetime:
    """Return the watermark for the next run: the last stored change time, truncated to seconds.

    An empty table yields the Unix epoch, so the first run is a full load without a separate mode.
    """
    if last_updated is None or last_updated.year < FIRST_REAL_YEAR:
        return EPOCH
    return last_updated.replace(microsecond=0)


def changed_since(
    df: DataFrame, watermark: datetime, timestamp_col: str = "updated_at"
) -> DataFrame:
    """Return rows whose ``timestamp_col`` is strictly after the watermark."""
    return df.filter(F.col(timestamp_col) > time_literal(watermark))
