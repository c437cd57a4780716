"""Skew-tolerant window functions for groups that may be too large for one task.

A standard window sends a whole group to one task, and one account may hold a third of all rows.
Instead, a global sort on the group and order columns range-partitions the rows into slices of
roughly equal size, regardless of skew. The window runs within each slice. Only the first group
in a slice can have rows in earlier slices, so the state carried between slices is at most two
rows per slice, regardless of data volume.

The sort key should be unique within a group, because tied rows stay in the same slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.runtime.scratch import materialize

Order = Sequence[Column | str]

# Number of low bits that ``monotonically_increasing_id`` uses for the row index within a partition.
_ROW_BITS = 33
_WORKING_COLUMNS = ("_group", "_slice", "_position", "_value", "_carried", "_whole")


def with_running_sum(
    df: DataFrame,
    group: Sequence[str],
    order: Order,
    name: str,
    value: Column,
    group_total: str | None = None,
) -> DataFrame:
    """Add the running sum of ``value`` within each group, including the current row.

    If ``group_total`` is given, also add the group's total in a column of that name.
    """
    value_sum = F.sum("_value")
    with_summaries = _join_slice_summaries(
        _materialize_slices(df, group, order, value),
        value_sum,
        _carried=value_sum.over(_cross_slice_window(until=-1)),
        _whole=value_sum.over(_cross_slice_window(until=Window.unboundedFollowing)),
    )
    output_cols = {
        name: F.zeroifnull("_carried")
        + F.zeroifnull(value_sum.over(_within_slice_window(until=Window.currentRow)))
    }
    if group_total:
        output_cols[group_total] = F.coalesce(
            "_whole",
            value_sum.over(_within_slice_window(until=Window.unboundedFollowing)),
        )
    return with_summaries.withColumns(output_cols).drop(*_WORKING_COLUMNS)


def with_row_number(
    df: DataFrame,
    group: Sequence[str],
    order: Order,
    name: str,
    group_size: str | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group, or globally if there are no group columns."""
    return with_running_sum(df, group, order, name, F.lit(1), group_size)


def with_previous(
    df: DataFrame, group: Sequence[str], order: Order, name: str, value: Column
) -> DataFrame:
    """Add the last non-null ``value`` from the group's preceding rows, or null if there is none."""
    sliced_df = _materialize_slices(df, group, order, value)
    last_in_slice = F.max_by(
        "_value", F.when(F.col("_value").isNotNull(), F.col("_position"))
    )
    last_non_null = F.last("_value", ignorenulls=True)
    with_summaries = _join_slice_summaries(
        sliced_df,
        last_in_slice,
        _carried=last_non_null.over(_cross_slice_window(until=-1)),
    )
    previous = F.coalesce(
        last_non_null.over(_within_slice_window(until=-1)), "_carried"
    )
    return with_summaries.withColumn(name, previous).drop(*_WORKING_COLUMNS)


def _materialize_slices(
    df: DataFrame, group: Sequence[str], order: Order, value: Column
) -> DataFrame:
    """Sort rows and add their slice and position. Materialize them, since re-sorting may change slice boundaries."""
    sorted_df = df.withColumn("_value", value).orderBy(*group, *order)
    materialized_df = materialize(
        sorted_df.withColumn("_position", F.monotonically_increasing_id())
    )
    return materialized_df.withColumns(
        {
            "_group": F.struct(*group or [F.lit(0)]),
            "_slice": F.shiftright("_position", _ROW_BITS),
        }
    )


def _join_slice_summaries(
    sliced_df: DataFrame, agg_expr: Column, **window_exprs: Column
) -> DataFrame:
    """Aggregate per slice the groups that start any slice, apply ``window_exprs``, and join the results back."""
    first_rows = sliced_df.filter(
        F.col("_position") == F.shiftleft("_slice", _ROW_BITS)
    )
    summaries = (
        sliced_df.join(F.broadcast(first_rows.select("_group")), "_group", "left_semi")
        .groupBy("_slice", "_group")
        .agg(agg_expr.alias("_value"))
        .withColumns(window_exprs)
        .drop("_value")
    )
    return sliced_df.join(F.broadcast(summaries), ["_slice", "_group"], "left")


def _within_slice_window(until: int) -> WindowSpec:
    window = Window.partitionBy("_slice", "_group").orderBy("_position")
    return window.rowsBetween(Window.unboundedPreceding, until)


def _cross_slice_window(until: int) -> WindowSpec:
    return (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, until)
    )
