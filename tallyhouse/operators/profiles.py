"""Profile columns and change feeds to validate the assumptions that reports rely on."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.times import MICROS_PER_HOUR, micros_between
from tallyhouse.model.rules import DOMAIN, get_rules, get_rule_tables
from tallyhouse.operators.combine import union_by_name
from tallyhouse.operators.versions import SNAPSHOT_BATCH
from tallyhouse.runtime.session import create_small_df

LOOK_BACK_HOURS = (0, 1, 6, 24, 48, 7 * 24, 30 * 24)

_COLUMN_KEY = ["table_name", "column_name"]


def value_counts(
    tables: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Rows per table, column and ``value``, which is shown as text. One scan and one shuffle serve all columns.

    Until they are counted, cells keep their type and carry only the number of their column.
    """
    column_keys = [(table, name) for table, names in columns.items() for name in names]
    dtypes = [dict(tables[table].dtypes)[name] for table, name in column_keys]
    value_cols = {
        type_name: f"value_{slot}"
        for slot, type_name in enumerate(dict.fromkeys(dtypes))
    }

    def stack_row_expr(index: int) -> str:
        values = (
            f"CAST({column_keys[index][1] if dtype == dtypes[index] else 'NULL'} AS {dtype})"
            for dtype in value_cols
        )
        return f"{index}, {', '.join(values)}"

    def unpivot_table(table: str) -> DataFrame:
        stack_rows = [
            stack_row_expr(index)
            for index, column_key in enumerate(column_keys)
            if column_key[0] == table
        ]
        return (
            tables[table]
            .selectExpr(f"stack({len(stack_rows)}, {', '.join(stack_rows)})")
            .toDF("number", *value_cols.values())
        )

    table_names, column_names = (
        F.lit(list(names))[F.col("number")] for names in zip(*column_keys, strict=True)
    )
    string_value = F.coalesce(
        *(F.col(slot).cast("string") for slot in value_cols.values())
    )
    counts = (
        union_by_name(map(unpivot_table, columns))
        .groupBy("number", *value_cols.values())
        .count()
    )
    return counts.select(table_names, column_names, string_value, "count").toDF(
        *_COLUMN_KEY, "value", "row_count"
    )


def value_profile(
    tables: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the count and share of each value in the given columns, with a separate row for nulls."""
    table_sizes = union_by_name(
        tables[table].selectExpr(f"'{table}' AS table_name", "count(*) AS size")
        for table in columns
    )
    return (
        value_counts(tables, columns)
        .join(F.broadcast(table_sizes), "table_name")
        .selectExpr(
            *_COLUMN_KEY,
            "coalesce(value, '') AS value",
            "value IS NULL AS is_null",
            "row_count",
            "row_count / size AS share",
        )
    )


def domain_usage(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows for each allowed domain value and flag unused values."""
    rules = get_rules(DOMAIN)
    columns = {
        table.name: [rule.field.name for rule in get_rules(DOMAIN, table=table)]
        for table in get_rule_tables(rules)
    }
    counts = value_counts(tables, columns)
    allowed_values = create_small_df(
        counts.sparkSession,
        [
            (rule.table.name, rule.field.name, value)
            for rule in rules
            for value in rule.field.allowed
        ],
        "table_name string, column_name string, value string",
    )
    return (
        allowed_values.join(counts, allowed_values.columns, "left")
        .fillna(0)
        .withColumn("unused", F.expr("row_count = 0"))
    )


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact null counts, distinct counts and uniqueness per column, plus empty counts and max length for strings."""
    stats = (
        value_counts(tables, {name: df.columns for name, df in tables.items()})
        .groupBy(*_COLUMN_KEY)
        .agg(
            F.expr("sum(row_count) AS all_rows"),
            F.expr("sum(row_count) FILTER (WHERE value IS NULL) AS nulls"),
            F.expr("count(value) AS distinct_values"),
            F.expr("sum(row_count) FILTER (WHERE value = '') AS empties"),
            F.expr("max(length(value)) AS max_length"),
        )
    )
    columns = create_small_df(
        stats.sparkSession,
        [
            (table, name, type_name == "string")
            for table, df in tables.items()
            for name, type_name in df.dtypes
        ],
        "table_name string, column_name string, is_text boolean",
    )
    return (
        columns.join(stats, _COLUMN_KEY, "left")
        .fillna(0, ["all_rows", "nulls", "distinct_values", "empties"])
        .selectExpr(
            *_COLUMN_KEY,
            "all_rows AS row_count",
            "nulls",
            "distinct_values",
            "distinct_values = all_rows - nulls AS is_unique",
            "IF(is_text, empties, NULL) AS empties",
            "IF(is_text, max_length, NULL) AS max_length",
        )
    )


def feed_quality(history: DataFrame, key: str) -> DataFrame:
    """Count rows, distinct changes, IDs, new IDs and late-arriving changes per batch of a table's history.

    A change is late if it is no newer than ``prior_max``, the latest ``updated_at`` in the snapshot and
    earlier batches. An incremental load based on a high-water mark can miss these changes.
    """
    changes = history.filter(F.col("batch_no") != SNAPSHOT_BATCH)
    high_water_marks = prior_high_water_marks(history)
    change_stats = (
        changes.groupBy("batch_no", "change_id", "updated_at")
        .agg(F.count("*").alias("copies"))
        .join(F.broadcast(high_water_marks), "batch_no")
        .groupBy("batch_no", "prior_max")
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("changes"),
            F.expr("count_if(updated_at <= prior_max) AS late_changes"),
        )
    )
    id_stats = (
        history.select(key, "batch_no")
        .distinct()
        .withColumn("first_batch", F.min("batch_no").over(Window.partitionBy(key)))
        .groupBy("batch_no")
        .agg(
            F.count("*").alias("ids"),
            F.expr("count_if(batch_no = first_batch) AS new_ids"),
        )
    )
    return change_stats.join(id_stats, "batch_no").select(
        "batch_no",
        "row_count",
        "changes",
        "ids",
        "new_ids",
        "prior_max",
        "late_changes",
    )


def prior_high_water_marks(history: DataFrame) -> DataFrame:
    """Return each ``batch_no`` with ``prior_max``, the maximum ``updated_at`` of all earlier batches.

    There is one row per batch regardless of batch size, so the result fits one window partition and can be broadcast.
    """
    prior_batches_window = Window.orderBy("batch_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return history.groupBy("batch_no").agg(
        F.max(F.max("updated_at")).over(prior_batches_window).alias("prior_max")
    )


def look_back_coverage(
    refreshed: DataFrame, look_back_hours: Sequence[int] = LOOK_BACK_HOURS
) -> DataFrame:
    """Count the changes in a table's history and how many a refresh would miss for each look-back window.

    ``refreshed`` comes from ``reconcile.as_refreshed`` and has one row per change. A change is missed if it
    precedes its run's high-water mark by at least the look-back, or if it is ``ineligible`` for every run.
    """
    lateness = micros_between(F.col("updated_at"), F.col("mark"))
    is_ineligible = F.col("is_stored").isNull()

    def count_missed(hours: int) -> Column:
        missed = F.count_if(is_ineligible | (lateness >= hours * MICROS_PER_HOUR))
        return F.struct(F.lit(hours).alias("look_back_hours"), missed.alias("missed"))

    counts = (
        F.count("*").alias("changes"),
        F.count_if(is_ineligible).alias("ineligible"),
    )
    return (
        refreshed.filter(F.col("batch_no") != SNAPSHOT_BATCH)
        .agg(*counts, F.array(*map(count_missed, look_back_hours)).alias("candidates"))
        .select("*", F.inline("candidates"))
        .select("look_back_hours", "changes", "missed", "ineligible")
    )
