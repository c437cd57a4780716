"""JDBC access to relational databases, used as a refresh source or as warehouse storage."""

from __future__ import annotations

import math
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime
from itertools import accumulate, pairwise
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyhouse.model.operational import FEEDS, TABLES, TEXT, TIME, Table, to_ddl
from tallyhouse.model.star import FACT_JOIN_KEYS, WRITE_NO, TableLayout
from tallyhouse.operators.combine import conform_to_schema
from tallyhouse.operators.versions import as_versions, get_latest_versions
from tallyhouse.runtime.scratch import materialize_measured, temporary_tables
from tallyhouse.runtime.session import run_concurrently, create_small_df
from tallyhouse.sources.source import Source

DEFAULT_OPTIONS = {
    "fetchsize": "10000",
    "batchsize": "10000",
    "preferTimestampNTZ": "true",
}
STAGING_ATTEMPTS = 3


class KeyReference(NamedTuple):
    """A foreign key: ``column`` in ``table`` references another table's ``key``."""

    table: str
    column: str
    key: str


@dataclass(frozen=True)
class Database:
    """JDBC connection settings and the database operations used by the jobs.

    Attributes:
        options: Spark JDBC data source options, such as ``user`` and ``password``.
        connections: Maximum number of concurrent connections per read or write.
        text_type: SQL type that overrides Spark's default for non-null text columns.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    text_type: str | None = None

    def query(self, sql: str, predicates: Sequence[str] = ("1 = 1",)) -> DataFrame:
        """Return the result of a SELECT, with one partition per SQL predicate."""
        return self.spark.read.jdbc(
            self.url,
            f"({sql}) fetched",
            predicates=list(predicates),
            properties=DEFAULT_OPTIONS | dict(self.options),
        )

    def read(
        self,
        table: str,
        columns: Mapping[str, str],
        predicates: Sequence[str],
        fk: KeyReference | None = None,
        changed_at: str = "updated_at",
    ) -> DataFrame:
        """Read typed columns from a table, with one partition per predicate from ``change_ranges``.

        If ``fk`` is given, the predicates filter the referencing table, and each match returns the row it references.
        """
        from_clause, alias = f"{table} changing", "changing"
        if fk:
            from_clause = f'{fk.table} changing JOIN {table} linked ON linked."{fk.key}" = changing."{fk.column}"'
            alias = "linked"
        select_list = ", ".join(f'{alias}."{name}"' for name in columns)
        sql = f'SELECT {select_list}, changing."{changed_at}" AS "changed_at" FROM {from_clause}'
        return conform_to_schema(self.query(sql, predicates), columns)

    def change_ranges(
        self, table: str, since: datetime | None = None, changed_at: str = "updated_at"
    ) -> list[str]:
        """Build ``changed_at`` range predicates that split rows changed after ``since`` evenly across connections.

        The last range ends at the current maximum timestamp. Rows committed during the read are
        therefore left for the next run and cannot advance the watermark past unread rows.
        """
        daily_stats = self.aggregates(
            {
                f'MIN("{changed_at}")': TIME,
                f'MAX("{changed_at}")': TIME,
                "COUNT(*)": "bigint",
            },
            f'{table} WHERE {_after_predicate(changed_at, since)} GROUP BY CAST("{changed_at}" AS DATE)',
        )
        if not daily_stats:
            return ["1 = 0"]
        bounds = pairwise(
            [since, *_partition_upper_bounds(sorted(daily_stats), self.connections)]
        )
        return [
            f'{_after_predicate("changed_at", start)} AND "changed_at" <= {_timestamp_literal(end)}'
            for start, end in bounds
        ]

    def aggregates(self, agg_types: Mapping[str, str], from_clause: str) -> list[Row]:
        """Run a small aggregate query and collect the result. ``agg_types`` maps each SQL aggregate to its type."""
        aggs_by_alias = {
            f"value_{i}": aggregate for i, aggregate in enumerate(agg_types)
        }
        select_list = ", ".join(
            f'{sql} AS "{alias}"' for alias, sql in aggs_by_alias.items()
        )
        result_df = self.query(f"SELECT {select_list} FROM {from_clause}")
        return conform_to_schema(
            result_df, {alias: agg_types[sql] for alias, sql in aggs_by_alias.items()}
        ).collect()

    def value(self, aggregate: str, data_type: str, table: str) -> Any:
        """Return a scalar aggregate over an entire table."""
        return self.aggregates({aggregate: data_type}, table)[0][0]

    def declare(
        self,
        table: str,
        columns: Mapping[str, str],
        non_null: Collection[str] = (),
        anew: bool = True,
    ) -> None:
        """Create an empty table, replacing an existing one if ``anew``. ``non_null`` columns are assumed never null."""
        writer = create_small_df(self.spark, [], to_ddl(columns)).write
        type_overrides = {
            name: self.text_type for name in non_null if columns[name] == TEXT
        }
        if self.text_type and type_overrides:
            writer = writer.option("createTableColumnTypes", to_ddl(type_overrides))
        writer.jdbc(
            self.url,
            table,
            "overwrite" if anew else "ignore",
            DEFAULT_OPTIONS | dict(self.options),
        )

    def insert(self, table: str, df: DataFrame) -> None:
        """Insert rows in parallel. Tasks commit independently; use ``DatabaseTable.append`` for an atomic write."""
        writer = df.write.option("numPartitions", self.connections)
        writer.jdbc(self.url, table, "append", DEFAULT_OPTIONS | dict(self.options))

    def execute(self, *statements: str) -> None:
        """Run SQL statements in one transaction."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()
        except Exception:
            connection.rollback()
            raise
        finally:
            connection.close()


@dataclass(frozen=True)
class DatabaseSource(Source):
    """Refresh source that reads the operational tables from a database.

    The database only pre-filters the rows to fetch. The joins that build the facts run in Spark, so
    IDs are compared exactly even if the database collation ignores case or trailing spaces.

    Attributes:
        table_names: Mapping from logical to physical table names, where they differ.
    """

    database: Database
    table_names: Mapping[str, str] = field(default_factory=dict)

    def changes(self, table: str, since: datetime) -> DataFrame:
        name = self._name(table)
        return as_versions(
            self.database.read(
                name, TABLES[table].columns, self.database.change_ranges(name, since)
            )
        )

    def related(self, since: datetime) -> dict[str, DataFrame]:
        txns = self._name("txns")
        predicates = self.database.change_ranges(txns, since)

        def read_related(table: Table, join_key: str) -> DataFrame:
            df = self.database.read(
                self._name(table.name),
                table.columns,
                predicates,
                KeyReference(txns, join_key, table.key),
            )
            return get_latest_versions(
                df, [table.key], ["updated_at" if table.name in FEEDS else table.key]
            )

        return {
            name: read_related(TABLES[name], join_key)
            for name, join_key in FACT_JOIN_KEYS.items()
        }

    def tables(self) -> dict[str, DataFrame]:
        """Read all seven tables in full, as required for audits.

        Detail tables have no change timestamp, so their reads are partitioned by the parent transaction's
        timestamp. An extra partition fetches orphaned detail rows.
        """
        txns = self._name("txns")
        detail_predicates = [*self.database.change_ranges(txns), '"changed_at" IS NULL']

        def read_full_table(table: Table) -> DataFrame:
            name = self._name(table.name)
            if "updated_at" in table.columns:
                return self.database.read(
                    name, table.columns, self.database.change_ranges(name)
                )
            from_clause = f'{name} detail LEFT JOIN {txns} parent ON parent."reference_number" = detail."{table.key}"'
            sql = f'SELECT detail.*, parent."updated_at" AS "changed_at" FROM {from_clause}'
            return conform_to_schema(
                self.database.query(sql, detail_predicates), table.columns
            )

        return {name: read_full_table(table) for name, table in TABLES.items()}

    def _name(self, table: str) -> str:
        return self.table_names.get(table, table)


@dataclass(frozen=True)
class DatabaseTable:
    """An append-only warehouse table in a database, interchangeable with ``StoredTable`` during a refresh."""

    database: Database
    name: str
    layout: TableLayout

    def declare(self) -> DatabaseTable:
        """Create an empty table, replacing any existing one."""
        self._declare_as(self.name)
        return self

    def read(
        self, deduplicate: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Read all stored rows, optionally applying ``deduplicate`` to keep one row per key."""
        predicates = self.database.change_ranges(
            self.name, changed_at=self.layout.changed_at
        )
        df = self.database.read(
            self.name,
            self.layout.columns,
            predicates,
            changed_at=self.layout.changed_at,
        )
        return deduplicate(df) if deduplicate else df

    def last_updated(self) -> datetime | None:
        """Return the latest change timestamp in the table."""
        return self.database.value(f'MAX("{self.layout.changed_at}")', TIME, self.name)

    @temporary_tables()
    def append(
        self, df: DataFrame, count_if: Mapping[str, Column] | None = None
    ) -> dict[str, int]:
        """Append rows atomically and return the same counts as ``StoredTable.append``.

        Tasks load a staging table, which is copied to the target in one transaction. Otherwise a
        partial write could advance the watermark past rows that were never written.
        """
        write_no = (
            self.database.value(f'MAX("{WRITE_NO}")', "int", self.name) or 0
        ) + 1
        batch_df, counts = self._counted(df, write_no, count_if)
        if counts["rows"]:
            self._move_in(batch_df, counts["rows"])
        return counts

    def prepare_replacement(
        self, df: DataFrame, count_if: Mapping[str, Column] | None = None
    ) -> Callable[[], dict[str, int]]:
        """Materialize ``df`` and return a callback that overwrites the table with it in one transaction."""
        batch_df, counts = self._counted(df, 1, count_if)

        def commit() -> dict[str, int]:
            self._declare_as(self.name, anew=False)
            self._move_in(batch_df, counts["rows"], f"DELETE FROM {self.name}")
            return counts

        return commit

    def _counted(
        self, df: DataFrame, write_no: int, count_if: Mapping[str, Column] | None
    ) -> tuple[DataFrame, dict[str, int]]:
        count_exprs = [
            F.count_if(condition).alias(name)
            for name, condition in (count_if or {}).items()
        ]
        batch_df, counts = materialize_measured(
            conform_to_schema(
                df.withColumn(WRITE_NO, F.lit(write_no)), self.layout.columns
            ),
            F.struct(F.count("*").alias("rows"), *count_exprs),
        )
        return batch_df, counts.asDict()

    def _move_in(self, batch_df: DataFrame, expected_count: int, *pre_sql: str) -> None:
        columns = ", ".join(f'"{name}"' for name in self.layout.columns)
        with self._staged(batch_df, expected_count) as staging:
            self.database.execute(
                *pre_sql,
                f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {staging}",
            )

    def _declare_as(self, name: str, anew: bool = True) -> None:
        text_cols = [
            column
            for column, data_type in self.layout.columns.items()
            if data_type == TEXT
        ]
        self.database.declare(
            name, self.layout.columns, [*text_cols, self.layout.changed_at], anew
        )

    @contextmanager
    def _staged(self, batch_df: DataFrame, expected_count: int) -> Iterator[str]:
        """Load the batch into a temporary staging table and yield its name, retrying on a row count mismatch.

        A task lost just after its commit is rerun and inserts duplicates, which the row count check detects.
        """
        staging = f"{self.name}_{uuid.uuid4().hex[:12]}"
        for _ in range(STAGING_ATTEMPTS):
            self._declare_as(staging)
            try:
                self.database.insert(staging, batch_df)
                if self.database.value("COUNT(*)", "bigint", staging) == expected_count:
                    yield staging
                    return
            finally:
                self.database.execute(f"DROP TABLE {staging}")
        raise RuntimeError(
            f"{staging} never held exactly the {expected_count} rows that were sent to it"
        )


def copy_tables(tables: Mapping[str, DataFrame], database: Database) -> None:
    """Recreate operational tables in a database, with the indexes that a ``DatabaseSource`` relies on."""

    def load_table(name: str) -> None:
        database.insert(name, tables[name])

    for name in tables:
        database.declare(name, TABLES[name].columns, TABLES[name].filled)
    run_concurrently(database.spark, load_table, tables)
    indexes = [(name, TABLES[name].key) for name in tables] + [
        (name, "updated_at") for name in tables if name in FEEDS
    ]
    database.execute(
        *(
            f'CREATE INDEX {name}_by_{column} ON {name} ("{column}")'
            for name, column in indexes
        )
    )


def _partition_upper_bounds(
    daily_stats: Sequence[tuple[datetime, datetime, int]], num_parts: int
) -> list[datetime]:
    """Estimate upper bounds for evenly sized partitions from each day's min timestamp, max timestamp and row count."""
    running_totals = list(accumulate(row_count for _, _, row_count in daily_stats))

    def interpolate_ts(row_no: int) -> datetime:
        day_index = bisect_left(running_totals, row_no)
        min_ts, max_ts, row_count = daily_stats[day_index]
        return max_ts - (max_ts - min_ts) * (
            (running_totals[day_index] - row_no) / max(row_count - 1, 1)
        )

    return sorted(
        {
            interpolate_ts(math.ceil(running_totals[-1] * i / num_parts))
            for i in range(1, num_parts + 1)
        }
    )


def _after_predicate(column: str, timestamp: datetime | None) -> str:
    return (
        "1 = 1"
        if timestamp is None
        else f'"{column}" > {_timestamp_literal(timestamp)}'
    )


def _timestamp_literal(timestamp: datetime) -> str:
    return f"'{timestamp.isoformat(' ', 'microseconds')}'"
