"""A Parquet table with atomic writes.

Each write goes to a new directory, called a segment, and ends with a commit that lists the
active segments::

    <root>/data/segment=<id>/[<partition>=<value>/]part-*.parquet
    <root>/commits/0000000001.json

A failed write leaves an orphaned segment that no commit references. Committed files are never
modified or deleted, so readers get snapshot isolation.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.model.operational import to_ddl
from tallyhouse.model.star import WRITE_NO, TableLayout
from tallyhouse.operators.combine import (
    ROWS_PER_PART,
    estimate_skewed_keys,
    conform_to_schema,
    lookup_join,
)
from tallyhouse.runtime.files import Folder, UniqueFolder
from tallyhouse.runtime.session import run_concurrently, create_small_df
from tallyhouse.sources.commits import CommitLog

log = logging.getLogger(__name__)

# An unpartitioned table is treated as a single partition with this value.
_WHOLE_TABLE = 0

# Column holding a row's file path, and its SQL expression. The path is relative, so it survives moving the table.
FILE = "stored_in"
_FILE_SQL = "substring_index(_metadata.file_path, '/segment=', -1)"

# Maximum number of ids broadcast by a single delete job.
MAX_BROADCAST_IDS = 250_000


class InputBatch(NamedTuple):
    """Identifies a batch of input, such as a micro-batch. A table commits each batch at most once."""

    source: str
    number: int


class Additions(NamedTuple):
    """Rows to insert during a rewrite, each with its target ``FILE``. ``unplaced`` counts those without one."""

    rows: DataFrame
    unplaced: int


@dataclass(frozen=True)
class Segment:
    """The output directory of a single write, and its active partitions."""

    name: str
    partitions: list[int]
    is_whole: bool = True


@dataclass(frozen=True)
class TableState:
    """The table metadata stored in a commit.

    Attributes:
        schema: The table's declared columns and types.
        compacted: Partitions that were deduplicated to one row per key and have not been written to since.
        replaced_files: Files in active segments whose rows have been rewritten to a later segment.
        last_updated: Maximum change timestamp written since the table was declared, in ISO format.
        pieces: Last committed batch number for each source.
        counts: Row count of the write that produced this commit, plus any conditional counts.
    """

    schema: str
    segments: list[Segment] = field(default_factory=list)
    compacted: list[int] = field(default_factory=list)
    replaced_files: list[str] = field(default_factory=list)
    last_updated: str | None = None
    pieces: dict[str, int] = field(default_factory=dict)
    counts: dict[str, int] = field(default_factory=dict)

    @property
    def partitions(self) -> set[int]:
        """The non-empty partitions."""
        return {value for segment in self.segments for value in segment.partitions}

    def only(self, partitions: Collection[int]) -> TableState:
        """Return a copy of this state restricted to the given partitions."""
        segments = [
            Segment(
                segment.name,
                selected,
                segment.is_whole and selected == segment.partitions,
            )
            for segment in self.segments
            if (
                selected := [
                    value for value in segment.partitions if value in partitions
                ]
            )
        ]
        return replace(self, segments=segments)

    def has_taken(self, piece: InputBatch | None) -> bool:
        """Return whether this batch, or a later one from the same source, is already committed."""
        return (
            piece is not None
            and piece.source in self.pieces
            and piece.number <= self.pieces[piece.source]
        )


class StoredTable:
    """A directory-backed table. Instances are stateless: every call starts from the latest commit."""

    def __init__(self, spark: SparkSession, root: str, layout: TableLayout):
        self.spark = spark
        self.root = str(root)
        self.layout = layout
        self._schema = to_ddl(layout.columns)
        self._data = f"{self.root}/data"
        self._commits = CommitLog(spark, self.root)

    def declare(self) -> StoredTable:
        """Create the table with the layout's schema, dropping any existing data."""
        version, _ = self._commits.last()
        self._commits.publish(version + 1, asdict(TableState(self._schema)))
        return self

    def exists(self) -> bool:
        """Return whether the table has ever been declared or written to."""
        return self._state()[0] > 0

    def read(
        self, deduplicate: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Read the table, optionally applying ``deduplicate`` to keep one row per key.

        Compacted partitions bypass ``deduplicate``, so they are read without a shuffle. Filtering on
        the partition column enables partition pruning.
        """
        _, state = self._state()
        if deduplicate is None:
            return self._read(state)
        deduped_df = deduplicate(
            self._read(state.only(state.partitions.difference(state.compacted)))
        )
        return (
            deduped_df.unionByName(self._read(state.only(state.compacted)))
            if state.compacted
            else deduped_df
        )

    def read_located(self) -> DataFrame:
        """Read all rows, with each row's file path in the ``FILE`` column."""
        return self._located(self._state()[1])

    def last_updated(self) -> datetime | None:
        """Return the maximum change timestamp. It comes from the commit metadata, so no scan is needed."""
        timestamp = self._state()[1].last_updated
        return datetime.fromisoformat(timestamp) if timestamp else None

    def write_counts(self) -> list[dict[str, int]]:
        """Return the counts of every committed write, oldest first."""
        return [commit["counts"] for commit in self._commits.all() if commit["counts"]]

    def unused_folders(self) -> list[str]:
        """List replaced or uncommitted segments. They are safe to delete once all earlier jobs have finished."""
        active_names = {segment.name for segment in self._state()[1].segments}
        return [
            f"{self._data}/{name}"
            for name in Folder(self.spark, self._data).names()
            if name not in active_names
        ]

    def append(
        self,
        rows: DataFrame,
        count_if: Mapping[str, Column] | None = None,
        piece: InputBatch | None = None,
    ) -> dict[str, int]:
        """Append rows. This is a no-op if the input is empty or the batch ``piece`` is already committed.

        Returns the row count under ``"rows"`` and, for each name in ``count_if``, the number of
        rows matching its condition. The counts are collected during the write.
        """
        version, state = self._state()
        count_if = count_if or {}
        if state.has_taken(piece):
            return dict.fromkeys(["rows", *count_if], 0)
        new_state = self._write(
            rows.withColumn(WRITE_NO, F.lit(version + 1)), state, count_if, piece
        )
        if new_state.counts["rows"]:
            self._commits.publish(version + 1, asdict(new_state))
        log.info("Appended to %s: %s", self.root, new_state.counts)
        return new_state.counts

    def prepare_replacement(
        self, rows: DataFrame, count_if: Mapping[str, Column] | None = None
    ) -> Callable[[], dict[str, int]]:
        """Stage a full overwrite of the table. The returned callback commits it and returns the counts."""
        version, _ = self._commits.last()
        staged = self._write(
            rows.withColumn(WRITE_NO, F.lit(version + 1)),
            TableState(self._schema),
            count_if or {},
            None,
        )

        def commit() -> dict[str, int]:
            self._commits.publish(version + 1, asdict(staged))
            return staged.counts

        return commit

    def rewrite_files(
        self,
        transform: Callable[[DataFrame], DataFrame],
        files: Collection[str],
        inserts: Additions | None = None,
    ) -> None:
        """Rewrite ``files`` (paths as returned by ``read_located``), applying ``transform`` to their rows.

        The result is range-partitioned, so Spark evaluates it an extra time to sample the boundaries. To avoid
        that, only filter in ``transform`` and pass new rows as ``inserts``: each file then remains a single range.
        """
        version, state = self._state()
        existing_df = self._located(state).filter(_is_in_files(files))
        base = replace(state, replaced_files=sorted({*state.replaced_files, *files}))
        if inserts is None:
            new_state = self._write(transform(existing_df.drop(FILE)), base, {}, None)
        elif files:
            new_state = self._write(
                self._by_file(transform, existing_df, files, inserts),
                base,
                {},
                None,
                in_ranges=True,
            )
        else:
            new_state = self._write(inserts.rows, base, {}, None)
        if files or new_state.counts["rows"]:
            self._commits.publish(version + 1, asdict(new_state))

    def remove(self, places: DataFrame, key: str) -> None:
        """Delete the rows identified by ``key`` and ``FILE`` in ``places``, which is evaluated more than once.

        The remaining rows in those files are already sorted, so they are copied without a shuffle. Each job
        handles about one file per core to keep its tasks small, and broadcasts only those files' ids.
        A single file with too many deletes to broadcast falls back to a regular join.
        """
        version, state = self._state()
        delete_counts = dict(places.groupBy(FILE).count().collect())
        if not delete_counts:
            return
        df = self._located(state)

        def copy_remaining_rows(files: list[str]) -> TableState:
            ids = places.filter(_is_in_files(files)).select(key)
            can_broadcast = (
                sum(delete_counts[file] for file in files) <= MAX_BROADCAST_IDS
            )
            remaining = lookup_join(
                df.filter(_is_in_files(files)),
                F.broadcast(ids) if can_broadcast else ids,
                key,
                "left_anti",
            )
            return self._write(
                remaining, TableState(self._schema), {}, None, in_ranges=can_broadcast
            )

        file_groups = _group_files_by_deletes(
            delete_counts, self.spark.sparkContext.defaultParallelism
        )
        results = run_concurrently(self.spark, copy_remaining_rows, file_groups)
        new_state = replace(
            state,
            segments=state.segments
            + [segment for result in results for segment in result.segments],
            replaced_files=sorted({*state.replaced_files, *delete_counts}),
            counts={"rows": sum(result.counts["rows"] for result in results)},
        )
        self._commits.publish(version + 1, asdict(new_state))

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Collection[int] | None = None,
        piece: InputBatch | None = None,
    ) -> None:
        """Overwrite the given partitions, or the whole table, by applying ``transform`` to their rows."""
        version, state = self._state()
        if (partitions is None or partitions) and not state.has_taken(piece):
            new_state = self._rewrite(
                state, transform, partitions or state.partitions, piece
            )
            self._commits.publish(version + 1, asdict(new_state))

    def compact(
        self,
        deduplicate: Callable[[DataFrame], DataFrame],
        partitions: Collection[int] | None = None,
    ) -> None:
        """Deduplicate the partitions written to since their last compaction, optionally limited to ``partitions``.

        ``deduplicate`` should group by partition and key. It then reuses the write's range partitioning,
        so the rows are shuffled once. If a key is too skewed for a single task, deduplication runs
        before range partitioning instead, which allows map-side partial aggregation.
        """
        version, state = self._state()
        pending = state.partitions.difference(state.compacted)
        if partitions is not None:
            pending &= set(partitions)
        if pending:
            df = self._read(state.only(pending))
            key = self.layout.key
            is_balanced = not (
                key
                and estimate_skewed_keys(
                    df.select(*key), key, F.monotonically_increasing_id()
                )
            )
            deduped_df = deduplicate(self._in_ranges(df) if is_balanced else df)
            new_state = self._write(
                deduped_df,
                state.only(state.partitions - pending),
                {},
                None,
                in_ranges=is_balanced,
            )
            compacted_state = replace(
                new_state, compacted=sorted(pending.union(state.compacted))
            )
            self._commits.publish(version + 1, asdict(compacted_state))

    def write_files(
        self, rows: DataFrame, path: str, metrics: Mapping[str, Column]
    ) -> dict[str, Any]:
        """Write rows in the table's layout without committing, and return the observed ``metrics``.

        A partitioned table with a key is range-partitioned by partition column and key. This spreads a skewed
        month across many tasks and gives its files non-overlapping key ranges, which enables data skipping.
        """
        return self._write_ranges(self._in_ranges(rows), path, metrics)

    def _in_ranges(self, rows: DataFrame) -> DataFrame:
        if self.layout.partition and self.layout.key:
            return conform_to_schema(rows, self.layout.columns).repartitionByRange(
                self.layout.partition, *self.layout.key
            )
        return rows

    def _by_file(
        self,
        row_filter: Callable[[DataFrame], DataFrame],
        existing_df: DataFrame,
        files: Collection[str],
        inserts: Additions,
    ) -> DataFrame:
        """Repartition retained and new rows into one task per file. Rows without a file are hashed to extra tasks."""
        task_lookup = F.broadcast(
            create_small_df(
                self.spark, enumerate(sorted(files)), f"_task int, {FILE} string"
            )
        )
        num_extra_tasks = inserts.unplaced // ROWS_PER_PART + 1

        def with_task_id(rows: DataFrame) -> DataFrame:
            task_id = F.coalesce(
                "_task",
                len(files) + F.pmod(F.hash(*self.layout.columns), num_extra_tasks),
            )
            return rows.join(task_lookup, FILE, "left").select(
                *self.layout.columns, task_id.alias("_task")
            )

        rows = row_filter(with_task_id(existing_df)).unionByName(
            with_task_id(inserts.rows)
        )
        return rows.repartitionById(len(files) + num_extra_tasks, "_task")

    def _write_ranges(
        self, rows: DataFrame, path: str, metrics: Mapping[str, Column]
    ) -> dict[str, Any]:
        partition_cols = [self.layout.partition] if self.layout.partition else []
        rows = conform_to_schema(rows, self.layout.columns)
        observation = Observation()
        rows = rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
        if self.layout.key:
            rows = rows.sortWithinPartitions(*partition_cols, *self.layout.key)
        rows.write.partitionBy(*partition_cols).parquet(path, compression="zstd")
        return observation.get

    def _state(self) -> tuple[int, TableState]:
        version, commit = self._commits.last()
        if not commit:
            return version, TableState(self._schema)
        if commit["schema"] != self._schema:
            raise ValueError(
                f"{self.root} was declared with other columns: {commit['schema']}"
            )
        return version, TableState(
            **commit
            | {"segments": [Segment(**segment) for segment in commit["segments"]]}
        )

    def _read(self, state: TableState) -> DataFrame:
        return self._located(state).drop(FILE)

    def _located(self, state: TableState) -> DataFrame:
        if not state.segments:
            return create_small_df(self.spark, [], f"{state.schema}, {FILE} string")
        paths = []
        for segment in state.segments:
            segment_path = f"{self._data}/{segment.name}"
            partition_paths = [
                f"{segment_path}/{self.layout.partition}={value}"
                for value in segment.partitions
            ]
            paths += [segment_path] if segment.is_whole else partition_paths
        reader = self.spark.read.schema(f"{state.schema}, segment string").option(
            "basePath", self._data
        )
        rows = reader.parquet(*paths).selectExpr(
            *self.layout.columns, f"{_FILE_SQL} AS {FILE}"
        )
        return (
            rows.filter(~_is_in_files(state.replaced_files))
            if state.replaced_files
            else rows
        )

    def _rewrite(
        self,
        state: TableState,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Collection[int],
        piece: InputBatch | None = None,
    ) -> TableState:
        base = state.only(state.partitions.difference(partitions))
        return self._write(
            transform(self._read(state.only(partitions))), base, {}, piece
        )

    def _write(
        self,
        rows: DataFrame,
        base: TableState,
        count_if: Mapping[str, Column],
        piece: InputBatch | None,
        in_ranges: bool = False,
    ) -> TableState:
        """Write a segment without committing it, and return ``base`` with that segment added.

        Set ``in_ranges`` to skip the shuffle when rows are already range-partitioned by partition column and key.
        """
        counts = {"rows": F.count("*")} | {
            name: F.count_if(condition) for name, condition in count_if.items()
        }
        metrics = counts | {
            "partitions": F.collect_set(self.layout.partition or F.lit(_WHOLE_TABLE))
        }
        if self.layout.changed_at in self.layout.columns:
            metrics["last_updated"] = F.max(self.layout.changed_at).cast("string")

        folder = UniqueFolder(self.spark, self._data, "segment=")
        write = self._write_ranges if in_ranges else self.write_files
        observed = write(rows, folder.path, metrics)
        new_segments = (
            [Segment(folder.name, sorted(observed["partitions"]))]
            if observed["rows"]
            else []
        )
        if not new_segments:
            folder.remove()
        active_names = {segment.name for segment in base.segments}
        return TableState(
            schema=base.schema,
            segments=base.segments + new_segments,
            compacted=[
                value for value in base.compacted if value not in observed["partitions"]
            ],
            replaced_files=[
                file
                for file in base.replaced_files
                if f"segment={file.partition('/')[0]}" in active_names
            ],
            last_updated=max(
                filter(None, [base.last_updated, observed.get("last_updated")]),
                default=None,
            ),
            pieces=base.pieces | dict([piece] if piece else []),
            counts={name: observed[name] for name in counts},
        )


def _group_files_by_deletes(
    delete_counts: Mapping[str, int], max_files: int
) -> list[list[str]]:
    """Group adjacent files with at most ``MAX_BROADCAST_IDS`` deletes per group, unless a single file has more."""
    groups, group_deletes = [], 0
    for file in sorted(delete_counts):
        if (
            not groups
            or len(groups[-1]) >= max_files
            or group_deletes + delete_counts[file] > MAX_BROADCAST_IDS
        ):
            groups.append([])
            group_deletes = 0
        groups[-1].append(file)
        group_deletes += delete_counts[file]
    return groups


def _is_in_files(files: Collection[str]) -> Column:
    """Build a predicate on ``FILE``. Spark pushes it down to the file listing, so other files are never opened."""
    return F.expr(f"{FILE} IN ({', '.join(map(repr, files))})" if files else "FALSE")
