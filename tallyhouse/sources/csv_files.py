"""CSV file discovery, reading and writing for the operational tables."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.csv_cells import case_by_table
from tallyhouse.model.operational import TABLES, Table
from tallyhouse.operators.combine import union_by_name
from tallyhouse.operators.records import HEADER_RECORD_NO, typed_scan
from tallyhouse.runtime.files import Folder
from tallyhouse.runtime.scratch import materialize_measured

BOM = "\N{BYTE ORDER MARK}"
LINE_END = "\r\n"

# Alternative table names used in exports.
ALIASES = {"txns": ("transactions",)}

RECORDS_PER_FILE = 250_000


def find_table_files(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """Return the input paths for each table, omitting tables that have none.

    For example, the cards table may be in ``cards.csv``, in files such as ``cards-0001.csv`` or
    ``cards.csv.gz``, or in a directory named ``cards`` or ``table_name=cards``.
    """
    names = Folder(spark, folder).names()
    paths_by_table = {}
    for table in TABLES:
        stems = "|".join([table, *ALIASES.get(table, ())])
        pattern = re.compile(
            rf"(table_name=)?({stems})((-.*)?\.csv(\.gz|\.bz2|\.zst)?)?"
        )
        if paths := [f"{folder}/{name}" for name in names if pattern.fullmatch(name)]:
            paths_by_table[table] = paths
    return paths_by_table


def read_records(
    spark: SparkSession, files: Mapping[str, Sequence[str]], delivery_no: int = 1
) -> DataFrame:
    """Read each table's raw CSV records, excluding headers. ``record_id`` is the file and starting line number.

    Files are UTF-8 with an optional BOM and CRLF or LF line endings. Quoted fields may contain line
    breaks, for which Spark's CSV reader needs one task per file. This reader instead splits large files
    into blocks, then reassembles multiline records of any length. Only blocks containing such records
    are shuffled. A quote still unclosed at the end of the file merges no lines: its line becomes a
    malformed record, and the following lines are read as separate records.
    """
    lines_df, has_open_quotes = materialize_measured(
        union_by_name(
            _read_lines(spark, table, paths) for table, paths in files.items()
        ),
        F.bool_or("odd_quotes"),
    )
    lines_with_state_df = lines_df.join(
        _block_start_states(lines_df), ["file", "block"]
    )
    records_df = lines_with_state_df.withColumn(
        "line_no", F.expr("position + line_offset")
    )
    if has_open_quotes:
        merged_df = _join_quoted_lines(records_df.filter("has_quoted_lines"))
        records_df = (
            records_df.filter("NOT has_quoted_lines")
            .select(*merged_df.columns)
            .unionByName(merged_df)
        )
    # A header containing a line break has been merged with data records. Keep it so it is reported as malformed.
    is_header = (F.col("line_no") == 1) & ~F.col("content").rlike("[\r\n]")
    return (
        records_df.withColumn(
            "content",
            F.expr(r"IF(endswith(text, '\r'), left(text, length(text) - 1), text)"),
        )
        .filter(~is_header)
        .selectExpr(
            "struct(file, line_no) AS record_id",
            f"{delivery_no:d} AS delivery_no",
            "table_name",
            "content",
        )
    )


def read_table(spark: SparkSession, table: Table, *paths: str) -> DataFrame:
    """Read one table's files as typed rows, each with its source location and its parse status in ``state``."""
    return typed_scan(read_records(spark, {table.name: paths}), table).drop(
        "delivery_no"
    )


def write_deliveries(
    archive_df: DataFrame, root: str, records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Write archived records as CSV with a BOM, a header and CRLF line endings, one ``delivery_folder`` per delivery.

    Large files are split into parts to spread the write across tasks. ``root`` must not exist.
    """
    partition_cols = ("delivery_no", "table_name", "part")
    parts_df = archive_df.withColumn(
        "part",
        F.expr(
            f"concat(hex(xxhash64(file_name)), '-', record_no DIV {records_per_file:d})"
        ),
    )
    header_sql = case_by_table(lambda table: f"'{BOM}{','.join(table.columns)}'")
    headers_df = (
        parts_df.select(*partition_cols)
        .distinct()
        .withColumn("content", F.expr(header_sql))
    )
    data_df = parts_df.filter(F.col("record_no") != HEADER_RECORD_NO).select(
        *partition_cols, "content", "record_no"
    )
    (
        union_by_name([headers_df, data_df])
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, F.asc_nulls_first("record_no"))
        .drop("record_no")
        .write.partitionBy(*partition_cols)
        .text(root, lineSep=LINE_END)
    )


def delivery_folder(root: str, delivery_no: int) -> str:
    """Return the partition directory that ``write_deliveries`` uses for a delivery."""
    return f"{root}/delivery_no={delivery_no}"


def _read_lines(spark: SparkSession, table: str, paths: Sequence[str]) -> DataFrame:
    """Read lines with their file positions. A line with an odd number of quotes opens or closes a quoted field."""
    return spark.read.text(
        list(paths), lineSep="\n", recursiveFileLookup=True
    ).selectExpr(
        f"'{table}' AS table_name",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS position",
        "value AS text",
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 = 1 AS odd_quotes""",
    )


def _block_start_states(lines_df: DataFrame) -> DataFrame:
    """Compute each block's line number offset and quote state.

    ``open_since`` is the line number of any quote still open at the start of the block, and
    ``never_closed`` is the line number of any quote still open at the end of the file.
    """
    whole_file = "OVER (PARTITION BY file)"
    preceding = "OVER (PARTITION BY file ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        lines_df.groupBy("file", "block")
        .agg(
            F.count("*").alias("lines"),
            F.min("position").alias("first"),
            F.count_if("odd_quotes").alias("odd_lines"),
            F.expr("max(IF(odd_quotes, position, NULL)) AS last_odd"),
        )
        .withColumn(
            "line_offset", F.expr(f"zeroifnull(sum(lines) {preceding}) + 1 - first")
        )
        .selectExpr(
            "file",
            "block",
            "line_offset",
            f"IF(sum(odd_lines) {preceding} % 2 = 1, max(last_odd + line_offset) {preceding}, NULL) AS open_since",
            f"IF(sum(odd_lines) {whole_file} % 2 = 1, max(last_odd + line_offset) {whole_file}, NULL) AS never_closed",
            "odd_lines",
        )
        .withColumn(
            "has_quoted_lines",
            F.expr("odd_lines > 0 OR nullif(open_since, never_closed) IS NOT NULL"),
        )
    )


def _join_quoted_lines(lines_df: DataFrame) -> DataFrame:
    """Merge lines into records. A line continues a record if an odd number of quotes precedes it in its file."""
    preceding = (
        Window.partitionBy("file", "block")
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    quote_toggles = F.count_if("odd_quotes").over(preceding) + F.col(
        "open_since"
    ).isNotNull().cast("int")
    open_line = F.coalesce(
        F.max(F.when(F.col("odd_quotes"), F.col("line_no"))).over(preceding),
        "open_since",
    )
    in_quotes = (quote_toggles % 2 == 1) & ~open_line.eqNullSafe(F.col("never_closed"))
    df = lines_df.withColumn(
        "first_line",
        F.when(in_quotes, open_line).when(F.col("odd_quotes"), F.col("line_no")),
    )
    merged_df = (
        df.filter("first_line IS NOT NULL")
        .groupBy("table_name", "file", "first_line")
        .agg(
            F.expr(
                r"array_join(sort_array(collect_list(struct(line_no, text))).text, '\n') AS text"
            )
        )
        .withColumnRenamed("first_line", "line_no")
    )
    return (
        df.filter("first_line IS NULL")
        .select(*merged_df.columns)
        .unionByName(merged_df)
    )
