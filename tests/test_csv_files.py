"""Tests that records round-trip through CSV files exactly, regardless of input split boundaries."""

import gzip
import random
from pathlib import Path

import pytest

from tallyhouse.model.operational import TRANSFERS
from tallyhouse.sources import csv_files
from tallyhouse.sources.csv_files import (
    delivery_folder,
    find_table_files,
    read_records,
    write_deliveries,
)
from tests.building import (
    build_archive,
    csv_record,
    create_df,
    transfer,
    write_csv_folder,
)


def read_folder(spark, folder):
    return (
        read_records(spark, find_table_files(spark, str(folder)))
        .orderBy("record_id")
        .collect()
    )


def rows_with_line_breaks(count):
    choices = random.Random(0).choices
    fragments = ["\n", "\r\n", '"', ",", "word", "🙂", "long " * 60]
    return [
        transfer(f"R{n}", note="".join(choices(fragments, k=n % 7)))
        for n in range(count)
    ]


def test_finds_files_by_table_name(spark, tmp_path):
    for name in (
        "transactions.csv",
        "cards-0001.csv",
        "cards-0002.csv.gz",
        "cardsets.csv",
        "cashout.csv.bak",
    ):
        (tmp_path / name).touch()
    (tmp_path / "accounts").mkdir()
    files_by_table = find_table_files(spark, str(tmp_path))
    assert {
        table: [Path(path).name for path in paths]
        for table, paths in files_by_table.items()
    } == {
        "accounts": ["accounts"],
        "cards": ["cards-0001.csv", "cards-0002.csv.gz"],
        "txns": ["transactions.csv"],
    }
    assert find_table_files(spark, str(tmp_path / "absent")) == {}


@pytest.mark.parametrize(
    "line_end, block_bytes", [("\r\n", 200), ("\n", 1000), ("\r\n", 1 << 20)]
)
def test_preserves_quoted_line_breaks_across_input_splits(
    spark, tmp_path, configure, line_end, block_bytes
):
    rows = rows_with_line_breaks(60)
    configure({"spark.sql.files.maxPartitionBytes": str(block_bytes)})
    records = read_folder(
        spark, write_csv_folder(tmp_path / "csv", {"transfers": rows}, line_end)
    )
    expected = [csv_record(list(row.values())) for row in rows]
    assert [record.content for record in records] == expected
    start_lines = [
        2 + sum(text.count("\n") + 1 for text in expected[:n])
        for n in range(len(expected))
    ]
    assert [record.record_id.line_no for record in records] == start_lines


def test_read_table_returns_typed_rows(spark, tmp_path):
    folder = write_csv_folder(
        tmp_path / "csv", {"transfers": [transfer(), transfer(settled_at="soon")]}
    )
    df = csv_files.read_table(spark, TRANSFERS, f"{folder}/transfers.csv").orderBy(
        "record_id"
    )
    assert [row[1:] for row in df.collect()] == [
        ("ok", *transfer().values()),
        ("ill_typed", *transfer(settled_at=None).values()),
    ]


def test_reads_gzip_with_blank_lines_and_no_trailing_newline(spark, tmp_path):
    (tmp_path / "cards.csv.gz").write_bytes(gzip.compress(b"header\r\na\r\n\r\nb"))
    assert [record.content for record in read_folder(spark, tmp_path)] == ["a", "", "b"]


def test_large_multiline_cell_stays_in_one_record(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "100k"})
    rows = [
        transfer(
            "R1",
            note="\n".join([csv_record(list(transfer("inner").values()))] * 10_005),
        ),
        transfer("R2"),
    ]
    records = read_folder(
        spark, write_csv_folder(tmp_path / "csv", {"transfers": rows})
    )
    assert [record.content for record in records] == [
        csv_record(list(row.values())) for row in rows
    ]


@pytest.mark.parametrize("block_bytes", [4, 1 << 20])
def test_unterminated_quote_does_not_merge_or_drop_lines(
    spark, tmp_path, configure, block_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": str(block_bytes)})
    # The malformed CSV is synthetic test data.
    (tmp_path / "cards.csv").write_text('header\n"a\na"\n"b\nc\nd\ne\nf\n')
    assert [record.content for record in read_folder(spark, tmp_path)] == [
        '"a\na"',
        '"b',
        "c",
        "d",
        "e",
        "f",
    ]


def test_deliveries_are_written_as_ordered_files_with_bom_header_and_crlf(
    spark, tmp_path
):
    rows = [transfer(f"R{n}") for n in range(12)]
    records_df = create_df(
        spark, "csv_records", build_archive({7: {"transfers": rows, "cards": []}})[::-1]
    )
    write_deliveries(records_df, str(tmp_path / "out"), records_per_file=5)

    folder = Path(delivery_folder(str(tmp_path / "out"), 7))
    file_contents = [
        file.read_bytes().decode()
        for file in sorted(folder.glob("*transfers/*/part-*"))
    ]
    header = "\N{BYTE ORDER MARK}" + ",".join(rows[0]) + "\r\n"
    assert len(file_contents) == 3 and all(
        text.startswith(header) for text in file_contents
    )
    assert "".join(text.removeprefix(header) for text in file_contents) == "".join(
        csv_record(list(row.values())) + "\r\n" for row in rows
    )
    assert set(find_table_files(spark, str(folder))) == {"transfers", "cards"}
    assert len(read_folder(spark, folder)) == len(rows)
