"""Tests for strict CSV record parsing and type casting."""

import itertools
from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhouse.functions.csv_cells import CELL_COLUMNS
from tallyhouse.model.operational import TABLES, TRANSFERS
from tallyhouse.operators.records import assess, typed_scan, with_cells, drop_headers
from tests.building import (
    build_archive,
    csv_record,
    create_df,
    valid_tables,
    transfer,
    txn,
)


def records(spark, table, rows):
    return drop_headers(
        create_df(spark, "csv_records", build_archive({1: {table: rows}}))
    )


def reference_split(text):
    """Parse a record into cells one character at a time. Return None if its quoting is invalid."""
    cells, state = [None], "start"
    for character in text:
        if state == "quoted":
            state = "closed" if character == '"' else state
            cells[-1] += character * (state == "quoted")
        elif character == ",":
            cells.append(None)
            state = "start"
        elif character == '"' and state != "bare":
            cells[-1], state = "" if state == "start" else cells[-1] + '"', "quoted"
        elif character in '"\r\n' or state == "closed":
            return None
        else:
            cells[-1], state = (cells[-1] or "") + character, "bare"
    return None if state == "quoted" else cells


def test_all_short_records_match_reference_parser(spark):
    fragments = [
        "".join(text)
        for size in range(6)
        for text in itertools.product('a",\n\r', repeat=size)
    ]
    texts = [
        text
        for fragment in fragments
        for text in (fragment + ",,,,", ",,,,," + fragment)
    ]
    num_fields = len(TRANSFERS.fields)
    for row in with_cells(records(spark, "transfers", texts)).collect():
        expected = reference_split(row.content)
        assert row.malformed == (
            expected is None or len(expected) != num_fields
        ), row.content
        assert [row[cell] for cell in CELL_COLUMNS[:num_fields]] == (
            [None] * num_fields if row.malformed else expected
        ), row.content


def test_parses_large_cell_with_escaped_quotes(spark):
    note = '"a,\n' * 200_000
    assert (
        with_cells(records(spark, "transfers", [transfer(note=note)])).first()[
            CELL_COLUMNS[5]
        ]
        == note
    )


CONVERSIONS = {
    ("txns", "amount"): {
        " +7.5 ": Decimal("7.50"),
        "0.005": Decimal("0.01"),
        "-0.005": Decimal("-0.01"),
        "0" * 50 + "1.004" + "9" * 50: Decimal("1.00"),
        "9999999999999999.994": Decimal("9999999999999999.99"),
        **dict.fromkeys(
            [
                "9999999999999999.995",
                "",
                " ",
                ".5",
                "5.",
                "1e3",
                "1,000",
                "\t5",
                "5\n",
                "\uff15",
                "NaN",
            ]
        ),
    },
    ("cards", "expiry_month"): {
        "+012": 12,
        " -32768": -32768,
        **dict.fromkeys(["32768", "1.0", "", "1 2", "9" * 30]),
    },
    ("customers", "date_of_birth"): {
        "2024-02-29 ": date(2024, 2, 29),
        "0001-01-01": date(1, 1, 1),
        "1582-10-10": date(1582, 10, 10),
        **dict.fromkeys(
            [
                "2025-02-29",
                "0000-01-01",
                "2025",
                "2025-1-2",
                "2025-01-02 junk",
                "2025-01-02T",
                "today",
            ]
        ),
    },
    ("txns", "updated_at"): {
        "2026-03-08T02:30:00.5": datetime(2026, 3, 8, 2, 30, 0, 500_000),
        " 9999-12-31 23:59:59.999999": datetime.max,
        **{
            f"2025-01-02{time}": None
            for time in (
                "",
                " 24:00:00",
                " 23:59:60",
                " 10:00",
                " 10:00:00Z",
                " 10:00:00.",
            )
        },
        "2025-01-02 10:00:00.1234567": None,
    },
    ("txns", "currency_code"): {
        "Q": "Q  ",
        "": "   ",
        "🙂🙂🙂": "🙂🙂🙂",
        "QRM ": None,
    },
}


@pytest.mark.parametrize("table, column", CONVERSIONS)
def test_casts_only_values_valid_for_column_type(spark, table, column):
    cases = CONVERSIONS[table, column]
    rows = [valid_tables()[table][0] | {column: text} for text in cases]
    typed_rows = (
        typed_scan(records(spark, table, rows), TABLES[table])
        .orderBy("record_id")
        .collect()
    )
    assert {
        text: row[column] for text, row in zip(cases, typed_rows, strict=True)
    } == cases
    assert [row.state for row in typed_rows] == [
        "ill_typed" if value is None else "ok" for value in cases.values()
    ]


def test_reports_most_severe_error_per_record(spark):
    cases = [
        (txn(), None),
        (txn(status="settled"), "rule_broken"),
        (txn(transaction_id=None), "rule_broken"),
        (txn(amount="0.004"), "rule_broken"),
        (txn(status="settled", amount="five"), "ill_typed"),
        (csv_record([*txn(amount="five").values(), "extra"]), "malformed"),
    ]
    assessed_df = assess(records(spark, "txns", [row for row, _ in cases])).orderBy(
        "record_id"
    )
    assert [row.fault for row in assessed_df.collect()] == [
        expected for _, expected in cases
    ]
