"""Tests that a delivery is either loaded atomically or split into accepted and quarantined records."""

import pytest

from tallyhouse.jobs.load import load_folder
from tallyhouse.jobs.quarantine import (
    QUARANTINE,
    ValidatedRecordStore,
    load_with_quarantine,
)
from tallyhouse.model.operational import TABLES
from tallyhouse.operators.constraints import build_table_constraint_report
from tallyhouse.operators.records import drop_headers
from tallyhouse.sources.operational_store import OperationalStore
from tests.building import (
    account,
    build_archive,
    card,
    customer,
    create_df,
    valid_tables,
    transfer,
    txn,
    write_csv_folder,
)
from tests.comparing import sort_rows, collect_sorted
from tests.failing import SimulatedCrash, crash_before_commit


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """Yield a shared store loaded with ``valid_tables``. Teardown asserts that no test changed it."""
    folder = tmp_path_factory.mktemp("load")
    loaded_store = OperationalStore(spark, folder / "store")
    assert (
        load_folder(
            loaded_store, write_csv_folder(folder / "csv", valid_tables())
        ).outcome
        == "loaded"
    )
    initial_snapshot = loaded_store.current()
    yield loaded_store
    assert loaded_store.current() == initial_snapshot


def test_loaded_tables_match_exported_rows(store):
    for name, rows in valid_tables().items():
        assert collect_sorted(store.current().table(name)) == sort_rows(
            row.values() for row in rows
        )
        assert store.row_counts()[name] == len(rows)


def test_load_reports_all_missing_tables_without_writing(spark, tmp_path):
    tables = {
        name: rows
        for name, rows in valid_tables().items()
        if name not in ("cards", "transfers")
    }
    empty_store = OperationalStore(spark, tmp_path / "store")
    result = load_folder(empty_store, write_csv_folder(tmp_path / "csv", tables))
    assert (result.succeeded, result.outcome, result.missing_tables) == (
        False,
        "missing_files",
        ["cards", "transfers"],
    )
    assert not (tmp_path / "store").exists()
    with pytest.raises(FileNotFoundError):
        empty_store.current()


def test_rejected_load_counts_errors_by_type(store, tmp_path):
    tables = valid_tables()
    tables["customers"].append(customer("C3", email="C1@example.test"))
    tables["accounts"].append(account("A3", balance="n/a"))
    tables["cards"].append(card("K2", expiry_month=13))
    tables["txns"].append(txn("T4", account_id="a1"))
    tables["transfers"].append(transfer() | {"surplus": "cell"})
    result = load_folder(store, write_csv_folder(tmp_path / "csv", tables))
    assert result.outcome == "rejected"
    assert result.problems == {
        "customers": {"bad_keys": 2},
        "accounts": {"ill_typed": 1},
        "cards": {"rule_broken": 1},
        "txns": {"bad_references": 1},
        "transfers": {"malformed": 1},
    }


def test_rejects_unsupported_encoding_and_line_endings(store, tmp_path):
    folder = write_csv_folder(tmp_path / "csv", valid_tables())
    # Inject synthetic corruption into the files.
    for name, original, corrupted in [
        ("purchase", b"Corner", "Café".encode("latin-1")),
        ("cashout", b"\r\n", b"\r"),
    ]:
        file = tmp_path / "csv" / f"{name}.csv"
        file.write_bytes(file.read_bytes().replace(original, corrupted))
    assert load_folder(store, folder).problems == {
        "purchase": {"malformed": 1},
        "cashout": {"malformed": 1},
    }


def test_rejects_file_with_fewer_records_than_control_total(store, tmp_path):
    result = load_folder(
        store,
        write_csv_folder(tmp_path / "csv", valid_tables()),
        {"txns": 3, "transfers": 2},
    )
    assert result.problems == {"transfers": {"control_total_gap": -1}}


def test_crash_before_commit_preserves_previous_tables(store, tmp_path):
    with pytest.raises(SimulatedCrash), crash_before_commit():
        load_folder(
            store, write_csv_folder(tmp_path / "csv", dict.fromkeys(TABLES, []))
        )
    assert store.current().table("txns").count() == 3


def test_quarantine_cascades_and_rerun_overwrites_only_its_delivery(spark, tmp_path):
    invalid_tables = valid_tables()
    invalid_tables["customers"][1]["date_of_birth"] = "unknown"
    records_df = drop_headers(
        create_df(
            spark, "csv_records", build_archive({1: valid_tables(), 2: invalid_tables})
        )
    )
    target = ValidatedRecordStore(spark, str(tmp_path))

    load_with_quarantine(records_df, [1, 2], target)
    load_with_quarantine(records_df, [2], target)

    quarantine_df = target.tables[QUARANTINE].read()
    assert collect_sorted(quarantine_df, "delivery_no", "table_name", "verdict") == [
        (2, "accounts", "orphaned"),
        (2, "customers", "ill_typed"),
        (2, "transfers", "orphaned"),
    ]
    assert set(collect_sorted(quarantine_df, "record_id", "content")) < set(
        collect_sorted(records_df, "record_id", "content")
    )
    assert collect_sorted(target.verdicts(), "record_id") == collect_sorted(
        records_df, "record_id"
    )
    accepted_tables = {
        name: target.tables[name].read().filter("delivery_no = 2") for name in TABLES
    }
    assert (
        build_table_constraint_report(accepted_tables).filter("violations > 0").count()
        == 0
    )
