"""End-to-end CLI tests, from CSV ingestion to reports."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.cli import main
from tallyhouse.plans import transfers
from tests.building import after_start, valid_tables, write_csv_folder

pytestmark = pytest.mark.usefixtures("spark")


def test_reports_reflect_two_deliveries(tmp_path, capsys):
    store, warehouse, output_dir = (
        str(tmp_path / name) for name in ("store", "warehouse", "out")
    )
    first, second = valid_tables(), valid_tables()
    second["txns"][0] |= {"status": "REVERSED", "updated_at": after_start(days=1)}
    for name, tables, command in [
        ("first", first, "rebuild"),
        ("second", second, "refresh"),
    ]:
        assert main(["load", write_csv_folder(tmp_path / name, tables), store]) == 0
        assert main([command, store, warehouse, "--as-of", "2026-07-01"]) == 0
    assert main(["check", str(tmp_path / "first")]) == 0
    for command in (
        ["audit", store],
        ["compact", warehouse],
        ["status", store, warehouse],
    ):
        assert main(command) == 0
    assert main(["report", warehouse, "--out", output_dir]) == 0

    assert "expired_cards" in capsys.readouterr().out
    assert len(list(Path(output_dir).iterdir())) == 5
    assert pq.read_table(f"{output_dir}/monthly_volume")[
        "transaction_type"
    ].to_pylist() == ["CASHOUT", "TRANSFER"]
    assert pq.read_table(f"{output_dir}/age_band_activity").to_pylist() == [
        {
            "age_band": "35-44",
            "active_customers": 1,
            "transactions": 3,
            "total_amount": 15,
        }
    ]


def test_invalid_delivery_fails_and_reports_violation_line(tmp_path, capsys):
    tables = valid_tables()
    tables["txns"][1]["status"] = "settled"
    folder = write_csv_folder(tmp_path / "csv", tables)
    assert main(["load", folder, str(tmp_path / "store")]) == 1
    assert "rejected" in capsys.readouterr().out

    assert main(["check", folder, "--out", str(tmp_path / "faults")]) == 1
    (violation,) = pq.read_table(tmp_path / "faults" / "check_domains").to_pylist()
    record_id = violation["record_id"]
    assert (Path(record_id["file"]).name, record_id["line_no"], violation["cell"]) == (
        "txns.csv",
        5,
        "settled",
    )


@pytest.mark.parametrize("command", ["check", "audit", "compact", "report"])
def test_nonexistent_folder_returns_error(tmp_path, capsys, command):
    assert main([command, str(tmp_path / "mistyped")]) == 1
    assert "mistyped" in capsys.readouterr().err


def test_runs_query_by_name(data_dir, capsys):
    assert main(["query", "expired_card_share", str(data_dir / "sf0.001")]) == 0
    assert "expired_share" in capsys.readouterr().out


@pytest.mark.usefixtures("many_partitions")
def test_exported_ranking_is_sorted_across_files(spark, data_dir):
    files = sorted(
        transfers.transfer_inflows(spark, str(data_dir / "sf0.01")).inputFiles()
    )
    positions = [
        position
        for file in files
        for position in pq.read_table(file)["position"].to_pylist()
    ]
    assert len(files) > 1 and positions == list(range(1, len(positions) + 1))
