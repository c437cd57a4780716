"""Tests that pipeline runs publish the expected reports and are idempotent."""

from datetime import date
from decimal import Decimal

import pytest
from tallyhouse.jobs.reporting import (
    run_full_pipeline,
    read_published_reports,
    refresh_and_publish,
    build_warehouse_reports,
)
from tallyhouse.operators import reports as single
from tallyhouse.operators import star
from tallyhouse.operators.reports import standard_reports, summary
from tallyhouse.sources.operational_store import OperationalStore
from tallyhouse.sources.warehouse import Warehouse
from tests.building import (
    AS_OF,
    account,
    change,
    customer,
    create_df,
    after_start,
    valid_tables,
    txn,
    write_csv_folder,
)
from tests.comparing import collect_sorted


def test_full_pipeline_is_idempotent(spark, tmp_path):
    csv_dir = write_csv_folder(tmp_path / "csv", valid_tables())
    reports_dir = str(tmp_path / "reports")
    store = OperationalStore(spark, tmp_path / "store")
    warehouse = Warehouse.in_folder(spark, tmp_path / "warehouse")
    assert read_published_reports(spark, reports_dir) == {}

    first_run, second_run = (
        run_full_pipeline(csv_dir, store, warehouse, reports_dir, AS_OF)
        for _ in range(2)
    )

    assert first_run.refreshed == second_run.refreshed
    assert (
        collect_sorted(summary(first_run.reports))
        == collect_sorted(summary(read_published_reports(spark, reports_dir)))
        != []
    )


def test_reports_use_owners_and_age_bands_as_of_load_time(
    spark, make_extract, tmp_path
):
    birth_date = date(2001, 6, 5)  # Turns 25 between the two runs
    tables = valid_tables() | {
        "customers": [customer(key, date_of_birth=birth_date) for key in ("C1", "C2")]
    }
    updated_fields = {"updated_at": after_start(days=1)}
    extract = make_extract(
        **tables,
        customer_updates=[change(1, 1, tables["customers"][1] | updated_fields)],
        account_updates=[
            change(1, 1, account("A1", customer_id="C2", **updated_fields))
        ],
        txn_updates=[
            change(1, 1, tables["txns"][2] | updated_fields | {"status": "REVERSED"}),
            change(2, 1, txn("T4", amount=Decimal(7), **updated_fields)),
        ],
    )
    runs = list(
        zip(extract.polls("txns"), [date(2026, 6, 3), date(2026, 6, 10)], strict=True)
    )
    reports_dir = str(tmp_path / "reports")

    for _ in range(2):
        refresh_and_publish(
            runs, Warehouse.in_folder(spark, tmp_path / "warehouse"), reports_dir
        )
        assert collect_sorted(summary(read_published_reports(spark, reports_dir))) == [
            (1, "2025-01 CASHOUT", 1, 5, None, None, None),
            (1, "2025-01 PURCHASE", 1, 5, None, None, None),
            (1, "2025-01 TOPUP", 1, 7, None, None, None),
            (2, "Grocery", 1, 5, 5, None, None),
            (3, "ATM", 1, 1, None, 0, None),
            (5, "18-24", 2, 10, None, None, 1),
            (5, "25-34", 2, 12, None, None, 1),
        ]


@pytest.mark.parametrize("rows", [0, 3000])
def test_reports_from_shared_subtotals_match_standalone_reports(spark, rows):
    column_values = {
        "transaction_date": "TIMESTAMP_NTZ '2025-01-31 23:59:59', TIMESTAMP_NTZ '2025-02-01 00:00:00'",
        "transaction_type": "'PURCHASE', 'CASHOUT', 'TRANSFER', ''",
        "status": "'SETTLED', 'FAILED'",
        "merchant_category": "'Grocery', ''",
        "cashout_channel": "'ATM', ''",
        "destination_account_id": "'A1', 'A2', ''",
        "customer_id": "'C1', 'C2', 'unknown'",
        "amount": "5.01, -2.00, 9999999999999999.99",
        "fee_amount": "0.00, 5.01, 7.00",
    }
    array_exprs = {
        name: f"array({literals}, NULL)" for name, literals in column_values.items()
    }
    select_exprs = (
        f"{array}[pmod(hash(id DIV 2, '{name}'), size({array}))] AS {name}"
        for name, array in array_exprs.items()
    )
    facts_df = spark.range(rows).selectExpr(*select_exprs)
    customers_df = star.dim_customer(
        create_df(spark, "customers", [customer(key) for key in ("C1", "C2", None)]),
        AS_OF,
    )

    for name, shared_df in standard_reports(facts_df, customers_df).items():
        standalone_df = getattr(single, name)(
            *((facts_df, customers_df) if name == "age_band_activity" else (facts_df,))
        )
        assert (shared_df.dtypes, shared_df.collect()) == (
            standalone_df.dtypes,
            standalone_df.collect(),
        )
        assert shared_df.isEmpty() == (rows == 0)
