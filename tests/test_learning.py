"""Tests for model fit, performance on held-out data and absence of data leakage."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse.learning import failures, forecast, habits, segments, tariffs
from tallyhouse.model.operational import DETAIL_TYPES
from tallyhouse.plans import estimates
from tallyhouse.sources.extract import Extract
from tests.building import account, cashout, create_df, after_start, transfer, txn
from tests.comparing import connect, collect_sorted


def as_pandas(df):
    return pd.DataFrame(df.collect(), columns=df.columns)


def test_segments_are_compact_and_independent_of_partitioning(
    spark, data_dir, configure
):
    extract = Extract(spark, str(data_dir / "sf0.01"))
    segments_pdf = as_pandas(
        estimates.customer_segments(spark, extract.folder)
    ).sort_values("customer_id")
    shares = segments_pdf[list(segments.SHARE_COLUMNS)].to_numpy()
    expected = connect(extract.folder).sql("""
        SELECT count(*), avg((transaction_type = 'PURCHASE')::INT), avg((transaction_type = 'CASHOUT')::INT),
            avg((transaction_type = 'TRANSFER')::INT)
        FROM txns JOIN accounts USING (account_id) WHERE txns.status = 'SETTLED'
        GROUP BY customer_id ORDER BY customer_id""")
    assert np.column_stack([segments_pdf.txn_count, shares]) == pytest.approx(
        np.array(expected.fetchall())
    )

    centroids = np.array(
        [shares[segments_pdf.segment == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((shares[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.95
    assert ((shares - centroids[segments_pdf.segment]) ** 2).sum() <= 0.5 * (
        (shares - shares.mean(axis=0)) ** 2
    ).sum()

    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rerun_df = segments.segment_customers(
        extract.table("txns").repartition(5), extract.table("accounts")
    )
    assert collect_sorted(rerun_df, "customer_id", "segment") == list(
        zip(segments_pdf.customer_id, segments_pdf.segment, strict=True)
    )


def test_fewer_customers_than_segments(spark):
    segments_df = segments.segment_customers(
        create_df(spark, "txns", [txn()]), create_df(spark, "accounts", [account()])
    )
    assert collect_sorted(segments_df) == [("C1", 1, 0.0, 0.0, 0.0, 0)]


def test_failure_scores_rank_held_out_transactions(spark, data_dir):
    scores_pdf = as_pandas(estimates.txn_failure_scores(spark, str(data_dir / "sf0.1")))
    expected = connect(data_dir / "sf0.1").sql(
        """
        SELECT count(*), count(*) FILTER (status = 'PENDING') FROM txns WHERE transaction_date >= '2026-01-01'"""
    )
    assert [(len(scores_pdf), scores_pdf.failed.isna().sum())] == expected.fetchall()
    assert scores_pdf.score.between(0, 1).all()

    labeled_pdf = scores_pdf.dropna()
    failed = labeled_pdf.failed.astype(bool)
    roc_auc = (labeled_pdf.score.rank()[failed].mean() - (failed.sum() + 1) / 2) / (
        ~failed
    ).sum()
    assert roc_auc >= 0.68
    assert labeled_pdf.score.mean() == pytest.approx(failed.mean(), rel=0.15)


def test_failure_scores_ignore_file_layout_and_post_outcome_columns(
    spark, data_dir, tmp_path
):
    folder = str(data_dir / "sf0.001")
    overrides = {
        "txns": {
            "status": F.expr("IF(year(transaction_date) < 2026, status, 'FAILED')"),
            "updated_at": F.col("transaction_date"),
        },
        "purchase": {"auth_code": F.lit("")},
        "cashout": {},
        "cards": {"status": F.lit("BLOCKED")},
    }
    for name, df in Extract(spark, folder).tables(*overrides).items():
        df.withColumns(overrides[name]).repartition(3).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    original_df, modified_df = (
        estimates.txn_failure_scores(spark, path).drop("failed")
        for path in (folder, str(tmp_path))
    )
    assert collect_sorted(original_df) == collect_sorted(modified_df)


def test_model_trained_without_failures_scores_unseen_values(make_extract, tmp_path):
    unseen = txn(
        "new",
        status="PENDING",
        currency_code="???",
        card_id="lost",
        amount=Decimal("9999999999999999.99"),
    )
    extract = make_extract(txns=[*(txn(f"T{n}") for n in range(30)), unseen])
    features_df = failures.build_failure_features(
        **extract.tables("txns", "purchase", "cashout", "cards")
    )
    model_path = str(tmp_path / "model")
    failures.train_failure_model(features_df, model_path)
    scores = {
        row.transaction_id: row.score
        for row in failures.predict_failures(features_df, model_path).collect()
    }
    assert scores["T0"] < 0.1 and 0 <= scores["new"] <= 1


def test_tariff_fit_ignores_irregular_fees_and_requires_two_distinct_amounts(spark):
    def make_cashout(key, amount, fee, **overrides):
        return cashout(
            key, cashout_amount=Decimal(amount), fee_amount=Decimal(fee), **overrides
        )

    rows = [
        make_cashout("a", 100, 3),
        make_cashout("b", 200, 5),
        make_cashout("waived", 300, 0),
        make_cashout("above", 50, 60),
    ]
    rows += [make_cashout("foreign", 100, 9, fee_currency="XXX")]
    rows += [
        make_cashout(f"flat {fee}", 100, fee, cashout_channel="AGENT") for fee in (1, 2)
    ]
    fitted = {
        row.cashout_id: row[3:]
        for row in tariffs.compare_fees_to_tariff(
            create_df(spark, "cashout", rows)
        ).collect()
    }
    assert fitted["above"] == pytest.approx((1, 0.02, 2, 30))
    assert fitted["waived"] == pytest.approx((1, 0.02, 7, 0))
    assert fitted["flat 1"] == (None,) * 4


def test_forecast_beats_mean_baseline_without_lookahead(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    start_date = date(2026, 5, 1)
    forecast_pdf = as_pandas(
        estimates.daily_volume_forecast(spark, folder).orderBy(
            "transaction_type", "day"
        )
    )
    assert (forecast_pdf.forecast - forecast_pdf.actual).abs().sum() <= 0.4 * (
        forecast_pdf.baseline - forecast_pdf.actual
    ).abs().sum()

    history_df = (
        Extract(spark, folder)
        .table("txns")
        .where(F.col("transaction_date").cast("date") < start_date)
    )
    history_only_pdf = as_pandas(
        forecast.forecast_daily_volume(history_df, start_date).orderBy(
            "transaction_type", "day"
        )
    )
    assert list(history_only_pdf.forecast) == pytest.approx(list(forecast_pdf.forecast))


def test_forecast_fills_missing_days_with_zero(spark):
    start_time = datetime(2025, 3, 1)
    txn_offsets = [
        ("TOPUP", -4),
        ("TOPUP", -4),
        ("DEPOSIT", -1),
        ("TOPUP", 1),
        ("PURCHASE", 0),
        ("TOPUP", 2),
    ]
    rows = [
        txn(transaction_type=txn_type, transaction_date=start_time + timedelta(days))
        for txn_type, days in txn_offsets
    ]
    forecast_rows = collect_sorted(
        forecast.forecast_daily_volume(
            create_df(spark, "txns", rows), start_time.date(), days=2
        )
    )
    assert [
        (txn_type, day.day, actual, baseline)
        for txn_type, day, actual, baseline, _ in forecast_rows
    ] == [
        ("DEPOSIT", 1, 0, 0.25),
        ("DEPOSIT", 2, 0, 0.25),
        ("TOPUP", 1, 0, 0.5),
        ("TOPUP", 2, 1, 0.5),
    ]
    assert all(0 <= row[-1] < 5 for row in forecast_rows)


def test_per_account_anomalies_score_highest(make_extract):
    rng = random.Random(0)
    txns, transfers = [], []

    def add_transfer(key, sender="A1", amount=50, hour=0, method="ACH", to="A9"):
        jittered_amount = Decimal(round(amount * rng.uniform(0.8, 1.2)))
        timestamp = after_start(hours=hour)
        txns.append(
            txn(
                key,
                account_id=sender,
                transaction_type="TRANSFER",
                amount=jittered_amount,
                transaction_date=timestamp,
            )
        )
        transfers.append(
            transfer(f"R-{key}", transfer_method=method, destination_account_id=to)
        )

    for n in range(60):
        add_transfer(f"usual {n}")
        add_transfer(
            f"usual for another {n}",
            "A2",
            amount=9000,
            hour=14,
            method="IBFT",
            to=f"payee {n}",
        )
    add_transfer("amount", amount=9000)
    add_transfer("hour", hour=14)
    add_transfer("channel", method="IBFT")
    add_transfer("payee", to="stranger")
    for key in ("twice", "twice again"):
        add_transfer(key, to="acquaintance")
    extract = make_extract(
        accounts=[account("A1"), account("A2")], txns=txns, transfers=transfers
    )

    scores_df = habits.score_txn_anomalies(
        extract.table("txns"), extract.table("accounts"), extract.tables(*DETAIL_TYPES)
    )
    ranked = scores_df.orderBy(F.desc("score")).collect()
    assert len(ranked) == len(txns)
    assert {row.transaction_id: row.main_reason for row in ranked[:4]} == {
        reason: reason for reason in ("amount", "hour", "channel", "payee")
    }
    assert {row.transaction_id: row.main_reason for row in ranked[4:6]} == {
        "twice": "payee",
        "twice again": "payee",
    }
    assert (
        ranked[5].payee_surprise
        > 2
        > 0.5
        > max(row.payee_surprise for row in ranked[6:])
    )
