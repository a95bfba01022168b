"""Tests that the models beat their baselines on held-out statements without data leakage."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from eurotally.models.categories import evaluate_category_model
from eurotally.models.fees import evaluate_fee_model
from eurotally.models.styles import SHARE_TOKENS, summarize_clusters, cluster_styles
from eurotally.models.withholding import evaluate_withholding_model
from eurotally.plans.analytics import queries as analytics
from tests.support.comparison import assert_same_rows, expected_rows
from tests.support.tables import make_df, collect_sorted_tuples, write_tables


@pytest.fixture(scope="module")
def tampered_dir(sample_dir, tmp_path_factory):
    """Write the sample tables with altered fees and withholding in the held-out statements."""
    legs, entries, rates = (
        pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
        for name in ("trade_legs", "cash_entries", "fx_rates")
    )
    return write_tables(
        tmp_path_factory.mktemp("tampered"),
        trade_legs=[
            leg | {"fee": -999} if leg["statement_id"] % 5 == 0 else leg for leg in legs
        ],
        cash_entries=[
            (
                entry | {"amount": -1}
                if entry["statement_id"] % 5 == 0 and "Withholding" in entry["section"]
                else entry
            )
            for entry in entries
        ],
        fx_rates=rates,
    )


def test_fee_model_beats_baseline_without_leakage(spark, sample_dir, tampered_dir):
    scored = analytics.fee_model(spark, sample_dir)
    scored_pdf = scored.toPandas().dropna()
    held_out = scored_pdf[scored_pdf.held_out]
    mae = (held_out.fee_eur - held_out.predicted_fee_eur).abs().mean()
    baseline_mae = (
        (held_out.fee_eur - scored_pdf[~scored_pdf.held_out].fee_eur.median())
        .abs()
        .mean()
    )
    assert mae < 0.15 * baseline_mae
    assert evaluate_fee_model(scored).first() == pytest.approx(
        (len(held_out), mae, baseline_mae), rel=0.01
    )
    assert_same_rows(
        analytics.fee_model(spark, tampered_dir).drop("fee_eur").toArrow(),
        scored.drop("fee_eur").toArrow(),
    )


def test_withholding_model_beats_baseline_without_leakage(
    spark, sample_dir, tampered_dir
):
    scored = analytics.withholding_model(spark, sample_dir)
    scored_pdf = scored.toPandas()
    held_out = scored_pdf[scored_pdf.held_out]
    mae = (held_out.withheld_share - held_out.expected_share).abs().mean()
    baseline_mae = (
        (
            held_out.withheld_share
            - scored_pdf[~scored_pdf.held_out].withheld_share.mean()
        )
        .abs()
        .mean()
    )
    assert mae < 0.7 * baseline_mae
    assert evaluate_withholding_model(scored).first() == pytest.approx(
        (len(held_out), mae, baseline_mae)
    )
    tampered = analytics.withholding_model(spark, tampered_dir)
    assert_same_rows(
        tampered.drop("withheld_share").toArrow(),
        scored.drop("withheld_share").toArrow(),
    )


def test_category_model_is_accurate_without_leakage(spark, sample_dir, tmp_path):
    scored = analytics.asset_category_model(spark, sample_dir)
    held_out = scored.where("held_out").toPandas().dropna()
    is_correct = held_out.label == held_out.predicted
    assert is_correct.mean() > 0.94
    accuracies = dict(
        evaluate_category_model(scored).select("label", "accuracy").collect()
    )
    assert accuracies == pytest.approx(
        is_correct.groupby(held_out.label).mean().to_dict()
    )

    legs = pq.read_table(f"{sample_dir}/trade_legs.parquet").to_pylist()
    relabelled = [
        leg | {"asset_category": "Bonds"} if leg["statement_id"] % 5 == 0 else leg
        for leg in legs
    ]
    tampered = analytics.asset_category_model(
        spark, write_tables(tmp_path, trade_legs=relabelled)
    )
    assert_same_rows(tampered.drop("label").toArrow(), scored.drop("label").toArrow())


def test_models_score_all_edge_case_rows(spark, awkward_dir):
    fees = analytics.fee_model(spark, awkward_dir).collect()
    assert (
        len(fees)
        == expected_rows("trade_legs_in_eur", awkward_dir)
        .select(["quantity", "price"])
        .drop_null()
        .num_rows
    )
    assert all(math.isfinite(row.predicted_fee_eur) for row in fees)
    shares = [
        row.expected_share
        for row in analytics.withholding_model(spark, awkward_dir).collect()
    ]
    assert 0 <= min(shares) <= max(shares) <= 1
    categories = analytics.asset_category_model(spark, awkward_dir).collect()
    assert len(categories) == expected_rows("distinct_legs", awkward_dir).num_rows
    assert {row.predicted for row in categories} <= {
        row.label for row in categories if not row.held_out
    } - {None}


def test_models_without_training_rows(spark, tmp_path):
    common_fields = {"statement_id": 5, "line_no": 1, "currency": "EUR"}
    leg = {
        "asset_category": "Stocks",
        "trade_ts": datetime(2020, 1, 1),
        "quantity": 1,
        "price": 1,
        "fee": -1,
        "realized_pl": 0,
    }
    entry = {
        "section": "Dividends",
        "cash_date": date(2020, 1, 1),
        "description": "AAA(US1)",
        "amount": 1,
    }
    data_dir = write_tables(
        tmp_path, trade_legs=[common_fields | leg], cash_entries=[common_fields | entry]
    )
    assert analytics.fee_model(spark, data_dir).first().predicted_fee_eur == 0
    assert analytics.withholding_model(spark, data_dir).first().expected_share == 0
    assert analytics.asset_category_model(spark, data_dir).first().predicted is None


def test_clusters_are_compact_and_deterministic(spark, sample_dir):
    clustered = analytics.trading_style_clusters(spark, sample_dir)
    pdf = clustered.toPandas()
    share_cols = list(SHARE_TOKENS)
    within_ss = (
        (
            (pdf[share_cols] - pdf.groupby("cluster_id")[share_cols].transform("mean"))
            ** 2
        )
        .to_numpy()
        .sum()
    )
    total_ss = ((pdf[share_cols] - pdf[share_cols].mean()) ** 2).to_numpy().sum()
    assert within_ss < 0.15 * total_ss
    assert set(pdf.cluster_id) == set(range(5))
    assert (
        dict(
            collect_sorted_tuples(
                summarize_clusters(clustered), "cluster_id", "statements"
            )
        )
        == pdf.cluster_id.value_counts().to_dict()
    )
    assert collect_sorted_tuples(
        cluster_styles(clustered.drop("cluster_id").repartition(7))
    ) == collect_sorted_tuples(clustered)


@pytest.mark.parametrize("step", [0.005, 0.00001])
def test_nearly_identical_feature_vectors_form_separate_clusters(spark, step):
    rows = [(0.5 + n * step, 0.5 - n * step, 0.0, 0.0) for n in range(4)] * 3
    clustered = cluster_styles(
        make_df(spark, ", ".join(f"{share} double" for share in SHARE_TOKENS), rows)
    )
    assert (
        len(set(collect_sorted_tuples(clustered)))
        == len(set(collect_sorted_tuples(clustered, "cluster_id")))
        == 4
    )


def test_identical_statements_form_one_cluster(spark):
    features_df = make_df(
        spark,
        ", ".join(f"{share} double" for share in SHARE_TOKENS),
        [(1.0, 0.0, 0.0, 0.0)] * 3,
    )
    assert (
        collect_sorted_tuples(cluster_styles(features_df), "cluster_id") == [(0,)] * 3
    )


def test_injected_anomalies_rank_first_in_review_queue(strained_spark, tmp_path):
    expected_signals = {3: "result", 14: "fees", 15: "withholding", 26: "corrections"}
    ids = range(60)
    legs, entries = [], []
    for statement_id in ids:
        common_fields, jitter = {
            "statement_id": statement_id,
            "currency": "EUR",
        }, 1 + Decimal(statement_id % 7) / 50
        legs += [
            common_fields
            | {
                "line_no": line_no,
                "asset_category": "Stocks",
                "trade_ts": datetime(2020, 1, 1),
                "basis": 1000,
            }
            | {
                "realized_pl": 900 if statement_id == 3 else 10 * jitter,
                "fee": -90 if statement_id == 14 else -jitter,
            }
            for line_no in range(5)
        ]
        payment = common_fields | {"cash_date": date(2020, 1, 1)}
        entries.append(payment | {"line_no": 8, "section": "Dividends", "amount": 100})
        entries.append(
            payment
            | {
                "line_no": 9,
                "section": "Withholding Tax",
                "amount": -95 if statement_id == 15 else -15 * jitter,
            }
        )
    data_dir = write_tables(
        tmp_path,
        trade_legs=legs,
        cash_entries=entries,
        trade_corrections=[{"correction_id": i, "statement_id": 26} for i in range(4)],
        statements=[
            {"statement_id": i, "account_id": i, "tax_year": 2020} for i in ids[:-1]
        ],
        accounts=[{"account_id": i, "account_type": "joint"} for i in ids],
    )
    queue = analytics.statement_anomaly_review(strained_spark, data_dir).collect()
    rows_2020 = [row for row in queue if row.tax_year == 2020]
    assert {
        row.statement_id: row.main_signal for row in rows_2020 if row.review_rank <= 4
    } == expected_signals
    assert sorted(row.review_rank for row in rows_2020) == list(range(1, 60))
    assert [
        (row.statement_id, row.review_rank, row.score)
        for row in queue
        if row.tax_year is None
    ] == [(59, 1, 0)]
