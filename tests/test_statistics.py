"""Tests for metrics, correlations and the error bounds of approximate statistics."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import date_from_unix_date, desc

from cardsift.operators.active_cards import estimate_active_cards
from cardsift.operators.correlation import compute_pairwise_correlations
from cardsift.operators.metrics import (
    CONFUSION_COLUMNS,
    METRIC_COLUMNS,
    estimate_roc_auc,
    compute_metrics_with_auc,
)
from cardsift.operators.quantiles import approx_medians
from cardsift.operators.risk import compute_spend_risk_correlation
from cardsift.operators.summaries import (
    card_summary,
    hourly_summary,
    kpi_report,
    peak_periods,
)
from cardsift.plans import scorers, scorers_sql, summaries
from cardsift.schema import FEED_SCHEMA
from cardsift.session import overridden
from cardsift.sources.tables import create_small_dataframe
from tests.comparing import assert_same_rows, run_sql
from tests.rows import DAY, HOUR, at, collect_by_key, create_dataframe, payment


def test_metrics_match_hand_computed_values(spark):
    pairs = [
        (0.9, 1),
        (0.8, 0),
        (0.7, 1),
        (0.5, 1),
        (0.5, 0),
        (0.3, 0),
        (0.2, 1),
        (0.1, 0),
    ]
    rows = [("mixed", *pair) for pair in pairs] + [("idle", 0.1, 0)]
    metrics_df = compute_metrics_with_auc(
        create_small_dataframe(spark, rows, "name string, score double, label int")
    )
    assert collect_by_key(metrics_df, "name", *CONFUSION_COLUMNS, *METRIC_COLUMNS) == {
        "mixed": (2, 1, 2, 3, 0.625, 2 / 3, 0.5, 4 / 7, 0.65625),
        "idle": (0, 0, 0, 1, 1.0, 0.0, 0.0, 0.0, None),
    }


def test_approx_auc_is_within_error_bound_for_tied_and_skewed_scores(spark):
    distributions = "'smooth', signal, 'tied', round(signal), 'crowded', pow(signal / 2, 40), 'constant', 0.5D"
    scores_df = (
        spark.range(60_000, numPartitions=6)
        .selectExpr(
            "int(id % 7 = 0) AS label",
            "pmod(hash(id), 1000003) / 1000003 + 0.4 * label AS signal",
        )
        .selectExpr("label", f"stack(4, {distributions}) AS (name, score)")
    )
    exact = collect_by_key(
        compute_metrics_with_auc(scores_df), "name", "positives", "negatives", "roc_auc"
    )
    estimates = collect_by_key(
        estimate_roc_auc(scores_df), "name", "positives", "negatives", "roc_auc"
    )
    assert estimates == {
        name: pytest.approx(metrics, abs=0.0014) for name, metrics in exact.items()
    }


def test_approx_auc_of_score_log_is_close_to_reference_sql(spark, awkward_tables):
    exact = run_sql(scorers_sql.AUC_RANKING, awkward_tables).drop_columns(
        ["rank", "avg_roc_auc"]
    )
    assert_same_rows(
        scorers.approx_roc_auc(spark, awkward_tables), exact, tolerance=0.0007
    )


def test_approx_medians_are_within_rank_error_bound(spark):
    df = spark.range(100_001, numPartitions=5).selectExpr(
        "double(id) AS rising", "exp(id % 977 / 9) AS skewed"
    )
    table = df.toArrow()
    for name, median in collect_by_key(
        approx_medians(df, df.columns), "column_name", "median"
    ).items():
        assert median in np.sort(table[name])[50_000 - 51 : 50_000 + 52]


def assert_card_estimates_are_close(estimates_df, payments_pdf):
    """Compare the estimates with exact counts from ``payments_pdf``, which has each payment's date and card."""
    counts_by_date = collect_by_key(
        estimates_df,
        "date",
        "total_transactions",
        "cards_day",
        "cards_7d",
        "cards_to_date",
    )
    assert set(counts_by_date) == set(payments_pdf["date"])
    for day, (payment_count, *card_counts) in counts_by_date.items():
        age_days = (pd.Timestamp(day) - pd.to_datetime(payments_pdf["date"])).dt.days
        expected = [
            payments_pdf["card_id"][age_days.between(0, days)].nunique()
            for days in (0, 6, math.inf)
        ]
        assert payment_count == (age_days == 0).sum()
        assert card_counts == pytest.approx(expected, rel=0.05, abs=2)


def test_card_estimates_use_calendar_day_windows_and_ignore_repeat_payments(spark):
    payments_df = spark.range(120_000).selectExpr(
        "element_at(array(0, 1, 6, 7, 20), int(id % 5) + 1) AS day",
        "timestamp_seconds(day * 86400) AS transaction_ts",
        "string(id div 5 + day * 3000) AS card_id",
    )
    payments_pdf = (
        payments_df.select(date_from_unix_date("day").alias("date"), "card_id")
        .toArrow()
        .to_pandas()
    )
    assert_card_estimates_are_close(estimate_active_cards(payments_df), payments_pdf)

    duplicated_df = (
        payments_df.orderBy(desc("card_id")).unionByName(payments_df).coalesce(1)
    )
    baseline_df, actual_df = (
        estimate_active_cards(df).drop("total_transactions")
        for df in (payments_df.coalesce(1), duplicated_df)
    )
    assert_same_rows(baseline_df, actual_df)


def test_card_estimates_for_feed_are_close_to_exact_counts(spark, awkward_tables):
    feed_pdf = pd.read_parquet(
        f"{awkward_tables}/card_transactions.parquet"
    ).drop_duplicates("id")
    valid_pdf = feed_pdf.dropna(subset=["card_id", "transaction_ts"])
    payments_pdf = valid_pdf.assign(date=valid_pdf["transaction_ts"].dt.date)
    assert_card_estimates_are_close(
        summaries.approx_unique_cards(spark, awkward_tables), payments_pdf
    )


def test_correlations_use_pairwise_complete_rows(spark):
    columns = {
        "wave": "sin(id)",
        "far_from_zero": "1e9 + id + 300 * sin(id)",
        "gappy": "if(id % 3 = 0, null, cos(id) + sin(id))",
        "constant": "0.1D",
        "constant_beside_gappy": "if(id % 3 = 0, id, 0.7D)",
        "single": "if(id = 4, 1D, null)",
        "absent": "double(null)",
    }
    df = spark.range(900, numPartitions=3).selectExpr(
        *(f"{sql} AS {name}" for name, sql in columns.items())
    )
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 70}):
        correlations = compute_pairwise_correlations(df, list(columns)).collect()
    pdf = df.toArrow().to_pandas()
    assert len(correlations) == len(columns) ** 2
    for x_col, y_col, value in correlations:
        complete_pdf = pdf[pdf[x_col].notna() & pdf[y_col].notna()]
        if complete_pdf[x_col].nunique() < 2 or complete_pdf[y_col].nunique() < 2:
            assert value is None, (x_col, y_col)
        else:
            assert value == pytest.approx(
                np.corrcoef(complete_pdf[x_col], complete_pdf[y_col])[0, 1], abs=1e-9
            )


def test_peak_periods_break_ties_by_earliest_period(spark):
    fraud_rows = [payment(1, DAY + 3 * HOUR, label=1), payment(2, 9 * HOUR, label=1)]
    peaks_df = peak_periods(
        hourly_summary(create_dataframe(spark, fraud_rows, FEED_SCHEMA))
    )
    first_day = at(0).date()
    assert collect_by_key(peaks_df, "grain", "date", "transaction_hour") == {
        "date_hour": (first_day, 9),
        "date": (first_day, None),
        "hour": (None, 3),
    }


def test_card_at_overall_fraud_rate_is_not_risky(spark):
    labels_by_card = {"average": [1, 0, 0], "worse": [1], "better": [0], None: [0]}
    card_label_pairs = [
        (card, label) for card, labels in labels_by_card.items() for label in labels
    ]
    rows = [
        payment(payment_id, card=card, label=label)
        for payment_id, (card, label) in enumerate(card_label_pairs)
    ]
    risk_flags = collect_by_key(
        card_summary(create_dataframe(spark, rows, FEED_SCHEMA)), "card_id", "is_risky"
    )
    assert risk_flags == {"average": 0, "worse": 1, "better": 0}


def test_spend_risk_correlation_is_null_for_constant_amounts(spark):
    rows = [
        payment(n, card=f"card {math.isqrt(n)}", amount=0.1, label=n % 3 // 2)
        for n in range(100)
    ]
    assert compute_spend_risk_correlation(
        create_dataframe(spark, rows, FEED_SCHEMA)
    ).first() == (10, None)


def test_kpis_report_fraud_rate_as_percentage_and_break_model_ties_by_name(spark):
    payments_df = create_dataframe(
        spark, [payment(n, n * HOUR, label=int(n == 2)) for n in range(8)], FEED_SCHEMA
    )
    model_metrics = [
        ("b", 0.91236, 0.5, 0.5),
        ("a", 0.91236, 0.25, 0.125),
        ("undefined", None, 1.0, 1.0),
    ]
    metrics_df = create_small_dataframe(
        spark, model_metrics, "name string, roc_auc double, accuracy double, f1 double"
    )
    expected = (
        8,
        1,
        12.5,
        10.0,
        10.0,
        1,
        2,
        "2013-01-01",
        "a",
        0.9124,
        0.25,
        0.125,
        "2013-01-02 00:00:05",
    )
    assert kpi_report(payments_df, metrics_df, run_at=at(DAY + 5)).collect() == [
        expected
    ]
