"""End-to-end tests from CSV input to the nine reports, using both the library API and the CLI."""

from __future__ import annotations

import logging
import random

import pandas as pd
import pytest

from cardsift import cli
from cardsift.jobs import reporting
from cardsift.jobs.dashboard import PAGE_FIGURES
from cardsift.jobs.loading import QUARANTINE_TABLE
from cardsift.modelling.settings import ModelSettings
from cardsift.plans import cleaning_sql, loading_sql, models
from cardsift.schema import COMPONENTS
from cardsift.session import overridden
from tests.comparing import run_sql
from tests.rows import collect_by_key, csv_line, write_csv

SMALL_MODEL_SETTINGS = ModelSettings(
    forest_trees=4, boosted_trees=4, logistic_iterations=10
)


def make_synthetic_lines():
    """Yield CSV lines for 240 payments over two days with a 10% fraud rate; the first fraud has no timestamp."""
    rng = random.Random(5)
    for i in range(240):
        is_fraud = i % 10 == 0
        components = {
            name: round(rng.gauss(-4 * (is_fraud and name == "v14"), 1), 3)
            for name in COMPONENTS
        }
        yield csv_line(
            str(int(is_fraud)), time_seconds=i * 720 or "", amount=i, **components
        )


def read_report(folder):
    return pd.concat(map(pd.read_csv, sorted(folder.glob("*.csv"))), ignore_index=True)


def test_modelling_job_kpis_cover_full_feature_table(spark, awkward_tables):
    features = run_sql(cleaning_sql.FEATURE_TABLE, awkward_tables).to_pandas()
    kpis = models.train_and_export_reports(
        spark, awkward_tables, SMALL_MODEL_SETTINGS
    ).first()
    is_fraud = features["class"] == 1
    assert kpis[:6] == (
        len(features),
        is_fraud.sum(),
        round(is_fraud.mean() * 100, 3),
        round(features["amount"].mean(), 2),
        features["amount"].max(),
        features["card_id"].nunique(),
    )
    dates = features["transaction_ts"].dt.strftime("%Y-%m-%d")
    assert kpis.peak_fraud_date == is_fraud.groupby(dates).mean().idxmax()
    assert (
        kpis.peak_fraud_hour
        == is_fraud.groupby([dates, features["transaction_hour"]]).mean().idxmax()[1]
    )


def test_csv_to_reports_covers_all_transactions(spark, small_tables):
    features = run_sql(loading_sql.FEATURE_TABLE_FROM_CSV, small_tables).to_pandas()
    report_counts = collect_by_key(
        models.csv_to_reports(spark, small_tables, SMALL_MODEL_SETTINGS),
        "report",
        "row_count",
        "total_transactions",
    )
    assert set(report_counts) == set(reporting.REPORTS)
    assert report_counts["kpi_summary"] == (1, len(features))
    assert report_counts["fraud_summary_by_user"] == (
        features["card_id"].nunique(),
        len(features),
    )
    assert (
        report_counts["fraud_summary_by_day"][1] == features["transaction_ts"].count()
    )


def test_published_report_cells_have_expected_positions_and_values(spark, small_tables):
    features = run_sql(cleaning_sql.FEATURE_TABLE, small_tables).to_pandas()
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        cells = (
            models.report_files_publish(spark, small_tables, SMALL_MODEL_SETTINGS)
            .toArrow()
            .to_pandas()
        )
    assert set(cells["path"]) == {f"{name}.csv" for name in reporting.REPORTS}
    assert not cells.duplicated(["path", "row_key", "column_name"]).any()
    assert not (cells["number"].notna() & cells["text"].notna()).any()

    cards = cells.query(
        "path == 'fraud_summary_by_user.csv' and column_no == 1"
    ).sort_values("row_no")
    assert (
        cards["text"].tolist()
        == cards["row_key"].tolist()
        == sorted(set(features["card_id"]))
    )
    assert cards["row_no"].tolist() == list(range(1, len(cards) + 1))
    indexed_cells = cells.set_index(["path", "row_key", "column_name"])
    assert indexed_cells["number"][
        "kpi_summary.csv", "all", "total_transactions"
    ] == len(features)
    first_ts = features["transaction_ts"].min()
    assert indexed_cells["text"][
        "fraud_summary_by_hour.csv", f"{first_ts.date()}|{first_ts.hour}", "date"
    ] == str(first_ts.date())


def test_cli_runs_load_job(namespace, tmp_path):
    write_csv(tmp_path / "drop", "a.csv", [csv_line(), "cut,short"])
    namespace_args = ["--namespace", namespace.name, "--location", namespace.location]
    assert (
        cli.main(["load", str(tmp_path / "drop"), "--quarantine", *namespace_args]) == 0
    )
    assert collect_by_key(namespace.read(QUARANTINE_TABLE), "line_no", "line") == {
        3: "cut,short"
    }


@pytest.mark.usefixtures("spark")
def test_cli_reports_schema_validation_error(small_tables, capsys):
    assert cli.main(["clean", f"{small_tables}/card_transactions.parquet"]) == 1
    assert "time_seconds is missing" in capsys.readouterr().err
