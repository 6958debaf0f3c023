"""Metrics for the four dashboard pages, computed only from exported reports."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, format_string, lit

from cardsift.operators.cleaning import deduplicate_payments
from cardsift.operators.metrics import (
    METRIC_COLUMNS,
    rank_by_auc,
    compute_metrics_with_auc,
    join_scores_with_labels,
)
from cardsift.operators.risk import rank_high_risk_cards, filter_safe_high_volume_cards
from cardsift.operators.summaries import (
    card_summary,
    hour_profile,
    hourly_summary,
    kpi_report,
)
from cardsift.report_schemas import REPORT_SCHEMAS
from cardsift.session import run_concurrently
from cardsift.sources.csv_reports import ReportFolder
from cardsift.sources.scratch import materialize, temporary_scratch
from cardsift.sources.tables import to_struct_type

FEED_REPORTS = (
    "kpi_summary",
    "fraud_summary_by_hour",
    "fraud_summary_by_user",
    "classification_metrics",
    "roc_auc_ranking",
)
PAGE_FIGURES = "page_figures"

_MEASURES = {
    "overview": (
        "total_transactions",
        "fraud_transactions",
        "fraud_rate",
        "avg_roc_auc",
    ),
    "temporal": ("legit_transactions", "fraud_transactions", "fraud_rate"),
    "behaviour": ("total_transactions", "avg_amount", "fraud_rate"),
    "models": METRIC_COLUMNS,
}


def read_payments_and_quality(feed: DataFrame, score_log: DataFrame) -> list[DataFrame]:
    """Materialize the deduplicated payments and scorer metrics from which all feed reports are derived."""
    return run_concurrently(
        feed.sparkSession,
        lambda: materialize(
            deduplicate_payments(feed, "transaction_ts", "card_id", "amount", "class")
        ),
        lambda: materialize(
            compute_metrics_with_auc(join_scores_with_labels(score_log, feed))
        ),
    )


def export_feed_reports(feed: DataFrame, score_log: DataFrame, output_dir: str) -> None:
    """Write the ``FEED_REPORTS`` for the live feed and the production scorers."""
    spark = feed.sparkSession
    folder = ReportFolder(spark, output_dir)

    def write_report(name: str, report: DataFrame) -> None:
        folder.write(name, report.select(*to_struct_type(REPORT_SCHEMAS[name]).names))

    with temporary_scratch(spark):
        payments, scorer_metrics = read_payments_and_quality(feed, score_log)
        reports = {
            "kpi_summary": kpi_report(payments, scorer_metrics),
            "fraud_summary_by_hour": hourly_summary(payments),
            "fraud_summary_by_user": card_summary(payments),
            "classification_metrics": scorer_metrics,
            "roc_auc_ranking": rank_by_auc(scorer_metrics),
        }
        run_concurrently(
            spark,
            *(partial(write_report, name, reports[name]) for name in FEED_REPORTS),
        )


def refresh_pages(spark: SparkSession, reports_dir: str) -> DataFrame:
    """Write and return dashboard metrics from the ``FEED_REPORTS``, one row per page, item and measure.

    Fails if a report is missing or has an unexpected header.
    """
    folder = ReportFolder(spark, reports_dir)
    scorer_metrics = _read(folder, "classification_metrics").join(
        _read(folder, "roc_auc_ranking"), "name"
    )
    return _write_pages(folder, scorer_metrics)


def refresh_model_pages(spark: SparkSession, reports_dir: str) -> DataFrame:
    """Like ``refresh_pages``, but for the modelling job's reports, using its three models instead of the scorers."""
    folder = ReportFolder(spark, reports_dir)
    return _write_pages(folder, _read(folder, "model_performance_summary"))


def _write_pages(folder: ReportFolder, model_metrics: DataFrame) -> DataFrame:
    overview = _read(folder, "kpi_summary").withColumn(
        "avg_roc_auc", model_metrics.agg(avg("roc_auc")).scalar()
    )
    hourly_stats = hour_profile(_read(folder, "fraud_summary_by_hour"))
    card_stats = _read(folder, "fraud_summary_by_user")
    notable_cards = (
        rank_high_risk_cards(card_stats)
        .drop("rank")
        .unionByName(filter_safe_high_volume_cards(card_stats))
    )
    pages = [
        _page("overview", overview, lit("all")),
        _page("temporal", hourly_stats, format_string("%02d", "transaction_hour")),
        _page("behaviour", notable_cards, col("card_id")),
        _page("models", model_metrics, col("name")),
    ]
    folder.write(PAGE_FIGURES, reduce(DataFrame.unionByName, pages))
    return _read(folder, PAGE_FIGURES)


def _read(folder: ReportFolder, name: str) -> DataFrame:
    return folder.read(name, REPORT_SCHEMAS[name])


def _page(page: str, df: DataFrame, item: Column) -> DataFrame:
    measures = _MEASURES[page]
    metrics = df.select(lit(page).alias("page"), item.alias("item"), *measures)
    return metrics.unpivot(["page", "item"], list(measures), "measure", "value")
