"""Summary queries for fraud volume and timing in the card feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsift.jobs.dashboard import (
    export_feed_reports,
    read_payments_and_quality,
    refresh_pages,
)
from cardsift.operators.active_cards import estimate_active_cards
from cardsift.operators.cleaning import get_card_payments, deduplicate_payments
from cardsift.operators.summaries import (
    card_summary,
    class_balance,
    daily_summary,
    overall_summary,
    hour_profile,
    hourly_counts,
    hourly_summary,
    kpi_report,
    peak_periods,
)
from cardsift.sources.scratch import new_scratch_path
from cardsift.sources.tables import read_card_feed, read_score_log


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments per label to measure class imbalance."""
    return class_balance(deduplicate_payments(read_card_feed(spark, data_dir), "class"))


def overall_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unrounded summary statistics for payments, fraud, amounts and cards."""
    return overall_summary(
        deduplicate_payments(
            read_card_feed(spark, data_dir), "card_id", "amount", "class"
        )
    )


def fraud_summary_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payment volume, fraud and amounts by date and hour."""
    return hourly_summary(
        deduplicate_payments(
            read_card_feed(spark, data_dir), "transaction_ts", "amount", "class"
        )
    )


def fraud_summary_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payment volume, fraud and amounts by date."""
    return daily_summary(
        deduplicate_payments(
            read_card_feed(spark, data_dir), "transaction_ts", "amount", "class"
        )
    )


def fraud_summary_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each card's activity and fraud rate, and flag cards above the overall fraud rate."""
    return card_summary(
        deduplicate_payments(
            read_card_feed(spark, data_dir),
            "card_id",
            "transaction_ts",
            "amount",
            "class",
        )
    )


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare legitimate and fraudulent activity by hour of day, over all dates."""
    return hour_profile(
        hourly_counts(
            deduplicate_payments(
                read_card_feed(spark, data_dir), "transaction_ts", "class"
            )
        )
    )


def peak_fraud_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single hour, the date and the hour of day at which fraud peaks."""
    return peak_periods(
        hourly_counts(
            deduplicate_payments(
                read_card_feed(spark, data_dir), "transaction_ts", "class"
            )
        )
    )


def approx_unique_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing seven-day and cumulative distinct counts of active cards."""
    return estimate_active_cards(get_card_payments(read_card_feed(spark, data_dir)))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feed's single-row KPI report, including the best deployed model."""
    return kpi_report(
        *read_payments_and_quality(
            read_card_feed(spark, data_dir), read_score_log(spark, data_dir)
        )
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feed's reports and build the four dashboard pages using only the exported files."""
    reports_dir = new_scratch_path(spark, "reports")
    export_feed_reports(
        read_card_feed(spark, data_dir), read_score_log(spark, data_dir), reports_dir
    )
    return refresh_pages(spark, reports_dir)
