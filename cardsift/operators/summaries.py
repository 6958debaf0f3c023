"""Volume, fraud and amount summaries: overall, by time and by card.

Every summary is a plain aggregation. Partial aggregation leaves one row per group in each task before the
shuffle, so even a card or hour with a third of all payments needs no skew handling.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from cardsift.functions.clock import is_night, utc_date, utc_hour
from cardsift.functions.labels import LEGITIMATE, is_fraud
from cardsift.functions.numbers import round_half_even
from cardsift.sources.scratch import materialize


def fraud_counts() -> list[Column]:
    """Return aggregates for ``total_transactions`` and ``fraud_transactions``."""
    return [
        count("*").alias("total_transactions"),
        count_if(is_fraud()).alias("fraud_transactions"),
    ]


def summed_counts() -> list[Column]:
    """Return aggregates that roll up the ``fraud_counts`` of several groups."""
    return [
        F.sum(name).alias(name) for name in ("total_transactions", "fraud_transactions")
    ]


def with_fraud_rate(counts: DataFrame) -> DataFrame:
    """Add ``fraud_rate``, a fraction from 0 to 1, or null if there are no transactions."""
    return counts.withColumn(
        "fraud_rate", try_divide("fraud_transactions", "total_transactions")
    )


def class_balance(payments: DataFrame) -> DataFrame:
    """Return each label's count and share. ``assumed`` counts unlabeled payments treated as legitimate."""
    counts = payments.groupBy(coalesce("class", lit(LEGITIMATE)).alias("class")).agg(
        count("*").alias("n"), count_if(col("class").isNull()).alias("assumed")
    )
    return counts.withColumn("share", col("n") / counts.agg(F.sum("n")).scalar())


def overall_summary(payments: DataFrame) -> DataFrame:
    """Return one row with transaction and fraud counts, fraud rate, mean and max amount, and distinct cards."""
    return payments.agg(
        *fraud_counts(),
        try_divide(count_if(is_fraud()), count("*")).alias("fraud_rate"),
        avg("amount").alias("avg_amount"),
        F.max("amount").alias("max_amount"),
        count_distinct("card_id").alias("unique_users"),
    )


def _period_summary(payments: DataFrame, *period_columns: Column) -> DataFrame:
    amount_aggs = [
        avg("amount").alias("avg_amount"),
        F.max("amount").alias("max_amount"),
        F.min("amount").alias("min_amount"),
    ]
    timestamped = payments.filter(col("transaction_ts").isNotNull())
    return with_fraud_rate(
        timestamped.groupBy(*period_columns).agg(*fraud_counts(), *amount_aggs)
    )


def hourly_summary(payments: DataFrame) -> DataFrame:
    """Summarize each UTC date and hour that has payments. Also supports streaming DataFrames."""
    summary = _period_summary(
        payments, utc_date().alias("date"), utc_hour().alias("transaction_hour")
    )
    return summary.withColumn("is_night", is_night(col("transaction_hour")).cast("int"))


def hourly_counts(payments: DataFrame) -> DataFrame:
    """Compute only the counts of ``hourly_summary``, so no ``amount`` column is required."""
    timestamped = payments.filter(col("transaction_ts").isNotNull())
    return timestamped.groupBy(
        utc_date().alias("date"), utc_hour().alias("transaction_hour")
    ).agg(*fraud_counts())


def daily_summary(payments: DataFrame) -> DataFrame:
    """Summarize each UTC date that has payments."""
    return _period_summary(payments, utc_date().alias("date"))


def card_activity(payments: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Summarize each ``card_id``, including null, with any extra aggregates. Also supports streaming DataFrames."""
    activity = payments.groupBy("card_id").agg(
        *fraud_counts(),
        avg("amount").alias("avg_amount"),
        F.max("amount").alias("max_amount"),
        F.max("transaction_ts").alias("last_tx_ts"),
        *extra_aggs,
    )
    return with_fraud_rate(activity)


def card_summary(payments: DataFrame) -> DataFrame:
    """Summarize each card. ``is_risky`` flags a fraud rate above the overall rate, which includes null cards."""
    activity = materialize(card_activity(payments))
    overall_rate = (
        with_fraud_rate(activity.agg(*summed_counts())).select("fraud_rate").scalar()
    )
    cards = activity.filter(col("card_id").isNotNull())
    return cards.withColumn("is_risky", (col("fraud_rate") > overall_rate).cast("int"))


def hour_profile(hourly: DataFrame) -> DataFrame:
    """Roll up an hourly summary by hour of day. The rate is a ratio of summed counts, not a mean of daily rates."""
    return with_fraud_rate(
        hourly.groupBy("transaction_hour").agg(*summed_counts())
    ).select(
        "transaction_hour",
        (col("total_transactions") - col("fraud_transactions")).alias(
            "legit_transactions"
        ),
        "fraud_transactions",
        "fraud_rate",
    )


def peak_periods(hourly: DataFrame) -> DataFrame:
    """Return the date-hour, date and hour of day with the highest fraud rate, taking the earliest on ties."""
    date = col("date")
    hour = col("transaction_hour")
    periods = hourly.groupingSets([[date, hour], [date], [hour]], date, hour).agg(
        *summed_counts()
    )
    periods = with_fraud_rate(periods)
    grain = (
        when(hour.isNull(), "date").when(date.isNull(), "hour").otherwise("date_hour")
    )
    peak = min_by(struct(*periods.columns), struct(-col("fraud_rate"), date, hour))
    return (
        periods.groupBy(grain.alias("grain"))
        .agg(peak.alias("worst"))
        .select("grain", "worst.*")
    )


def kpi_report(
    payments: DataFrame, model_metrics: DataFrame, run_at: datetime | None = None
) -> DataFrame:
    """Build the one-row report for the dashboard's KPI cards. Unlike elsewhere, ``fraud_rate`` is a percentage.

    Args:
        payments: The payments to report on; read twice.
        model_metrics: One row per model, with ``name``, ``roc_auc``, ``accuracy`` and ``f1``.
        run_at: The report timestamp; defaults to now.
    """
    run_date = (
        (run_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%d %H:%M:%S")
    )
    peaks = peak_periods(hourly_summary(payments)).agg(
        struct(
            F.max(when(col("grain") == "date_hour", col("transaction_hour"))).alias(
                "hour"
            ),
            F.max(when(col("grain") == "date", col("date"))).alias("date"),
        )
    )
    best_model = model_metrics.orderBy(desc_nulls_last("roc_auc"), "name").limit(1)
    best_model = best_model.select(struct("name", "roc_auc", "accuracy", "f1"))
    kpis = overall_summary(payments).withColumns(
        {"peak": peaks.scalar(), "best": best_model.scalar()}
    )
    return kpis.select(
        "total_transactions",
        "fraud_transactions",
        round_half_even(col("fraud_rate") * 100, 3).alias("fraud_rate"),
        round_half_even(col("avg_amount"), 2).alias("avg_transaction_amount"),
        round_half_even(col("max_amount"), 2).alias("max_transaction_amount"),
        "unique_users",
        col("peak.hour").alias("peak_fraud_hour"),
        col("peak.date").cast("string").alias("peak_fraud_date"),
        col("best.name").alias("best_model"),
        *(
            round_half_even(col(f"best.{metric}"), 4).alias(f"best_model_{metric}")
            for metric in ("roc_auc", "accuracy", "f1")
        ),
        lit(run_date).alias("run_date"),
    )
