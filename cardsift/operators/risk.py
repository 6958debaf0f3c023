"""Fraud risk by card and time of day, and evaluation of rules based on it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    row_number,
    try_divide,
    when,
)

from cardsift.functions.clock import is_night, utc_date, utc_hour
from cardsift.functions.labels import is_fraud
from cardsift.functions.money import split_amount, mean_amount, sum_amount_parts
from cardsift.functions.numbers import pearson, power_of_two_floor, ratio_or_zero
from cardsift.operators.features import with_avg_spend, with_velocity
from cardsift.operators.summaries import fraud_counts, summed_counts, with_fraud_rate
from cardsift.schema import AVG_SPEND, VELOCITY

# A card is high-risk strictly above this fraud rate, and high-volume with at least this many payments.
HIGH_RISK_RATE = 0.015
HIGH_VOLUME = 140

# An average spend below this is too small to serve as a baseline for anomaly detection.
_MIN_AVG_SPEND = 1e-6


def rank_high_risk_cards(
    cards: DataFrame, top_n: int = 3, threshold: float = HIGH_RISK_RATE
) -> DataFrame:
    """Return the ``top_n`` card summary rows by fraud rate that exceed ``threshold``, with their ``rank``."""
    risk_order = [desc("fraud_rate"), asc("card_id")]
    top_cards = (
        cards.filter(col("fraud_rate") > threshold).orderBy(*risk_order).limit(top_n)
    )
    return top_cards.withColumn("rank", row_number().over(Window.orderBy(*risk_order)))


def filter_safe_high_volume_cards(
    cards: DataFrame, min_transactions: int = HIGH_VOLUME
) -> DataFrame:
    """Return the card summary rows with at least ``min_transactions`` payments and no fraud."""
    return cards.filter(
        (col("total_transactions") >= min_transactions)
        & (col("fraud_transactions") == 0)
    )


def compute_spend_risk_correlation(payments: DataFrame) -> DataFrame:
    """Return one row with the Pearson correlation of mean amount and fraud rate, weighting cards equally."""
    card_payments = payments.filter(col("card_id").isNotNull()).withColumns(
        split_amount()
    )
    cards = with_fraud_rate(
        card_payments.groupBy("card_id").agg(*fraud_counts(), *sum_amount_parts())
    )
    cards_with_amounts = cards.withColumn("avg_amount", mean_amount()).filter(
        col("amount_count") > 0
    )
    return cards_with_amounts.agg(
        count("*").alias("cards"),
        pearson("avg_amount", "fraud_rate").alias("correlation_value"),
    )


def detect_amount_anomalies(payments: DataFrame, factor: float = 5) -> DataFrame:
    """Return payments of more than ``factor`` times the card's average spend, with that ``ratio``.

    The ratio is compared at six decimals, so floating-point error never flags an exact multiple.
    """
    with_baseline = with_avg_spend(payments).filter(col(AVG_SPEND) >= _MIN_AVG_SPEND)
    return with_baseline.withColumn("ratio", try_divide("amount", AVG_SPEND)).filter(
        F.round("ratio", 6) > factor
    )


def compare_night_and_day(payments: DataFrame) -> DataFrame:
    """Compare the fraud a night or day rule would catch with the legitimate payments and cards it would affect."""

    def sum_amount_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("amount"))), lit(0.0))

    periods = (
        payments.filter(col("transaction_ts").isNotNull())
        .groupBy(when(is_night(utc_hour()), "night").otherwise("day").alias("period"))
        .agg(
            *fraud_counts(),
            sum_amount_where(is_fraud()).alias("fraud_amount"),
            sum_amount_where(~is_fraud()).alias("legit_amount"),
            count_distinct(when(~is_fraud(), col("card_id"))).alias("legit_cards"),
        )
    )
    total_frauds = F.sum("fraud_transactions").over(Window.partitionBy())
    return with_fraud_rate(periods).select(
        "period",
        "total_transactions",
        "fraud_transactions",
        "fraud_rate",
        try_divide("fraud_transactions", total_frauds).alias("fraud_share"),
        "fraud_amount",
        "legit_amount",
        "legit_cards",
    )


def backtest_watch_list(
    payments: DataFrame, threshold: float = HIGH_RISK_RATE
) -> DataFrame:
    """Measure how much of each date's fraud occurred on cards classified as high-risk from prior dates.

    The window runs over a card's daily totals, so its size is bounded by the number of dates, not payments.
    """
    daily_counts = payments.groupBy("card_id", utc_date().alias("date")).agg(
        *fraud_counts()
    )
    prior_days = (
        Window.partitionBy("card_id")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_fraud_rate = F.sum("fraud_transactions").over(prior_days) / F.sum(
        "total_transactions"
    ).over(prior_days)

    def sum_for_watched_cards(column: str) -> Column:
        return F.sum(when(col("watched"), col(column)).otherwise(0))

    by_date = daily_counts.withColumn("watched", prior_fraud_rate > threshold).groupBy(
        "date"
    )
    return by_date.agg(
        *summed_counts(),
        count_if("watched").alias("watched_cards"),
        sum_for_watched_cards("total_transactions").alias("watched_transactions"),
        sum_for_watched_cards("fraud_transactions").alias("watched_frauds"),
    ).withColumns(
        {
            "precision": ratio_or_zero("watched_frauds", "watched_transactions"),
            "recall": ratio_or_zero("watched_frauds", "fraud_transactions"),
        }
    )


def compute_risk_by_velocity(payments: DataFrame) -> DataFrame:
    """Compute night and day fraud rates for each power-of-two band of card velocity."""
    bands = with_velocity(payments).groupBy(
        power_of_two_floor(VELOCITY).alias("velocity_band"),
        is_night(utc_hour()).alias("is_night_transaction"),
    )
    profile = with_fraud_rate(
        bands.agg(*fraud_counts(), count_distinct("card_id").alias("cards"))
    )
    return profile.select(
        *(name for name in profile.columns if name != "cards"), "cards"
    )
