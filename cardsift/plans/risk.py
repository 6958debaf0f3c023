"""Fraud risk queries by card, time of day, spending behaviour and component."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import avg, col

from cardsift.operators.cleaning import get_card_payments, deduplicate_payments
from cardsift.operators.components import (
    compare_features_by_class,
    compute_fraud_rate_by_decile,
)
from cardsift.operators.drift import compute_daily_psi
from cardsift.operators.risk import (
    compare_night_and_day,
    compute_risk_by_velocity,
    rank_high_risk_cards,
    filter_safe_high_volume_cards,
    compute_spend_risk_correlation,
    backtest_watch_list,
)
from cardsift.operators.summaries import fraud_counts, with_fraud_rate
from cardsift.schema import COMPONENTS, NUMERIC_COLUMNS
from cardsift.sources.scratch import materialize
from cardsift.sources.tables import read_card_feed


def top_risky_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three cards by fraud rate among those above 1.5 percent."""
    top_cards = rank_high_risk_cards(
        with_fraud_rate(_group_by_card(spark, data_dir).agg(*fraud_counts()))
    )
    return top_cards.select(
        "rank", "card_id", "total_transactions", "fraud_transactions", "fraud_rate"
    )


def safe_high_volume_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cards with at least 140 payments and no fraud."""
    card_stats = _group_by_card(spark, data_dir, "amount").agg(
        *fraud_counts(), avg("amount").alias("avg_amount")
    )
    return filter_safe_high_volume_cards(card_stats).select(
        "card_id", "total_transactions", "avg_amount"
    )


def spend_vs_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between average payment amount and fraud rate across cards."""
    return compute_spend_risk_correlation(
        deduplicate_payments(
            read_card_feed(spark, data_dir), "card_id", "amount", "class"
        )
    )


def risky_card_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each day's fraud occurred on cards already on the high-risk watch list."""
    return backtest_watch_list(
        get_card_payments(read_card_feed(spark, data_dir), "class")
    )


def night_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the impact of a stricter night-time rule on fraudulent and legitimate payments."""
    return compare_night_and_day(
        deduplicate_payments(
            read_card_feed(spark, data_dir),
            "card_id",
            "transaction_ts",
            "amount",
            "class",
        )
    )


def velocity_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate by 24-hour card velocity band, split by night and day."""
    return compute_risk_by_velocity(
        materialize(get_card_payments(read_card_feed(spark, data_dir), "class"))
    )


def feature_class_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare feature statistics between fraudulent and legitimate payments."""
    return compare_features_by_class(
        deduplicate_payments(read_card_feed(spark, data_dir), *NUMERIC_COLUMNS, "class")
    )


def component_decile_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate by decile for each component."""
    return compute_fraud_rate_by_decile(
        materialize(
            deduplicate_payments(read_card_feed(spark, data_dir), *COMPONENTS, "class")
        )
    )


def daily_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily drift (PSI) in components and amounts, including nulls, against a first-week baseline."""
    timestamped_payments = read_card_feed(spark, data_dir).filter(
        col("transaction_ts").isNotNull()
    )
    return compute_daily_psi(
        materialize(
            deduplicate_payments(
                timestamped_payments, "transaction_ts", *NUMERIC_COLUMNS
            )
        )
    )


def _group_by_card(spark: SparkSession, data_dir: str, *columns: str) -> GroupedData:
    card_payments = read_card_feed(spark, data_dir).filter(col("card_id").isNotNull())
    return deduplicate_payments(card_payments, "card_id", "class", *columns).groupBy(
        "card_id"
    )
