"""Feature queries over payments with real card IDs, which can be heavily skewed toward one card."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cardsift.functions.labels import FRAUD
from cardsift.jobs.preparation import CARD_FEATURE_TABLE, prepare_feed
from cardsift.operators.cleaning import get_card_payments
from cardsift.operators.features import (
    build_card_features,
    build_card_snapshot,
    with_avg_spend,
    with_velocity,
)
from cardsift.operators.risk import detect_amount_anomalies
from cardsift.schema import CARD_FEATURE_SCHEMA, AVG_SPEND, VELOCITY
from cardsift.sources.catalog import Namespace, time_range_filter
from cardsift.sources.csv_reports import ReportFolder
from cardsift.sources.scratch import materialize, new_scratch_path
from cardsift.sources.tables import read_card_feed


def card_velocity_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each card's payments in the 24 hours up to every payment."""
    return with_velocity(
        materialize(get_card_payments(read_card_feed(spark, data_dir)))
    )


def card_avg_amount_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each card's amounts over the seven days before every payment."""
    return with_avg_spend(
        materialize(get_card_payments(read_card_feed(spark, data_dir), "amount"))
    ).drop("amount")


def card_feature_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's current velocity and average spend as the initial state for online scoring."""
    return build_card_snapshot(
        get_card_payments(read_card_feed(spark, data_dir), "amount")
    )


def amount_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments of more than five times the card's average spend."""
    payments = get_card_payments(
        read_card_feed(spark, data_dir), "amount", "class"
    ).filter(col("amount").isNotNull())
    anomalies = detect_amount_anomalies(materialize(payments))
    return anomalies.select(
        "id", "card_id", "transaction_ts", "amount", AVG_SPEND, "ratio", "class"
    )


def card_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the feed's feature table, quarantining payments with no card ID or timestamp."""
    return prepare_feed(read_card_feed(spark, data_dir), Namespace.temporary(spark))


def published_table_lookups(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2013, 1, 10, 12, tzinfo=UTC),
    end: datetime = datetime(2013, 1, 12, tzinfo=UTC),
    card_id: str = "card_00000007",
    hour: int = 4,
) -> DataFrame:
    """Publish the feed's feature table and union its lookups by time range, card, fraud label and hour."""
    namespace = Namespace.temporary(spark)
    prepare_feed(read_card_feed(spark, data_dir), namespace)
    table = namespace.read(CARD_FEATURE_TABLE)
    lookups = {
        "time": time_range_filter(start, end),
        "card": col("card_id") == card_id,
        "class": col("class") == FRAUD,
        "hour": col("transaction_hour") == hour,
    }
    columns = (
        "id",
        "transaction_ts",
        "card_id",
        "amount",
        "class",
        "transaction_hour",
        VELOCITY,
        AVG_SPEND,
    )
    results = (
        table.filter(condition).select(lit(name).alias("lookup"), *columns)
        for name, condition in lookups.items()
    )
    return reduce(DataFrame.unionByName, results)


def feature_table_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feed's full feature table losslessly to CSV and read it back."""
    exports = ReportFolder(spark, new_scratch_path(spark, "exports"))
    exports.write(
        CARD_FEATURE_TABLE, build_card_features(read_card_feed(spark, data_dir))
    )
    return exports.read(CARD_FEATURE_TABLE, CARD_FEATURE_SCHEMA)
