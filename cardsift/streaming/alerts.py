"""Alerts on night-time payments, used to trigger stricter limits or two-factor authentication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from cardsift.functions.clock import is_night, utc_date, utc_hour
from cardsift.functions.money import (
    AMOUNT_PARTS,
    split_amount,
    sum_amount_parts,
    total_amount,
)
from cardsift.operators.cleaning import nullify_non_finite
from cardsift.operators.features import ARRIVAL_ORDER
from cardsift.operators.ordering import with_running_totals
from cardsift.sources.growing_tables import BatchLog
from cardsift.sources.parquet import get_partition_values
from cardsift.sources.scratch import materialize
from cardsift.streaming.feed import FeedJob

_ALERT_SCHEMA = (
    "id long, card_id string, transaction_ts timestamp, amount double, night_count long, night_spend double, "
    "date date"
)
_CARD_NIGHT_KEY = ["card_id", "date"]


class NightAlerts(FeedJob):
    """Emits one alert per night-time payment, with the card's running count and spend that night in arrival order.

    Totals carry over between batches through the stored alerts rather than state keyed by card. This avoids
    skew, since even a hot card's payments are distributed across tasks.
    """

    columns = ("id", "card_id", "transaction_ts", "amount", "raw_loaded_at")

    def __init__(self, spark: SparkSession, inbox: str, output_dir: str) -> None:
        super().__init__(spark, inbox, output_dir)
        self.alerts = BatchLog(spark, f"{output_dir}/alerts", _ALERT_SCHEMA, "date")

    def stream(self) -> DataFrame:
        night_payments_df = self.first_copies(
            col("card_id").isNotNull() & is_night(utc_hour())
        )
        return nullify_non_finite(night_payments_df).withColumn("date", utc_date())

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        prior_totals_df = (
            self.alerts.read_before(batch_id, get_partition_values(batch_df, "date"))
            .withColumns(split_amount())
            .groupBy(*_CARD_NIGHT_KEY)
            .agg(count("*").alias("night_count"), *sum_amount_parts())
            .join(
                batch_df.select(*_CARD_NIGHT_KEY).distinct(),
                _CARD_NIGHT_KEY,
                "left_semi",
            )
        )
        # Prior totals have a null arrival time, so they sort first and seed the running totals.
        payments_df = batch_df.withColumns({"night_count": lit(1), **split_amount()})
        combined_df = payments_df.unionByName(
            materialize(prior_totals_df), allowMissingColumns=True
        )
        total_cols = {name: name for name in ("night_count", *AMOUNT_PARTS)}
        alerts_df = with_running_totals(
            combined_df, _CARD_NIGHT_KEY, ARRIVAL_ORDER, total_cols
        ).filter(col("id").isNotNull())
        self.alerts.append(
            batch_id, alerts_df.withColumn("night_spend", total_amount())
        )

    def result(self) -> DataFrame:
        return self.alerts.read().drop("date")
