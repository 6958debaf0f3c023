"""Streaming reports that are updated incrementally as payments arrive.

In update mode, Spark maintains the running aggregates and emits the full totals of each group a batch changed.
These are upserted, so retries are idempotent. No watermark is set, because a late payment must count towards
its event-time hour no matter how late it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from cardsift.functions.labels import is_fraud
from cardsift.operators.cleaning import nullify_non_finite
from cardsift.operators.risk import HIGH_RISK_RATE
from cardsift.operators.summaries import card_activity, hourly_summary
from cardsift.report_schemas import REPORT_SCHEMAS
from cardsift.sources.growing_tables import VersionedKeyedTable, PartitionUpsertTable
from cardsift.streaming.feed import FeedJob

_PROFILE_SCHEMA = (
    "card_id string, total_transactions long, fraud_transactions long, fraud_rate double, avg_amount double, "
    "max_amount double, last_tx_ts timestamp, last_fraud_ts timestamp, is_high_risk boolean"
)


class HourlyReport(FeedJob):
    """Maintains the hourly fraud summary; each batch rewrites only the affected date partitions."""

    columns = ("id", "transaction_ts", "amount", "class", "raw_loaded_at")
    output_mode = "update"

    def __init__(self, spark: SparkSession, inbox: str, output_dir: str) -> None:
        super().__init__(spark, inbox, output_dir)
        self.report = PartitionUpsertTable(
            spark,
            f"{output_dir}/hours",
            REPORT_SCHEMAS["fraud_summary_by_hour"],
            "date",
        )

    def stream(self) -> DataFrame:
        return hourly_summary(
            nullify_non_finite(self.first_copies(col("transaction_ts").isNotNull()))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.report.upsert(batch_df, ["date", "transaction_hour"])

    def result(self) -> DataFrame:
        return self.report.read()


class CardRiskProfiles(FeedJob):
    """Maintains a risk profile for each card; ``is_high_risk`` flags a fraud rate above ``high_risk_rate``."""

    columns = ("id", "card_id", "transaction_ts", "amount", "class", "raw_loaded_at")
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        output_dir: str,
        high_risk_rate: float = HIGH_RISK_RATE,
    ) -> None:
        super().__init__(spark, inbox, output_dir)
        self.high_risk_rate = high_risk_rate
        self.profiles = VersionedKeyedTable(
            spark, f"{output_dir}/profiles", _PROFILE_SCHEMA, "card_id"
        )

    def stream(self) -> DataFrame:
        payments_df = nullify_non_finite(self.first_copies(col("card_id").isNotNull()))
        last_fraud_ts = F.max(when(is_fraud(), col("transaction_ts"))).alias(
            "last_fraud_ts"
        )
        profiles_df = card_activity(payments_df, last_fraud_ts)
        return profiles_df.withColumn(
            "is_high_risk", col("fraud_rate") > self.high_risk_rate
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.profiles.upsert(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.profiles.read()
