"""Point-in-time card features as of each payment's arrival, and real-time scoring based on them."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_micros

from cardsift.functions.clock import MICROS_PER_DAY, utc_date
from cardsift.functions.labels import fraud_label
from cardsift.modelling.fraud_model import FraudModel, ModelError
from cardsift.modelling.matrix import select_model_inputs
from cardsift.modelling.registry import ModelRegistry
from cardsift.modelling.settings import DEFAULT_SETTINGS, ModelSettings
from cardsift.modelling.training_set import TrainingSet
from cardsift.operators.cleaning import (
    impute_missing,
    compute_fill_values,
    nullify_non_finite,
    has_card_and_time,
    deduplicate_payments,
)
from cardsift.operators.features import (
    SPEND_LOOKBACK,
    with_card_features_on_arrival,
    with_row_features,
)
from cardsift.schema import FEED_COLUMNS, FEED_SCHEMA, AVG_SPEND, VELOCITY
from cardsift.sources.files import HadoopPath
from cardsift.sources.growing_tables import BatchLog
from cardsift.sources.parquet import get_date_partitions_in_range
from cardsift.sources.scratch import materialize, temporary_scratch
from cardsift.streaming.feed import FeedJob

# Payments that arrive more than this long after their event time are too stale to act on.
MAX_ARRIVAL_DELAY = 7 * MICROS_PER_DAY

_FEATURE_SCHEMA = (
    f"id long, card_id string, transaction_ts timestamp, {VELOCITY} long, {AVG_SPEND} double, "
    "amount double, raw_loaded_at timestamp, date date"
)


def is_actionable() -> Column:
    """Return whether a payment has a card ID and timestamp and arrived within ``MAX_ARRIVAL_DELAY``."""
    return has_card_and_time() & (
        unix_micros("raw_loaded_at") - unix_micros("transaction_ts")
        <= MAX_ARRIVAL_DELAY
    )


def get_actionable_payments(feed_df: DataFrame) -> DataFrame:
    """Return the deduplicated payments from a stored feed that the streaming job would act on."""
    return materialize(deduplicate_payments(feed_df.filter(is_actionable())))


class CardFeatures(FeedJob):
    """Appends each payment's velocity and average spend, computed from the payments that arrived before it.

    Arrival order is by batch, then ``raw_loaded_at``, then ``id``.

    The output table also serves as the card history, and each batch reads only the date partitions in its
    lookback window. State keyed by card would cause skew by putting a hot card's entire week in one task.

    Non-actionable payments are quarantined with all their columns; the rest are projected to ``inputs``.
    """

    inputs = ("id", "card_id", "transaction_ts", "amount", "raw_loaded_at")
    stored_columns = _FEATURE_SCHEMA

    def __init__(self, spark: SparkSession, inbox: str, output_dir: str) -> None:
        super().__init__(spark, inbox, output_dir)
        self.payments = BatchLog(
            spark, f"{output_dir}/payments", self.stored_columns, "date"
        )
        self.set_aside = BatchLog(spark, f"{output_dir}/set_aside", FEED_SCHEMA)

    def stream(self) -> DataFrame:
        return self.first_copies()

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.set_aside.append(batch_id, batch_df.filter(~is_actionable()))
        payments_df = nullify_non_finite(
            batch_df.filter(is_actionable()).select(*self.inputs)
        )
        history_df = self.payments.read_before(
            batch_id,
            get_date_partitions_in_range(
                payments_df, -SPEND_LOOKBACK.oldest // MICROS_PER_DAY, 0
            ),
        )
        features_df = with_card_features_on_arrival(payments_df, history_df).withColumn(
            "date", utc_date()
        )
        self.payments.append(batch_id, self.complete(features_df))

    def complete(self, features_df: DataFrame) -> DataFrame:
        """Hook for subclasses to add columns before the features are written."""
        return features_df

    def result(self) -> DataFrame:
        return self.payments.read().drop("date")


class FraudScoring(CardFeatures):
    """Appends each payment's score, computed with a saved model and the card features as of arrival.

    The model is loaded once. Restarting with a different model raises ``ModelError`` to avoid mixing their scores.
    """

    inputs = FEED_COLUMNS
    stored_columns = f"{_FEATURE_SCHEMA}, label int, score double, prediction int"

    def __init__(
        self, spark: SparkSession, inbox: str, output_dir: str, model_dir: str
    ) -> None:
        super().__init__(spark, inbox, output_dir)
        self.model = ModelRegistry(spark, model_dir).in_service()
        digest = hashlib.sha256(self.model.to_json().encode()).hexdigest()
        digest_path = HadoopPath(spark, output_dir) / "model.sha256"
        if not digest_path.exists():
            digest_path.create_text(digest)
        if digest_path.read_text() != digest:
            raise ModelError(
                f"The stream in {output_dir} was started with another model than {model_dir}."
            )

    def complete(self, features_df: DataFrame) -> DataFrame:
        # The history must store the original amount, not the value imputed for the model.
        inputs_df = _with_remaining_features(
            features_df.withColumn("paid", col("amount")), self.model.medians
        )
        return self.model.score(inputs_df).withColumns(
            {"label": fraud_label(), "amount": col("paid")}
        )


def train_arrival_model(
    payments_df: DataFrame, model_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> None:
    """Train and save a ``FraudScoring`` model on all of ``payments_df``, the output of ``get_actionable_payments``.

    Features are computed as of arrival to avoid training-serving skew.
    """
    with temporary_scratch(payments_df.sparkSession):
        medians = compute_fill_values(payments_df)
        inputs_df = select_model_inputs(
            _with_remaining_features(
                with_card_features_on_arrival(payments_df), medians
            )
        )
        training_set = TrainingSet.build(
            materialize(inputs_df), settings, is_test=lit(False)
        )
        FraudModel.fit(training_set, medians, settings).save(
            payments_df.sparkSession, model_dir
        )


def _with_remaining_features(
    payments_df: DataFrame, medians: Mapping[str, float]
) -> DataFrame:
    """Impute missing values and add row-level features. Undefined log amounts become 0 so every payment is scored."""
    return with_row_features(impute_missing(payments_df, medians)).fillna(
        {"transaction_amount_log": 0.0}
    )
