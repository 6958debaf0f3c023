"""Queries that replay tables through the streaming jobs in batches, restarting each job between batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsift.modelling.settings import DEFAULT_SETTINGS, ModelSettings
from cardsift.modelling.splitting import build_temporal_test_filter
from cardsift.schema import AVG_SPEND, VELOCITY
from cardsift.session import BATCH_BYTES, overridden
from cardsift.sources.replay import FileReplay, create_csv_replay, create_parquet_replay
from cardsift.sources.scratch import new_scratch_path
from cardsift.sources.tables import (
    read_card_feed,
    label_updates,
    read_line_archive,
    read_score_log,
)
from cardsift.streaming.alerts import NightAlerts
from cardsift.streaming.card_features import (
    CardFeatures,
    FraudScoring,
    get_actionable_payments,
    train_arrival_model,
)
from cardsift.streaming.csv_ingest import CsvIngest
from cardsift.streaming.feed import FeedJob, PaymentLedger
from cardsift.streaming.job import StreamJob
from cardsift.streaming.live_reports import CardRiskProfiles, HourlyReport
from cardsift.streaming.monitoring import ScorerMonitor


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch a directory for new CSV files, and append each valid line to the raw table exactly once."""
    replay = create_csv_replay(read_line_archive(spark, data_dir))
    return _replay(
        CsvIngest(spark, replay.inbox, new_scratch_path(spark, "stream")), replay
    )


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the at-least-once feed into a table with exactly one row per payment."""
    return _replay_feed(read_card_feed(spark, data_dir), PaymentLedger)


def stream_hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuously update the hourly fraud report, dropping duplicates and including late-arriving payments."""
    return _replay_feed(read_card_feed(spark, data_dir), HourlyReport)


def stream_card_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuously update each card's risk profile."""
    return _replay_feed(read_card_feed(spark, data_dir), CardRiskProfiles)


def stream_night_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each night-time payment, with the card's running count and spend for that night."""
    return _replay_feed(read_card_feed(spark, data_dir), NightAlerts)


def stream_card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time card features for each payment as of its arrival."""
    features = _replay_feed(read_card_feed(spark, data_dir), CardFeatures)
    return features.select("id", "card_id", "transaction_ts", VELOCITY, AVG_SPEND)


def stream_fraud_scoring(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score payments on arrival using a model trained on the earliest arrivals (75% by default)."""
    feed = read_card_feed(spark, data_dir)
    model_dir = new_scratch_path(spark, "model")
    payments = get_actionable_payments(feed)
    is_test = build_temporal_test_filter(payments, "raw_loaded_at", settings.test_share)
    train_arrival_model(payments.filter(~is_test), model_dir, settings)
    scores = _replay_feed(feed, FraudScoring, model_dir)
    return scores.select(
        "id",
        VELOCITY,
        AVG_SPEND,
        is_test.alias("is_test"),
        "label",
        "score",
        "prediction",
    )


def stream_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor model performance by joining streamed scores with label updates that arrive days later."""
    score_replay = create_parquet_replay(read_score_log(spark, data_dir), "scored_at")
    label_replay = create_parquet_replay(label_updates(spark, data_dir), "reported_at")
    monitor = ScorerMonitor(
        spark, score_replay.inbox, label_replay.inbox, new_scratch_path(spark, "stream")
    )
    return _replay(monitor, score_replay, label_replay)


def _replay_feed(
    feed: DataFrame, job_class: type[FeedJob], *job_args: str
) -> DataFrame:
    spark = feed.sparkSession
    replay = create_parquet_replay(feed, "raw_loaded_at", job_class.columns)
    # Files within a delivery batch are unordered, so they must be processed in the same micro-batch.
    with overridden(spark, {BATCH_BYTES.key: 2**62}):
        return _replay(
            job_class(
                spark, replay.inbox, new_scratch_path(spark, "stream"), *job_args
            ),
            replay,
        )


def _replay(job: StreamJob, *replays: FileReplay) -> DataFrame:
    for batch_index in range(max(replay.count for replay in replays)):
        for replay in replays:
            replay.deliver(batch_index)
        job.catch_up()
    return job.result()
