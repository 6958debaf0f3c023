"""Queries that run the incremental jobs over successive snapshots of their source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsift.jobs.incremental import (
    CardFeatureUpkeep,
    DailyReport,
    IncrementalJob,
    LabelStore,
    RawTableMerge,
)
from cardsift.operators.cleaning import deduplicate_payments
from cardsift.operators.verdicts import daily_restatement
from cardsift.sources.replay import (
    DELIVERY_BATCH_COUNT,
    assign_batch_by_time,
    iter_snapshots,
)
from cardsift.sources.scratch import new_scratch_path
from cardsift.sources.tables import read_card_feed, label_updates, read_raw_transactions


def raw_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge loads into a deduplicated raw table."""
    return _replay(
        RawTableMerge(spark, new_scratch_path(spark, "raw")),
        read_raw_transactions(spark, data_dir),
    )


def daily_summary_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily fraud report, recomputing only the dates affected by new payments."""
    return _replay(
        DailyReport(spark, new_scratch_path(spark, "daily")),
        read_card_feed(spark, data_dir),
    )


def card_features_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update stored card features, recomputing rows whose windows include a late-arriving payment."""
    return _replay(
        CardFeatureUpkeep(spark, new_scratch_path(spark, "features")),
        read_card_feed(spark, data_dir),
    )


def label_updates_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the payments, then merge late-arriving label updates in batches."""
    store = LabelStore(spark, new_scratch_path(spark, "labels"))
    store.run(read_card_feed(spark, data_dir))
    updates = label_updates(spark, data_dir)
    batch_col = assign_batch_by_time(updates, "reported_at")
    for batch_index in range(DELIVERY_BATCH_COUNT):
        store.merge_verdicts(updates.filter(batch_col == batch_index))
    return store.result()


def daily_fraud_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily fraud counts and rates before and after applying label updates."""
    payments = deduplicate_payments(
        read_card_feed(spark, data_dir), "transaction_ts", "class"
    )
    return daily_restatement(payments, label_updates(spark, data_dir))


def _replay(job: IncrementalJob, source: DataFrame) -> DataFrame:
    for snapshot in iter_snapshots(source):
        job.run(snapshot)
    return job.result()
