"""Tests that streaming output is unaffected by duplicates in later batches and by batch replays."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from cardsift.schema import (
    FEED_SCHEMA,
    LABEL_UPDATE_SCHEMA,
    SCORE_LOG_SCHEMA,
    AVG_SPEND,
    VELOCITY,
)
from cardsift.session import BATCH_BYTES, overridden
from cardsift.streaming.alerts import NightAlerts
from cardsift.streaming.card_features import CardFeatures
from cardsift.streaming.csv_ingest import CsvIngest
from cardsift.streaming.feed import PaymentLedger
from cardsift.streaming.live_reports import CardRiskProfiles, HourlyReport
from cardsift.streaming.monitoring import ScorerMonitor
from tests.faults import stopping
from tests.rows import (
    DAY,
    HOUR,
    at,
    collect_by_key,
    csv_line,
    deliver,
    label_update,
    logged_score,
    payment,
    write_csv,
)

FIRST_BATCH = [
    payment(1, HOUR, amount=10.0),
    payment(2, 3 * HOUR, amount=20.0, label=1),
    payment(3, None, "b"),
]
SECOND_BATCH = [
    *FIRST_BATCH[1:],
    *[payment(4, HOUR + 60, amount=30.0, arrived=5 * DAY)] * 2,
    payment(5, 3 * HOUR, amount=None, arrived=90 * DAY),
    payment(6, 6 * DAY + 12 * HOUR, amount=100.0),
]


def run_with_failure_before_commit(job):
    """Fail the job after it writes a batch but before Spark commits it, then restart to replay the batch."""
    with stopping(job, "store", afterwards=True):
        job.catch_up()
    job.catch_up()


@pytest.fixture
def fed(spark, tmp_path):
    def run_job(job_class):
        job = job_class(spark, str(tmp_path / "inbox"), str(tmp_path / "store"))
        deliver(tmp_path / "inbox", FIRST_BATCH, FEED_SCHEMA)
        job.catch_up()
        deliver(tmp_path / "inbox", SECOND_BATCH, FEED_SCHEMA)
        run_with_failure_before_commit(job)
        return job

    return run_job


def test_ledger_deduplicates_payments(fed):
    assert set(collect_by_key(fed(PaymentLedger).result(), "id", "amount")) == {
        1,
        2,
        3,
        4,
        5,
        6,
    }


def test_late_payments_are_aggregated_by_event_time_hour(fed):
    stats_by_hour = collect_by_key(
        fed(HourlyReport).result(),
        "transaction_hour",
        "total_transactions",
        "avg_amount",
        "fraud_rate",
    )
    assert stats_by_hour == {1: (2, 20.0, 0.0), 3: (2, 20.0, 0.5), 12: (1, 100.0, 0.0)}


def test_backlog_is_batched_oldest_file_first_without_dropping_late_rows(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    for i, day in enumerate((6, 0, 3)):
        deliver(input_dir, [payment(i, HOUR, arrived=day * DAY)], FEED_SCHEMA)
        os.utime(input_dir / f"{i}.parquet", (at(-i).timestamp(),) * 2)
    job = CardFeatures(spark, str(input_dir), str(tmp_path / "store"))
    with overridden(spark, {BATCH_BYTES.key: 1}):
        job.catch_up()
    assert collect_by_key(job.result(), "id", VELOCITY) == {2: 1, 1: 2, 0: 3}


def test_small_batch_does_not_rewrite_existing_profile_and_outcome_files(
    spark, tmp_path
):
    feed_dir, scores_dir, labels_dir = (
        tmp_path / name for name in ("feed", "scores", "verdicts")
    )
    profiles_job = CardRiskProfiles(spark, str(feed_dir), str(tmp_path / "risk"))
    monitor_job = ScorerMonitor(
        spark, str(scores_dir), str(labels_dir), str(tmp_path / "monitor")
    )

    def ingest_and_list_files(payment_ids):
        deliver(
            feed_dir,
            [payment(i, card=f"card {i % 500}") for i in payment_ids],
            FEED_SCHEMA,
        )
        deliver(
            scores_dir,
            [logged_score(i, "m", 0.9) for i in payment_ids],
            SCORE_LOG_SCHEMA,
        )
        deliver(
            labels_dir,
            [label_update(i, i, 1, day=1) for i in payment_ids],
            LABEL_UPDATE_SCHEMA,
        )
        profiles_job.catch_up()
        monitor_job.catch_up()
        return {
            *tmp_path.glob("risk/profiles/**/*.parquet"),
            *tmp_path.glob("monitor/outcomes/**/*.parquet"),
        }

    before = ingest_and_list_files(range(500))
    after = ingest_and_list_files([500])
    assert (
        before < after
        and sum(pq.read_metadata(file).num_rows for file in after - before) == 2
    )
    assert collect_by_key(
        profiles_job.result().filter("total_transactions > 1"),
        "card_id",
        "total_transactions",
    ) == {"card 0": 2}
    assert collect_by_key(monitor_job.result(), "name", "tp") == {"m": 501}


def test_card_profiles_include_late_and_null_timestamp_payments(fed):
    profiles = collect_by_key(
        fed(CardRiskProfiles).result(),
        "card_id",
        "total_transactions",
        "last_fraud_ts",
        "is_high_risk",
    )
    assert profiles == {"card_a": (5, at(3 * HOUR), True), "b": (1, None, False)}


def test_night_totals_accumulate_in_arrival_order_across_batches(fed):
    alerts = collect_by_key(
        fed(NightAlerts).result(), "id", "night_count", "night_spend"
    )
    assert alerts == {1: (1, 10.0), 2: (2, 30.0), 4: (3, 60.0), 5: (4, 60.0)}


def test_card_features_are_append_only_and_stale_payments_are_quarantined(fed):
    job = fed(CardFeatures)
    features = collect_by_key(job.result(), "id", VELOCITY, AVG_SPEND)
    assert features == {1: (1, 0.0), 2: (2, 10.0), 4: (2, 10.0), 6: (1, 20.0)}
    assert job.set_aside.read().toArrow().sort_by("id").to_pylist() == [
        FIRST_BATCH[2],
        SECOND_BATCH[4],
    ]


def test_csv_files_are_ingested_exactly_once_regardless_of_age(spark, tmp_path, caplog):
    input_dir = tmp_path / "inbox"
    job = CsvIngest(spark, str(input_dir), str(tmp_path / "store"))
    write_csv(input_dir, "b.csv", [csv_line(amount=1), "cut,short", csv_line(amount=1)])
    write_csv(input_dir, "_late.csv", [csv_line()])
    run_with_failure_before_commit(job)
    assert "_late.csv cannot be read" in caplog.text

    query = job.start(every="100 milliseconds")
    try:
        write_csv(tmp_path / "upload", "a.csv", [csv_line(amount=2)])
        os.utime(tmp_path / "upload" / "a.csv", (at(0).timestamp(),) * 2)
        (tmp_path / "upload" / "a.csv").rename(input_dir / "a.csv")
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(job.result().select("file_name", "amount").collect()) == [
        ("a.csv", 2),
        ("b.csv", 1),
        ("b.csv", 1),
    ]
    assert collect_by_key(job.quarantine.read(), "file_name", "line_no", "line") == {
        "b.csv": (3, "cut,short")
    }


def test_label_update_can_arrive_before_its_score_or_supersede_earlier_label(
    spark, tmp_path
):
    scores_dir = tmp_path / "scores"
    labels_dir = tmp_path / "verdicts"
    job = ScorerMonitor(
        spark, str(scores_dir), str(labels_dir), str(tmp_path / "store")
    )
    deliver(
        scores_dir,
        [logged_score(1, "m", 0.9), logged_score(3, "m", 0.9)],
        SCORE_LOG_SCHEMA,
    )
    deliver(
        labels_dir,
        [label_update(1, 1, 1, day=2), label_update(2, 2, 1, day=5)],
        LABEL_UPDATE_SCHEMA,
    )
    job.catch_up()
    assert collect_by_key(job.result(), "name", "tp", "fp", "fn", "tn") == {
        "m": (1, 0, 0, 0)
    }

    deliver(
        scores_dir,
        [logged_score(1, "m", 0.9), logged_score(2, "m", 0.5)],
        SCORE_LOG_SCHEMA,
    )
    deliver(
        labels_dir,
        [label_update(3, 1, 0, day=60), label_update(4, 2, 0, day=4)],
        LABEL_UPDATE_SCHEMA,
    )
    run_with_failure_before_commit(job)
    assert collect_by_key(job.result(), "name", "tp", "fp", "fn", "tn") == {
        "m": (0, 1, 1, 0)
    }
