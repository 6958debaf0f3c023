"""Helpers for collecting Spark stage metrics and generating random data for performance tests."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from cardsift.modelling.arrays import to_lists
from cardsift.modelling.matrix import to_training_examples
from cardsift.schema import COMPONENTS
from cardsift.sources.scratch import materialize


class RandomExamples(NamedTuple):
    rows: DataFrame
    vectors: np.ndarray
    labels: np.ndarray

    @property
    def draws(self) -> np.ndarray:
        return (
            to_training_examples(self.rows.orderBy("id")).toArrow()["draw"].to_numpy()
        )


def make_random_examples(spark: SparkSession, num_rows: int) -> RandomExamples:
    """Materialize synthetic examples with 33 features, of which the first three are informative."""
    rng = np.random.default_rng(num_rows)
    vectors = rng.normal(size=(num_rows, 33))
    labels = (vectors[:, :3].sum(axis=1) + rng.normal(size=num_rows) > 1).astype(
        np.int32
    )
    features = to_lists(vectors.ravel(), np.full(num_rows, 33))
    df = spark.createDataFrame(
        pa.table({"id": np.arange(num_rows), "label": labels, "features": features})
    )
    return RandomExamples(materialize(df), vectors, labels)


def make_random_feed(spark: SparkSession, num_rows: int) -> DataFrame:
    """Materialize a synthetic feed with one transaction per minute, spread across 100 cards."""
    transactions_df = spark.range(0, num_rows, numPartitions=2).selectExpr(
        "id",
        "concat('card_', id % 100) AS card_id",
        "timestamp_seconds(60 * id) AS transaction_ts",
        *(f"randn({100 * seed}) AS {name}" for seed, name in enumerate(COMPONENTS)),
        "id % 997 / 4 AS amount",
        "int(id % 70 = 0) AS class",
    )
    return materialize(transactions_df)


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list[JavaObject]]:
    """Yield a list that is populated on exit with the metrics of every stage run inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    tracked_ids = (stage_id for stage_id in stage_ids if tracker.getStageInfo(stage_id))
    stages += map(sc._jsc.sc().statusStore().lastStageAttempt, tracked_ids)


def sum_shuffle_write_bytes(stages: Sequence[JavaObject]) -> int:
    assert stages
    return sum(stage.shuffleWriteBytes() for stage in stages)
