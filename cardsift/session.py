"""Spark session helpers and tuning settings."""

from __future__ import annotations

import contextvars
import pickle
import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from typing import TypeVar

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_override_lock = threading.Lock()
_open_overrides: Counter[tuple[SparkSession, str]] = Counter()
_original_settings: dict[tuple[SparkSession, str], str | None] = {}


@dataclass(frozen=True)
class SizeSetting:
    """An integer setting that controls work distribution. Read from the session config, so ``--conf`` can set it."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum rows per task for a single card or other group; see ``task_rows``.
SKEWED_GROUP_ROWS = SizeSetting("spark.cardsift.busyGroupRows", 1_000_000)
# Maximum number of duplicate payment ids to broadcast (16 MB). Above this, the whole feed is shuffled instead.
MAX_DUPLICATE_IDS = SizeSetting("spark.cardsift.repeatedIds", 2_000_000)
# Points on each side of a neighbour search tile, with one task per tile (17 MB at 33 dimensions).
TILE_POINTS = SizeSetting("spark.cardsift.tilePoints", 65_536)
# Maximum input bytes per streaming micro-batch. Any remaining backlog is deferred to later batches.
BATCH_BYTES = SizeSetting("spark.cardsift.batchBytes", 32 << 30)
# Concurrent JDBC connections per table read or write, and target rows per range query.
DATABASE_CONNECTIONS = SizeSetting("spark.cardsift.databaseConnections", 8)
DATABASE_RANGE_ROWS = SizeSetting("spark.cardsift.databaseRangeRows", 1_000_000)


def task_rows(spark: SparkSession, total_rows: int) -> int:
    """Return the row limit per task: roughly the rows per core, with a lower bound to avoid tiny tasks."""
    cores = max(spark.sparkContext.defaultParallelism, 8)
    return min(max(total_rows // cores, 25_000), SKEWED_GROUP_ROWS.of(spark))


def build_session() -> SparkSession:
    """Build a session that persists tables in the Hive metastore. Resources are configured by ``spark-submit``."""
    return (
        SparkSession.builder.appName("cardsift")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .enableHiveSupport()
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the original values on exit.

    Contexts that set the same value may overlap across threads; the last to exit restores the setting.
    """
    with _override_lock:
        for key, value in settings.items():
            if not _open_overrides[spark, key]:
                _original_settings[spark, key] = spark.conf.get(key, None)
            spark.conf.set(key, str(value))
            _open_overrides[spark, key] += 1
    try:
        yield
    finally:
        with _override_lock:
            for key in settings:
                _open_overrides[spark, key] -= 1
                if not _open_overrides[spark, key]:
                    del _open_overrides[spark, key]
                    _restore_conf(spark, key, _original_settings.pop((spark, key)))


def _restore_conf(spark: SparkSession, key: str, value: str | None) -> None:
    if value is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently to make use of idle cores.

    Waits for all steps to finish before raising the first failure, if any.
    """
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [
            pool.submit(contextvars.copy_context().run, inherit_job_group(step))
            for step in steps
        ]
    return [future.result() for future in futures]


class _SelfContainedPickle:
    """Wrapper that unpickles as the wrapped object, even where this package is not installed."""

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_value(spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast a value, which Python workers cache across tasks. The caller must limit its size."""
    return spark.sparkContext.broadcast(_SelfContainedPickle(value))
