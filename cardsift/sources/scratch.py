"""Scratch storage for intermediate results, in the shared directory set by ``spark.checkpoint.dir``.

Results that are read more than once are materialized as Parquet rather than cached. They survive executor
loss, downstream steps benefit from column pruning, and the planner has accurate size statistics when
deciding whether to broadcast them.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cardsift.session import is_local, overridden
from cardsift.sources.files import OwnedFolder
from cardsift.sources.parquet import write_folder

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: dict[str, str] = {}
_application_lock = threading.Lock()
_temporary_folder: ContextVar[str | None] = ContextVar(
    "temporary_scratch", default=None
)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. If it is unset, only local sessions fall back to a temp directory."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        temp_dir = OwnedFolder(
            spark, f"{tempfile.gettempdir()}/cardsift-{uuid.uuid4().hex}"
        )
        temp_dir.remove_on_exit()
        sc.setCheckpointDir(str(temp_dir))
        root = sc.getCheckpointDir()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def _get_application_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    with _application_lock:
        if app_id not in _application_folders:
            app_dir = OwnedFolder(
                spark, f"{get_checkpoint_root(spark)}/cardsift-{uuid.uuid4().hex}"
            )
            app_dir.remove_on_exit()
            _application_folders[app_id] = str(app_dir)
        return _application_folders[app_id]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is cleaned up when the enclosing ``temporary_scratch`` or the application exits."""
    return f"{_temporary_folder.get() or _get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit. Results needed afterwards must be written elsewhere."""
    temp_dir = OwnedFolder(spark, new_scratch_path(spark, "step"))
    token = _temporary_folder.set(str(temp_dir))
    try:
        yield
    finally:
        _temporary_folder.reset(token)
        temp_dir.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to scratch storage and read them back, truncating the lineage."""
    path = new_scratch_path(rows.sparkSession, "rows")
    write_folder(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``step``, then clean up its scratch tables and the result's shuffle files.

    Spark would otherwise keep the shuffle files until the JVM runs garbage collection.
    """
    path = new_scratch_path(spark, "rows")
    with temporary_scratch(spark):
        rows = step()
        with overridden(spark, {_SHUFFLE_CLEANUP_KEY: "true"}):
            write_folder(rows, path)
    return spark.read.schema(rows.schema).parquet(path)
