"""Replay stored tables to simulate their original ingestion, for backfills and dry runs.

No rows are added, modified or dropped; only the batching and file format differ.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    percentile_approx,
    pmod,
    unix_micros,
    xxhash64,
)

from cardsift.functions.clock import timestamp_literal
from cardsift.functions.numbers import literal
from cardsift.session import BATCH_BYTES, task_rows
from cardsift.sources.files import HadoopPath
from cardsift.sources.parquet import parquet_writer
from cardsift.sources.scratch import materialize, new_scratch_path

DELIVERY_BATCH_COUNT = 3


class FileReplay:
    """Moves numbered batches of staged files into a stream's input directory, one batch at a time."""

    def __init__(self, staging_dir: HadoopPath, inbox: HadoopPath, count: int) -> None:
        self._waiting = staging_dir
        self._inbox = inbox
        self.count = count
        inbox.make_folder()

    @property
    def inbox(self) -> str:
        return str(self._inbox)

    def deliver(self, batch_index: int) -> None:
        batch_dir = self._waiting / f"instalment={batch_index}"
        if batch_dir.exists():
            batch_dir.move_to(self._inbox / f"instalment-{batch_index}")


def iter_snapshots(
    df: DataFrame, time_col: str = "raw_loaded_at", count: int = DELIVERY_BATCH_COUNT
) -> Iterator[DataFrame]:
    """Yield cumulative point-in-time snapshots of ``df``, ending with the full table."""
    for cutoff in _get_time_boundaries(df, time_col, count):
        yield df.filter(col(time_col) <= cutoff)
    yield df


def assign_batch_by_time(
    df: DataFrame, time_col: str, count: int = DELIVERY_BATCH_COUNT
) -> Column:
    """Return a zero-based batch index that splits ``df`` by time into batches of roughly equal size."""
    return sum(
        (
            (col(time_col) > cutoff).cast("int")
            for cutoff in _get_time_boundaries(df, time_col, count)
        ),
        lit(0),
    )


def create_parquet_replay(
    df: DataFrame, time_col: str, columns: Sequence[str] = ("*",)
) -> FileReplay:
    """Stage ``columns`` as Parquet files for replay in ``time_col`` order, roughly one micro-batch at a time."""
    count = max(
        8
        * len(df.select(*columns).columns)
        * df.count()
        // BATCH_BYTES.of(df.sparkSession),
        DELIVERY_BATCH_COUNT,
    )
    replay, staging_dir = _create_replay(df, count)
    batched_df = df.select(
        *columns, assign_batch_by_time(df, time_col, count).alias("instalment")
    )
    with parquet_writer(batched_df) as writer:
        writer.save(staging_dir, partitionBy="instalment")
    return replay


def create_csv_replay(
    archive_df: DataFrame, count: int = DELIVERY_BATCH_COUNT
) -> FileReplay:
    """Stage a line archive's CSV files for replay in arbitrary order, keeping each file within one batch."""
    replay, staging_dir = _create_replay(archive_df, count)
    batched_df = archive_df.withColumn(
        "instalment", pmod(xxhash64("file_name"), lit(count))
    )
    _write_files(batched_df, staging_dir, "instalment")
    return replay


def restore_csv_drop(archive_df: DataFrame) -> str:
    """Restore a line archive's CSV files to a new scratch directory and return its path."""
    output_dir = new_scratch_path(archive_df.sparkSession, "drop")
    _write_files(archive_df, output_dir)
    return output_dir


def _create_replay(df: DataFrame, count: int) -> tuple[FileReplay, str]:
    base_dir = HadoopPath(
        df.sparkSession, new_scratch_path(df.sparkSession, "deliveries")
    )
    return FileReplay(base_dir / "waiting", base_dir / "inbox", count), str(
        base_dir / "waiting"
    )


def _get_time_boundaries(df: DataFrame, time_col: str, count: int) -> list[Column]:
    percentiles = literal([i / count for i in range(count)])
    (cutoff_micros,) = df.agg(
        percentile_approx(unix_micros(time_col), percentiles, 32 * count)
    ).first()
    return [
        timestamp_literal(cutoff) for cutoff in sorted(set((cutoff_micros or [])[1:]))
    ]


def _write_files(
    archive_df: DataFrame, output_dir: str, *outer_partition_cols: str
) -> None:
    """Write each file in chunks so that large files are split across tasks."""
    headers_df = materialize(
        archive_df.groupBy("file_name").agg(F.min("line_no").alias("header_no"))
    )
    chunk_index = expr(
        f"(line_no - header_no) div {task_rows(archive_df.sparkSession, archive_df.count())}"
    )
    partition_cols = [*outer_partition_cols, "file", "piece"]
    chunked_df = (
        archive_df.join(headers_df, "file_name")
        .withColumns({"file": col("file_name"), "piece": chunk_index})
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "line_no")
    )
    writer = (
        chunked_df.select(*partition_cols, "line")
        .write.partitionBy(*partition_cols)
        .option("maxRecordsPerFile", 0)
    )
    writer.text(output_dir, lineSep="\r\n")
