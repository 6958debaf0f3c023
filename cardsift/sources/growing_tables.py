"""Partitioned Parquet tables with incremental writes that are safe to retry after a failure.

All tables are plain Parquet, readable by any tool, and assume a single writer.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, max_by, raise_error, struct, when
from pyspark.sql.types import LongType, StructField, StructType

from cardsift.sources.files import HadoopPath
from cardsift.sources.parquet import (
    format_partition_value,
    get_partition_values,
    read_folder,
    read_partitions,
    filter_by_keys,
    write_folder,
    write_partitions,
)
from cardsift.sources.tables import to_struct_type


class PartitionUpsertTable:
    """A table updated by overwriting whole partitions; unaffected partitions are neither read nor written.

    Spark's partition overwrite is not atomic, so a failure mid-write can lose data. New data is therefore
    staged first, together with the job's bookmark, and a fully staged change is always rolled forward.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, partition: str
    ) -> None:
        self.spark = spark
        self.path = HadoopPath(spark, path)
        self.schema = to_struct_type(schema)
        self.partition = partition
        self._data = str(self.path / "data")
        self._staged = self.path / "staged"
        self._staged_note = self._staged / "_change.json"
        self._applied_note = self.path / "applied.json"

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table or the given partitions. The result is valid only until the next write."""
        self._finish_staged_change()
        if partitions is None:
            return read_folder(self.spark, self._data, self.schema)
        return read_partitions(
            self.spark, self._data, self.schema, self.partition, partitions
        )

    def bookmark(self) -> dict:
        """Return the job state saved with the last commit, such as its input offset."""
        self._finish_staged_change()
        commit_json = self._applied_note.read_text()
        return json.loads(commit_json)["bookmark"] if commit_json else {}

    def replace_partitions(
        self,
        partitions: Sequence[str],
        rows: DataFrame,
        bookmark: Mapping | None = None,
    ) -> None:
        """Overwrite the partitions present in ``rows`` and update the bookmark in the same commit.

        ``partitions`` lists the partitions the caller has read in full. A row in any other partition would
        overwrite that partition's existing data, so it fails the write before anything is replaced.
        """
        commit = {
            "change": uuid.uuid4().hex,
            "bookmark": {**self.bookmark(), **(bookmark or {})},
        }
        partition_value = format_partition_value(self.partition)
        error_expr = raise_error(
            concat(
                lit("Cannot replace a partition that was not read: "), partition_value
            )
        )
        validated_col = when(
            partition_value.isin(*partitions), col(self.partition)
        ).otherwise(error_expr)
        rebalanced_df = (
            rows.withColumn(self.partition, validated_col)
            .to(self.schema)
            .hint("rebalance", self.partition)
        )
        write_folder(
            rebalanced_df.sortWithinPartitions(self.partition),
            str(self._staged),
            replace=True,
        )
        self._staged_note.create_text(json.dumps(commit))
        self._finish_staged_change()

    def upsert(self, rows: DataFrame, key: Sequence[str]) -> None:
        """Upsert ``rows`` by ``key``. A key must never move between partitions.

        ``rows`` is evaluated three times, so it should be materialized.
        """
        if partitions := get_partition_values(rows, self.partition):
            unchanged_df = self.read(partitions).join(
                rows.select(*key), list(key), "left_anti"
            )
            self.replace_partitions(
                partitions, unchanged_df.unionByName(rows.select(*self.schema.names))
            )

    def _finish_staged_change(self) -> None:
        commit_json = self._staged_note.read_text()
        if commit_json is not None and commit_json != self._applied_note.read_text():
            staged_df = read_folder(self.spark, str(self._staged), self.schema)
            write_partitions(staged_df, self._data, [self.partition])
            self._applied_note.write_text(commit_json)


class BatchLog:
    """An append-only table partitioned by micro-batch ID, so a retried batch overwrites only its own output."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = to_struct_type(schema)
        self.partition = partition
        self._stored_schema = StructType(
            [*self.schema, StructField("batch", LongType())]
        )

    def append(self, batch_id: int, rows: DataFrame) -> None:
        rows = rows.to(self.schema).withColumn("batch", lit(batch_id))
        if self.partition is None:
            write_partitions(rows, self.path, ["batch"])
        else:
            write_partitions(
                rows.hint("rebalance", self.partition),
                self.path,
                [self.partition, "batch"],
            )

    def read(self) -> DataFrame:
        return read_folder(self.spark, self.path, self._stored_schema).drop("batch")

    def read_before(self, batch_id: int, partitions: Iterable[str]) -> DataFrame:
        """Read the given partitions as they were before ``batch_id``, ignoring output from its failed attempts."""
        return (
            self._read_partitions(partitions)
            .filter(col("batch") < batch_id)
            .drop("batch")
        )

    def read_batches(
        self, batch_ids: Iterable[int], partitions: Iterable[str]
    ) -> DataFrame:
        """Read the rows that the given batches appended to the given partitions."""
        return (
            self._read_partitions(partitions)
            .filter(col("batch").isin(*batch_ids))
            .drop("batch")
        )

    def _read_partitions(self, partitions: Iterable[str]) -> DataFrame:
        return read_partitions(
            self.spark, self.path, self._stored_schema, self.partition, partitions
        )


class VersionedKeyedTable:
    """A merge-on-read table with one row per key, where each micro-batch writes only the changed rows.

    Each row stores its batch ID as ``version``, and reads return the latest. Every ``fold_every`` batches, the
    change log is compacted into a new snapshot if it has at least as many rows as the current one. Two snapshot
    directories alternate and only compacted log directories are reused, so a failure never corrupts live data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        key: str,
        fold_every: int = 16,
    ) -> None:
        self._spark = spark
        self._path = HadoopPath(spark, path)
        self._key = key
        self._fold_every = fold_every
        self._changes = BatchLog(spark, f"{path}/changes", f"{columns}, version long")

    def upsert(self, batch_id: int, rows: DataFrame) -> None:
        """Upsert a batch with one row per key. Batches must arrive in order, and only the last may be retried."""
        num_compactions, log_start_batch = self._last_fold()
        if (
            batch_id > log_start_batch
            and (batch_id - log_start_batch) % self._fold_every == 0
        ):
            snapshot_df, changes_df = self._layers(batch_id)
            if changes_df.count() >= snapshot_df.count():
                latest_df = self._latest(snapshot_df.unionByName(changes_df)).orderBy(
                    self._key
                )
                write_folder(
                    latest_df, self._snapshot(num_compactions + 1), replace=True
                )
                (self._path / "folds" / f"{batch_id:019d}").create_text("")
                log_start_batch = batch_id
        self._changes.append(
            batch_id - log_start_batch, rows.withColumn("version", lit(batch_id))
        )

    def read(self) -> DataFrame:
        return self._latest(DataFrame.unionByName(*self._layers())).drop("version")

    def read_before(self, batch_id: int, keys_df: DataFrame) -> DataFrame:
        """Return the latest row before ``batch_id`` for each key in ``keys_df``, which should be materialized."""
        versions_df = filter_by_keys(
            DataFrame.unionByName(*self._layers(batch_id)), keys_df, self._key
        )
        return self._latest(versions_df).drop("version")

    def _last_fold(self) -> tuple[int, int]:
        """Return the number of compactions so far and the ID of the first uncompacted batch."""
        compaction_batch_ids = [
            int(name) for name in (self._path / "folds").child_names() if name.isdigit()
        ]
        return len(compaction_batch_ids), max(compaction_batch_ids, default=0)

    def _snapshot(self, num_compactions: int) -> str:
        return str(self._path / f"snapshot-{num_compactions % 2}")

    def _layers(self, before_batch_id: int = 2**63 - 1) -> tuple[DataFrame, DataFrame]:
        num_compactions, log_start_batch = self._last_fold()
        changes_df = self._changes.read().filter(
            col("version").between(log_start_batch, before_batch_id - 1)
        )
        return (
            read_folder(
                self._spark, self._snapshot(num_compactions), self._changes.schema
            ),
            changes_df,
        )

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        return (
            versions_df.groupBy(self._key)
            .agg(max_by(struct("*"), "version").alias("row"))
            .select("row.*")
        )
