"""Base class and shared readers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from cardsift.session import BATCH_BYTES, overridden
from cardsift.sources.parquet import read_folder, write_folder
from cardsift.sources.scratch import new_scratch_path, temporary_scratch

# RocksDB keeps state on disk rather than on the heap; changelog checkpointing uploads only each batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_STATE_PARTITIONS_KEY = "spark.cardsift.statePartitions"


class StreamJob(ABC):
    """Base class for streaming jobs that keep their output tables and checkpoint under ``output_dir``."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark = spark
        self.folder = output_dir

    @abstractmethod
    def stream(self) -> DataFrame:
        """Build the streaming DataFrame to write."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, since Spark may replay the last batch after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or with ``availableNow`` if none is given.

        The number of state partitions is permanently fixed on the first start by ``spark.cardsift.statePartitions``,
        which defaults to one per core.
        """
        num_partitions = self.spark.conf.get(
            _STATE_PARTITIONS_KEY, str(self.spark.sparkContext.defaultParallelism)
        )
        writer = (
            self.stream()
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._handle)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        with overridden(
            self.spark,
            {**_STATE_SETTINGS, "spark.sql.shuffle.partitions": num_partitions},
        ):
            return writer.start()

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start().awaitTermination()

    def evaluate(self, batch_df: DataFrame) -> DataFrame:
        """Materialize a micro-batch in scratch storage, since each re-evaluation would update the state again."""
        path = new_scratch_path(self.spark, "batch")
        write_folder(batch_df, path)
        return read_folder(self.spark, path, batch_df.schema)

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch(self.spark):
            self.store(self.evaluate(batch_df), batch_id)


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a reader that processes every new file, oldest first, in micro-batches of at most ``BATCH_BYTES``.

    ``maxFileAge`` is raised because by default Spark ignores files last modified over a week ago.
    """
    return spark.readStream.options(
        maxFileAge="36500d", maxBytesPerTrigger=BATCH_BYTES.of(spark)
    )


def read_parquet_stream(
    spark: SparkSession, input_dir: str, schema: StructType
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` and its subdirectories."""
    return (
        create_file_stream_reader(spark)
        .schema(schema)
        .parquet(input_dir, recursiveFileLookup=True)
    )
