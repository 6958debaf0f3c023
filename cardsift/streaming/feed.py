"""The payment feed as a deduplicated stream."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from cardsift.schema import FEED_COLUMNS, FEED_SCHEMA, schema_of
from cardsift.sources.growing_tables import BatchLog
from cardsift.streaming.job import StreamJob, read_parquet_stream


class FeedJob(StreamJob):
    """Base class for jobs that stream the feed's Parquet files from ``inbox``, reading only ``columns``."""

    columns: tuple[str, ...] = FEED_COLUMNS

    def __init__(self, spark: SparkSession, inbox: str, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.inbox = inbox

    def first_copies(self, condition: Column | None = None) -> DataFrame:
        """Return the payment stream, optionally filtered by ``condition``, deduplicated by ID.

        Spark does no map-side deduplication before shuffling a stream, so duplicates are first reduced within
        each task; otherwise all rows from a retry storm would be shuffled to a single task.

        There is no watermark: the on-disk state keeps every ID, so files may arrive in any order or arbitrarily late.
        """
        feed_df = read_parquet_stream(self.spark, self.inbox, schema_of(self.columns))
        feed_df = feed_df if condition is None else feed_df.filter(condition)
        return deduplicate_within_arrow_batches(feed_df).dropDuplicates(["id"])


def deduplicate_within_arrow_batches(payments_df: DataFrame) -> DataFrame:
    """Keep one row per ID in each Arrow batch, without a shuffle or state. Only the IDs are sent to Python."""

    @arrow_udf("boolean")
    def is_first_in_batch(ids: pa.Array) -> pa.Array:
        is_first = np.zeros(len(ids), bool)
        is_first[np.unique(ids.to_numpy(), return_index=True)[1]] = True
        return pa.array(is_first)

    return payments_df.filter(is_first_in_batch.asNondeterministic()("id"))


class PaymentLedger(FeedJob):
    """Writes each payment from the at-least-once feed to a table exactly once, unchanged."""

    def __init__(self, spark: SparkSession, inbox: str, output_dir: str) -> None:
        super().__init__(spark, inbox, output_dir)
        self.payments = BatchLog(spark, f"{output_dir}/payments", FEED_SCHEMA)

    def stream(self) -> DataFrame:
        return self.first_copies()

    def evaluate(self, batch_df: DataFrame) -> DataFrame:
        """Skip materialization, since the batch is evaluated only once."""
        return batch_df

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.payments.append(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.payments.read()
