"""Publish results as catalog tables."""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructField, StructType

from cardsift.functions.clock import timestamp_literal, to_epoch_micros, utc_date
from cardsift.schema import COLUMN_DESCRIPTIONS
from cardsift.sources.parquet import parquet_writer
from cardsift.sources.scratch import new_scratch_path
from cardsift.sources.tables import create_small_dataframe

# Partition column of a published feature table. Used only for storage layout, not as a feature.
DATE_PARTITION = "transaction_date"

# Scale the bucket count with the row count to avoid writing many tiny files for small tables.
_ROWS_PER_BUCKET = 30_000_000
_FEWEST_BUCKETS, _MOST_BUCKETS = 2, 4096


@dataclass(frozen=True)
class Namespace:
    """A catalog database, created on first write at ``location`` or, by default, in the warehouse directory."""

    spark: SparkSession
    name: str
    location: str | None = None

    @classmethod
    def temporary(cls, spark: SparkSession) -> Namespace:
        """Return a new namespace in scratch space for temporary results.

        Its files are deleted when the application exits, but a persistent metastore retains the database entry.
        """
        return cls(
            spark, f"cardsift_{uuid.uuid4().hex}", new_scratch_path(spark, "namespace")
        )

    def qualified(self, table: str) -> str:
        return f"{_quoted(self.name)}.{_quoted(table)}"

    def holds(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.qualified(table))

    def publish(self, table: str, df: DataFrame) -> DataFrame:
        """Create or overwrite ``table`` with ``df`` and return the saved table."""
        with parquet_writer(df) as writer:
            self._save(table, writer)
        return self.read(table)

    def publish_features(
        self, table: str, features: DataFrame, row_count: int
    ) -> DataFrame:
        """Publish a feature table with column comments, optimised for lookups by time, class, card and hour.

        The table is partitioned by date and class, and bucketed by card.
        Files are sorted by timestamp, so Parquet statistics allow data skipping for time range and hour filters.
        Rebalancing splits a skewed card bucket across multiple tasks.
        """
        num_buckets = min(
            max(math.ceil(row_count / _ROWS_PER_BUCKET), _FEWEST_BUCKETS), _MOST_BUCKETS
        )
        layout_columns = {
            DATE_PARTITION: utc_date(),
            "_bucket": pmod(F.hash("card_id"), lit(num_buckets)),
        }
        df = with_column_comments(features).withColumns(layout_columns)
        with parquet_writer(
            df.hint("rebalance", DATE_PARTITION, "class", "_bucket").drop("_bucket")
        ) as writer:
            writer.partitionBy(DATE_PARTITION, "class").bucketBy(
                num_buckets, "card_id"
            ).sortBy("transaction_ts")
            self._save(table, writer)
        return self.read(table).select(*features.columns)

    def _save(self, table: str, writer: DataFrameWriter) -> None:
        location_clause = (
            ""
            if self.location is None
            else f" LOCATION {_quote_sql_string(self.location)}"
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quoted(self.name)}{location_clause}"
        )
        # Use an explicit path so files left by an interrupted run are overwritten instead of blocking table creation.
        path = f"{unquote(self.spark.catalog.getDatabase(_quoted(self.name)).locationUri)}/{table}"
        writer.saveAsTable(
            self.qualified(table),
            mode="overwrite",
            path=path,
            partitionOverwriteMode="static",
        )


def time_range_filter(start: datetime, end: datetime) -> Column:
    """Build a [start, end) filter for a published feature table that enables date partition pruning."""
    partition_filter = col(DATE_PARTITION).between(
        start.astimezone(UTC).date(), end.astimezone(UTC).date()
    )
    ts = col("transaction_ts")
    return (
        partition_filter
        & (ts >= timestamp_literal(to_epoch_micros(start)))
        & (ts < timestamp_literal(to_epoch_micros(end)))
    )


def with_column_comments(features: DataFrame) -> DataFrame:
    """Attach the column descriptions to the feature table as comment metadata."""
    comments = {
        name: {"comment": description}
        for name, description in COLUMN_DESCRIPTIONS.items()
    }
    fields = [
        StructField(field.name, field.dataType, metadata=comments.get(field.name))
        for field in features.schema
    ]
    return features.to(StructType(fields))


def get_column_comments(df: DataFrame) -> DataFrame:
    """Return a published table's column comments, one row per commented column."""
    comments = [
        (field.name, field.metadata["comment"])
        for field in df.schema
        if "comment" in field.metadata
    ]
    return create_small_dataframe(
        df.sparkSession, comments, "`column` string, description string"
    )


def _quoted(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
