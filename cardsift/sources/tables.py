"""Readers for the five input tables, each stored as ``<name>.parquet`` in a single data directory."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardsift.schema import (
    FEED_SCHEMA,
    LABEL_UPDATE_SCHEMA,
    LINE_ARCHIVE_SCHEMA,
    RAW_SCHEMA,
    SCORE_LOG_SCHEMA,
    enforce_schema,
)


def _read(
    spark: SparkSession, data_dir: str, table_name: str, schema: StructType
) -> DataFrame:
    return enforce_schema(
        spark.read.parquet(f"{data_dir}/{table_name}.parquet"),
        schema,
        f"table {table_name}",
    )


def read_raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw payments from the nightly loads, which have no card number."""
    return _read(spark, data_dir, "transactions_raw", RAW_SCHEMA)


def read_line_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived CSV files, stored as one row per line."""
    return _read(spark, data_dir, "csv_lines", LINE_ARCHIVE_SCHEMA)


def read_card_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the card payment feed. Delivery is at-least-once: rows with the same ID are exact duplicates."""
    return _read(spark, data_dir, "card_transactions", FEED_SCHEMA)


def read_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scores that production models assigned to payments in the feed."""
    return _read(spark, data_dir, "model_scores", SCORE_LOG_SCHEMA)


def label_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the late-arriving label updates for payments in the feed."""
    return _read(spark, data_dir, "label_updates", LABEL_UPDATE_SCHEMA)


def to_struct_type(schema: StructType | str) -> StructType:
    """Return ``schema`` as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as one per feature. Uses Arrow to avoid starting a Python worker."""
    struct_type = to_struct_type(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, schema=to_arrow_schema(struct_type)), struct_type
    )
