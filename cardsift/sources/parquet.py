"""Helpers for reading and writing Parquet directories, in full or by partition."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, explode, lit, sequence
from pyspark.sql.types import StructType

from cardsift.functions.clock import utc_date
from cardsift.session import overridden
from cardsift.sources.files import HadoopPath
from cardsift.sources.tables import create_small_dataframe

_DICTIONARY_ENCODING_OPTION = "parquet.enable.dictionary"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@contextmanager
def parquet_writer(df: DataFrame) -> Iterator[DataFrameWriter]:
    """Yield a Parquet writer with encodings tuned for payment data.

    Timestamps are written as microseconds because Spark's default type has no statistics for data skipping. Only
    string and int columns are dictionary encoded; enabling it for the component columns triples the write time.
    """
    encoding_options = {
        f"{_DICTIONARY_ENCODING_OPTION}#{name}": True
        for name, dtype in df.dtypes
        if dtype in ("string", "int")
    }
    with overridden(
        df.sparkSession, {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
    ):
        yield df.write.format("parquet").options(
            **{_DICTIONARY_ENCODING_OPTION: False, **encoding_options}
        )


def write_folder(df: DataFrame, path: str, *, replace: bool = False) -> None:
    """Write ``df`` to a new directory, or overwrite an existing one if ``replace`` is set."""
    with parquet_writer(df) as writer:
        writer.save(path, mode="overwrite" if replace else "errorifexists")


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write ``df`` with dynamic partition overwrite, leaving all other partitions unchanged."""
    with parquet_writer(df) as writer:
        writer.save(
            path,
            mode="overwrite",
            partitionBy=list(partition_by),
            partitionOverwriteMode="dynamic",
        )


def format_partition_value(partition_col: str) -> Column:
    """Format a row's partition value as it appears in the directory name."""
    return coalesce(col(partition_col).cast("string"), lit(_NULL_PARTITION))


def get_partition_values(df: DataFrame, partition_col: str) -> list[str]:
    """Collect the distinct partition values. Assumes a low-cardinality column, such as a date or bucket."""
    return [
        value
        for (value,) in df.select(format_partition_value(partition_col))
        .distinct()
        .collect()
    ]


def filter_by_keys(df: DataFrame, keys_df: DataFrame, join_key: str) -> DataFrame:
    """Semi-join a large table to a materialized table of keys.

    The key range is pushed down to the scan to skip row groups outside it. If ``keys_df`` is small, Spark detects
    this from its file sizes and broadcasts it, which avoids shuffling the large table.
    """
    min_key, max_key = keys_df.agg(F.min(join_key), F.max(join_key)).first()
    return df.filter(col(join_key).between(lit(min_key), lit(max_key))).join(
        keys_df.select(join_key), join_key, "left_semi"
    )


def get_date_partitions_in_range(
    payments_df: DataFrame, start_offset: int, end_offset: int
) -> list[str]:
    """Return the date partitions from ``start_offset`` to ``end_offset`` days after any payment date, inclusive."""
    dates_df = payments_df.select(utc_date().alias("date")).distinct()
    offsets_df = dates_df.withColumn(
        "days", explode(sequence(lit(start_offset), lit(end_offset)))
    )
    return sorted(
        {
            date
            for (date,) in offsets_df.select(
                date_add("date", "days").cast("string")
            ).collect()
        }
    )


def read_folder(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet directory, returning an empty DataFrame if it does not exist yet."""
    if not HadoopPath(spark, path).exists():
        return create_small_dataframe(spark, [], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partition_col: str,
    values: Iterable[str],
) -> DataFrame:
    """Read the given top-level partitions without listing the files in any others."""
    partition_dirs = {f"{partition_col}={value}" for value in values} & set(
        HadoopPath(spark, path).child_names()
    )
    if not partition_dirs:
        return create_small_dataframe(spark, [], schema)
    reader = spark.read.schema(schema).option("basePath", path)
    return reader.parquet(
        *(f"{path}/{dir_name}" for dir_name in sorted(partition_dirs))
    ).select(*schema.names)
