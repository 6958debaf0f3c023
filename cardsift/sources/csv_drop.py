"""Read a drop folder of transaction CSV files, each with a header and 31 positional columns.

A file is either a single file, optionally compressed, or a multipart upload with sequential parts:
``file=<name>/piece=0/...``, ``piece=1/...`` and so on. Large files are read in parallel in both cases.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from cardsift.functions.csv_line import (
    find_first_invalid_column,
    is_valid,
    parse_csv_line,
)
from cardsift.functions.numbers import finite_or_null
from cardsift.schema import VALUE_COLUMNS
from cardsift.session import overridden
from cardsift.sources.files import HadoopPath
from cardsift.sources.scratch import materialize
from cardsift.sources.tables import create_small_dataframe

INVALID_LINE_SCHEMA = "file string, file_name string, line_no long, reason string, bad_column string, line string"

_PIECE_SUFFIX = r"/file=([^/]*)/piece=(\d+)/[^/]+$"

# Estimated cost of opening a file, in bytes parsed. Spark's default is much higher, which would leave the
# large files with only a few tasks when the drop folder also contains many small files.
_PARSING_CONF = {"spark.sql.files.openCostInBytes": "256k"}


def read_lines(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read every line in the drop folder, with its source file ``path`` and input ``split`` offset."""
    raw_lines = reader.text(folder, lineSep="\n", recursiveFileLookup=True)
    return raw_lines.select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split"),
        expr(r"if(endswith(value, '\r'), left(value, length(value) - 1), value)").alias(
            "line"
        ),
    )


def list_hidden_csv_files(spark: SparkSession, folder: str) -> list[str]:
    """List the CSV files that Spark skips because their names start with ``_`` or ``.``."""
    is_csv = re.compile(
        r"\.csv(\.(gz|bz2|deflate|lz4|snappy|zst))?$", re.IGNORECASE
    ).search
    return list(filter(is_csv, HadoopPath(spark, folder).hidden_files()))


def build_hidden_file_errors(spark: SparkSession, files: list[str]) -> DataFrame:
    """Build one ``INVALID_LINE_SCHEMA`` row per hidden file, with the reason ``hidden_name``."""
    errors = (
        (file, file.rpartition("/")[2], None, "hidden_name", None, None)
        for file in files
    )
    return create_small_dataframe(spark, errors, INVALID_LINE_SCHEMA)


def parse_and_validate_lines(lines: DataFrame) -> DataFrame:
    """Parse, validate and number the output of ``read_lines``, skipping each file's header.

    The input is read and parsed once. Each row has ``file`` (the full path), ``file_name`` and ``line_no``.
    Valid rows have the 31 typed values and a null ``reason``. Invalid rows keep the raw ``line`` and have
    the reason ``field_count`` or ``bad_value``; the latter also sets ``bad_column``.
    """
    line, valid = col("line"), col("valid")
    typed = (
        lines.withColumns(
            {"turn": monotonically_increasing_id(), "valid": is_valid(line)}
        )
        .withColumns(
            {"values": when(valid, parse_csv_line(line)), "line": when(~valid, line)}
        )
        .select("path", "split", "turn", "line", "values.*")
        .withColumns(
            {name: finite_or_null(name) for name in VALUE_COLUMNS if name != "class"}
        )
    )
    with overridden(lines.sparkSession, _PARSING_CONF):
        parsed = materialize(typed)
    line_no = col("turn") + col("first_line_no") - col("first_turn")
    is_header = col("opens_file") & (col("turn") == col("first_turn"))
    reason = when(col("bad_column").isNotNull(), "bad_value").when(
        line.isNotNull(), "field_count"
    )
    return (
        parsed.join(materialize(_get_split_offsets(parsed)), ["path", "split"])
        .filter(~is_header)
        .withColumns(
            {
                "line_no": line_no,
                "bad_column": when(line.isNotNull(), find_first_invalid_column(line)),
            }
        )
        .select(
            "file",
            "file_name",
            "line_no",
            *VALUE_COLUMNS,
            reason.alias("reason"),
            "bad_column",
            "line",
        )
    )


def filter_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that passed validation, without the error columns."""
    return parsed.filter(col("line").isNull()).drop("reason", "bad_column", "line")


def get_invalid_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with the failure reason and raw text."""
    return parsed.filter(col("line").isNotNull()).drop(*VALUE_COLUMNS)


def _get_split_offsets(parsed: DataFrame) -> DataFrame:
    """Return the source file and starting line number of each input split.

    Each split is read sequentially by one task, so its lines have consecutive row ids (``turn``).
    """
    part_number = regexp_extract("path", _PIECE_SUFFIX, 2).try_cast("long")
    file_name = _percent_decode(substring_index("file", "/", -1))
    preceding_splits = (
        Window.partitionBy("file")
        .orderBy("piece", "split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        parsed.groupBy("path", "split")
        .agg(count("*").alias("lines"), F.min("turn").alias("first_turn"))
        .withColumns(
            {"file": regexp_replace("path", _PIECE_SUFFIX, "/$1"), "piece": part_number}
        )
        .select(
            "path",
            "split",
            "file",
            when(col("piece").isNull(), file_name)
            .otherwise(_percent_decode(file_name))
            .alias("file_name"),
            "first_turn",
            (coalesce(F.sum("lines").over(preceding_splits), lit(0)) + 1).alias(
                "first_line_no"
            ),
            ((coalesce("piece", lit(0)) == 0) & (col("split") == 0)).alias(
                "opens_file"
            ),
        )
    )


def _percent_decode(name: Column) -> Column:
    """Decode a percent-encoded path segment, preserving ``+`` (form decoding would turn it into a space)."""
    return url_decode(replace(name, lit("+"), lit("%2B")))
