"""Load a directory of CSV files into the typed raw table."""

from __future__ import annotations

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from cardsift.functions.clock import timestamp_literal, to_epoch_micros
from cardsift.operators.ordering import with_running_totals
from cardsift.schema import RAW_SCHEMA
from cardsift.sources.catalog import Namespace
from cardsift.sources.csv_drop import (
    list_hidden_csv_files,
    build_hidden_file_errors,
    get_invalid_lines,
    parse_and_validate_lines,
    read_lines,
    filter_valid_lines,
)
from cardsift.sources.scratch import materialize, temporary_scratch

RAW_TABLE = "transactions_raw"
REJECTED_FILES_TABLE = "refused_files"
QUARANTINE_TABLE = "quarantined_lines"

_log = logging.getLogger(__name__)


def load_whole_files(
    input_dir: str, namespace: Namespace, loaded_at: datetime | None = None
) -> DataFrame:
    """Overwrite the raw table with the rows of all fully valid files in ``input_dir``, and return it.

    Row ids are consecutive from 1, ordered by file name and then line number.
    """
    with temporary_scratch(namespace.spark):
        return namespace.publish(
            RAW_TABLE, load_valid_rows(input_dir, namespace, loaded_at)
        )


def load_valid_rows(
    input_dir: str, namespace: Namespace, loaded_at: datetime | None = None
) -> DataFrame:
    """Return the raw rows of fully valid files.

    Every other file is published to the rejected files table with its first invalid line or its file name error.
    """
    validated_df = parse_and_validate_lines(read_lines(namespace.spark.read, input_dir))
    files_df = _summarize_files(validated_df)
    rejected_df = files_df.filter(col("fault").isNotNull()).select(
        "file", "file_name", "fault.*"
    )
    if rejected_count := namespace.publish(
        REJECTED_FILES_TABLE, _with_hidden_files(rejected_df, input_dir)
    ).count():
        _log.warning(
            "Refused %d file(s); see %s.%s.",
            rejected_count,
            namespace.name,
            REJECTED_FILES_TABLE,
        )
    return _build_raw_rows(
        validated_df, files_df.filter(col("fault").isNull()), loaded_at
    )


def load_with_quarantine(
    input_dir: str, namespace: Namespace, loaded_at: datetime | None = None
) -> DataFrame:
    """Overwrite the raw table with every valid line in ``input_dir``; quarantine and return the invalid lines.

    An invalid line leaves a gap in the ids, which it can fill once it has been corrected.
    """
    with temporary_scratch(namespace.spark):
        validated_df = parse_and_validate_lines(
            read_lines(namespace.spark.read, input_dir)
        )
        namespace.publish(
            RAW_TABLE,
            _build_raw_rows(validated_df, _summarize_files(validated_df), loaded_at),
        )
        return namespace.publish(
            QUARANTINE_TABLE,
            _with_hidden_files(get_invalid_lines(validated_df), input_dir),
        )


def _with_hidden_files(errors_df: DataFrame, input_dir: str) -> DataFrame:
    if hidden_files := list_hidden_csv_files(errors_df.sparkSession, input_dir):
        _log.warning(
            "%d file(s), such as %s, cannot be read until they are renamed.",
            len(hidden_files),
            hidden_files[0],
        )
        return errors_df.unionByName(
            build_hidden_file_errors(errors_df.sparkSession, hidden_files)
        )
    return errors_df


def _summarize_files(validated_df: DataFrame) -> DataFrame:
    """Return one row per file with its line count (``lines``) and first validation error (``fault``), if any."""
    error = when(
        col("line").isNotNull(), struct("line_no", "reason", "bad_column", "line")
    )
    by_file = validated_df.groupBy("file", "file_name")
    return materialize(
        by_file.agg(count("*").alias("lines"), F.min(error).alias("fault"))
    )


def _build_raw_rows(
    validated_df: DataFrame, files_df: DataFrame, loaded_at: datetime | None
) -> DataFrame:
    """Add an id and load timestamp to the valid lines of the given files.

    Ids are derived from per-file offsets, so only the files need sorting, not the lines.
    """
    files_df = files_df.select("file", "file_name", "lines")
    totals_df = with_running_totals(
        files_df, [], ["file_name", "file"], {"last_id": "lines"}
    )
    offsets_df = totals_df.select(
        "file", (col("last_id") - col("lines")).alias("ids_before")
    )
    audit_cols = {
        "id": col("ids_before") + col("line_no") - 1,
        "raw_loaded_at": timestamp_literal(
            to_epoch_micros(loaded_at or datetime.now(UTC))
        ),
    }
    return (
        filter_valid_lines(validated_df)
        .join(offsets_df, "file")
        .withColumns(audit_cols)
        .select(*RAW_SCHEMA.names)
    )
