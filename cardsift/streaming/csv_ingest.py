"""Streaming ingestion of transaction CSV files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from cardsift.schema import VALUE_COLUMNS, schema_of
from cardsift.sources.csv_drop import (
    INVALID_LINE_SCHEMA,
    list_hidden_csv_files,
    get_invalid_lines,
    parse_and_validate_lines,
    read_lines,
    filter_valid_lines,
)
from cardsift.sources.growing_tables import BatchLog
from cardsift.streaming.job import StreamJob, create_file_stream_reader

_log = logging.getLogger(__name__)


class CsvIngest(StreamJob):
    """Appends the valid lines of each new CSV file to the raw table and quarantines the invalid ones.

    Hidden files are logged at startup and after every batch, and are ingested once they are renamed.
    """

    def __init__(self, spark: SparkSession, inbox: str, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.inbox = inbox
        self.rows = BatchLog(
            spark, f"{output_dir}/rows", schema_of(("file_name", *VALUE_COLUMNS))
        )
        self.quarantine = BatchLog(
            spark, f"{output_dir}/quarantine", INVALID_LINE_SCHEMA
        )

    def stream(self) -> DataFrame:
        self._report_hidden_files()
        return read_lines(create_file_stream_reader(self.spark), self.inbox)

    def evaluate(self, batch_df: DataFrame) -> DataFrame:
        return parse_and_validate_lines(batch_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.rows.append(batch_id, filter_valid_lines(batch_df))
        self.quarantine.append(batch_id, get_invalid_lines(batch_df))
        self._report_hidden_files()

    def result(self) -> DataFrame:
        return self.rows.read()

    def _report_hidden_files(self) -> None:
        for file_path in list_hidden_csv_files(self.spark, self.inbox):
            _log.warning("%s cannot be read until it is renamed.", file_path)
