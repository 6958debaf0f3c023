"""CSV ingestion and data quality queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cardsift.jobs.loading import load_whole_files, load_with_quarantine
from cardsift.jobs.preparation import prepare_drop
from cardsift.operators.joins import join_lookup
from cardsift.operators.ordering import with_running_totals
from cardsift.operators.quality import profile_columns, audit_loads
from cardsift.sources.catalog import Namespace
from cardsift.sources.replay import restore_csv_drop
from cardsift.sources.tables import read_line_archive, read_raw_transactions


def csv_load_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV drop into the raw table in file order, rejecting any file with a malformed line."""
    return load_whole_files(
        restore_csv_drop(read_line_archive(spark, data_dir)), Namespace.temporary(spark)
    )


def csv_load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid lines from the CSV drop and return the quarantined lines with their rejection reasons."""
    archive = read_line_archive(spark, data_dir)
    quarantine = load_with_quarantine(
        restore_csv_drop(archive), Namespace.temporary(spark)
    )
    # Map the loader's consecutive line numbers back to the archive's, which may have gaps.
    archive_lines = join_lookup(
        archive, quarantine.select("file_name").distinct(), "file_name", "left_semi"
    )
    archive_lines = archive_lines.select("file_name", "line_no", lit(1).alias("place"))
    line_positions = with_running_totals(
        archive_lines, ["file_name"], ["line_no"], {"place": "place"}
    )
    renumbered = quarantine.withColumnRenamed("line_no", "place").join(
        line_positions, ["file_name", "place"]
    )
    return renumbered.select("file_name", "line_no", "reason", "bad_column", "line")


def csv_to_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preparation job end to end, from the CSV drop to the published feature table."""
    return prepare_drop(
        restore_csv_drop(read_line_archive(spark, data_dir)), Namespace.temporary(spark)
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: null, non-finite and distinct counts, range, mean and standard deviation."""
    return profile_columns(read_raw_transactions(spark, data_dir))


def raw_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per load that are duplicated, incomplete, out of range or have conflicting labels."""
    return audit_loads(read_raw_transactions(spark, data_dir))
