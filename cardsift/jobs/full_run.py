"""Resumable end-to-end pipeline from CSV files to the nine reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, lit, xxhash64

from cardsift.jobs.preparation import FEATURE_TABLE, prepare_drop
from cardsift.jobs.reporting import REPORTS, export_reports
from cardsift.jobs.stages import ResumableStageRunner
from cardsift.modelling.settings import DEFAULT_SETTINGS, ModelSettings
from cardsift.sources.catalog import Namespace
from cardsift.sources.csv_drop import list_hidden_csv_files
from cardsift.sources.csv_reports import ReportFolder


def run_pipeline(
    input_dir: str,
    namespace: Namespace,
    output_dir: str,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the feature table for a CSV drop, export its reports, and return the report inventory.

    Stages already completed for the same files and settings are skipped. Any change to the files triggers
    a full rerun.
    """
    reports = ReportFolder(namespace.spark, output_dir)
    stage_runner = ResumableStageRunner(
        reports.path / "_stages", _fingerprint(input_dir, namespace, settings)
    )
    stage_runner.run(
        "feature_table",
        lambda: prepare_drop(input_dir, namespace),
        lambda: namespace.holds(FEATURE_TABLE),
    )
    export_reports(namespace.read(FEATURE_TABLE), output_dir, settings, stage_runner)
    return build_report_inventory(reports)


def build_report_inventory(reports: ReportFolder) -> DataFrame:
    """Read the report files and return one row per report with its header, row count and transaction totals."""

    def summarize_report(name: str) -> DataFrame:
        report = reports.read_as_text(name)
        sums = [
            F.sum(
                (col(column) if column in report.columns else lit(None)).cast("long")
            ).alias(column)
            for column in ("total_transactions", "fraud_transactions")
        ]
        header = lit(",".join(report.columns)).alias("header")
        return report.agg(
            lit(name).alias("report"), header, count("*").alias("row_count"), *sums
        )

    return reduce(DataFrame.unionByName, map(summarize_report, REPORTS))


def _fingerprint(input_dir: str, namespace: Namespace, settings: ModelSettings) -> str:
    """Return a fingerprint that changes when an input file is added, removed or rewritten. No file is opened."""
    files = (
        namespace.spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(input_dir)
    )
    file_count, digest = files.agg(
        count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()
    hidden_files = list_hidden_csv_files(namespace.spark, input_dir)
    return f"{file_count} files with digest {digest}, hiding {hidden_files}, into {namespace.name} with {settings}"
