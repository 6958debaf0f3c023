"""Modelling job that builds the dashboard's nine CSV reports from the feature table."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cardsift.jobs.stages import StageRunner
from cardsift.modelling.classifiers import BOOSTED, FOREST
from cardsift.modelling.experiments import Experiment
from cardsift.modelling.matrix import select_complete_inputs
from cardsift.modelling.settings import DEFAULT_SETTINGS, ModelSettings
from cardsift.modelling.training_set import TrainingSet
from cardsift.operators.correlation import compute_pairwise_correlations
from cardsift.operators.summaries import (
    card_summary,
    daily_summary,
    hourly_summary,
    kpi_report,
)
from cardsift.report_schemas import REPORT_SCHEMAS
from cardsift.schema import CARD_FEATURE_SCHEMA, enforce_schema
from cardsift.session import run_concurrently
from cardsift.sources.catalog import get_column_comments
from cardsift.sources.csv_reports import ReportFolder
from cardsift.sources.scratch import materialize, temporary_scratch

_DATA_REPORTS: Mapping[str, Callable[[DataFrame], DataFrame]] = {
    "correlation_matrix_long": lambda df: compute_pairwise_correlations(df).orderBy(
        "variable_1", "variable_2"
    ),
    "feature_descriptions": lambda df: get_column_comments(df).coalesce(1),
    "fraud_summary_by_hour": lambda df: hourly_summary(df).orderBy(
        "date", "transaction_hour"
    ),
    "fraud_summary_by_day": lambda df: daily_summary(df).orderBy("date"),
    "fraud_summary_by_user": lambda df: card_summary(df).orderBy("card_id"),
}
_PERFORMANCE_REPORT = "model_performance_summary"
_IMPORTANCE_REPORTS = {
    "rf_feature_importances": FOREST,
    "gbt_feature_importances": BOOSTED,
}
_KPI_REPORT = "kpi_summary"

REPORTS = (*_DATA_REPORTS, _PERFORMANCE_REPORT, *_IMPORTANCE_REPORTS, _KPI_REPORT)


def report_on_table(
    spark: SparkSession,
    table_name: str,
    output: str,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run ``export_reports`` on the named feature table in the catalog."""
    return export_reports(spark.table(table_name), output, settings)


def export_reports(
    features_df: DataFrame,
    output: str | ReportFolder,
    settings: ModelSettings = DEFAULT_SETTINGS,
    stage_runner: StageRunner | None = None,
    run_at: datetime | None = None,
) -> DataFrame:
    """Fit and compare the three models, write all ``REPORTS`` to a folder, and return the KPI report.

    Reports that do not depend on a model are written concurrently with training. The KPI report is written
    last and reads the best model from the saved performance report, so the two are always consistent.
    """
    spark = features_df.sparkSession
    features_df = enforce_schema(features_df, CARD_FEATURE_SCHEMA, "the feature table")
    folder = ReportFolder(spark, output) if isinstance(output, str) else output
    stage_runner = stage_runner or StageRunner()

    def export_report(name: str, build_report: Callable[[], DataFrame]) -> None:
        stage_runner.run(
            name,
            lambda: folder.write(name, build_report()),
            partial(folder.is_finished, name),
        )

    def export_data_reports() -> None:
        for name, build_report in _DATA_REPORTS.items():
            export_report(name, partial(build_report, features_df))

    def compare_models() -> None:
        stage_runner.invalidate(_KPI_REPORT)
        _compare_models(features_df, folder, settings)

    def export_model_reports() -> None:
        report_names = (_PERFORMANCE_REPORT, *_IMPORTANCE_REPORTS)
        stage_runner.run(
            "models", compare_models, lambda: all(map(folder.is_finished, report_names))
        )

    with temporary_scratch(spark):
        run_concurrently(spark, export_model_reports, export_data_reports)
    performance_df = folder.read(
        _PERFORMANCE_REPORT, REPORT_SCHEMAS[_PERFORMANCE_REPORT]
    )
    export_report(_KPI_REPORT, partial(kpi_report, features_df, performance_df, run_at))
    return folder.read(_KPI_REPORT, REPORT_SCHEMAS[_KPI_REPORT])


def _compare_models(
    features_df: DataFrame, folder: ReportFolder, settings: ModelSettings
) -> None:
    training_set = TrainingSet.build(
        materialize(select_complete_inputs(features_df)), settings
    )
    experiment = Experiment.run(training_set, settings=settings)
    folder.write(_PERFORMANCE_REPORT, experiment.performance().orderBy("name"))
    for report_name, model in _IMPORTANCE_REPORTS.items():
        folder.write(report_name, experiment.importances(model).coalesce(1))
