"""Export the nine reports under fixed file names and read them back for validation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    nullif,
    posexplode,
    when,
)

from cardsift.jobs.reporting import export_reports
from cardsift.modelling.settings import DEFAULT_SETTINGS, ModelSettings
from cardsift.operators.joins import join_lookup
from cardsift.sources.csv_reports import FixedNameReportFiles
from cardsift.sources.scratch import materialize

# The columns that identify a row of each report.
_REPORT_KEY_COLUMNS = {
    "correlation_matrix_long": ("variable_1", "variable_2"),
    "feature_descriptions": ("column",),
    "fraud_summary_by_hour": ("date", "transaction_hour"),
    "fraud_summary_by_day": ("date",),
    "fraud_summary_by_user": ("card_id",),
    "model_performance_summary": ("name",),
    "rf_feature_importances": ("feature",),
    "gbt_feature_importances": ("feature",),
    "kpi_summary": (),
}
_NUMBER_PATTERN = r"^-?\d+(\.\d+)?(E-?\d+)?$"


def deliver_reports(
    features: DataFrame, output_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> FixedNameReportFiles:
    """Run the modelling job and write each report as ``<report>.csv``. Only the per-card report is a folder."""
    files = FixedNameReportFiles(
        features.sparkSession, output_dir, growing=["fraud_summary_by_user"]
    )
    export_reports(features, files, settings)
    return files


def read_report_cells(files: FixedNameReportFiles) -> DataFrame:
    """Return one row per data cell of every report, with its position and either a ``number`` or ``text`` value."""

    def read_report_rows(name: str) -> DataFrame:
        report = files.read_as_text(name)
        key_columns = _REPORT_KEY_COLUMNS[name]
        return report.select(
            lit(f"{name}.csv").alias("path"),
            col("_metadata.file_path").alias("file"),
            monotonically_increasing_id().alias("turn"),
            (concat_ws("|", *key_columns) if key_columns else lit("all")).alias(
                "row_key"
            ),
            map_from_arrays(lit(report.columns), array(*report.columns)).alias("cells"),
        )

    # One task reads each file sequentially, so its row ids (``turn``) are consecutive and only files need ordering.
    rows = materialize(
        reduce(DataFrame.unionByName, map(read_report_rows, _REPORT_KEY_COLUMNS))
    )
    file_stats = rows.groupBy("path", "file").agg(
        count("*").alias("rows"), F.max("turn").alias("last_turn")
    )
    last_row_no = F.sum("rows").over(Window.partitionBy("path").orderBy("file"))
    offsets = file_stats.select("file", (last_row_no - col("last_turn")).alias("shift"))

    cell = nullif("cell", lit(""))
    cells = join_lookup(rows, offsets, "file").select(
        "*", posexplode("cells").alias("place", "column_name", "cell")
    )
    return cells.select(
        "path",
        "row_key",
        "column_name",
        (col("turn") + col("shift")).alias("row_no"),
        (col("place") + 1).alias("column_no"),
        when(cell.rlike(_NUMBER_PATTERN), cell.try_cast("double")).alias("number"),
        when(~cell.rlike(_NUMBER_PATTERN), cell).alias("text"),
    )
