"""CSV reports for dashboards and external tools: one folder per report, with a header in every file.

Reports round-trip losslessly, preserving full double precision, timestamp microseconds and time zone,
the distinction between nulls and empty strings, and special characters in strings.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardsift.sources.files import HadoopPath
from cardsift.sources.scratch import new_scratch_path, temporary_scratch

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# Limit file size because multiline CSV is not splittable: each file is read by a single task.
_ROWS_PER_FILE = 500_000


class ReportError(RuntimeError):
    """Raised when a report is missing, is incomplete or has unexpected columns."""


class ReportFolder:
    """Reads and writes CSV reports under a root folder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = HadoopPath(spark, path)

    def location(self, name: str) -> HadoopPath:
        return self.path / name

    def write(self, name: str, report: DataFrame) -> None:
        """Overwrite the named report. Reading its part files in name order preserves the row order."""
        writer = report.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE)
        writer.csv(str(self.location(name)), mode="overwrite")

    def is_finished(self, name: str) -> bool:
        """Return whether the report is complete. Spark writes ``_SUCCESS`` only after the last part file."""
        return (self.location(name) / "_SUCCESS").exists()

    def read_as_text(self, name: str) -> DataFrame:
        """Read the report with all columns as strings, taking column names from the header."""
        return self._read(name, None)

    def read(self, name: str, schema: StructType | str) -> DataFrame:
        """Read the report with an explicit schema, which every file's header must match."""
        report = self._read(name, schema)
        header = self.read_as_text(name).columns
        if header != report.columns:
            raise ReportError(
                f"Report {name} has the header {header}, not {report.columns}."
            )
        return report

    def _read(self, name: str, schema: StructType | str | None) -> DataFrame:
        if not self.is_finished(name):
            raise ReportError(
                f"Report {name} is missing from {self.path}, or was never finished."
            )
        # Use a unique nullValue sentinel so unquoted empty fields read as null and quoted ones as empty strings.
        options = {
            "multiLine": True,
            "enforceSchema": False,
            "nullValue": uuid.uuid4().hex,
        }
        return self.spark.read.options(**_CSV_OPTIONS, **options).csv(
            str(self.location(name)), schema
        )


class FixedNameReportFiles(ReportFolder):
    """Stores each report as ``<report>.csv`` to give dashboards a stable path.

    Each report is a single file, replaced atomically. Reports listed in ``growing`` are too large for that and are
    written as a folder of part files, to be read in name order. Other files in the root folder are left untouched.
    """

    def __init__(
        self, spark: SparkSession, path: str, growing: Collection[str] = ()
    ) -> None:
        super().__init__(spark, path)
        self._growing = growing

    def location(self, name: str) -> HadoopPath:
        return self.path / f"{name}.csv"

    def write(self, name: str, report: DataFrame) -> None:
        if name in self._growing:
            super().write(name, report)
            return
        with temporary_scratch(self.spark):
            staging = ReportFolder(self.spark, new_scratch_path(self.spark, "report"))
            staging.write(name, report)
            parts_dir = staging.location(name)
            first_part, *other_parts = (
                (parts_dir / part).read_text()
                for part in parts_dir.child_names()
                if part.endswith(".csv")
            )
            self.location(name).replace_text(
                first_part + "".join(text.partition("\n")[2] for text in other_parts)
            )

    def is_finished(self, name: str) -> bool:
        return (
            super().is_finished(name)
            if name in self._growing
            else self.location(name).exists()
        )
