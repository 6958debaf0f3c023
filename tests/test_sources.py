"""Tests for scratch storage, CSV reports, published tables and database I/O."""

from __future__ import annotations

import csv
import re
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, spark_partition_id, timestamp_micros

from cardsift.jobs.dashboard import FEED_REPORTS, refresh_pages
from cardsift.report_schemas import REPORT_SCHEMAS
from cardsift.schema import FEATURE_TABLE_SCHEMA
from cardsift.session import (
    DATABASE_CONNECTIONS,
    DATABASE_RANGE_ROWS,
    run_concurrently,
    overridden,
)
from cardsift.sources import database
from cardsift.sources.csv_reports import FixedNameReportFiles, ReportError, ReportFolder
from cardsift.sources.database import (
    INDEXED_COLUMNS,
    SETTINGS_PREFIX,
    DatabaseError,
    DatabaseTable,
)
from cardsift.sources.files import OwnedFolder, HadoopPath
from cardsift.sources.scratch import (
    get_checkpoint_root,
    materialize,
    new_scratch_path,
    temporary_scratch,
)
from cardsift.sources.tables import create_small_dataframe
from tests.awkward import EDGE_CASE_TEXTS
from tests.comparing import assert_same_rows
from tests.faults import stopping
from tests.rows import HOUR, at, collect_by_key, create_dataframe, payment


def test_scratch_is_under_checkpoint_root_and_scope_deletes_only_its_own_files(spark):
    assert new_scratch_path(spark, "probe").startswith(get_checkpoint_root(spark))
    retained_df = materialize(spark.range(3))
    with pytest.raises(ZeroDivisionError), temporary_scratch(spark):
        temp_files = materialize(spark.range(3)).inputFiles()
        raise ZeroDivisionError
    assert not any(HadoopPath(spark, path).exists() for path in temp_files)
    assert retained_df.count() == 3


def test_owned_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnedFolder(spark, str(tmp_path))


def test_concurrent_writes_leave_session_config_unchanged(spark):
    original_conf = spark.conf.getAll
    run_concurrently(
        spark,
        *(partial(materialize, spark.range(10**exponent)) for exponent in range(6)),
    )
    assert spark.conf.getAll == original_conf


def test_reports_preserve_edge_case_text_for_spark_and_external_readers(
    spark, tmp_path
):
    texts = dict(enumerate((*EDGE_CASE_TEXTS, None)))
    report_df = create_small_dataframe(
        spark,
        ((text, row_id) for row_id, text in texts.items()),
        "text string, id long",
    )
    reports = ReportFolder(spark, str(tmp_path))
    reports.write("texts", report_df.withColumn("id", col("id") + 1000))
    reports.write("texts", report_df)
    assert (
        collect_by_key(reports.read("texts", report_df.schema), "id", "text") == texts
    )

    parsed_texts = {}
    for path in (tmp_path / "texts").glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            parsed_texts |= {
                int(row["id"]): row["text"] for row in csv.DictReader(file)
            }
    assert parsed_texts == {row_id: text or "" for row_id, text in texts.items()}


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            st.text(), st.floats(allow_nan=False), st.integers(-(10**15), 10**16)
        ),
        min_size=30,
    )
)
def test_reports_round_trip_exactly(spark, values):
    rows = [(row_id, *row) for row_id, row in enumerate(values)]
    report_df = create_small_dataframe(
        spark, rows, "id long, text string, number double, moment long"
    )
    report_df = report_df.withColumn("moment", timestamp_micros("moment"))
    reports = ReportFolder(spark, new_scratch_path(spark, "reports"))
    reports.write("any", report_df)
    assert_same_rows(reports.read("any", report_df.schema), report_df, tolerance=0)


def test_fixed_name_reports_are_overwritten_in_place_and_preserve_row_order(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("not ours")
    reports = FixedNameReportFiles(spark, str(tmp_path), growing=["large"])
    for row_count in (50, 0, 7):
        report_df = spark.range(row_count, numPartitions=4).withColumn(
            "text", lit('a, "b"\nc')
        )
        reports.write("small", report_df)
        reports.write("large", report_df)
        with (tmp_path / "small.csv").open(newline="", encoding="utf-8") as file:
            assert list(csv.reader(file)) == [
                ["id", "text"],
                *([str(n), 'a, "b"\nc'] for n in range(row_count)),
            ]
    assert reports.read("large", report_df.schema).count() == 7
    assert {path.name for path in tmp_path.glob("[!.]*")} == {
        "notes.txt",
        "small.csv",
        "large.csv",
    }


def test_dashboard_rejects_missing_or_incomplete_reports_and_header_mismatches(
    spark, tmp_path
):
    with pytest.raises(ReportError, match="missing"):
        refresh_pages(spark, str(tmp_path))
    reports = ReportFolder(spark, str(tmp_path))
    for name in FEED_REPORTS:
        reports.write(
            name,
            create_small_dataframe(spark, [], REPORT_SCHEMAS[name]).withColumnRenamed(
                "is_risky", "risky"
            ),
        )
    with pytest.raises(ReportError, match="fraud_summary_by_user has the header"):
        refresh_pages(spark, str(tmp_path))
    (tmp_path / "roc_auc_ranking" / "_SUCCESS").unlink()
    with pytest.raises(ReportError, match="roc_auc_ranking.*never finished"):
        refresh_pages(spark, str(tmp_path))


def test_jdbc_read_balances_skewed_ids_across_partitions_without_losing_rows(spark):
    ids = [-(2**63), *range(10**12, 10**12 + 398), 2**63 - 1]
    rows = [
        {
            **payment(payment_id, i * 777.000001 if i % 9 else None),
            "is_night_transaction": i % 2 == 0,
        }
        for i, payment_id in enumerate(ids)
    ]
    features_df = create_dataframe(spark, rows, FEATURE_TABLE_SCHEMA)
    table = DatabaseTable.embedded(spark)
    table.write(features_df)

    conf = {
        f"{SETTINGS_PREFIX}url": table.url,
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    with overridden(spark, {**conf, DATABASE_CONNECTIONS.key: 4}):
        actual_df = DatabaseTable.from_settings(spark).read()
        assert_same_rows(actual_df, features_df, tolerance=0)
    partition_sizes = [
        row_count
        for _, row_count in actual_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 4 and max(partition_sizes) <= 150
    assert not Path("derby.log").exists()


def test_database_has_indexes_and_utc_timestamps_after_failed_and_retried_writes(spark):
    rows = [payment(i, i * 5.000001 * HOUR) for i in range(9)] + [payment(9, None)]
    features_df = create_dataframe(spark, rows, FEATURE_TABLE_SCHEMA)
    table = replace(DatabaseTable.embedded(spark), table="fraud.features")
    timezone_class = spark._jvm.java.util.TimeZone
    original_timezone = timezone_class.getDefault()
    timezone_class.setDefault(timezone_class.getTimeZone("Asia/Kathmandu"))
    try:
        table.write(create_dataframe(spark, [payment(77)], FEATURE_TABLE_SCHEMA))
        with stopping(database, "_exists"):
            table.write(features_df)
        assert [row.id for row in table.read().collect()] == [77]
        table.write(features_df.union(features_df))
        with overridden(
            spark, {DATABASE_CONNECTIONS.key: 2, DATABASE_RANGE_ROWS.key: 3}
        ):
            actual = table.read(with_database_hour=True).toArrow().sort_by("id")
    finally:
        timezone_class.setDefault(original_timezone)
    assert_same_rows(actual.drop_columns("database_hour"), features_df, tolerance=0)
    assert actual["database_hour"].to_pylist() == [0, 5, 10, 15, 20, 1, 6, 11, 16, None]

    def fetch_names(query):
        return {
            name
            for (name,) in spark.read.jdbc(table.url, f"({query}) listed").collect()
        }

    assert fetch_names("SELECT tablename FROM sys.systables WHERE tabletype = 'T'") == {
        "FEATURES"
    }
    indexes = fetch_names("SELECT conglomeratename FROM sys.sysconglomerates")
    assert {f"FEATURES_BY_{column.upper()}" for column in INDEXED_COLUMNS} <= indexes


def test_unreachable_database_raises_clear_error_without_leaking_password(spark):
    # The URL and password are dummy test values.
    table = DatabaseTable(
        spark, "jdbc:nosuchdb://db.invalid/cards?password=not-a-secret"
    )
    with pytest.raises(
        DatabaseError, match="Cannot read transactions_clean from the nosuchdb database"
    ) as exc_info:
        table.read()
    assert "not-a-secret" not in f"{exc_info.value} {table}"
    with pytest.raises(
        DatabaseError, match="Cannot write transactions_clean to the nosuchdb database"
    ):
        table.write(create_dataframe(spark, [], FEATURE_TABLE_SCHEMA))
