"""Tests that compare queries expressible in SQL with their DuckDB reference on edge-case data."""

from __future__ import annotations

from datetime import UTC, datetime

import pytest

from cardsift.plans import (
    loading,
    loading_sql,
    summaries,
    summaries_sql,
)
from tests.comparing import assert_same_rows, run_sql


def test_raw_load_matches_reference_sql_and_has_single_load_timestamp(
    spark, awkward_tables
):
    started_at = datetime.now(UTC)
    actual = loading.csv_load_raw(spark, awkward_tables).toArrow()
    (loaded_at,) = actual["raw_loaded_at"].unique().to_pylist()
    assert started_at <= loaded_at <= datetime.now(UTC)
    expected = run_sql(loading_sql.VALID_FILE_ROWS, awkward_tables)
    assert_same_rows(actual.drop_columns("raw_loaded_at"), expected)


def test_kpis_match_reference_sql_and_run_date_is_utc(spark, awkward_tables):
    started_at = datetime.now(UTC).replace(microsecond=0)
    kpis = summaries.kpi_summary(spark, awkward_tables).toArrow()
    run_at = datetime.strptime(
        kpis["run_date"][0].as_py(), "%Y-%m-%d %H:%M:%S"
    ).replace(tzinfo=UTC)
    assert started_at <= run_at <= datetime.now(UTC)
    assert_same_rows(
        kpis.drop_columns("run_date"),
        run_sql(summaries_sql.KPI_SUMMARY, awkward_tables),
    )
