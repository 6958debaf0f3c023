"""Helpers for comparing Spark results with DuckDB results or with each other."""

from __future__ import annotations

import contextlib
import io

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

TABLES = (
    "transactions_raw",
    "csv_lines",
    "card_transactions",
    "model_scores",
    "label_updates",
)


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that both inputs have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert [_format_data_type(field.type) for field in actual.schema] == [
        _format_data_type(field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows

    scalar_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(scalar_fields, key=lambda f: pa.types.is_floating(f.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_values = actual[name]
        expected_values = expected[name]
        if pa.types.is_list(actual_values.type):
            actual_values = pc.list_flatten(actual_values)
            expected_values = pc.list_flatten(expected_values)
        np.testing.assert_array_equal(
            actual_values.is_null(),
            expected_values.is_null(),
            err_msg=f"nulls of {name}",
        )
        actual_values = actual_values.drop_null().to_numpy()
        expected_values = expected_values.drop_null().to_numpy()
        if actual_values.dtype == float:
            np.testing.assert_allclose(
                actual_values,
                expected_values,
                rtol=tolerance,
                atol=tolerance,
                err_msg=name,
            )
        else:
            np.testing.assert_array_equal(actual_values, expected_values, err_msg=name)


def _format_data_type(data_type: pa.DataType) -> str:
    if pa.types.is_timestamp(data_type):
        return "instant" if data_type.tz else "local time"
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def get_physical_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return plan.getvalue()
