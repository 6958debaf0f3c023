from __future__ import annotations

from datetime import date, datetime
from math import inf, nan

import pytest
from pyspark.sql.functions import col, lit

from cardsift.functions.clock import is_night, offset_to_timestamp, utc_date, utc_hour
from cardsift.functions.money import (
    split_amount,
    mean_amount,
    sum_amount_parts,
    total_amount,
)
from cardsift.functions.numbers import (
    finite_or_null,
    pearson,
    format_decimal,
    power_of_two_floor,
    round_half_even,
)
from cardsift.schema import enforce_schema, schema_of
from cardsift.session import overridden
from cardsift.sources.tables import create_small_dataframe
from tests.rows import at


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"], autouse=True)
def either_sql_mode(spark, request):
    with overridden(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def create_single_column_dataframe(spark, values, data_type="double"):
    return create_small_dataframe(
        spark, ([value] for value in values), f"x {data_type}"
    )


def evaluate(df, expression):
    return df.select(expression).toArrow().column(0).to_pylist()


def test_non_finite_values_become_null(spark):
    assert evaluate(
        create_single_column_dataframe(spark, [1.5, nan, inf, -inf, None]),
        finite_or_null("x"),
    ) == [1.5, None, None, None, None]


def test_offsets_round_to_microseconds_and_are_null_when_out_of_range(spark):
    cases = {
        0.0: at(0),
        -0.25: at(-0.25),
        1.0000006: at(1.000001),
        3e11: None,
        -1e300: None,
        nan: None,
    }
    assert evaluate(
        create_single_column_dataframe(spark, cases), offset_to_timestamp("x")
    ) == list(cases.values())


def test_date_hour_and_night_flag_use_utc(spark):
    cases = {
        0.0: (date(2013, 1, 1), 0, True),
        21599.999999: (date(2013, 1, 1), 5, True),
        21600.0: (date(2013, 1, 1), 6, False),
        -1356998400.5: (date(1969, 12, 31), 23, False),
        None: (None, None, False),
    }
    df = create_single_column_dataframe(spark, cases).withColumn(
        "transaction_ts", offset_to_timestamp("x")
    )
    assert df.select(utc_date(), utc_hour(), is_night(utc_hour())).collect() == list(
        cases.values()
    )


def test_timestamp_ntz_is_interpreted_as_utc_even_in_dst_gap(spark):
    timestamp_strings = [
        "2013-01-01 00:00:00.000001",
        "2013-03-10 02:30:00",
        "2013-07-01 00:00:00",
    ]
    df = create_single_column_dataframe(spark, timestamp_strings, "string").select(
        col("x").cast("timestamp_ntz").alias("transaction_ts")
    )
    timestamps = evaluate(
        enforce_schema(df, schema_of(["transaction_ts"]), "the rows"), "transaction_ts"
    )
    assert timestamps == [
        datetime.fromisoformat(f"{text}Z") for text in timestamp_strings
    ]


def test_format_decimal_omits_exponent_and_trailing_zeros(spark):
    cases = {
        406.0: "406",
        100.0: "100",
        12.5: "12.5",
        -0.4: "-0.4",
        -0.0: "0",
        -1e-9: "0",
        1e7: "10000000",
    }
    cases |= {1e-6: "0.000001", 0.1234567: "0.123457", 1e40: "1" + "0" * 40, None: None}
    assert evaluate(
        create_single_column_dataframe(spark, cases), format_decimal("x")
    ) == list(cases.values())


def test_round_half_even_scales_first_and_rounds_ties_to_even(spark):
    assert evaluate(
        create_single_column_dataframe(spark, [0.125, 0.375, 1.015]),
        round_half_even(col("x"), 2),
    ) == [0.12, 0.38, 1.01]


def test_power_of_two_floor_is_exact_at_boundaries(spark):
    cases = {1: 1, 3: 2, 8: 8, 2**29: 2**29, 2**60 - 1: 2**59}
    assert evaluate(
        create_single_column_dataframe(spark, cases, "long"), power_of_two_floor("x")
    ) == list(cases.values())


def test_correlation_with_a_constant_is_null(spark):
    df = create_single_column_dataframe(spark, [1.0, 2.0, 4.0]).withColumns(
        {"same": lit(0.1), "opposite": -col("x")}
    )
    assert df.agg(pearson("x", "same"), pearson("x", "opposite")).first() == (
        None,
        pytest.approx(-1),
    )


def test_amount_aggregation_preserves_precision(spark):
    def compute_total_and_mean(amounts):
        totals_df = (
            create_single_column_dataframe(spark, amounts)
            .withColumns(split_amount("x"))
            .agg(*sum_amount_parts())
        )
        return tuple(totals_df.select(total_amount(), mean_amount()).first())

    assert compute_total_and_mean([0.1] * 10 + [None]) == (1.0, 0.1)
    assert compute_total_and_mean([0.001, 0.002]) == pytest.approx((0.003, 0.0015))
    assert compute_total_and_mean([1e300, 2.0]) == (1e300, 5e299)
    assert compute_total_and_mean([None]) == (0.0, None)
