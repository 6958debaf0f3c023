"""Tests that the exact quantile scan returns few rows to Spark while still counting every value."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from cardsift.operators import quantiles
from tests.costs import make_random_feed


def test_values_outside_bounds_are_aggregated_into_weighted_rows(spark):
    weighted_df = quantiles._weighted_values(
        make_random_feed(spark, 20_000), ["v1", "v2"], [[-0.01, 0.01]] * 2
    )
    row_count, total_weight = weighted_df.agg(count("*"), F.sum("weight")).first()
    assert row_count < 500 and total_weight == 2 * 20_000


def test_run_length_encoding_splits_at_every_boundary_and_skips_nulls():
    column = pa.array([9, 0, 1, None, 2, 2, 3, 4, 5, 7, 8, math.inf], pa.float64())
    values, weights = quantiles._run_length_encode(column, [2, 3, 2.5, 3, 6, 7])
    assert dict(zip(values, weights, strict=True)) == {
        0: 2,
        2: 2,
        3: 1,
        4: 2,
        7: 1,
        8: 3,
    }
    assert not any(
        map(
            len,
            quantiles._run_length_encode(
                pa.nulls(3, pa.float64()), [-math.inf, math.inf]
            ),
        )
    )
