"""Test that the temporal split selects the latest rows without a global sort."""

from __future__ import annotations

import math
from fractions import Fraction

import pytest

from cardsift.modelling.splitting import build_temporal_test_filter
from tests.costs import stages_run


@pytest.mark.parametrize(
    "share", [Fraction(0), Fraction(1, 4), Fraction(5, 7), Fraction(1)]
)
def test_temporal_split_sorts_only_cutoff_period(spark, share):
    df = spark.range(0, 20_000, numPartitions=2).selectExpr(
        "id", "timestamp_seconds((id % 999 - 500) * 999) AS made"
    )
    with stages_run(spark) as stages:
        is_test = build_temporal_test_filter(df, "made", share)
    sorted_ids = sorted(range(20_000), key=lambda row_id: row_id % 999)
    assert {row.id for row in df.filter(is_test).collect()} == set(
        sorted_ids[20_000 - math.ceil(share * 20_000) :]
    )
    assert (
        sum(stage.shuffleWriteRecords() + stage.outputRecords() for stage in stages)
        < 2_000
    )
