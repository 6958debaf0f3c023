"""Tests that deduplication does not shuffle or materialize the entire feed."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import expr, lit

from cardsift.operators.cleaning import get_card_payments
from cardsift.operators.features import prepare_card_payments
from cardsift.schema import NUMERIC_COLUMNS
from cardsift.session import overridden
from cardsift.sources.scratch import materialize
from tests.costs import make_random_feed, sum_shuffle_write_bytes, stages_run


def test_only_payments_with_duplicate_ids_are_shuffled_and_materialized(spark):
    feed_df = make_random_feed(spark, 20_000)
    with stages_run(spark) as stages:
        assert (
            prepare_card_payments(feed_df.union(feed_df.filter("id < 200"))).count()
            == 20_000
        )
    assert (
        sum_shuffle_write_bytes(stages) + sum(stage.outputBytes() for stage in stages)
        < 40 * 20_000
    )


@pytest.mark.parametrize("most_ids", [0, 1000])
def test_removes_exact_duplicates_and_keeps_distinct_rows_with_same_id(spark, most_ids):
    edge_cases = {
        "id": expr("if(id < 3, null, id)"),
        "v1": lit(-0.0),
        "v2": expr("if(id % 2 = 0, double('nan'), v2)"),
    }
    df = make_random_feed(spark, 40).withColumns(edge_cases)
    feed_df = materialize(
        df.union(df.filter("amount < 2")).union(
            df.filter("id > 35").withColumn("v3", lit(1.0))
        )
    )
    with overridden(spark, {"spark.cardsift.repeatedIds": most_ids}):
        actual = prepare_card_payments(feed_df).collect()
    assert len(actual) == 44
    assert sorted(map(repr, actual)) == sorted(
        map(repr, get_card_payments(feed_df, *NUMERIC_COLUMNS, "class").collect())
    )
