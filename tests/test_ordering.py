"""Tests for row indexes, running totals, rolling aggregates and quantiles against brute-force results."""

from __future__ import annotations

import math
import random
from collections import Counter
from fractions import Fraction
from statistics import fmean

import pytest
from pyspark.sql.functions import asc_nulls_last, col, desc, when

from cardsift.operators.cleaning import compute_fill_values
from cardsift.operators.features import (
    with_card_features,
    with_card_features_on_arrival,
    with_velocity,
)
from cardsift.operators.ordering import (
    with_running_totals,
    split_skewed_groups,
    with_row_index,
)
from cardsift.operators.quantiles import exact_medians, exact_quantiles
from cardsift.operators.rolling import Lookback
from cardsift.schema import AVG_SPEND, VELOCITY, schema_of
from cardsift.session import overridden
from cardsift.sources.tables import create_small_dataframe
from tests.rows import DAY, collect_by_key, create_dataframe, payment

PAYMENT_SCHEMA = schema_of(
    ["id", "card_id", "transaction_ts", "amount", "raw_loaded_at"]
)


@pytest.fixture(params=["whole", "sliced"])
def either_path(request):
    if request.param == "sliced":
        request.getfixturevalue("small_groups_are_busy")


def make_random_payments(count, timeless=False):
    """Generate payments, about half on one card, with many timestamps tied or at or near a window boundary."""
    rng = random.Random(count)
    times = [
        day * DAY + offset
        for day in (0, 1, 2, 7, 8, 9)
        for offset in (0, 0.000001, 0.5, 1, 1.000001)
    ]
    times += [None] * 3 * timeless
    return [
        payment(
            payment_id,
            rng.choice(times),
            rng.choice(["busy", "busy", "lively", f"card {rng.randrange(25)}"]),
            rng.choice([None, 0.0, -5.1, 0.00123, round(rng.uniform(0, 500), 2)]),
            arrived=rng.randrange(40),
        )
        for payment_id in range(count)
    ]


def reference_features(current, visible_rows):
    def in_window(other, min_age, max_age):
        if current["transaction_ts"] is None or other["transaction_ts"] is None:
            return current["transaction_ts"] == other["transaction_ts"]
        return (
            min_age
            <= (current["transaction_ts"] - other["transaction_ts"]).total_seconds()
            <= max_age
        )

    card_rows = [
        other for other in visible_rows if other["card_id"] == current["card_id"]
    ]
    amounts = [
        other["amount"]
        for other in card_rows
        if in_window(other, 1, 7 * DAY) and other["amount"] is not None
    ]
    return sum(in_window(other, 0, DAY) for other in card_rows), pytest.approx(
        fmean(amounts or [0]), rel=1e-12
    )


@pytest.mark.usefixtures("small_groups_are_busy")
def test_row_index_follows_sort_order_across_slices(spark):
    df = spark.range(5000, numPartitions=7).withColumn(
        "key", when(col("id") % 3 > 0, col("id") % 11)
    )
    ids_by_position = collect_by_key(
        with_row_index(df, [asc_nulls_last("key"), "id"]), "position", "id"
    )
    sorted_ids = sorted(
        range(5000), key=lambda row_id: (row_id % 11 if row_id % 3 else 99, row_id)
    )
    assert ids_by_position == dict(enumerate(sorted_ids))
    assert with_row_index(df.limit(0), ["id"]).count() == 0


@pytest.mark.usefixtures("small_groups_are_busy")
def test_only_large_groups_are_treated_as_skewed(spark):
    df = create_small_dataframe(
        spark, [["large"]] * 13 + [[None]] * 20 + [["small"]] * 12, "key string"
    )
    regular, skewed = (
        Counter(key for (key,) in split.collect())
        for split in split_skewed_groups(df, ["key"])
    )
    assert (regular, skewed) == ({"small": 12}, {"large": 13, None: 20})
    assert [
        split.count()
        for split in split_skewed_groups(df.filter("key = 'large'"), ["key"])
    ] == [0, 13]


@pytest.mark.usefixtures("either_path")
@pytest.mark.parametrize("by", [["key"], []])
def test_running_totals_match_brute_force(spark, by):
    rows = [
        (row_id, [None, "a", "a", str(row_id % 40)][row_id % 4], row_id % 7 - 2)
        for row_id in range(300)
    ]
    df = create_small_dataframe(spark, rows, "id long, key string, value long")
    totals = collect_by_key(
        with_running_totals(df, by, [desc("id")], {"total": "value"}), "id", "total"
    )
    assert totals == {
        row_id: sum(
            value
            for other_id, other_key, value in rows
            if other_id >= row_id and (other_key == key or not by)
        )
        for row_id, key, _ in rows
    }


@pytest.mark.usefixtures("either_path")
def test_card_features_match_brute_force(spark):
    rows = [
        *make_random_payments(400, timeless=True),
        payment(1000, -30 * DAY, "busy", 1e18),
    ]
    features = collect_by_key(
        with_card_features(create_dataframe(spark, rows, PAYMENT_SCHEMA)),
        "id",
        VELOCITY,
        AVG_SPEND,
    )
    assert features == {row["id"]: reference_features(row, rows) for row in rows}


def test_velocity_and_avg_spend_window_bounds_are_inclusive(spark):
    times = (0, 0, 0.5, 1, DAY, DAY + 1, 7 * DAY, 7 * DAY + 1)
    rows = [
        payment(i, seconds, amount=10.0 + 20 * i) for i, seconds in enumerate(times)
    ]
    features = collect_by_key(
        with_card_features(create_dataframe(spark, rows, PAYMENT_SCHEMA)),
        "id",
        VELOCITY,
        AVG_SPEND,
    )
    expected = [
        (2, 0.0),
        (2, 0.0),
        (3, 0.0),
        (4, 20.0),
        (5, 40.0),
        (3, 50.0),
        (1, 60.0),
        (2, 100.0),
    ]
    assert features == dict(enumerate(expected))


def test_lookback_accepts_custom_bounds_and_rejects_reversed_bounds(spark):
    df = create_dataframe(spark, [payment(i, i) for i in range(5)], PAYMENT_SCHEMA)
    counts = collect_by_key(
        with_velocity(df, Lookback(oldest=2_000_000, newest=1)), "id", VELOCITY
    )
    assert counts == {0: 0, 1: 1, 2: 2, 3: 2, 4: 2}
    with pytest.raises(ValueError, match="lookback"):
        Lookback(oldest=1, newest=2)


@pytest.mark.usefixtures("either_path")
def test_features_on_arrival_exclude_later_arrivals(spark):
    rows = sorted(
        make_random_payments(333), key=lambda row: (row["raw_loaded_at"], row["id"])
    )
    history_df, batch_df = (
        create_dataframe(spark, split, PAYMENT_SCHEMA)
        for split in (rows[:100], rows[100:])
    )
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 16}):
        features = collect_by_key(
            with_card_features_on_arrival(batch_df, history_df),
            "id",
            VELOCITY,
            AVG_SPEND,
        )
    assert features == {
        rows[i]["id"]: reference_features(rows[i], rows[: i + 1])
        for i in range(100, 333)
    }


@pytest.mark.usefixtures("either_path")
@pytest.mark.parametrize(
    "shares", [[Fraction(1, 2)], [Fraction(1, 1000), Fraction(1, 10), Fraction(1)]]
)
def test_quantiles_are_exact_despite_approximate_bounds(spark, shares):
    columns = {
        "spread": "tan(id)",
        "ascending": "double(id)",
        "one_common_value": "if(id % 3 = 0, 0.25, sin(id))",
        "mostly_null": "if(id % 1000 = 0, -id, null)",
        "single": "if(id = 77, 7, null)",
        "both_zeros": "if(id % 2 = 0, 0D, -0D)",
    }
    df = spark.range(60_001, numPartitions=5).selectExpr(
        *(f"{sql} AS {name}" for name, sql in columns.items())
    )
    actual = exact_quantiles(df, list(columns), shares)
    for name, column in zip(columns, df.toArrow().columns, strict=True):
        values = sorted(column.drop_null().to_pylist())
        assert actual[name] == (
            len(values),
            [values[math.ceil(quantile * len(values)) - 1] for quantile in shares],
        )


def test_biased_pilot_sample_triggers_rescan_and_result_stays_exact(spark, monkeypatch):
    df = spark.range(1, 1001).selectExpr("double(id) AS x")
    pilot_samples = [df, df.filter("x < 100"), df.filter("x > 900")]
    monkeypatch.setattr(type(df), "sample", lambda *_: pilot_samples.pop())
    assert compute_fill_values(df, ["x"]) == {"x": 500.0}
    assert not pilot_samples


def test_median_is_lower_middle_value_or_null_for_all_null_column(spark):
    df = create_small_dataframe(
        spark, [(float(value), None) for value in (4, 1, 3, 2)], "a double, b double"
    )
    medians = collect_by_key(
        exact_medians(df, ["a", "b"]), "column_name", "value_count", "median"
    )
    assert medians == {"a": (4, 2.0), "b": (0, None)}


@pytest.mark.usefixtures("either_path")
@pytest.mark.parametrize(
    "add_features", [with_card_features, with_card_features_on_arrival]
)
def test_rolling_mean_keeps_precision_after_huge_amount_leaves_window(
    spark, add_features
):
    amounts = {
        0: 1e30,
        1: 2.5,
        20: 2e9 + 0.125,
        21: -0.25,
        22: 1.0,
        **dict.fromkeys(range(40, 50), 3.0),
    }
    rows = [payment(day, day * DAY, amount=amount) for day, amount in amounts.items()]
    schema = schema_of(("id", "card_id", "transaction_ts", "amount", "raw_loaded_at"))
    means = collect_by_key(
        add_features(create_dataframe(spark, rows, schema)), "id", AVG_SPEND
    )
    assert [means[day] for day in (1, 20, 21, 22, 41)] == [
        1e30,
        0.0,
        2e9 + 0.125,
        1e9 - 0.0625,
        3.0,
    ]
