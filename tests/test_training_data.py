"""Tests for train/test splitting, feature scaling, nearest neighbour search and SMOTE oversampling."""

from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds, when

from cardsift.modelling.neighbours import find_nearest_neighbours
from cardsift.modelling.oversampling import generate_smote_samples
from cardsift.modelling.scaling import Scaler
from cardsift.modelling.splitting import (
    allocate_class_quotas,
    build_temporal_test_filter,
    build_stratified_test_filter,
)
from cardsift.plans import training_data, training_data_sql
from cardsift.session import TILE_POINTS, overridden
from cardsift.sources.scratch import materialize
from cardsift.sources.tables import create_small_dataframe
from tests.comparing import assert_same_rows, run_sql
from tests.rows import collect_by_key

SMALL_TILE_CONFIG = {TILE_POINTS.key: 64}


def create_points_dataframe(spark, vectors, labels=None):
    rows = zip(
        range(len(vectors)), labels or [1] * len(vectors), vectors.tolist(), strict=True
    )
    return materialize(
        create_small_dataframe(
            spark, rows, "id long, label int, features array<double>"
        )
    )


def reference_neighbours(vectors, k=5):
    """Return each point's k nearest neighbours as (distance, id) pairs, using brute-force search."""
    neighbours = []
    for point_id, vector in enumerate(vectors):
        distances = np.linalg.norm(vectors - vector, axis=1)
        nearest_ids = np.argsort(distances, kind="stable")[: k + 1]
        neighbours.append(
            [(distances[idx], idx) for idx in nearest_ids if idx != point_id][:k]
        )
    return neighbours


def collect_neighbours(pairs_df, num_points):
    neighbours = [[] for _ in range(num_points)]
    for point_id, rank, neighbour_id, distance in sorted(pairs_df.collect()):
        neighbours[point_id].append((distance, neighbour_id))
        assert rank == len(neighbours[point_id])
    return neighbours


def assert_balanced_by_neighbour_interpolation(rows):
    """Assert that classes are balanced and synthetic rows interpolate between minority-class neighbours.

    ``rows`` must contain both the original and the synthetic training rows.
    """
    original_rows = sorted(
        (row for row in rows if row.id is not None), key=lambda row: row.id
    )
    synthetic_rows = [row for row in rows if row.id is None]
    minority = [row for row in original_rows if row.label == 1]
    vectors_by_id = {row.id: np.array(row.features) for row in minority}
    nearest = reference_neighbours(np.array(list(vectors_by_id.values())))
    valid_pairs = {
        (row.id, minority[idx].id)
        for row, knn in zip(minority, nearest, strict=True)
        for _, idx in knn
    }

    assert len(set(Counter(row.label for row in rows).values())) == 1
    assert all(
        row.base_id is row.neighbour_id is row.step is None for row in original_rows
    )
    sampled_pairs = {(row.base_id, row.neighbour_id) for row in synthetic_rows}
    assert sampled_pairs <= valid_pairs and len(sampled_pairs) > 0.9 * len(valid_pairs)
    step_counts, _ = np.histogram(
        [row.step for row in synthetic_rows], bins=4, range=(0, 1)
    )
    assert step_counts / len(synthetic_rows) == pytest.approx([0.25] * 4, abs=0.06)
    for row in synthetic_rows:
        base = vectors_by_id[row.base_id]
        neighbour = vectors_by_id[row.neighbour_id]
        np.testing.assert_allclose(
            row.features, base + row.step * (neighbour - base), atol=1e-12
        )


@settings(database=None)
@given(st.integers(1, 10**12), st.integers(1, 10**12))
def test_class_quotas_sum_to_test_size_and_are_proportional(
    legitimate_count, fraud_count
):
    class_counts = {0: legitimate_count, 1: fraud_count}
    test_size = -(-(legitimate_count + fraud_count) // 4)
    quotas = allocate_class_quotas(class_counts, Fraction(1, 4))
    assert sum(quotas.values()) == test_size
    for label, count in class_counts.items():
        assert abs(
            quotas.get(label, 0)
            - Fraction(test_size * count, legitimate_count + fraud_count)
        ) <= Fraction(1, 2)


def test_class_quotas_break_ties_in_favour_of_legitimate_class():
    assert allocate_class_quotas({0: 92, 1: 8}, Fraction(1, 4)) == {0: 23, 1: 2}
    assert allocate_class_quotas({0: 2, 1: 2}, Fraction(1, 4)) == {0: 1}


def test_stratified_split_is_exact_deterministic_and_independent_of_id_order(spark):
    df = spark.range(300_001).withColumn("label", (col("id") % 50 == 0).cast("int"))

    def collect_test_set(input_df, seed):
        return (
            input_df.filter(build_stratified_test_filter(input_df, seed=seed))
            .toArrow()
            .sort_by("id")
        )

    test_set = collect_test_set(df, 42)
    assert Counter(test_set["label"].to_pylist()) == {0: 73_501, 1: 1_500}
    assert np.histogram(test_set["id"], bins=10)[0] == pytest.approx(
        [7500] * 10, rel=0.05
    )
    assert collect_test_set(df.repartition(3), 42) == test_set
    assert collect_test_set(df, 43) != test_set


def test_temporal_split_breaks_ties_by_id(spark):
    df = spark.range(9).withColumn(
        "at", timestamp_seconds(when(col("id") < 4, 9).otherwise(1))
    )
    assert {
        row.id for row in df.filter(build_temporal_test_filter(df, "at")).collect()
    } == {1, 2, 3}


def test_scaler_uses_training_statistics_only(spark):
    rows = [
        (1, 1.0, 0.1, None),
        (2, 3.0, 0.1, None),
        (3, None, 0.1, None),
        (4, 5.0, 2.1, 7.0),
    ]
    df = create_small_dataframe(
        spark, rows, "id long, varied double, constant double, unseen double"
    )
    scaled_df = Scaler.fit(df.filter("id < 4"), df.columns[1:]).transform(df)
    expected = {1: (-1, 0, None), 2: (1, 0, None), 3: (None, 0, None), 4: (3, 2, None)}
    assert collect_by_key(scaled_df, *df.columns) == expected


def test_scaler_uses_unit_scale_for_constant_columns_despite_rounding_error(spark):
    prices = [0.1, 0.7, 9.99, 1 / 3, 123.456]
    df = spark.range(343, numPartitions=7).select(
        *(lit(price).alias(f"c{n}") for n, price in enumerate(prices))
    )
    scaler = Scaler.fit(df, df.columns)
    assert (scaler.means, scaler.deviations) == (prices, [1.0] * 5)


@pytest.mark.parametrize(
    "limits", [{}, SMALL_TILE_CONFIG], ids=["large tiles", "small tiles"]
)
def test_neighbour_search_is_exact_with_duplicates_ties_and_outliers(spark, limits):
    rng = np.random.default_rng(1)
    grid = rng.integers(0, 6, size=(400, 3)) + 40 * rng.integers(0, 3, size=(400, 1))
    outliers = 1e9 + rng.integers(0, 4, size=(12, 3))
    vectors = rng.permutation(
        np.vstack([grid, np.full((200, 3), 2.0), outliers, [[-1e7, 0, 0]]])
    )
    with overridden(spark, limits):
        pairs_df = find_nearest_neighbours(create_points_dataframe(spark, vectors))
        assert collect_neighbours(pairs_df, len(vectors)) == reference_neighbours(
            vectors
        )


@pytest.mark.parametrize(
    ("count", "limits"), [(0, {}), (1, {}), (3, {}), (3, SMALL_TILE_CONFIG)]
)
def test_neighbour_search_returns_all_pairs_with_fewer_than_k_points(
    spark, count, limits
):
    vectors = np.arange(2.0 * count).reshape(count, 2)
    with overridden(spark, limits):
        pairs_df = find_nearest_neighbours(create_points_dataframe(spark, vectors))
        assert collect_neighbours(pairs_df, count) == reference_neighbours(vectors)


def test_approximate_search_is_inexact_but_within_tolerance(spark):
    vectors = np.random.default_rng(2).normal(size=(4000, 28))
    result = np.array(
        collect_neighbours(
            find_nearest_neighbours(
                create_points_dataframe(spark, vectors), tolerance=0.05
            ),
            4000,
        )
    )
    distances = result[..., 0]
    neighbour_ids = result[..., 1].astype(int)
    assert all(len({point_id, *row}) == 6 for point_id, row in enumerate(neighbour_ids))
    np.testing.assert_allclose(
        distances, np.linalg.norm(vectors[neighbour_ids] - vectors[:, None], axis=2)
    )
    assert (
        1
        < distances.sum() / np.array(reference_neighbours(vectors))[..., 0].sum()
        <= 1.05
    )


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_approximate_search_meets_tolerance_when_outliers_dominate_total_distance(
    spark, seed
):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(8500, 28))
    vectors = np.vstack(
        [
            centres[:40] + rng.normal(scale=0.65, size=(40, 28)),
            np.repeat(centres, 6, axis=0),
        ]
    )
    exact_total = sum(
        np.sort(np.linalg.norm(vectors - outlier, axis=1))[1:6].sum()
        for outlier in vectors[:40]
    )
    pairs_df = find_nearest_neighbours(
        create_points_dataframe(spark, vectors), tolerance=0.05
    )
    pair_count, approx_total = pairs_df.agg(F.count("*"), F.sum("distance")).first()
    assert pair_count == 5 * len(vectors) and approx_total <= 1.05 * exact_total


def test_approx_fraud_neighbours_is_exact_for_small_inputs(spark, awkward_tables):
    expected = run_sql(training_data_sql.FRAUD_NEIGHBOURS, awkward_tables)
    assert_same_rows(
        training_data.approx_fraud_neighbours(spark, awkward_tables), expected
    )


def test_smote_detects_minority_class_and_is_independent_of_partitioning(spark):
    df = create_points_dataframe(
        spark, np.random.default_rng(3).normal(size=(26, 2)), [1] * 20 + [0] * 6
    )
    synthetic_rows = sorted(generate_smote_samples(df).collect())
    assert [row.label for row in synthetic_rows] == [0] * 14
    assert sorted(generate_smote_samples(df.repartition(5)).collect()) == synthetic_rows


def test_smote_warns_and_returns_empty_with_too_few_minority_rows(spark):
    df = create_points_dataframe(spark, np.zeros((25, 2)), [0] * 20 + [1] * 5)
    with pytest.warns(UserWarning, match="Too few rows to oversample"):
        assert generate_smote_samples(df).isEmpty()


def test_smote_oversample_balances_transaction_classes(spark, awkward_tables):
    result_df = training_data.smote_oversample(spark, awkward_tables)
    assert result_df.columns == [
        "id",
        "label",
        "features",
        "base_id",
        "neighbour_id",
        "step",
    ]
    assert_balanced_by_neighbour_interpolation(result_df.collect())


def test_stratified_split_preserves_labels_and_matches_class_quotas(
    spark, awkward_tables
):
    transactions = run_sql(
        "SELECT DISTINCT id, class FROM card_transactions", awkward_tables
    ).to_pylist()
    labels_by_id = {row["id"]: int(row["class"] == 1) for row in transactions}
    assignments = collect_by_key(
        training_data.stratified_split(spark, awkward_tables), "id", "label", "split"
    )
    assert {
        transaction_id: label for transaction_id, (label, _) in assignments.items()
    } == labels_by_id
    test_counts = Counter(
        label for label, split in assignments.values() if split == "test"
    )
    assert test_counts == allocate_class_quotas(
        Counter(labels_by_id.values()), Fraction(1, 4)
    )


def test_training_set_build_excludes_test_rows_from_scaler_fit_and_oversampling(
    spark, awkward_tables
):
    feature_matrix = run_sql(training_data_sql.FEATURE_MATRIX, awkward_tables).sort_by(
        "id"
    )
    result_df = training_data.training_set_build(spark, awkward_tables)
    assert result_df.columns == [
        "id",
        "split",
        "label",
        "features",
        "base_id",
        "neighbour_id",
        "step",
    ]
    rows = result_df.collect()
    original_rows = sorted(
        (row for row in rows if row.id is not None), key=lambda row: row.id
    )
    assert [row.id for row in original_rows] == feature_matrix["id"].to_pylist()
    assert sum(row.split == "test" for row in rows) == math.ceil(len(original_rows) / 4)

    raw_features = np.array(feature_matrix["features"].to_pylist())
    train_features = raw_features[[row.split == "train" for row in original_rows]]
    expected_features = (
        raw_features - train_features.mean(axis=0)
    ) / train_features.std(axis=0)
    np.testing.assert_allclose(
        [row.features for row in original_rows], expected_features, atol=1e-9
    )
    assert_balanced_by_neighbour_interpolation(
        [row for row in rows if row.split == "train"]
    )
