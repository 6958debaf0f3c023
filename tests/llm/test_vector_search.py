"""Tests that multi-index hashing is exact in Hamming space and that vector search meets its recall target."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cardsift.llm import queries
from cardsift.llm.multi_index import MultiIndex, learn_rotation
from cardsift.llm.vector_search import VectorIndex
from cardsift.sources.tables import create_small_dataframe
from tests.llm.corpus import read_table_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>, score string"


def table(spark, vectors):
    return create_small_dataframe(
        spark, [(vec_id, vector, "kept") for vec_id, vector in vectors], VECTOR_SCHEMA
    )


@pytest.mark.parametrize("count", [1, 40, 5000])
def test_probing_returns_exactly_the_codes_within_radius(count):
    random_bits = np.random.default_rng(count).integers(0, 2**64, (3, count), np.uint64)
    codes = np.where(
        np.arange(count) % 2,
        random_bits[0],
        random_bits[0] & random_bits[1] & random_bits[2],
    )
    index = MultiIndex(codes)
    for query in (codes[0], ~codes[0], np.uint64(0)):
        distances = np.bitwise_count(codes ^ query)
        expand_search = index.widening_search(query)
        for radius in range(65):
            assert (
                expand_search(radius).tolist()
                == np.flatnonzero(distances == radius).tolist()
            )
            assert (
                index.widening_search(query)(radius).tolist()
                == np.flatnonzero(distances <= radius).tolist()
            )


def test_learned_rotation_is_orthogonal_and_reduces_quantisation_loss():
    points = np.random.default_rng(0).normal(size=(500, 64)) * np.linspace(0.2, 2, 64)
    initial, learned = (
        learn_rotation(points, seed=1, rounds=rounds) for rounds in (0, 30)
    )
    assert learned.T @ learned == pytest.approx(np.eye(64), abs=1e-9)
    assert np.abs(points @ learned).sum() > 1.05 * np.abs(points @ initial).sum()


def test_nearest_embeddings_meets_recall_target_with_exact_scores(spark, small_tables):
    rows = read_table_rows(small_tables, "embeddings")
    ids = np.array([row["vec_id"] for row in rows])
    vectors = np.array([row["embedding"] for row in rows])
    results = queries.nearest_embeddings(spark, small_tables).toArrow().to_pandas()
    hits = []
    assert set(results.query_id) == set(ids[ids % 20 == 0])
    for query_id, neighbours in results.sort_values("rank").groupby("query_id"):
        scores = dict(
            zip(
                ids[ids != query_id],
                vectors[ids != query_id] @ vectors[ids == query_id][0],
            )
        )
        assert (
            neighbours["rank"].tolist() == list(range(1, 21))
            and neighbours.score.is_monotonic_decreasing
        )
        assert neighbours.score.tolist() == pytest.approx(
            [scores[vec_id] for vec_id in neighbours.vec_id], abs=1e-14
        )
        hits += [
            vec_id in set(neighbours.vec_id)
            for vec_id in sorted(scores, key=scores.get)[-20:]
        ]
    assert np.mean(hits) >= 0.9


@pytest.mark.parametrize(
    ("width", "spread", "shift"), [(3, 0.0, 0.0), (64, 1.0, 0.0), (200, 0.0, 1.0)]
)
def test_meets_recall_target_across_dimensions_norms_and_clusters(
    spark, width, spread, shift
):
    rng = np.random.default_rng(width)
    centroids = rng.normal(size=(20, width)) + shift
    vectors = centroids[rng.integers(20, size=4000)] + 0.5 * rng.normal(
        size=(4000, width)
    )
    vectors *= rng.lognormal(0, spread, (4000, 1)) / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    df = table(spark, enumerate(vectors.tolist()))
    assert (
        VectorIndex.build(df, tile_bytes=1 << 20).recall(
            df.where("vec_id % 50 = 0"), k=10
        )
        >= 0.9
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid = [
        (1, None),
        (2, [0.0, 0.0]),
        (3, [1.0, None]),
        (4, [math.nan, 1.0]),
        (5, [math.inf, 1.0]),
        (6, []),
    ]
    valid = [
        (0, [1.0, 2.0]),
        (9, [3.0]),
        (8, [3.0, 0.0]),
        (8, [3.0, 0.0]),
        (7, [-1.0, -1.0]),
        (10, [1.0, 2.0]),
    ]
    df = table(spark, [*invalid, *valid, (None, [1.0, 1.0])])
    results_df = VectorIndex.build(df).search(df.where("vec_id < 7"), k=20)
    assert sorted(results_df.collect()) == [
        (0, 1, 10, 5.0),
        (0, 2, 8, 3.0),
        (0, 3, 9, 3.0),
        (0, 4, 7, -3.0),
    ]


def test_ranks_identical_vectors_by_id(spark):
    vector = np.random.default_rng(0).normal(size=37).tolist()
    df = table(spark, ((vec_id, vector) for vec_id in range(500)))
    results_df = VectorIndex.build(df).search(df.where("vec_id = 2"), k=4)
    assert [row.vec_id for row in sorted(results_df.collect())] == [0, 1, 3, 4]
