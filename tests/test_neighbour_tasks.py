"""Test how the nearest-neighbour search distributes pairwise comparisons across tasks."""

from __future__ import annotations

import numpy as np

from cardsift.modelling import neighbours
from tests.costs import make_random_examples
from tests.rows import collect_by_key


def test_pairs_per_tile_are_bounded_and_results_are_exact(spark, monkeypatch):
    data = make_random_examples(spark, 40_000)
    original_closest_pairs = neighbours.closest_pairs

    def closest_pairs_with_size_check(queries, candidates, k):
        if len(queries.ids) * len(candidates.ids) > 40_000**2 / 16:
            raise AssertionError("One tile has too many pairs.")
        return original_closest_pairs(queries, candidates, k)

    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    monkeypatch.setattr(neighbours, "closest_pairs", closest_pairs_with_size_check)
    fifth_neighbours = collect_by_key(
        neighbours.find_nearest_neighbours(data.rows).filter("rank = 5"),
        "id",
        "neighbour_id",
    )
    assert len(fifth_neighbours) == 40_000
    for row_id in range(0, 40_000, 400):
        assert (
            fifth_neighbours[row_id]
            == np.linalg.norm(data.vectors - data.vectors[row_id], axis=1).argsort()[5]
        )
