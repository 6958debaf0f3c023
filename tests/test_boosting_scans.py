"""Compare the optimised boosting scan with naive per-tree computation."""

from __future__ import annotations

import numpy as np
import pytest

from cardsift.modelling import boosting
from cardsift.modelling.trees import NO_SPLIT, Tree, iter_leaf_indices, to_bins


def make_random_tree(rng, depth):
    num_internal = 2**depth - 1
    cuts = rng.choice([*range(7), NO_SPLIT], num_internal)
    return Tree(
        rng.integers(4, size=num_internal),
        cuts,
        np.zeros(num_internal),
        rng.normal(size=2 * num_internal + 1),
    )


def test_binning_handles_boundary_and_out_of_range_values():
    bin_edges = np.array([[-1.0, 0.0, 0.0, 2.0]])
    values = np.array([-np.inf, -1, -0.0, 0.5, 2, 3, np.inf, np.nan])
    assert to_bins(values[:, None], bin_edges).tolist() == [
        np.searchsorted(bin_edges[0], values).tolist()
    ]


def test_bitset_leaf_indices_match_tree_traversal():
    rng = np.random.default_rng(7)
    bins = rng.integers(8, size=(4, 1001), dtype=np.uint8)
    trees = [make_random_tree(rng, d) for d in range(11)]
    for tree, leaf_indices in zip(trees, iter_leaf_indices(trees, bins), strict=True):
        *_, nodes = tree.path(bins)
        assert leaf_indices.tolist() == (nodes - len(tree.feature)).tolist()


@pytest.mark.parametrize(("depth", "block_rows"), [(4, 500), (6, 500), (9, 20)])
def test_combined_histogram_exactly_matches_per_tree_histograms(depth, block_rows):
    rng = np.random.default_rng(8)
    num_rows = 50 * block_rows
    bins = rng.integers(8, size=(4, num_rows), dtype=np.uint8)
    labels = rng.integers(2, size=num_rows, dtype=np.uint8)
    finished_tree = make_random_tree(rng, depth)
    partial_trees = [make_random_tree(rng, level) for level in reversed(range(depth))]
    blocks = map(
        boosting._ScoredBlock,
        np.hsplit(bins, 50),
        np.split(labels, 50),
        np.ones((50, block_rows)),
    )
    (histogram,) = boosting._histogram((4, 8), [finished_tree], partial_trees, blocks)

    probability = 1 / (
        1 + np.exp(-1 - finished_tree.value[list(finished_tree.path(bins))[-1]])
    )
    for actual, derivative in zip(
        histogram, (probability - labels, probability * (1 - probability)), strict=True
    ):
        expected = [np.zeros((4, 2**tree.depth, 8)) for tree in partial_trees]
        for tree_histogram, tree in zip(expected, partial_trees, strict=True):
            leaf_indices = list(tree.path(bins))[-1] - len(tree.feature)
            for feature_histogram, feature_bins in zip(
                tree_histogram, bins, strict=True
            ):
                np.add.at(
                    feature_histogram,
                    (leaf_indices, feature_bins),
                    np.rint(derivative * 2**20) / 2**20,
                )
        np.testing.assert_array_equal(actual, np.concatenate(expected, axis=1))
