"""Compare distributed gradient boosting with an in-memory NumPy reference implementation."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark import RDD

from cardsift.modelling.binning import compute_bin_edges
from cardsift.modelling.boosted_trees import BoostedTrees
from cardsift.modelling.boosting import fit_boosted_trees
from cardsift.modelling.matrix import to_training_examples
from cardsift.modelling.settings import ModelSettings
from cardsift.modelling.trees import NO_SPLIT, Tree
from cardsift.sources.tables import create_small_dataframe
from tests.rows import collect_by_key

# Enough trees to update the cached log-odds five times and truncate their lineage once.
SETTINGS = ModelSettings(boosted_trees=52, boosted_depth=3)

_rng = np.random.default_rng(4)
VECTORS = np.column_stack([_rng.normal(size=(600, 3)), np.full(600, 7.0)])
LABELS = (
    VECTORS[:, 0] * (1 + VECTORS[:, 1]) + _rng.normal(scale=0.5, size=600) > 0.5
).astype(int)


@pytest.fixture(scope="module")
def rows(spark):
    values = zip(range(600), LABELS.tolist(), VECTORS.tolist(), strict=True)
    return create_small_dataframe(
        spark, values, "id long, label int, features array<double>"
    )


@pytest.fixture(scope="module")
def model(rows):
    return fit_boosted_trees(to_training_examples(rows).repartition(3), 4, SETTINGS)


def derivatives(log_odds):
    probability = 1 / (1 + np.exp(-log_odds))
    return probability - LABELS, probability * (1 - probability)


def compute_split_gain(log_odds, node_mask, right_mask):
    gradient, hessian = derivatives(log_odds)
    child_masks = (node_mask & ~right_mask, node_mask & right_mask)
    if min(hessian[mask].sum() for mask in child_masks) < 1:
        return 0.0
    left, right, parent = (
        gradient[mask].sum() ** 2 / (hessian[mask].sum() + 1)
        for mask in (*child_masks, node_mask)
    )
    return max((left + right - parent) / 2, 0.0)


def test_splits_maximise_gain_and_leaf_values_match_newton_step(rows, model):
    candidates = {
        (feature, cut): VECTORS[:, feature] > edge
        for feature, bin_edges in enumerate(model.borders)
        for cut, edge in [*enumerate(bin_edges), (NO_SPLIT, np.inf)]
    }
    log_odds_history = [np.zeros(600)]
    for tree_index, tree in enumerate(model.trees):
        node_masks = {0: np.ones(600, dtype=bool)}
        for node in range(7):
            # Each level's splits are chosen one boosting round earlier than those of the level below.
            log_odds = log_odds_history[
                max(tree_index - (3 - (node + 1).bit_length()), 0)
            ]
            chosen = candidates[tree.feature[node], tree.cut[node]]
            best = max(
                candidates.values(),
                key=lambda right_mask: compute_split_gain(
                    log_odds, node_masks[node], right_mask
                ),
            )
            best_gain, chosen_gain = (
                compute_split_gain(log_odds, node_masks[node], right_mask)
                for right_mask in (best, chosen)
            )
            is_pruned = (
                tree.cut[node] == NO_SPLIT
                and compute_split_gain(log_odds_history[-1], node_masks[node], best)
                < 1e-3
            )
            assert is_pruned or chosen_gain == pytest.approx(best_gain, abs=1e-3)
            assert tree.gain[node] == pytest.approx(
                compute_split_gain(log_odds_history[-1], node_masks[node], chosen),
                abs=1e-3,
            )
            node_masks[2 * node + 1], node_masks[2 * node + 2] = (
                node_masks[node] & ~chosen,
                node_masks[node] & chosen,
            )

        gradient, hessian = derivatives(log_odds_history[-1])
        leaf_masks = np.array([node_masks[leaf] for leaf in range(7, 15)])
        assert tree.value[7:] == pytest.approx(
            -0.3 * (leaf_masks @ gradient) / (leaf_masks @ hessian + 1), abs=1e-4
        )
        log_odds_history.append(log_odds_history[-1] + tree.value[7:] @ leaf_masks)

    assert len(model.trees) == 52
    scores = collect_by_key(model.with_score(rows), "id", "score")
    assert [scores[row_id] for row_id in range(600)] == pytest.approx(
        1 / (1 + np.exp(-log_odds_history[-1]))
    )


def test_prunes_split_without_positive_gain():
    unpruned = Tree(np.array([0, 1, 1]), np.array([3, 4, 5]), np.empty(0), np.empty(0))
    tree = unpruned.finished(
        np.array([[-8.0, -8.0, 9.0, 1.0], [5.0, 5.0, 5.0, 5.0]]), learning_rate=1.0
    )
    assert tree.cut.tolist() == [3, NO_SPLIT, 5] and (tree.gain > 0).tolist() == [
        True,
        False,
        True,
    ]
    assert tree.value[3:] == pytest.approx([16 / 11, 0, -9 / 6, -1 / 6])


def test_bin_edges_match_global_quantiles_and_cover_tails(spark):
    values = np.random.default_rng(5).standard_t(3, size=(40_000, 2))
    bin_edges = compute_bin_edges(
        create_small_dataframe(spark, zip(values.tolist()), "features array<double>"),
        2,
        bins=64,
    )
    quantile_levels = (1 - np.cos(np.pi * np.arange(1, 64) / 64)) / 2
    assert bin_edges == pytest.approx(
        np.quantile(values, quantile_levels, axis=0, method="inverted_cdf").T, rel=2**-7
    )
    assert 0 < (values[:, 0] > bin_edges[0, -1]).mean() < 0.001


def test_fit_is_independent_of_partitioning_and_unpersists_rdds(spark, rows, model):
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    refitted = fit_boosted_trees(
        to_training_examples(rows).repartition(40),
        4,
        ModelSettings(boosted_trees=3, boosted_depth=3),
    )
    assert refitted.to_json() == model._replace(trees=model.trees[:3]).to_json()
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_cache_eviction_during_fit_does_not_change_model(
    spark, rows, model, monkeypatch
):
    original_tree_reduce = RDD.treeReduce
    call_counter = itertools.count(1)

    def tree_reduce_with_eviction(*args):
        if next(call_counter) == 25:
            for cached_rdd in list(
                spark.sparkContext._jsc.getPersistentRDDs().values()
            ):
                cached_rdd.unpersist(True)
        return original_tree_reduce(*args)

    monkeypatch.setattr(RDD, "treeReduce", tree_reduce_with_eviction)
    recovered = fit_boosted_trees(
        to_training_examples(rows).repartition(2),
        4,
        ModelSettings(boosted_trees=25, boosted_depth=3),
    )
    assert recovered.to_json() == model._replace(trees=model.trees[:25]).to_json()


def test_contributions_and_baseline_sum_to_log_odds(rows, model):
    explanations = (
        model.with_score(rows)
        .select("score", model.contributions().alias("parts"))
        .toArrow()
    )
    contributions = np.array(explanations["parts"].to_pylist())
    scores = explanations["score"].to_numpy()
    assert model.baseline() + contributions.sum(axis=1) == pytest.approx(
        np.log(scores / (1 - scores)), abs=1e-8
    )
    assert not contributions[:, 3].any()


def test_importances_sum_to_one_and_rank_informative_features_first(model):
    importances = model.importances()
    assert sum(importances) == pytest.approx(1)
    assert min(importances[:2]) > importances[2] > importances[3] == 0


def test_json_round_trip_preserves_scores(rows, model):
    restored = BoostedTrees.from_json(model.to_json())
    assert collect_by_key(restored.with_score(rows), "id", "score") == collect_by_key(
        model.with_score(rows), "id", "score"
    )
