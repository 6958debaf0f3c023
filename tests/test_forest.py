"""Test the storage and shuffle cost of fitting the distributed random forest."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from cardsift.modelling.classifiers import fit_forest
from cardsift.modelling.matrix import to_training_examples
from cardsift.modelling.settings import ModelSettings
from tests.costs import make_random_examples, sum_shuffle_write_bytes, stages_run

SETTINGS = ModelSettings(forest_trees=4, forest_depth=5)


@pytest.fixture(scope="module")
def data(spark):
    return make_random_examples(spark, 500)


def compute_impurity_decrease(weights, labels, right_mask):
    def weighted_gini(node_weights):
        return (
            2
            * (node_weights @ labels)
            * (node_weights @ (1 - labels))
            / max(node_weights.sum(), 1)
        )

    return (
        weighted_gini(weights)
        - weighted_gini(weights * right_mask)
        - weighted_gini(weights * ~right_mask)
    )


def test_storage_and_shuffle_bytes_per_row_stay_bounded_with_many_trees(spark):
    shuffle_bytes = []
    for num_rows in (40_000, 80_000):
        train_df = to_training_examples(make_random_examples(spark, num_rows).rows)
        with stages_run(spark) as stages:
            fit_forest(
                train_df.coalesce(1),
                replace(SETTINGS, forest_trees=200, forest_depth=2),
            )
        assert 0 < max(stage.inputBytes() for stage in stages) < 400 * num_rows
        shuffle_bytes.append(sum_shuffle_write_bytes(stages))
    # Histograms add a fixed shuffle overhead, so subtract the two runs to isolate the per-row cost.
    assert shuffle_bytes[1] - shuffle_bytes[0] < 100 * 40_000
