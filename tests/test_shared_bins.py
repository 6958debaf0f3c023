"""Tests that both tree models share a single binning pass over the training data."""

from __future__ import annotations

import numpy as np
import pytest

from cardsift.modelling.classifiers import (
    BOOSTED,
    FOREST,
    fit_boosted,
    fit_forest,
    fit_models,
)
from cardsift.modelling.matrix import to_training_examples
from cardsift.modelling.settings import ModelSettings
from tests.costs import make_random_examples, sum_shuffle_write_bytes, stages_run


@pytest.mark.parametrize(("bins", "most_shuffles"), [(30, 1.3), (256, 2)])
def test_joint_fit_matches_separate_fits_with_less_shuffling(
    spark, bins, most_shuffles
):
    settings = ModelSettings(
        forest_trees=3,
        forest_depth=3,
        boosted_trees=2,
        boosted_depth=3,
        boosted_bins=bins,
    )
    train_df = to_training_examples(make_random_examples(spark, 20_000).rows).coalesce(
        1
    )
    with stages_run(spark) as joint_stages:
        models = fit_models(train_df, settings, (FOREST, BOOSTED))
    with stages_run(spark) as boosted_stages:
        boosted = fit_boosted(train_df, settings)
    assert (
        list(models) == [FOREST, BOOSTED]
        and models[BOOSTED].to_json() == boosted.to_json()
    )
    np.testing.assert_array_equal(
        models[FOREST].importances(), fit_forest(train_df, settings).importances()
    )
    assert sum_shuffle_write_bytes(
        joint_stages
    ) < most_shuffles * sum_shuffle_write_bytes(boosted_stages)
