"""Test that vectorised random forest scoring matches the equivalent MLlib model."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import expr

from cardsift.modelling.classifiers import MLlibClassifier, fit_forest
from cardsift.modelling.matrix import to_training_examples
from cardsift.modelling.settings import ModelSettings
from tests.comparing import get_physical_plan
from tests.costs import make_random_examples
from tests.rows import collect_by_key


@pytest.mark.parametrize("varying", [33, 6])
def test_vectorised_scores_exactly_match_mllib(spark, varying):
    # When most features are constant, many nodes have no valid split among their candidate features.
    features = expr(
        f"concat(slice(features, 1, {varying}), array_repeat(0D, {33 - varying}))"
    )
    df = (
        make_random_examples(spark, 500)
        .rows.withColumn("features", features)
        .coalesce(1)
    )
    forest = fit_forest(to_training_examples(df), ModelSettings(forest_trees=20))
    mllib_model = MLlibClassifier(forest.model)
    assert "ArrowEvalPython" in get_physical_plan(forest.with_score(df))
    assert collect_by_key(forest.with_score(df), "id", "score") == collect_by_key(
        mllib_model.with_score(df), "id", "score"
    )
    assert forest.importances() == pytest.approx(mllib_model.importances(), abs=1e-14)
