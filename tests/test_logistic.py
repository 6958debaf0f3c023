"""Test the shuffle cost of fitting logistic regression."""

from __future__ import annotations

from cardsift.modelling.classifiers import fit_logistic
from cardsift.modelling.matrix import to_training_examples
from tests.costs import make_random_examples, sum_shuffle_write_bytes, stages_run


def test_fit_logistic_does_not_shuffle_training_rows(spark):
    train_df = to_training_examples(make_random_examples(spark, 40_000).rows)
    with stages_run(spark) as stages:
        weights = fit_logistic(train_df).model.coefficients.toArray()
    assert sum_shuffle_write_bytes(stages) < 40_000
    assert weights[:3].min() > 1 and abs(weights[3:]).max() < 0.1
