"""Tests for the query plan of SMOTE samples, which is re-executed on every scan of a training set."""

from __future__ import annotations

import numpy as np
from pyspark.sql.functions import expr

from cardsift.modelling.oversampling import generate_smote_samples
from cardsift.session import overridden
from tests.comparing import get_physical_plan
from tests.costs import make_random_examples, sum_shuffle_write_bytes, stages_run


def test_synthetic_vectors_use_codegen_and_are_exact(spark):
    examples = make_random_examples(spark, 200)
    synthetic_df = generate_smote_samples(examples.rows)
    assert "lambdafunction" not in get_physical_plan(synthetic_df)
    samples = synthetic_df.toArrow().to_pydict()
    base = examples.vectors[samples["base_id"]]
    neighbour = examples.vectors[samples["neighbour_id"]]
    assert (
        len(base)
        and samples["features"]
        == (base + np.array(samples["step"])[:, None] * (neighbour - base)).tolist()
    )


def test_scanning_synthetic_rows_does_not_shuffle_with_many_samples_per_pair(spark):
    df = make_random_examples(spark, 10_000).rows.withColumn(
        "label", expr("int(id < 7)")
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        synthetic_df = generate_smote_samples(df)
        with stages_run(spark) as stages:
            samples = synthetic_df.toArrow()
    assert len(samples) == len(samples["step"].unique()) == 10_000 - 2 * 7
    assert sum_shuffle_write_bytes(stages) == 0
