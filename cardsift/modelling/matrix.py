"""Model inputs from the feature table: 33 numeric features and a label per transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardsift.functions.draws import random_long
from cardsift.functions.labels import fraud_label
from cardsift.functions.numbers import all_not_null
from cardsift.operators.features import build_card_features
from cardsift.schema import MODEL_FEATURES
from cardsift.sources.scratch import materialize_step


def select_model_inputs(features: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``id``, ``label``, ``extra_columns`` and each of ``MODEL_FEATURES`` cast to double, keeping nulls."""
    feature_exprs = (f"double({name}) AS {name}" for name in MODEL_FEATURES)
    return features.withColumn("label", fraud_label()).selectExpr(
        "id", "label", *extra_columns, *feature_exprs
    )


def select_complete_inputs(features: DataFrame, *extra_columns: str) -> DataFrame:
    """Apply ``select_model_inputs`` and keep only the transactions with no null features."""
    return select_model_inputs(features, *extra_columns).filter(
        all_not_null(MODEL_FEATURES)
    )


def build_feed_inputs(feed: DataFrame, *extra_columns: str) -> DataFrame:
    """Build the feed's features, apply ``select_complete_inputs`` and materialise the result for repeated scans."""
    return materialize_step(
        feed.sparkSession,
        lambda: select_complete_inputs(build_card_features(feed), *extra_columns),
    )


def to_training_examples(df: DataFrame, identity: str = "id") -> DataFrame:
    """Select ``label``, the ``features`` array and ``draw``, a pseudo-random key derived from ``identity``.

    Training partitions and sorts rows by ``draw``, so it is reproducible and duplicate rows do not cause skew.
    """
    return df.select(
        "label", "features", random_long(identity, "example").alias("draw")
    )
