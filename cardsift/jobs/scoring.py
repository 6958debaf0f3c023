"""Train the deployable model, and score the payment feed with it in a separate run."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from cardsift.modelling.fraud_model import FraudModel
from cardsift.modelling.matrix import select_complete_inputs
from cardsift.modelling.registry import ModelRegistry
from cardsift.modelling.settings import DEFAULT_SETTINGS, ModelSettings
from cardsift.modelling.training_set import TrainingSet
from cardsift.operators.cleaning import compute_fill_values
from cardsift.operators.features import prepare_card_payments, with_all_features
from cardsift.schema import NUMERIC_COLUMNS, enforce_schema, schema_of
from cardsift.sources.catalog import Namespace
from cardsift.sources.scratch import materialize, temporary_scratch

SCORES_TABLE = "fraud_scores"
EXPLANATIONS_TABLE = "flag_explanations"

_REQUIRED_SCHEMA = schema_of(
    ("id", "transaction_ts", "card_id", *NUMERIC_COLUMNS, "class")
)


def train_model(
    feed_df: DataFrame, model_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> Column:
    """Fit the gradient-boosted model on the feed's labelled payments and save it with its preprocessing state.

    Returns a predicate on ``id`` and ``label`` that selects the labelled payments held out for testing.
    """
    with temporary_scratch(feed_df.sparkSession):
        payments_df = _prepare_payments(feed_df)
        medians = compute_fill_values(payments_df)
        training_set = TrainingSet.build(
            materialize(_build_model_inputs(payments_df, medians).filter("labelled")),
            settings,
        )
        FraudModel.fit(training_set, medians, settings).save(
            feed_df.sparkSession, model_dir
        )
        return training_set.is_test


def score_feed(feed_df: DataFrame, model_dir: str, namespace: Namespace) -> DataFrame:
    """Score all usable payments, labelled or not, with the production model; publish and return the scores."""
    model = ModelRegistry(feed_df.sparkSession, model_dir).in_service()
    with temporary_scratch(feed_df.sparkSession):
        scores_df = model.score(
            _build_model_inputs(_prepare_payments(feed_df), model.medians)
        )
        return namespace.publish(
            SCORES_TABLE,
            scores_df.select("id", "labelled", "label", "score", "prediction"),
        )


def explain_flags(
    feed_df: DataFrame, model_dir: str, namespace: Namespace
) -> DataFrame:
    """Publish and return the contributing features for each payment flagged by the production model."""
    model = ModelRegistry(feed_df.sparkSession, model_dir).in_service()
    with temporary_scratch(feed_df.sparkSession):
        return namespace.publish(
            EXPLANATIONS_TABLE,
            model.explain(
                _build_model_inputs(_prepare_payments(feed_df), model.medians)
            ),
        )


def _prepare_payments(feed_df: DataFrame) -> DataFrame:
    return prepare_card_payments(
        enforce_schema(feed_df, _REQUIRED_SCHEMA, "the payment feed")
    )


def _build_model_inputs(
    payments_df: DataFrame, medians: Mapping[str, float]
) -> DataFrame:
    with_label_flag_df = payments_df.withColumn("labelled", col("class").isNotNull())
    return select_complete_inputs(
        with_all_features(with_label_flag_df, medians), "labelled"
    )
