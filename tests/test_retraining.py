"""Tests that retraining uses point-in-time labels and promotes a model only if it performs better."""

from __future__ import annotations

from dataclasses import replace
from cardsift.modelling.settings import ModelSettings
from cardsift.plans import models, training_data_sql
from cardsift.sources.tables import label_updates
from tests.comparing import run_sql

SMALL_MODEL_SETTINGS = ModelSettings(boosted_trees=8, boosted_depth=3)


def test_each_version_is_trained_on_point_in_time_labels_and_tested_on_latest_labels(
    spark, medium_tables
):
    examples_sql = f"""
        SELECT DISTINCT id, label, transaction_ts FROM ({training_data_sql.FEATURE_MATRIX})
        JOIN card_transactions USING (id) ORDER BY transaction_ts, id"""
    examples = run_sql(examples_sql, medium_tables).to_pandas()
    label_updates_sql = (
        "FROM label_updates WHERE class IN (0, 1) ORDER BY reported_at, update_id"
    )
    label_updates = run_sql(label_updates_sql, medium_tables).to_pandas()

    def resolve_labels(split, updates):
        return (
            split["id"]
            .map(updates.groupby("id")["class"].last())
            .fillna(split["label"])
        )

    result = (
        models.retrain_and_promote(spark, medium_tables, SMALL_MODEL_SETTINGS)
        .toArrow()
        .sort_by("version")
        .to_pylist()
    )
    test_set = examples[3 * len(examples) // 4 :]
    for version, train_set in enumerate(
        (examples[: len(examples) // 2], examples[: 3 * len(examples) // 4]), start=1
    ):
        as_of = train_set["transaction_ts"].max()
        train_labels = resolve_labels(
            train_set, label_updates[label_updates["reported_at"] <= as_of]
        )
        train_stats = [
            as_of,
            len(train_set),
            train_labels.sum(),
            (train_labels != train_set["label"]).sum(),
        ]
        assert [*result[version - 1].values()][:7] == [
            version,
            *train_stats,
            len(test_set),
            resolve_labels(test_set, label_updates).sum(),
        ]
    champion, challenger = result
    assert min(champion["roc_auc"], challenger["roc_auc"]) >= 0.65
    assert (
        champion["in_service"]
        != challenger["in_service"]
        == (challenger["roc_auc"] > champion["roc_auc"])
    )
