"""Test classifier performance on held-out data, and the queries and jobs that use the classifiers.

Model quality is checked once, with the full hyperparameters. Tests of the surrounding pipeline use fewer trees.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from cardsift.jobs.scoring import train_model
from cardsift.modelling.classifiers import BOOSTED, FITTERS, FOREST, LOGISTIC
from cardsift.modelling.matrix import build_feed_inputs
from cardsift.modelling.settings import ModelSettings
from cardsift.plans import models, streams, streams_sql, training_data_sql
from cardsift.schema import MODEL_FEATURES, AVG_SPEND
from cardsift.sources.tables import read_card_feed
from tests.comparing import assert_same_rows, run_sql
from tests.rows import collect_by_key, deliver

SMALL_MODEL_SETTINGS = ModelSettings(
    forest_trees=8, boosted_trees=8, logistic_iterations=15
)
MEDIUM_MODEL_SETTINGS = ModelSettings(
    forest_trees=20, boosted_trees=12, logistic_iterations=15
)


def roc_auc(scored: pd.DataFrame) -> float:
    fraud_scores, non_fraud_scores = (
        scored["score"][scored["label"] == label].to_numpy() for label in (1, 0)
    )
    return (np.sign(fraud_scores[:, None] - non_fraud_scores).mean() + 1) / 2


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def assert_valid_scores(scored: pd.DataFrame) -> None:
    assert scored["id"].is_unique
    assert scored["score"].between(0, 1).all()
    assert (scored["prediction"] == (scored["score"] > 0.5)).all()


@pytest.fixture(scope="module")
def matrix(awkward_tables):
    return (
        run_sql(training_data_sql.FEATURE_MATRIX, awkward_tables)
        .to_pandas()
        .set_index("id")
    )


@pytest.fixture(scope="module")
def inputs(spark, awkward_tables):
    return build_feed_inputs(read_card_feed(spark, awkward_tables))


@pytest.fixture(scope="module")
def stored_model(spark, small_tables, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("model"))
    train_model(read_card_feed(spark, small_tables), model_dir, SMALL_MODEL_SETTINGS)
    return model_dir


@pytest.mark.parametrize(
    "query", [models.train_logistic, models.train_forest, models.train_boosted]
)
def test_scores_every_valid_payment(spark, awkward_tables, matrix, query):
    scored = to_pandas(query(spark, awkward_tables, SMALL_MODEL_SETTINGS))
    assert list(scored.columns) == ["id", "split", "label", "score", "prediction"]
    assert_valid_scores(scored)
    assert scored.set_index("id")["label"].to_dict() == matrix["label"].to_dict()
    assert roc_auc(scored[scored["split"] == "train"]) > 0.9


def test_importances_are_sorted_and_normalised_and_match_top_four_features(
    spark, awkward_tables
):
    top_features = to_pandas(
        models.top_features(spark, awkward_tables, SMALL_MODEL_SETTINGS)
    )
    assert (
        top_features["in_both"] == top_features["feature"].duplicated(keep=False)
    ).all()
    for name, query in (
        (FOREST, models.rf_feature_importances),
        (BOOSTED, models.gbt_feature_importances),
    ):
        ranking = to_pandas(query(spark, awkward_tables, SMALL_MODEL_SETTINGS))
        assert sorted(ranking["feature"]) == sorted(MODEL_FEATURES)
        assert (
            ranking["importance"].is_monotonic_decreasing
            and ranking["importance"].min() >= 0
        )
        assert ranking["importance"].sum() == pytest.approx(1)
        model_top_features = top_features[top_features["model"] == name].sort_values(
            "rank"
        )
        assert model_top_features["feature"].tolist() == ranking["feature"][:4].tolist()
        assert model_top_features["importance"].tolist() == pytest.approx(
            ranking["importance"][:4].tolist()
        )


def test_odds_ratios_match_newtons_method(spark, awkward_tables, matrix):
    vectors = np.array(matrix["features"].tolist())
    labels = matrix["label"].to_numpy()
    design = np.column_stack(
        [(vectors - vectors.mean(axis=0)) / vectors.std(axis=0), np.ones(len(labels))]
    )
    penalty = np.diag([1.0] * 33 + [0.0])
    weights = np.zeros(34)
    for _ in range(50):
        probability = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T * (probability * (1 - probability)) @ design + penalty
        weights -= np.linalg.solve(
            hessian, design.T @ (probability - labels) + penalty @ weights
        )
    expected = dict(zip((*MODEL_FEATURES, "intercept"), np.exp(weights), strict=True))
    actual = collect_by_key(
        models.logistic_odds_ratios(spark, awkward_tables), "term", "odds_ratio"
    )
    assert actual == pytest.approx(expected, rel=1e-6)


def test_oversampling_changes_only_training_rows(spark, awkward_tables, matrix):
    trials = to_pandas(
        models.oversampling_effect(spark, awkward_tables, SMALL_MODEL_SETTINGS)
    )
    assert len(trials.drop_duplicates(["name", "oversampled"])) == 4
    assert set(trials["test_rows"]) == {math.ceil(len(matrix) / 4)}
    oversampled = trials[trials["oversampled"]]
    baseline = trials[~trials["oversampled"]]
    assert set(baseline["train_frauds"] + baseline["test_frauds"]) == {
        matrix["label"].sum()
    }
    assert set(oversampled["train_rows"]) == set(2 * oversampled["train_frauds"])
    assert set(oversampled["train_frauds"]) == set(
        baseline["train_rows"] - baseline["train_frauds"]
    )


def test_out_of_time_evaluation_holds_out_latest_quarter_of_rows(
    spark, awkward_tables, matrix
):
    timestamps = pd.read_parquet(
        f"{awkward_tables}/card_transactions.parquet", columns=["id", "transaction_ts"]
    )
    sorted_rows = (
        timestamps.drop_duplicates()
        .join(matrix, "id", how="inner")
        .sort_values(["transaction_ts", "id"])
    )
    holdout = sorted_rows.tail(math.ceil(len(matrix) / 4))
    result_df = models.out_of_time_evaluation(
        spark, awkward_tables, SMALL_MODEL_SETTINGS
    )
    expected = (
        holdout["transaction_ts"].min(),
        len(matrix) - len(holdout),
        len(holdout),
        holdout["label"].sum(),
    )
    actual = collect_by_key(
        result_df, "name", "test_from", "train_rows", "test_rows", "test_frauds"
    )
    assert actual == dict.fromkeys(FITTERS, expected)


def test_unlabelled_payments_are_scored_but_excluded_from_splits(
    spark, awkward_tables, matrix
):
    scored = to_pandas(
        models.saved_model_scoring(spark, awkward_tables, SMALL_MODEL_SETTINGS)
    )
    assert_valid_scores(scored)
    unlabelled_ids = set(
        run_sql("SELECT id FROM card_transactions WHERE class IS NULL", awkward_tables)[
            "id"
        ].to_pylist()
    )
    assert scored.set_index("id")["labelled"].to_dict() == {
        row_id: row_id not in unlabelled_ids for row_id in matrix.index
    }
    assert (scored["split"].notna() == scored["labelled"]).all()
    assert (scored["split"] == "test").sum() == math.ceil(scored["labelled"].sum() / 4)


def test_flag_explanations_list_top_contributing_features(
    spark, awkward_tables, matrix
):
    reasons = to_pandas(
        models.flag_explanations(spark, awkward_tables, SMALL_MODEL_SETTINGS)
    ).sort_values(["id", "rank"])
    assert (
        len(reasons)
        and (reasons["score"] > 0.5).all()
        and (reasons["contribution"] > 0).all()
    )
    assert matrix["label"][reasons["id"].unique()].mean() > 10 * matrix["label"].mean()
    for row_id, group in reasons.groupby("id"):
        assert (
            group["rank"].tolist() == [1, 2, 3][: len(group)]
            and group["contribution"].is_monotonic_decreasing
        )
        feature_values = dict(
            zip(MODEL_FEATURES, matrix["features"][row_id], strict=True)
        )
        assert group["value"].tolist() == pytest.approx(
            [feature_values[name] for name in group["feature"]]
        )


def test_streaming_scores_use_point_in_time_features(spark, awkward_tables):
    scores = streams.stream_fraud_scoring(
        spark, awkward_tables, SMALL_MODEL_SETTINGS
    ).toArrow()
    features = run_sql(
        streams_sql.POINT_IN_TIME_CARD_FEATURES, awkward_tables
    ).drop_columns(["card_id", "transaction_ts"])
    assert_same_rows(scores.select(features.column_names), features)

    load_times = pd.read_parquet(
        f"{awkward_tables}/card_transactions.parquet", columns=["id", "raw_loaded_at"]
    )
    scored = (
        scores.to_pandas()
        .merge(load_times.drop_duplicates())
        .sort_values(["raw_loaded_at", "id"])
    )
    assert_valid_scores(scored)
    assert scored["is_test"].is_monotonic_increasing and scored[
        "is_test"
    ].sum() == math.ceil(len(scored) / 4)
    assert roc_auc(scored[~scored["is_test"]]) > 0.9


def test_all_models_meet_minimum_auc_on_large_dataset(spark, large_tables):
    auc_by_model = collect_by_key(
        models.model_performance_summary(spark, large_tables, MEDIUM_MODEL_SETTINGS),
        "name",
        "roc_auc",
    )
    assert (
        min(auc_by_model[LOGISTIC], auc_by_model[FOREST]) >= 0.95
        and auc_by_model[BOOSTED] >= 0.9
    )


@pytest.mark.parametrize(
    "query", [models.oversampling_effect, models.out_of_time_evaluation]
)
def test_compared_models_meet_minimum_holdout_auc(spark, medium_tables, query):
    trials = to_pandas(query(spark, medium_tables, MEDIUM_MODEL_SETTINGS))
    assert trials["test_frauds"].min() >= 20 and trials["roc_auc"].min() >= 0.75


def test_batch_and_streaming_scores_meet_minimum_holdout_auc(spark, medium_tables):
    labels = run_sql(
        "SELECT DISTINCT id, class AS label FROM card_transactions", medium_tables
    ).to_pandas()
    batch_scores = to_pandas(
        models.saved_model_scoring(spark, medium_tables, MEDIUM_MODEL_SETTINGS).where(
            "split = 'test'"
        )
    )
    streaming_scores = to_pandas(
        streams.stream_fraud_scoring(spark, medium_tables, MEDIUM_MODEL_SETTINGS).where(
            "is_test"
        )
    )
    assert min(roc_auc(batch_scores.merge(labels)), roc_auc(streaming_scores)) >= 0.75
