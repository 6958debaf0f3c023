"""Queries that train, compare, explain and deploy the fraud classifiers."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from cardsift.jobs.delivery import deliver_reports, read_report_cells
from cardsift.jobs.full_run import run_pipeline
from cardsift.jobs.preparation import FEATURE_TABLE, prepare_raw
from cardsift.jobs.reporting import report_on_table
from cardsift.jobs.retraining import retrain
from cardsift.jobs.scoring import score_feed, train_model
from cardsift.modelling.classifiers import BOOSTED, FITTERS, FOREST, LOGISTIC
from cardsift.modelling.experiments import (
    TREE_MODELS,
    Experiment,
    odds_ratios,
    on_later_transactions,
    with_and_without_oversampling,
)
from cardsift.modelling.fraud_model import FraudModel
from cardsift.modelling.matrix import select_complete_inputs, build_feed_inputs
from cardsift.modelling.settings import DEFAULT_SETTINGS, ModelSettings
from cardsift.modelling.splitting import split_name
from cardsift.modelling.training_set import TrainingSet
from cardsift.operators.cleaning import compute_fill_values
from cardsift.operators.features import prepare_card_payments, with_all_features
from cardsift.sources.catalog import Namespace
from cardsift.sources.replay import restore_csv_drop
from cardsift.sources.scratch import materialize_step, new_scratch_path
from cardsift.sources.tables import (
    read_card_feed,
    label_updates,
    read_line_archive,
    read_raw_transactions,
)


def train_logistic(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit the baseline logistic regression on the balanced training set, and score every payment."""
    return _run_experiment(spark, data_dir, settings, LOGISTIC).scores(LOGISTIC)


def train_forest(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit the random forest on the balanced training set, and score every payment."""
    return _run_experiment(spark, data_dir, settings, FOREST).scores(FOREST)


def train_boosted(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit the gradient-boosted trees on the balanced training set, and score every payment."""
    return _run_experiment(spark, data_dir, settings, BOOSTED).scores(BOOSTED)


def model_performance_summary(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit the three classifiers on the same rows, and compare them on the same held-out test set."""
    return _run_experiment(spark, data_dir, settings, *FITTERS).performance()


def rf_feature_importances(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank features by impurity-based importance in the random forest."""
    return _run_experiment(spark, data_dir, settings, FOREST).importances(FOREST)


def gbt_feature_importances(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank features by mean split gain in the gradient-boosted trees."""
    return _run_experiment(spark, data_dir, settings, BOOSTED).importances(BOOSTED)


def top_features(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the top four features of each tree model, showing where the two models agree."""
    return _run_experiment(spark, data_dir, settings, *TREE_MODELS).leading_features()


def logistic_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud odds ratio for a one-standard-deviation increase in each feature."""
    return odds_ratios(build_feed_inputs(read_card_feed(spark, data_dir)))


def oversampling_effect(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare the same models trained with and without oversampling."""
    return with_and_without_oversampling(
        build_feed_inputs(read_card_feed(spark, data_dir)), settings
    )


def out_of_time_evaluation(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate production performance by training on earlier payments and testing on later ones."""
    return on_later_transactions(
        build_feed_inputs(read_card_feed(spark, data_dir), "transaction_ts"), settings
    )


def saved_model_scoring(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Save the boosted model with its preprocessing, then load it to score all payments, labelled or not."""
    feed = read_card_feed(spark, data_dir)
    model_dir = new_scratch_path(spark, "model")
    is_test = train_model(feed, model_dir, settings)
    scores = score_feed(feed, model_dir, Namespace.temporary(spark))
    split = when(col("labelled"), split_name(is_test)).alias("split")
    return scores.select("id", "labelled", split, "score", "prediction")


def retrain_and_promote(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Deploy a model trained on the first 50% of the feed, retrain on 75%, and promote the new model if better."""
    feed = read_card_feed(spark, data_dir)
    updates = label_updates(spark, data_dir)
    models_dir = new_scratch_path(spark, "models")
    retrain(feed, updates, models_dir, settings, train_share=Fraction(1, 2))
    return retrain(feed, updates, models_dir, settings)


def flag_explanations(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Explain each flagged payment to investigators using the three features that raised its score most."""
    payments = prepare_card_payments(read_card_feed(spark, data_dir))
    medians = compute_fill_values(payments)
    inputs = materialize_step(
        spark, lambda: select_complete_inputs(with_all_features(payments, medians))
    )
    return FraudModel.fit(
        TrainingSet.build(inputs, settings), medians, settings
    ).explain(inputs)


def train_and_export_reports(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build features from the raw table, run the modelling job, export nine reports and return the KPIs."""
    namespace = Namespace.temporary(spark)
    prepare_raw(read_raw_transactions(spark, data_dir), namespace)
    return report_on_table(
        spark,
        namespace.qualified(FEATURE_TABLE),
        new_scratch_path(spark, "reports"),
        settings,
    )


def report_files_publish(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the nine reports under stable file names, then read back and return every cell."""
    features = prepare_raw(
        read_raw_transactions(spark, data_dir), Namespace.temporary(spark)
    )
    return read_report_cells(
        deliver_reports(features, new_scratch_path(spark, "reports"), settings)
    )


def csv_to_reports(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the full pipeline from the CSV drop to the nine reports, and return a summary of the output files."""
    csv_drop = restore_csv_drop(read_line_archive(spark, data_dir))
    return run_pipeline(
        csv_drop,
        Namespace.temporary(spark),
        new_scratch_path(spark, "reports"),
        settings,
    )


def _run_experiment(
    spark: SparkSession, data_dir: str, settings: ModelSettings, *model_names: str
) -> Experiment:
    return Experiment.run(
        TrainingSet.build(build_feed_inputs(read_card_feed(spark, data_dir)), settings),
        model_names,
        settings,
    )
