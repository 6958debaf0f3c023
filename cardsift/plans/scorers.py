"""Queries that evaluate deployed models against the feed's labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsift.operators.metrics import (
    rank_by_auc,
    compute_daily_metrics,
    compute_classification_metrics,
    estimate_roc_auc,
    compute_metrics_with_auc,
    join_scores_with_labels,
    compute_metrics_by_threshold,
)
from cardsift.sources.tables import read_card_feed, read_score_log


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, accuracy, precision, recall and F1."""
    return compute_classification_metrics(_load_labelled_scores(spark, data_dir))


def roc_auc_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models by exact ROC-AUC and include the mean across all models."""
    return rank_by_auc(compute_metrics_with_auc(_load_labelled_scores(spark, data_dir)))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC-AUC to within 0.0014, without sorting the scores."""
    return estimate_roc_auc(_load_labelled_scores(spark, data_dir))


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision-recall and ROC curves, and flag the threshold with the best F1."""
    return compute_metrics_by_threshold(_load_labelled_scores(spark, data_dir))


def daily_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily metrics for each model to detect performance degradation."""
    return compute_daily_metrics(_load_labelled_scores(spark, data_dir))


def _load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_scores_with_labels(
        read_score_log(spark, data_dir), read_card_feed(spark, data_dir)
    )
