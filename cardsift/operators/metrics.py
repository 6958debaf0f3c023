"""Classification metrics for fraud scores.

*Scored* rows have a ``score`` and a 0/1 ``label``. Precision, recall and F1 are always computed for the fraud
class only, because averaging over both classes would hide missed fraud.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    desc_nulls_last,
    explode,
    expr,
    percentile_approx,
    row_number,
    struct,
    when,
)

from cardsift.functions.clock import utc_date
from cardsift.functions.labels import FLAG_THRESHOLD, fraud_label, is_flagged
from cardsift.functions.numbers import finite_or_null, literal, ratio_or_zero
from cardsift.operators.joins import join_lookup
from cardsift.operators.ordering import with_running_totals
from cardsift.sources.scratch import materialize

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")
METRIC_COLUMNS = ("accuracy", "precision", "recall", "f1", "roc_auc")

# The ROC-AUC approximation error is at most 1 / points + 2 / accuracy = 0.0014.
_AUC_POINTS = 1_000
_AUC_SKETCH_ACCURACY = 5_000


def filter_valid_scores(score_log: DataFrame) -> DataFrame:
    """Return the score log entries that have a finite score."""
    return score_log.filter(finite_or_null("score").isNotNull()).select(
        "id", "name", "score"
    )


def join_scores_with_labels(score_log: DataFrame, feed: DataFrame) -> DataFrame:
    """Join each distinct valid score to its payment's ``label`` and ``transaction_ts``.

    Both sides are deduplicated before the join, so a payment matches at most one row per scorer.
    """
    payments = feed.select(
        "id", "transaction_ts", fraud_label().alias("label")
    ).dropDuplicates(["id"])
    return filter_valid_scores(score_log).distinct().join(payments, "id")


def with_classification_metrics(confusion_counts: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall and F1 to confusion counts; each is 0 where it is undefined."""
    tp, fp, fn, tn = map(col, CONFUSION_COLUMNS)
    return confusion_counts.withColumns(
        {
            "accuracy": ratio_or_zero(tp + tn, tp + fp + fn + tn),
            "precision": ratio_or_zero(tp, tp + fp),
            "recall": ratio_or_zero(tp, tp + fn),
            "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        }
    )


def compute_classification_metrics(
    scored: DataFrame, by: Sequence[str] = ("name",), threshold: float = FLAG_THRESHOLD
) -> DataFrame:
    """Compute confusion counts and classification metrics per group at the given threshold."""
    return with_classification_metrics(
        _with_class_counts(scored).groupBy(*by).agg(*_confusion_counts(threshold))
    )


def compute_metrics_with_auc(
    scored: DataFrame, by: Sequence[str] = ("name",), threshold: float = FLAG_THRESHOLD
) -> DataFrame:
    """Like ``compute_classification_metrics``, plus ``positives``, ``negatives`` and the exact ``roc_auc``."""
    cumulative = _sweep(
        materialize(_aggregate_by_score(_with_class_counts(scored), by)), by
    )
    return with_classification_metrics(
        cumulative.groupBy(*by).agg(
            *_confusion_counts(threshold), *_class_totals(), _roc_auc()
        )
    )


def estimate_roc_auc(scored: DataFrame, by: Sequence[str] = ("name",)) -> DataFrame:
    """Estimate ``roc_auc`` per group to within 0.0014, with exact ``positives`` and ``negatives``.

    Each class is reduced to evenly spaced quantiles of its scores in one pass, with no sort. The error bound
    is rank-based, so it holds even when scores are tied or tightly clustered.
    """
    probabilities = literal(
        [(point + 0.5) / _AUC_POINTS for point in range(_AUC_POINTS)]
    )
    sketches = (
        _with_class_counts(scored)
        .groupBy(*by, "label")
        .agg(
            *_class_totals(),
            percentile_approx("score", probabilities, _AUC_SKETCH_ACCURACY).alias(
                "score"
            ),
        )
    )
    # Each quantile point is weighted by its full class size; this uniform scaling does not affect the AUC.
    score_counts = _aggregate_by_score(
        sketches.withColumn("score", explode("score")), by
    )
    class_sizes = [
        expr(f"sum({column}) div {_AUC_POINTS}").alias(column)
        for column in ("positives", "negatives")
    ]
    return (
        _sweep(score_counts, by, largest_group=2 * _AUC_POINTS)
        .groupBy(*by)
        .agg(*class_sizes, _roc_auc())
    )


def rank_by_auc(metrics: DataFrame) -> DataFrame:
    """Rank the per-scorer output of ``compute_metrics_with_auc`` by ROC-AUC and add the mean across scorers."""
    return metrics.select(
        "name",
        "positives",
        "negatives",
        "roc_auc",
        row_number()
        .over(Window.orderBy(desc_nulls_last("roc_auc"), "name"))
        .alias("rank"),
        avg("roc_auc").over(Window.partitionBy()).alias("avg_roc_auc"),
    )


def compute_daily_metrics(scored: DataFrame) -> DataFrame:
    """Compute volume and classification metrics per scorer and UTC payment date."""
    dated = scored.filter(col("transaction_ts").isNotNull()).withColumn(
        "date", utc_date()
    )
    return compute_metrics_with_auc(dated, ["name", "date"]).select(
        "name",
        "date",
        (col("positives") + col("negatives")).alias("scored"),
        col("positives").alias("frauds"),
        (col("tp") + col("fp")).alias("flagged"),
        "precision",
        "recall",
        "roc_auc",
    )


def compute_metrics_by_threshold(scored: DataFrame) -> DataFrame:
    """Compute each scorer's precision-recall and ROC curves, using every distinct score as a threshold.

    ``is_best`` marks the scorer's highest F1, with ties broken by the highest threshold.
    """
    score_counts = materialize(
        _aggregate_by_score(_with_class_counts(scored), ["name"])
    )
    cumulative = _sweep(score_counts, ["name"]).drop("positives", "negatives")
    tp = col("positives_from")
    fp = col("negatives_from")
    curve = join_lookup(
        cumulative, score_counts.groupBy("name").agg(*_class_totals()), "name"
    ).select(
        "name",
        col("score").alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        ratio_or_zero(tp, tp + fp).alias("precision"),
        ratio_or_zero(tp, "positives").alias("recall"),
        ratio_or_zero(fp, "negatives").alias("false_positive_rate"),
        ratio_or_zero(2 * tp, tp + fp + col("positives")).alias("f1"),
    )
    best = curve.groupBy("name").agg(
        F.max(struct("f1", "threshold"))["threshold"].alias("best")
    )
    return (
        join_lookup(curve, best, "name")
        .withColumn("is_best", col("threshold") == col("best"))
        .drop("best")
    )


def _with_class_counts(scored: DataFrame) -> DataFrame:
    return scored.withColumns(
        {"positives": col("label"), "negatives": 1 - col("label")}
    )


def _class_totals() -> list[Column]:
    return [F.sum(column).alias(column) for column in ("positives", "negatives")]


def _confusion_counts(threshold: float) -> list[Column]:
    flagged = is_flagged(threshold)
    outcomes = {
        "tp": (flagged, "positives"),
        "fp": (flagged, "negatives"),
        "fn": (~flagged, "positives"),
        "tn": (~flagged, "negatives"),
    }
    return [
        F.sum(when(condition, col(column)).otherwise(0)).alias(name)
        for name, (condition, column) in outcomes.items()
    ]


def _aggregate_by_score(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum class counts per group and distinct score, which removes ties before sorting."""
    return counts.groupBy(*by, "score").agg(*_class_totals())


def _sweep(
    score_counts: DataFrame, by: Sequence[str], largest_group: int | None = None
) -> DataFrame:
    """Add cumulative counts of positives and negatives at or above each score."""
    totals = {"positives_from": "positives", "negatives_from": "negatives"}
    return with_running_totals(
        score_counts, by, [desc("score")], totals, largest_group=largest_group
    )


def _roc_auc() -> Column:
    """Aggregate ``_sweep`` output into the fraction of fraud-legitimate pairs ranked correctly; ties count half."""
    # Count pairs as decimals because the count can overflow a long.
    numerator = "sum(cast(negatives AS decimal(19)) * (2 * positives_from - positives))"
    denominator = "cast(sum(negatives) AS decimal(19)) * (2 * sum(positives))"
    return expr(f"try_divide(double({numerator}), double({denominator}))").alias(
        "roc_auc"
    )
