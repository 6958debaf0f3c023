"""The three classifiers. Each is fitted on the output of ``matrix.to_training_examples`` with scaled features."""

from __future__ import annotations

import math
from collections import ChainMap
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from cardsift.functions.labels import FRAUD, is_flagged
from cardsift.modelling.binning import bin_examples
from cardsift.modelling.boosted_trees import BoostedTrees
from cardsift.modelling.boosting import fit_boosted_trees, boost_binned
from cardsift.modelling.forest import BINS, grow_binned_forest, grow_forest
from cardsift.modelling.random_forest import RandomForest
from cardsift.modelling.settings import DEFAULT_SETTINGS, ModelSettings
from cardsift.schema import MODEL_FEATURES
from cardsift.session import run_concurrently

LOGISTIC = "LogisticRegression"
FOREST = "RandomForest"
BOOSTED = "GradientBoostedTrees"


@dataclass(frozen=True)
class _PartitionSizing:
    """Partition sizing for a model's training data.

    Attributes:
        fewest_rows: The minimum row count that justifies a task in each of the many training jobs. Above it,
            partition count and size both grow with the square root of the total row count.
        most_rows: The maximum number of rows that fit in a task's memory.
    """

    fewest_rows: int
    most_rows: int

    def tasks(self, row_count: int) -> int:
        return math.ceil(
            max(math.sqrt(row_count / self.fewest_rows), row_count / self.most_rows, 2)
        )

    def tasks_in_waves(self, rows: DataFrame, row_count: int) -> int:
        """Cap the task count at the fewest waves that memory allows, for fits that do not depend on partitioning."""
        cores = rows.sparkSession.sparkContext.defaultParallelism
        return min(
            self.tasks(row_count),
            cores * max(math.ceil(row_count / self.most_rows / cores), 1),
        )


_LOGISTIC_PARTITION_SIZING = _PartitionSizing(fewest_rows=16_000, most_rows=500_000)
_TREE_PARTITION_SIZING = _PartitionSizing(fewest_rows=3_000, most_rows=4_000_000)


class Classifier(Protocol):
    def with_score(self, rows: DataFrame) -> DataFrame:
        """Add ``score``, the probability of fraud given ``features``."""

    def importances(self) -> list[float]:
        """Return the normalised feature importances of a tree-based model."""


@dataclass(frozen=True)
class MLlibClassifier:
    """Adapter that exposes a fitted MLlib model as a ``Classifier``."""

    model: Model

    def with_score(self, rows: DataFrame) -> DataFrame:
        scored = self.model.transform(
            rows.withColumn("vector", array_to_vector("features"))
        )
        return scored.select(
            *rows.columns, vector_to_array("probability")[1].alias("score")
        )

    def importances(self) -> list[float]:
        return self.model.featureImportances.toArray().tolist()


@dataclass(frozen=True)
class ConstantClassifier:
    """Fallback for single-class training data. Always predicts the observed label."""

    saw_fraud: bool

    def with_score(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("score", lit(float(self.saw_fraud)))

    def importances(self) -> list[float]:
        return [0.0] * len(MODEL_FEATURES)


def fit_logistic(
    rows: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS
) -> Classifier:
    """Fit an L2-regularised logistic regression.

    The objective is the summed log loss plus half the squared weights. The intercept is not penalised.
    """
    row_count, fraud_count = count_rows_and_frauds(rows)
    if fraud_count in (0, row_count):
        return ConstantClassifier(saw_fraud=fraud_count > 0)
    # MLlib averages the loss over the rows, so the penalty is also divided by the row count.
    estimator = LogisticRegression(
        featuresCol="vector",
        maxIter=settings.logistic_iterations,
        regParam=1 / row_count,
        standardization=False,
        tol=settings.logistic_tolerance,
    )
    # MLlib reads the input twice and then caches its own copy, so it is neither shuffled nor cached here.
    return MLlibClassifier(
        estimator.fit(
            _vectors(rows).coalesce(_LOGISTIC_PARTITION_SIZING.tasks(row_count))
        )
    )


def fit_forest(
    rows: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS
) -> Classifier:
    """Fit a random forest on bootstrap samples, splitting by Gini impurity."""
    row_count, fraud_count = count_rows_and_frauds(rows)
    if fraud_count in (0, row_count):
        return ConstantClassifier(saw_fraud=fraud_count > 0)
    forest = grow_forest(
        rows,
        len(MODEL_FEATURES),
        settings,
        _TREE_PARTITION_SIZING.tasks_in_waves(rows, row_count),
    )
    return RandomForest(rows.sparkSession, forest, settings)


def fit_boosted(
    rows: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS
) -> BoostedTrees:
    """Fit gradient-boosted trees with log loss."""
    return fit_boosted_trees(
        rows,
        len(MODEL_FEATURES),
        settings,
        _TREE_PARTITION_SIZING.tasks_in_waves(rows, rows.count()),
    )


def fit_tree_models(
    rows: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS
) -> dict[str, Classifier]:
    """Fit the ``fit_forest`` and ``fit_boosted`` models concurrently, binning and shuffling the rows only once."""
    spark, (row_count, fraud_count) = rows.sparkSession, count_rows_and_frauds(rows)
    if fraud_count in (0, row_count):
        return {
            FOREST: ConstantClassifier(saw_fraud=fraud_count > 0),
            BOOSTED: fit_boosted(rows, settings),
        }
    num_partitions = _TREE_PARTITION_SIZING.tasks_in_waves(rows, row_count)
    forest_examples, boosting_examples = bin_examples(
        rows, len(MODEL_FEATURES), [BINS, settings.boosted_bins], num_partitions
    )
    forest, boosted = run_concurrently(
        spark,
        partial(grow_binned_forest, forest_examples, settings),
        partial(boost_binned, spark, boosting_examples, settings),
    )
    return {FOREST: RandomForest(spark, forest, settings), BOOSTED: boosted}


FITTERS: Mapping[str, Callable[[DataFrame, ModelSettings], Classifier]] = {
    LOGISTIC: fit_logistic,
    FOREST: fit_forest,
    BOOSTED: fit_boosted,
}


def fit_models(
    rows: DataFrame,
    settings: ModelSettings = DEFAULT_SETTINGS,
    model_names: Sequence[str] = tuple(FITTERS),
) -> dict[str, Classifier]:
    """Fit the named classifiers concurrently on the same rows."""

    def fit_single_model(name: str) -> dict[str, Classifier]:
        return {name: FITTERS[name](rows, settings)}

    fitters = {name: partial(fit_single_model, name) for name in model_names}
    if FOREST in fitters and BOOSTED in fitters:
        del fitters[FOREST]
        fitters[BOOSTED] = partial(fit_tree_models, rows, settings)
    models = ChainMap(*run_concurrently(rows.sparkSession, *fitters.values()))
    return {name: models[name] for name in model_names}


def with_prediction(classifier: Classifier, rows: DataFrame) -> DataFrame:
    """Add ``score`` and the 0/1 ``prediction`` derived from it, and drop ``features``."""
    return (
        classifier.with_score(rows)
        .withColumn("prediction", is_flagged().cast("int"))
        .drop("features")
    )


def count_rows_and_frauds(rows: DataFrame) -> tuple[int, int]:
    """Return the total row count and the number of rows labelled as fraud."""
    return tuple(rows.agg(count("*"), count_if(col("label") == FRAUD)).first())


def _vectors(rows: DataFrame) -> DataFrame:
    """Convert the rows to MLlib's input format. Declaring the classes in the label metadata saves a scan."""
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    label = col("label").cast("double").alias("label", metadata=label_metadata)
    return rows.select(label, array_to_vector("features").alias("vector"))
