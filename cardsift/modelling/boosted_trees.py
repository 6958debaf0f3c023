"""The fitted gradient-boosted tree model: scoring, feature attribution and JSON serialization."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from cardsift.modelling.arrays import to_lists, to_matrix
from cardsift.modelling.trees import Tree, predict_log_odds, sigmoid, to_bins


class BoostedTrees(NamedTuple):
    """The bin edges of each feature (``borders``), and the trees whose leaf values sum to the log-odds of fraud."""

    borders: np.ndarray
    trees: Sequence[Tree]

    def with_score(self, df: DataFrame) -> DataFrame:
        """Add ``score``, the probability of fraud given ``features``."""

        @arrow_udf("double")
        def predict_probability(features: pa.Array) -> pa.Array:
            bins = to_bins(to_matrix(features), self.borders)
            return pa.array(sigmoid(predict_log_odds(self.trees, bins)))

        return df.withColumn("score", predict_probability("features"))

    def contributions(self) -> Column:
        """Return each feature's contribution to a row's log-odds, summed along its decision path in every tree.

        The contributions plus ``baseline`` equal the row's log-odds.
        """

        @arrow_udf("array<double>")
        def compute_contributions(features: pa.Array) -> pa.Array:
            bins = to_bins(to_matrix(features), self.borders)
            n_features, n_rows = bins.shape
            totals = np.zeros(n_rows * n_features)
            row_offsets = np.arange(n_rows) * n_features
            for tree in self.trees:
                for node, child in pairwise(tree.path(bins)):
                    totals[row_offsets + tree.feature[node]] += (
                        tree.value[child] - tree.value[node]
                    )
            return to_lists(totals, np.full(n_rows, n_features))

        return compute_contributions("features")

    def baseline(self) -> float:
        """Return the baseline log-odds, the sum of the trees' root values."""
        return float(sum(tree.value[0] for tree in self.trees))

    def importances(self) -> list[float]:
        """Return each feature's mean split gain, normalized by the sum over all features."""
        features = np.concatenate([tree.feature for tree in self.trees])
        gains = np.concatenate([tree.gain for tree in self.trees])
        is_split = (
            np.concatenate([tree.cut for tree in self.trees]) < self.borders.shape[1]
        )
        split_counts = np.bincount(features[is_split], minlength=len(self.borders))
        mean_gains = np.bincount(
            features, weights=gains, minlength=len(self.borders)
        ) / np.maximum(split_counts, 1)
        return (mean_gains / (mean_gains.sum() or 1)).tolist()

    def to_json(self) -> dict:
        trees = [
            {name: values.tolist() for name, values in tree._asdict().items()}
            for tree in self.trees
        ]
        return {"borders": self.borders.tolist(), "trees": trees}

    @classmethod
    def from_json(cls, data: dict) -> BoostedTrees:
        trees = [
            Tree(**{name: np.array(values) for name, values in tree.items()})
            for tree in data["trees"]
        ]
        return cls(np.array(data["borders"]), trees)
