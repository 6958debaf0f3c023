"""Training set parameters and hyperparameters for the three classifiers."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from cardsift.functions.draws import SEED
from cardsift.modelling.splitting import TEST_FRACTION


@dataclass(frozen=True)
class ModelSettings:
    """Model training settings. Every job uses these defaults unless they are overridden."""

    seed: int = SEED
    test_share: Fraction = TEST_FRACTION

    neighbours: int = 5
    # Values above 0 enable approximate neighbour search, which is worthwhile with a few million frauds or more.
    neighbour_tolerance: float = 0.0

    logistic_iterations: int = 1000
    # Convergence threshold on the relative change in loss.
    logistic_tolerance: float = 1e-8

    forest_trees: int = 200
    forest_depth: int = 8
    forest_features_per_split: int = 5

    boosted_trees: int = 200
    boosted_depth: int = 6
    learning_rate: float = 0.3
    # Bins per feature, at most 256. With up to 30, a task's histogram stays below Spark's 1 MiB direct result limit.
    boosted_bins: int = 30

    def __post_init__(self) -> None:
        if not 0 <= self.test_share < 1:
            raise ValueError(
                f"test_share must be at least 0 and below 1, not {self.test_share}."
            )
        for name in (
            "neighbours",
            "forest_trees",
            "forest_depth",
            "boosted_trees",
            "boosted_depth",
        ):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1.")
        if not 2 <= self.boosted_bins <= 256:
            raise ValueError(
                f"boosted_bins must be from 2 to 256, not {self.boosted_bins}."
            )
        if not self.neighbour_tolerance >= 0:
            raise ValueError(
                f"neighbour_tolerance must be at least 0, not {self.neighbour_tolerance}."
            )


DEFAULT_SETTINGS = ModelSettings()
