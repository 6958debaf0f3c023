"""Z-score standardisation with statistics fitted on the training rows only.

MLlib's ``StandardScaler`` divides by the sample standard deviation and cannot skip nulls, so it is not used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, stddev_pop

from cardsift.functions.numbers import sql_literal
from cardsift.operators.long_form import unpivot_columns


@dataclass(frozen=True)
class Scaler:
    """Mean and population standard deviation per column. The mean is None for a column with no training values."""

    columns: Sequence[str]
    means: Sequence[float | None]
    deviations: Sequence[float]

    @classmethod
    def fit(cls, train_df: DataFrame, columns: Sequence[str]) -> Scaler:
        """Compute the statistics in one scan, skipping nulls. A constant column is divided by 1."""
        by_column = unpivot_columns(train_df, columns).groupBy("slot")
        stats = by_column.agg(
            F.min("value"), F.max("value"), avg("value"), stddev_pop("value")
        )
        means = [None] * len(columns)
        stddevs = [1.0] * len(columns)
        for column_idx, min_value, max_value, mean, stddev in stats.collect():
            # Rounding can give equal values a tiny standard deviation, so detect constant columns by their range.
            has_variance = min_value != max_value and stddev > 0
            means[column_idx], stddevs[column_idx] = (
                (mean, stddev) if has_variance else (min_value, 1.0)
            )
        return cls(list(columns), means, stddevs)

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each column with its z-score, preserving nulls."""
        return df.withColumns(
            dict(zip(self.columns, map(expr, self._scores()), strict=True))
        )

    def vector(self) -> Column:
        """Return the z-scores as one feature array. Nulls are imputed with 0, the scaled training mean."""
        return expr(
            f"array({', '.join(f'coalesce({score}, 0)' for score in self._scores())})"
        )

    def _scores(self) -> list[str]:
        return [
            f"(double(`{name}`) - {sql_literal(mean)}) / {sql_literal(stddev)}"
            for name, mean, stddev in zip(
                self.columns, self.means, self.deviations, strict=True
            )
        ]
