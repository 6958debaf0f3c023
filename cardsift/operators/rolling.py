"""Rolling sums over a trailing time window, at a cost independent of the number of rows in the window.

Spark recomputes a sliding frame for every row, which is quadratic for a high-volume card. Here a window's
sum is the running total at its end minus the running total just before its start.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, unix_micros, when

from cardsift.functions.numbers import literal
from cardsift.operators.joins import null_safe_join
from cardsift.operators.ordering import sliced_totals, split_skewed_groups


@dataclass(frozen=True)
class Lookback:
    """The inclusive window [t - oldest, t - newest] for a row at time t, in microseconds."""

    oldest: int
    newest: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.newest <= self.oldest:
            raise ValueError(f"A lookback needs 0 <= newest <= oldest, got {self}.")


# Maps each column being summed to its lookback window.
Measures = Mapping[str, Lookback]


def with_rolling_sums(
    df: DataFrame, by: Sequence[str], measures: Measures
) -> DataFrame:
    """Replace each measure column with its sum over the group's rows within the measure's lookback.

    Event time is ``transaction_ts``. If it is null, every window contains exactly the group's null-timestamp rows.
    """
    regular, skewed = split_skewed_groups(
        df.withColumn("_at", unix_micros("transaction_ts")), by
    )
    result = _sum_by_window(regular, by, measures)
    if skewed is not None:
        result = result.unionByName(_sum_by_time_slices(skewed, by, measures))
    return result.drop("_at")


def _sum_by_window(df: DataFrame, by: Sequence[str], measures: Measures) -> DataFrame:
    """Compute rolling sums with one shuffle and one sort; Spark sums expanding frames in a single pass."""
    time_window = Window.partitionBy(*by).orderBy("_at")
    has_timestamp = col("_at").isNotNull()

    def running_total(measure: str, lag: int) -> Column:
        return F.sum(measure).over(
            time_window.rangeBetween(Window.unboundedPreceding, -lag)
        )

    return df.withColumns(
        {
            measure: coalesce(running_total(measure, lookback.newest), lit(0))
            - coalesce(
                when(has_timestamp, running_total(measure, lookback.oldest + 1)), lit(0)
            )
            for measure, lookback in measures.items()
        }
    )


def _sum_by_time_slices(
    df: DataFrame, by: Sequence[str], measures: Measures
) -> DataFrame:
    """Compute rolling sums for groups of any size using range partitioning.

    Rows are aggregated by timestamp first, then running totals are read at each timestamp's boundary
    markers. Adaptive query execution handles skew in the final join when many rows share a timestamp.
    """
    markers = with_boundary_markers(aggregate_by_timestamp(df, by, measures), measures)
    totals = sliced_totals(
        markers, by, ["_edge", "_lag"], {measure: measure for measure in measures}
    )
    sums = totals.groupBy(*by, "_at").agg(*sums_between_boundaries(measures))
    return null_safe_join(df.drop(*measures), sums, [*by, "_at"], "inner")


def aggregate_by_timestamp(
    df: DataFrame, by: Sequence[str], measures: Measures
) -> DataFrame:
    """Sum the measures per group and timestamp ``_at``."""
    return df.groupBy(*by, "_at").agg(
        *(F.sum(measure).alias(measure) for measure in measures)
    )


def boundary_lags(measures: Measures) -> list[int]:
    """Return the sorted lags at which running totals are needed, starting with 0 for the row itself."""
    return sorted(
        {
            0,
            *(
                lag
                for lookback in measures.values()
                for lag in (lookback.newest, lookback.oldest + 1)
            ),
        }
    )


def with_boundary_markers(df: DataFrame, measures: Measures) -> DataFrame:
    """Explode each row into itself plus a zero-valued marker per window boundary, timestamped by ``_edge``."""
    lag = col("_lag")
    return (
        df.withColumn("_lag", explode(literal(boundary_lags(measures))))
        .withColumns(
            {measure: when(lag == 0, col(measure)).otherwise(0) for measure in measures}
        )
        .withColumn("_edge", col("_at") - lag)
    )


def sums_between_boundaries(measures: Measures) -> list[Column]:
    """Return aggregates that derive each window's sum from the running totals at a row's boundary markers."""
    lag = col("_lag")

    def window_sum(measure: str, lookback: Lookback) -> Column:
        before_window = (lag == lookback.oldest + 1) & col("_edge").isNotNull()
        return F.sum(
            when(lag == lookback.newest, col(measure)).when(
                before_window, -col(measure)
            )
        )

    return [
        window_sum(measure, lookback).alias(measure)
        for measure, lookback in measures.items()
    ]
