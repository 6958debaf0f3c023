"""Pearson correlations for all column pairs, using pairwise-complete observations.

MLlib's ``Correlation`` cannot exclude nulls pairwise, and 595 SQL aggregates are too many for code
generation. Instead, each task computes the moments of every pair with a few matrix products, and
Spark merges these partial moments by pair (Chan, Golub and LeVeque, 1979). The table is scanned once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, nanvl, sqrt, try_divide, when

from cardsift.schema import MODEL_FEATURES
from cardsift.sources.tables import create_small_dataframe

CORRELATED_COLUMNS = ("amount", *MODEL_FEATURES)

_PER_COLUMN_STATS = ("mean", "spread", "low", "high")
_MOMENTS_SCHEMA = ", ".join(
    ["slot_1 long", "slot_2 long", "n double", "joint double"]
    + [f"{name}_{side} double" for name in _PER_COLUMN_STATS for side in (1, 2)]
)


class _Moments(NamedTuple):
    """Pairwise moment matrices. Entry [i, j] describes column i over the rows where both i and j are non-null."""

    n: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    joint: np.ndarray
    low: np.ndarray
    high: np.ndarray


def compute_pairwise_correlations(
    df: DataFrame, columns: Sequence[str] = CORRELATED_COLUMNS
) -> DataFrame:
    """Return one row per ordered column pair. The correlation is null if either column is constant."""
    numeric_df = df.selectExpr(*(f"double(`{name}`) AS `{name}`" for name in columns))
    moments_df = numeric_df.mapInArrow(_partition_moments, _MOMENTS_SCHEMA)

    pair_window = Window.partitionBy("slot_1", "slot_2")
    n = col("n")

    def mean_delta(side: int) -> Column:
        mean = col(f"mean_{side}")
        return mean - try_divide(
            F.sum(n * mean).over(pair_window), F.sum(n).over(pair_window)
        )

    def root_sum_of_squares(side: int) -> Column:
        sum_of_squares = F.sum(col(f"spread_{side}") + n * col(f"drift_{side}") ** 2)
        return when(F.min(f"low_{side}") < F.max(f"high_{side}"), sqrt(sum_of_squares))

    co_moment = F.sum(col("joint") + n * col("drift_1") * col("drift_2"))
    upper_triangle_df = (
        moments_df.withColumns({"drift_1": mean_delta(1), "drift_2": mean_delta(2)})
        .groupBy("slot_1", "slot_2")
        .agg(
            try_divide(
                co_moment, root_sum_of_squares(1) * root_sum_of_squares(2)
            ).alias("r")
        )
    )
    pairs_df = create_small_dataframe(
        df.sparkSession,
        [
            (a, b, min(i, j), max(i, j))
            for i, a in enumerate(columns)
            for j, b in enumerate(columns)
        ],
        "variable_1 string, variable_2 string, slot_1 long, slot_2 long",
    )
    correlation = expr(
        "CASE WHEN slot_1 = slot_2 OR abs(r) > 1 THEN sign(r) ELSE r END"
    )
    matrix_df = pairs_df.join(upper_triangle_df, ["slot_1", "slot_2"], "left")
    return matrix_df.select(
        "variable_1",
        "variable_2",
        nanvl(correlation, lit(None)).alias("correlation_value"),
    )


def _partition_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    partial_moments = (_batch_moments(batch) for batch in batches if batch.num_rows)
    first = next(partial_moments, None)
    if first is None:
        return
    moments = reduce(_merge_moments, partial_moments, first)
    i, j = np.triu_indices(len(moments.n))
    stats = {
        "slot_1": i,
        "slot_2": j,
        "n": moments.n[i, j],
        "joint": moments.joint[i, j],
    }
    for name in _PER_COLUMN_STATS:
        matrix = getattr(moments, name)
        stats |= {f"{name}_1": matrix[i, j], f"{name}_2": matrix[j, i]}
    yield pa.RecordBatch.from_pydict(stats)


def _batch_moments(batch: pa.RecordBatch) -> _Moments:
    values = np.stack(
        [column.to_numpy(zero_copy_only=False) for column in batch.columns]
    )
    is_valid = ~np.isnan(values)
    weights = is_valid.astype(float)
    n = weights @ weights.T

    column_means = (
        np.nansum(values, axis=1, keepdims=True) / np.maximum(n.diagonal(), 1)[:, None]
    )
    centred = np.where(is_valid, values - column_means, 0.0)
    sums = centred @ weights.T
    offset = sums / np.maximum(n, 1)

    def reduce_pairwise(ufunc: np.ufunc, identity: float) -> np.ndarray:
        def reduce_values(selected: np.ndarray) -> np.ndarray:
            return ufunc.reduce(selected, axis=1, initial=identity)

        overall = reduce_values(values)
        return np.column_stack(
            [
                overall if mask.all() else reduce_values(values[:, mask])
                for mask in is_valid
            ]
        )

    return _Moments(
        n=n,
        mean=column_means + offset,
        spread=centred**2 @ weights.T - sums * offset,
        joint=centred @ centred.T - sums * offset.T,
        low=reduce_pairwise(np.fmin, np.inf),
        high=reduce_pairwise(np.fmax, -np.inf),
    )


def _merge_moments(a: _Moments, b: _Moments) -> _Moments:
    n = a.n + b.n
    weight_b = b.n / np.maximum(n, 1)
    delta = b.mean - a.mean
    return _Moments(
        n=n,
        mean=a.mean + delta * weight_b,
        spread=a.spread + b.spread + delta**2 * a.n * weight_b,
        joint=a.joint + b.joint + delta * delta.T * a.n * weight_b,
        low=np.minimum(a.low, b.low),
        high=np.maximum(a.high, b.high),
    )
