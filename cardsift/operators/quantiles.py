"""Exact and approximate quantiles of many columns at once.

Spark's exact ``percentile_disc`` collects all distinct values of a column in one task. Here each quantile
is bracketed first (Floyd and Rivest, 1975). A full scan then counts the values inside the brackets
individually and buckets the rest, so only a small fraction of the values is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    expr,
    percentile_approx,
    when,
)

from cardsift.functions.draws import SEED
from cardsift.functions.numbers import literal
from cardsift.operators.long_form import map_slots_to_names, unpivot_columns
from cardsift.operators.ordering import with_running_totals
from cardsift.sources.scratch import materialize
from cardsift.sources.tables import create_small_dataframe

MEDIAN = (Fraction(1, 2),)

# The sketch's relative rank error is at most 1 / accuracy.
SKETCH_ACCURACY = 2_000
# Minimum pilot sample size per quantile for estimating brackets.
_MIN_PILOT_ROWS = 20_000


class Quantiles(NamedTuple):
    """A column's non-null count and quantiles. Each quantile is None if the column has no values."""

    value_count: int
    values: list[float | None]


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[Fraction]
) -> dict[str, Quantiles]:
    """Return the value at rank ceil(p * n) among each column's n values, for each ascending probability p.

    Reads ``df`` twice. A pilot sample is used only to estimate the brackets. Counts over all rows verify that
    they contain the quantiles, and in the rare case that one does not, the search retries with wider brackets.
    """
    if not columns:
        return {}
    row_count = max(df.count(), 1)
    sample_size = len(probabilities) * max(4 * row_count ** (2 / 3), _MIN_PILOT_ROWS)
    fraction = min(sample_size / row_count, 1.0)
    # Allow for the sketch error plus four standard deviations of sampling error.
    margin = 2 / SKETCH_ACCURACY + 2 * math.sqrt((1 - fraction) / sample_size)
    while margin < 2:
        brackets = _estimate_brackets(
            df.sample(fraction, SEED), columns, probabilities, margin
        )
        if quantiles := _select_quantiles(df, columns, probabilities, brackets):
            return dict(zip(columns, quantiles, strict=True))
        fraction = min(16 * fraction, 1.0)
        margin = 2 * margin
    raise ValueError(
        "Quantiles need shares above 0 and up to 1, and columns without NaN."
    )


def exact_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's ``value_count`` and exact lower ``median``. Reads ``df`` twice."""
    medians = [
        (name, count, median)
        for name, (count, [median]) in exact_quantiles(df, columns, MEDIAN).items()
    ]
    return create_small_dataframe(
        df.sparkSession, medians, "column_name string, value_count long, median double"
    )


def approx_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Approximate ``exact_medians`` in one scan, with a rank error of at most n / ``SKETCH_ACCURACY``."""
    median = percentile_approx("value", 0.5, SKETCH_ACCURACY).alias("median")
    medians = (
        _unpivot_non_null(df, columns)
        .groupBy("slot")
        .agg(F.count("*").alias("value_count"), median)
    )
    return map_slots_to_names(medians, columns, "column_name").fillna(
        0, ["value_count"]
    )


def _unpivot_non_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return unpivot_columns(df, columns).filter(col("value").isNotNull())


def _estimate_brackets(
    sample: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[Fraction],
    margin: float,
) -> list[list[float]]:
    """Estimate the lower and upper edge of each quantile's bracket per column. Unknown edges are infinite."""
    bounds = [p + offset for p in probabilities for offset in (-margin, margin)]
    sketch = percentile_approx(
        "value",
        literal([min(max(bound, 0.0), 1.0) for bound in bounds]),
        SKETCH_ACCURACY,
    )
    brackets = [[-math.inf, math.inf] * len(probabilities) for _ in columns]
    for slot, edges in (
        _unpivot_non_null(sample, columns).groupBy("slot").agg(sketch).collect()
    ):
        for index, bound in enumerate(bounds):
            if 0 < bound < 1:
                brackets[slot][index] = edges[index]
    return brackets


def _select_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[Fraction],
    brackets: list[list[float]],
) -> list[Quantiles] | None:
    """Return the quantiles of each column, or None if any falls outside the brackets."""
    buckets = materialize(
        _weighted_values(df, columns, brackets)
        .withColumn("edges", literal(brackets)[col("slot")])
        .withColumn("cell", _bucket_key(len(probabilities)))
        .groupBy(
            "slot", "cell", col("cell").eqNullSafe(col("value")).alias("bracketed")
        )
        .agg(F.sum("weight").alias("weight"))
    )
    counts, max_buckets = [0] * len(columns), 0
    for slot, count, bucket_count in (
        buckets.groupBy("slot").agg(F.sum("weight"), F.count("*")).collect()
    ):
        counts[slot], max_buckets = count, max(max_buckets, bucket_count)

    def quantile_expr(probability: Fraction) -> Column:
        target_rank = literal([math.ceil(probability * count) for count in counts])[
            col("slot")
        ]
        contains_rank = target_rank.between(
            col("reached") - col("weight") + 1, col("reached")
        )
        return F.max(when(col("bracketed") & contains_rank, col("cell")))

    order = [asc_nulls_last("cell"), "bracketed"]
    ranked = with_running_totals(
        buckets, ["slot"], order, {"reached": "weight"}, largest_group=max_buckets
    )
    quantiles_by_slot = dict(
        ranked.groupBy("slot").agg(array(*map(quantile_expr, probabilities))).collect()
    )
    if any(None in values for values in quantiles_by_slot.values()):
        return None
    return [
        Quantiles(count, quantiles_by_slot.get(slot, [None] * len(probabilities)))
        for slot, count in enumerate(counts)
    ]


def _weighted_values(
    df: DataFrame, columns: Sequence[str], brackets: list[list[float]]
) -> DataFrame:
    """Like ``_unpivot_non_null``, pre-aggregated per batch: ``value`` represents ``weight`` values in its bucket."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, weights = zip(
                *map(_run_length_encode, batch.columns, brackets), strict=True
            )
            slots = np.repeat(
                np.arange(len(values), dtype=np.int32), list(map(len, values))
            )
            yield pa.record_batch(
                {
                    "slot": slots,
                    "value": np.concatenate(values),
                    "weight": np.concatenate(weights),
                }
            )

    numeric_df = df.selectExpr(
        *(f"double(`{name}`) AS value_{slot}" for slot, name in enumerate(columns))
    )
    return numeric_df.mapInArrow(encode_batches, "slot int, value double, weight long")


def _run_length_encode(
    column: pa.Array, edges: list[float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first value and length of each run of sorted values that are equal or lie between two brackets."""
    values = np.sort(column.drop_null().to_numpy())
    is_run_start = np.zeros(len(values), bool)
    for start, stop in zip(
        values.searchsorted(edges[::2]),
        values.searchsorted(edges[1::2], "right"),
        strict=True,
    ):
        is_run_start[start : stop + 1] = True
    is_run_start[1:] &= values[1:] != values[:-1]
    is_run_start[:1] = True
    run_starts = np.flatnonzero(is_run_start)
    return values[run_starts], np.diff(run_starts, append=len(values))


def _bucket_key(bracket_count: int) -> Column:
    """Return the value if it is inside a bracket, otherwise the next bracket's lower edge (null after the last)."""
    branches = (
        f"WHEN value < edges[{low}] THEN edges[{low}] WHEN value <= edges[{low + 1}] THEN value"
        for low in range(0, 2 * bracket_count, 2)
    )
    return expr(f"CASE {' '.join(branches)} END")
