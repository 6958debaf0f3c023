"""Point-in-time rolling sums that include only the current row and the rows that arrived before it.

This constrains both event time and arrival order. A window frame cannot express that, and a self-join would
be quadratic in a card's payments. Instead, Spark sorts each card's rows by arrival and NumPy computes the
sums in O(m log m). A skewed card that is too large for one task is first partitioned into a grid.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lead,
    least,
    row_number,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from cardsift.operators.joins import join_lookup
from cardsift.operators.ordering import split_skewed_groups, with_row_index
from cardsift.operators.rolling import (
    Lookback,
    Measures,
    boundary_lags,
    aggregate_by_timestamp,
    sums_between_boundaries,
    with_boundary_markers,
)
from cardsift.session import task_rows
from cardsift.sources.scratch import materialize

_UNBOUNDED_TIME = 2**62
# A Python worker holds a whole group in memory and cannot spill, so this limit is lower than for window functions.
_MAX_GROUP_ROWS = 125_000


def with_point_in_time_sums(
    rows: DataFrame,
    key: str,
    measures: Measures,
    arrival_cols: Sequence[str],
    history: DataFrame | None = None,
) -> DataFrame:
    """Replace each measure with its sum over the lookback window, as of each row's arrival.

    Args:
        rows: A materialized table with a unique ``id`` and non-null ``key`` and ``transaction_ts``.
        key: The grouping column.
        measures: The columns to sum, mapped to their lookback windows. They must not contain nulls.
        arrival_cols: The columns that order the rows by arrival, without ties.
        history: Rows that arrived before all of ``rows``. They are included in the sums but not returned.
    """
    if history is not None:
        # History rows sort first because their arrival time is null, and are identified by their null id.
        rows = rows.unionByName(
            _compact_history(history, rows, key, measures), allowMissingColumns=True
        )
    regular_df, skewed_df = split_skewed_groups(
        rows.withColumn("_at", unix_micros("transaction_ts")), [key], _MAX_GROUP_ROWS
    )
    result = _sum_within_tasks(regular_df, [key], measures, arrival_cols)
    if skewed_df is not None:
        result = result.unionByName(
            _sum_by_grid(skewed_df, key, measures, arrival_cols)
        )
    return result.drop("_at")


def _compact_history(
    history: DataFrame, rows: DataFrame, key: str, measures: Measures
) -> DataFrame:
    """Pre-aggregate the history in a single scan, without changing the sums for ``rows``.

    A history row needs its exact timestamp only in ranges where a window boundary can fall. Other rows are moved
    forward to the next such range and aggregated there before the shuffle. This reduces a week of a high-volume
    card to a few totals plus the rows in those ranges.
    """
    ts_micros = unix_micros("transaction_ts")
    time_bounds = rows.groupBy(key).agg(
        F.min(ts_micros).alias("_first"), F.max(ts_micros).alias("_last")
    )
    min_ts = col("_first")
    max_ts = col("_last")
    lags = boundary_lags(measures)
    aligned_ts = least(
        *(
            when(ts_micros <= max_ts - lag, greatest(ts_micros, min_ts - lag))
            for lag in lags
        )
    )
    return materialize(
        join_lookup(history, time_bounds, key)
        .filter((min_ts - max(lags) < ts_micros) & (ts_micros <= max_ts))
        .groupBy(key, timestamp_micros(aligned_ts).alias("transaction_ts"))
        .agg(*(F.sum(measure).alias(measure) for measure in measures))
    )


def _sum_by_grid(
    df: DataFrame, key: str, measures: Measures, arrival_cols: Sequence[str]
) -> DataFrame:
    """Compute the sums for groups of any size by partitioning them into event-time slices and arrival chunks.

    The point-in-time prefix sum at a window boundary has three parts. Rows in the boundary's own slice are summed
    per slice. Rows in earlier slices of the current row's chunk are summed per chunk. Rows in both earlier slices
    and earlier chunks are carried into each chunk as one subtotal per slice. The slice size is at least the square
    root of the boundary marker count, so subtotals never outnumber markers.
    """
    markers_per_row = len(boundary_lags(measures))
    num_markers = markers_per_row * df.count()
    markers_per_slice = max(
        min(task_rows(df.sparkSession, num_markers), _MAX_GROUP_ROWS),
        math.isqrt(num_markers),
    )
    rows_per_chunk = math.ceil(markers_per_slice / markers_per_row)
    current_df = df.filter(col("id").isNotNull())
    history_df = aggregate_by_timestamp(
        df.filter(col("id").isNull()), [key], measures
    ).withColumnRenamed("_at", "_edge")

    projected_df = current_df.select(
        *dict.fromkeys(["id", key, "_at", *arrival_cols, *measures])
    )
    indexed_df = with_row_index(projected_df, [key, *arrival_cols]).withColumnRenamed(
        "position", "_arrival"
    )
    markers = with_boundary_markers(indexed_df, measures).unionByName(
        history_df, allowMissingColumns=True
    )
    grid = with_row_index(markers, [key, "_edge", "_arrival"]).withColumns(
        {
            "_slice": expr(f"position div {markers_per_slice}"),
            "_chunk": expr(f"coalesce(_arrival div {rows_per_chunk}, -1)"),
        }
    )

    by_slice = grid.withColumn("_at", col("_edge"))
    by_chunk = (
        grid.filter(col("id").isNotNull())
        .unionByName(_prior_chunk_totals(grid, key, measures), allowMissingColumns=True)
        .withColumn("_at", col("_slice"))
    )
    slice_sums = _sum_within_tasks(
        by_slice,
        [key, "_slice"],
        dict.fromkeys(measures, Lookback(_UNBOUNDED_TIME)),
        ["_arrival"],
    )
    prior_slice_sums = _sum_within_tasks(
        by_chunk,
        [key, "_chunk"],
        dict.fromkeys(measures, Lookback(_UNBOUNDED_TIME, 1)),
        ["_arrival"],
    )
    sums = (
        slice_sums.unionByName(prior_slice_sums)
        .groupBy("id")
        .agg(*sums_between_boundaries(measures))
    )
    return current_df.drop(*measures).join(sums, "id")


def _prior_chunk_totals(grid: DataFrame, key: str, measures: Measures) -> DataFrame:
    """For each chunk and slice, return the slice's cumulative total over all earlier chunks."""
    cell_totals = grid.groupBy(key, "_slice", "_chunk").agg(
        *(F.sum(measure).alias(measure) for measure in measures)
    )
    chunk = col("_chunk")
    chunk_bounds = (
        cell_totals.filter(chunk >= 0)
        .groupBy(key)
        .agg(F.min(chunk).alias("_first"), F.max(chunk).alias("_last"))
    )
    window = Window.partitionBy(key, "_slice").orderBy(chunk)
    valid_range = {
        "_first": greatest(chunk + 1, "_first"),
        "_last": coalesce(lead(chunk).over(window), "_last"),
    }
    return (
        cell_totals.join(chunk_bounds, key)
        .withColumns(
            {
                **valid_range,
                **{measure: F.sum(measure).over(window) for measure in measures},
            }
        )
        .filter(col("_first") <= col("_last"))
        .select(
            key,
            "_slice",
            explode(sequence("_first", "_last")).alias("_chunk"),
            *measures,
        )
    )


def _sum_within_tasks(
    df: DataFrame, by: Sequence[str], measures: Measures, arrival_cols: Sequence[str]
) -> DataFrame:
    """Compute the sums over time ``_at`` for groups that each fit in one task. Rows with a null ``id`` are dropped."""
    arrival_rank = row_number().over(Window.partitionBy(*by).orderBy(*arrival_cols)) - 1
    sorted_df = df.withColumn("_turn", arrival_rank).sortWithinPartitions(
        *by, *arrival_cols
    )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches):
            yield from _with_range_sums(table, measures).filter(
                table["id"].is_valid()
            ).to_batches()

    return sorted_df.mapInArrow(sum_partition, sorted_df.schema.toNullable()).drop(
        "_turn"
    )


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch the input so that no group is split across tables."""
    buffer = []
    for batch in batches:
        last_group_start = np.flatnonzero(batch["_turn"].to_numpy() == 0).max(
            initial=-1
        )
        if last_group_start > 0 or (last_group_start == 0 and buffer):
            yield pa.Table.from_batches([*buffer, batch.slice(0, last_group_start)])
            buffer, batch = [], batch.slice(last_group_start)
        buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)


def _with_range_sums(table: pa.Table, measures: Measures) -> pa.Table:
    arrival_rank = table["_turn"].to_numpy()
    times = table["_at"].to_numpy()
    group_ids = np.cumsum(arrival_rank == 0)
    sorted_times = np.sort(times)

    def build_sort_key(lag: int) -> np.ndarray:
        """Return a composite integer key that orders by group, then by each row's time minus ``lag``."""
        return group_ids * (len(sorted_times) + 1) + np.searchsorted(
            sorted_times, times - lag, side="right"
        )

    time_order = np.argsort(build_sort_key(0))
    sorted_keys = build_sort_key(0)[time_order]
    for lookback in set(measures.values()):
        names = [name for name in measures if measures[name] == lookback]
        weights = np.column_stack([table[name].to_numpy() for name in names]).astype(
            float
        )
        bounds = (build_sort_key(lookback.oldest + 1), build_sort_key(lookback.newest))
        starts, ends = (
            np.searchsorted(sorted_keys, bound[time_order], side="right")
            for bound in bounds
        )
        weights[time_order] = _range_sums(
            arrival_rank[time_order], weights[time_order], starts, ends
        )
        for name, sums in zip(names, weights.T, strict=True):
            column = pa.array(sums).cast(table[name].type)
            table = table.set_column(table.schema.get_field_index(name), name, column)
    return table


def _range_sums(
    turn: np.ndarray, weights: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """For each row i, sum weights[j] where starts[i] <= j < ends[i] and turn[j] <= turn[i].

    Traverses a wavelet matrix over the arrival ranks in ``turn``. At each level, rows are stably partitioned by one
    bit of their rank, and each range narrows to the rows that share its limit's bit prefix. Where the limit's bit
    is 1, the range's rows with a 0 bit all rank below the limit and are contiguous.
    """
    limit, sums = turn + 1, np.zeros_like(weights)
    for bit in reversed(range(int(limit.max()).bit_length())):
        rank_bit_set = (turn >> bit) % 2 == 1
        limit_bit_set = (limit >> bit) % 2 == 1
        zeros_before = np.concatenate([[0], np.cumsum(~rank_bit_set)])
        partition_order = np.argsort(rank_bit_set, kind="stable")
        turn = turn[partition_order]
        weights = weights[partition_order]

        prefix_sums = np.vstack([np.zeros(weights.shape[1]), weights.cumsum(axis=0)])
        low = zeros_before[starts]
        high = zeros_before[ends]
        sums[limit_bit_set] += (
            prefix_sums[high[limit_bit_set]] - prefix_sums[low[limit_bit_set]]
        )
        starts = np.where(limit_bit_set, zeros_before[-1] + starts - low, low)
        ends = np.where(limit_bit_set, zeros_before[-1] + ends - high, high)
    return sums
