"""Feature binning for tree training: compute bin edges from exact histograms over all rows, then bin the rows.

Each value is quantized to the top 16 bits of its float32 representation. The histograms have a fixed size and merge
exactly, so the edges depend on neither sampling nor partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cardsift.modelling.arrays import pick, to_matrix
from cardsift.modelling.trees import to_bins

_QUANTIZATION_LEVELS = 1 << 16
# Large enough to amortize NumPy call overhead, and small enough to fit in a core's cache.
_BLOCK_ROWS = 30_000
# A bin index uses only five bits of its byte, which Spark's default codec cannot exploit.
_CODEC = "zstd"


class BinnedBlock(NamedTuple):
    """Up to ``_BLOCK_ROWS`` examples: their bin indices (one row per feature), labels and random draws."""

    bins: np.ndarray
    labels: np.ndarray
    draws: np.ndarray


class BinnedExamples(NamedTuple):
    """The bin edges of each feature (``borders``) and the binned examples."""

    borders: np.ndarray
    blocks: RDD[BinnedBlock]


def bin_examples(
    df: DataFrame, n_features: int, bin_counts: Sequence[int], n_partitions: int | None
) -> list[BinnedExamples]:
    """Return the equivalent of ``compute_bin_edges`` and ``build_binned_blocks`` for each of ``bin_counts``.

    The histograms are computed once. If bin indices for all edges combined fit in a byte, the rows are also shuffled
    only once, using those finer bins, and then coarsened for each bin count.
    """
    cum_counts = _compute_cumulative_counts(df, n_features)
    edge_sets = [_borders(cum_counts, bins) for bins in bin_counts]
    merged_edges = np.sort(np.hstack(edge_sets))
    if len(edge_sets) == 1 or merged_edges.shape[1] > np.iinfo(np.uint8).max:
        return [
            BinnedExamples(borders, build_binned_blocks(df, borders, n_partitions))
            for borders in edge_sets
        ]
    blocks = build_binned_blocks(df, merged_edges, n_partitions)
    return [
        BinnedExamples(
            borders, blocks.map(partial(_coarsen_bins, merged_edges, borders))
        )
        for borders in edge_sets
    ]


def compute_bin_edges(df: DataFrame, n_features: int, bins: int) -> np.ndarray:
    """Return the ascending upper edges of all bins but the last, for each element of ``features``.

    Bins are narrower in both tails, where fraud tends to lie: with 30 bins, the outermost hold 0.3% of the rows.
    """
    return _borders(_compute_cumulative_counts(df, n_features), bins)


def _compute_cumulative_counts(df: DataFrame, n_features: int) -> np.ndarray:
    def count_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_features * _QUANTIZATION_LEVELS, np.int64)
        for batch in batches:
            levels = (
                _convert_sortable_bits(
                    to_matrix(batch["features"]).astype(np.float32).view(np.int32)
                )
                >> 16
            )
            np.add.at(
                counts,
                (
                    levels
                    + _QUANTIZATION_LEVELS // 2
                    + _QUANTIZATION_LEVELS * np.arange(n_features)
                ).ravel(),
                1,
            )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "rows": counts[cells]})

    counts_df = df.select("features").mapInArrow(count_levels, "cell long, rows long")
    cells, counts = (
        column.to_numpy()
        for column in counts_df.groupBy("cell").agg(F.sum("rows")).toArrow().columns
    )
    return (
        np.bincount(cells, counts, n_features * _QUANTIZATION_LEVELS)
        .reshape(n_features, _QUANTIZATION_LEVELS)
        .cumsum(axis=1)
    )


def _borders(cum_counts: np.ndarray, bins: int) -> np.ndarray:
    quantiles = (1 - np.cos(np.pi * np.arange(1, bins) / bins)) / 2
    levels = (
        np.array(
            [np.searchsorted(row, quantiles * row[-1]) for row in cum_counts], np.int32
        )
        - _QUANTIZATION_LEVELS // 2
    )
    return np.nan_to_num(
        _convert_sortable_bits(levels << 16 | 0xFFFF).view(np.float32)
    ).astype(float)


def build_binned_blocks(
    df: DataFrame, borders: np.ndarray, tasks: int | None = None
) -> RDD[BinnedBlock]:
    """Bin the output of ``matrix.to_training_examples`` into blocks with one byte per feature.

    If ``tasks`` is set, rows are repartitioned evenly by ``draw`` into that many partitions; otherwise the input
    partitioning is kept. Rows are binned and compressed map-side, so only bin indices are shuffled, never feature
    vectors, and Spark handles whole chunks instead of individual rows.
    """
    record_dtype = np.dtype(
        [("bins", np.uint8, (len(borders),)), ("label", np.uint8), ("draw", "<i8")]
    )

    def bin_and_compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = np.empty(len(batch), record_dtype)
            records["bins"] = to_bins(to_matrix(batch["features"]), borders).T
            records["label"], records["draw"] = (
                batch["label"].to_numpy(),
                batch["draw"].to_numpy(),
            )
            partition_ids = (records["draw"] % (tasks or 1)).astype(np.int32)
            targets, counts = np.unique(partition_ids, return_counts=True)
            chunks = [
                chunk.tobytes()
                for chunk in np.split(
                    records.take(partition_ids.argsort()), counts.cumsum()[:-1]
                )
            ]
            payloads = [pa.compress(chunk, _CODEC, asbytes=True) for chunk in chunks]
            yield pa.record_batch(
                {"task": targets, "parcel": payloads, "size": list(map(len, chunks))}
            )

    def assemble_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = bytearray()
        block_size = _BLOCK_ROWS * record_dtype.itemsize
        for batch in batches:
            for payload, size in zip(
                batch["parcel"], batch["size"].to_pylist(), strict=True
            ):
                buffer += pa.decompress(payload.as_buffer(), size, _CODEC, asbytes=True)
                while len(buffer) >= block_size:
                    yield pa.record_batch({"block": [bytes(buffer[:block_size])]})
                    del buffer[:block_size]
        if buffer:
            yield pa.record_batch({"block": [bytes(buffer)]})

    def deserialize_block(row: Row) -> BinnedBlock:
        records = np.frombuffer(row.block, record_dtype)
        return BinnedBlock(*(records[name].T.copy() for name in record_dtype.names))

    compressed_df = df.mapInArrow(
        bin_and_compress, "task int, parcel binary, size long"
    )
    partitioned_df = (
        compressed_df if tasks is None else compressed_df.repartitionById(tasks, "task")
    )
    return partitioned_df.mapInArrow(assemble_blocks, "block binary").rdd.map(
        deserialize_block
    )


def _coarsen_bins(
    merged_edges: np.ndarray, borders: np.ndarray, block: BinnedBlock
) -> BinnedBlock:
    """Remap a block's bin indices from ``merged_edges`` to ``borders``, a subset of those edges."""
    bin_mapping = (borders[:, None, :] <= merged_edges[:, :, None]).sum(
        axis=2, dtype=np.uint8
    )
    return block._replace(
        bins=np.array(
            list(map(pick, np.pad(bin_mapping, ((0, 0), (1, 0))), block.bins))
        )
    )


def _convert_sortable_bits(bits: np.ndarray) -> np.ndarray:
    """Convert float bit patterns to integers with the same sort order. The conversion is its own inverse."""
    return bits ^ (bits >> 31 & 0x7FFFFFFF)
