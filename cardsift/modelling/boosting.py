"""Second-order gradient boosting with log loss (Friedman, 2001; Chen and Guestrin, 2016).

MLlib's booster is first-order, has no leaf regularisation, and scans the data once per level of every
tree: 1,200 Spark jobs for 200 trees of depth 6. Here one scan grows six pipelined trees by one level each
and finishes the oldest, so only 205 jobs are needed. Only a tree's upper splits are chosen from gradients that
are a few trees stale. Its last splits, gains and leaf values account for every earlier tree, as in standard boosting.

Rows stay on the executors, at one byte per feature. Each scan aggregates them into fixed-size histograms, which
are merged with ``treeReduce``. Rows that share a node in all six trees are aggregated once for all six. The loop
uses an RDD because it keeps NumPy blocks cached between scans.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator, Sequence
from contextlib import closing
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from cardsift.modelling.binning import BinnedBlock, BinnedExamples, bin_examples
from cardsift.modelling.boosted_trees import BoostedTrees
from cardsift.modelling.settings import ModelSettings
from cardsift.modelling.trees import (
    Tree,
    predict_log_odds,
    iter_leaf_indices,
    add_leaf_values,
)
from cardsift.sources.scratch import get_checkpoint_root

# Gradients are quantised to this step so that their sums are exact. The model therefore does not depend on
# how the rows are partitioned or on the order in which tasks finish.
_QUANTIZATION_STEP = 2.0**-20
# Finished trees are folded into the cached log-odds in batches. A checkpoint every few folds truncates the lineage.
_TREES_PER_FOLD = 10
_FOLDS_PER_CHECKPOINT = 5
# Number of histograms merged by one task.
_MERGE_FAN_IN = 32
# Number of blocks a task holds in memory and aggregates at a time, about a million rows.
_BLOCKS_PER_BATCH = 40
# Trees are aggregated together only if their possible node combinations stay within this maximum, and the
# observed combinations average at least this many rows.
_MAX_COMBINATIONS = 1 << 16
_ROWS_PER_COMBINATION = 100


def fit_boosted_trees(
    df: DataFrame,
    num_features: int,
    settings: ModelSettings,
    num_partitions: int | None = None,
) -> BoostedTrees:
    """Fit on the output of ``matrix.to_training_examples``, keeping its partitioning unless ``num_partitions`` is set."""
    (examples,) = bin_examples(
        df, num_features, [settings.boosted_bins], num_partitions
    )
    return boost_binned(df.sparkSession, examples, settings)


def boost_binned(
    spark: SparkSession, examples: BinnedExamples, settings: ModelSettings
) -> BoostedTrees:
    """Fit boosted trees on examples that are already binned."""
    get_checkpoint_root(spark)
    finished, growing = [], []
    with closing(_BinnedRows(examples)) as binned:
        while len(finished) < settings.boosted_trees:
            if len(finished) + len(growing) < settings.boosted_trees:
                growing.append(Tree.seedling())
            grown = [
                tree.grown(histogram)
                for tree, histogram in zip(
                    growing, binned.histograms(growing), strict=True
                )
            ]
            growing = [tree for tree, _ in grown]
            oldest, leaf_sums = grown[0]
            if oldest.depth == settings.boosted_depth:
                finished.append(
                    growing.pop(0).finished(leaf_sums, settings.learning_rate)
                )
                binned.add(finished[-1])
    return BoostedTrees(examples.borders, finished)


class _ScoredBlock(NamedTuple):
    """Bin indices (one array row per feature), labels and current log-odds for roughly ten thousand examples."""

    bins: np.ndarray
    labels: np.ndarray
    log_odds: np.ndarray


class _BinnedRows:
    """The training rows with their log-odds under the finished trees, cached on the executors."""

    def __init__(self, examples: BinnedExamples) -> None:
        self._shape = (len(examples.borders), examples.borders.shape[1] + 1)
        self._blocks = _cache_blocks(examples.blocks.map(_init_scored_block))
        self._merge_depth = math.ceil(
            math.log(max(self._blocks.getNumPartitions(), 2), _MERGE_FAN_IN)
        )
        self._unfolded: list[Tree] = []
        self._superseded: list[RDD[_ScoredBlock]] = []
        self._folds = 0

    def add(self, tree: Tree) -> None:
        self._unfolded.append(tree)
        if len(self._unfolded) == _TREES_PER_FOLD:
            self._superseded.append(self._blocks)
            self._blocks = _cache_blocks(
                self._blocks.map(partial(_update_log_odds, self._unfolded))
            )
            self._unfolded = []
            self._folds += 1
            if self._folds % _FOLDS_PER_CHECKPOINT == 0:
                self._blocks.checkpoint()

    def histograms(self, growing: Sequence[Tree]) -> list[np.ndarray]:
        """Scan the rows once, and return the histogram that each tree needs for its next level."""
        partition_histograms = self._blocks.mapPartitions(
            partial(_histogram, self._shape, self._unfolded, growing)
        )
        merged_histogram = partition_histograms.treeReduce(
            operator.add, self._merge_depth
        )
        while self._superseded:
            self._superseded.pop().unpersist()
        return np.split(merged_histogram, _histogram_offsets(growing)[1:-1], axis=2)

    def close(self) -> None:
        for blocks in (*self._superseded, self._blocks):
            blocks.unpersist()


def _cache_blocks(blocks: RDD[_ScoredBlock]) -> RDD[_ScoredBlock]:
    """Persist blocks deserialised to avoid decompressing them on every scan; the JVM already sees them as bytes."""
    return blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)


def _init_scored_block(block: BinnedBlock) -> _ScoredBlock:
    return _ScoredBlock(block.bins, block.labels, np.zeros(len(block.labels)))


def _update_log_odds(trees: Sequence[Tree], block: _ScoredBlock) -> _ScoredBlock:
    return block._replace(log_odds=predict_log_odds(trees, block.bins, block.log_odds))


def _histogram_offsets(trees: Sequence[Tree]) -> np.ndarray:
    """Return the offset of each tree's leaves in the combined histogram, followed by the total leaf count."""
    return np.cumsum([0, *(2**tree.depth for tree in trees)])


def _histogram(
    shape: tuple[int, int],
    pending_trees: Sequence[Tree],
    growing: Sequence[Tree],
    blocks: Iterator[_ScoredBlock],
) -> Iterator[np.ndarray]:
    """Yield one partition's gradient and Hessian sums by feature, leaf and bin."""
    (num_features, num_bins), offsets = shape, _histogram_offsets(growing)
    histogram = np.zeros((num_features, offsets[-1], num_bins), dtype=complex)
    gradient_blocks = map(
        partial(_build_gradient_block, pending_trees, growing), blocks
    )
    while batch := list(islice(gradient_blocks, _BLOCKS_PER_BATCH)):
        _accumulate_histogram(histogram, offsets, batch, np.arange(len(growing)))
        batch.clear()
    yield np.array([histogram.real, histogram.imag])


class _GradientBlock(NamedTuple):
    """A block's bins, its rows' leaf indices in each growing tree, and their loss derivatives.

    The gradient and Hessian are packed into one complex number, so a single scatter-add accumulates both.
    """

    bins: np.ndarray
    places: list[np.ndarray]
    derivatives: np.ndarray


def _build_gradient_block(
    pending_trees: Sequence[Tree], growing: Sequence[Tree], block: _ScoredBlock
) -> _GradientBlock:
    leaf_indices = list(iter_leaf_indices([*pending_trees, *growing], block.bins))
    with np.errstate(over="ignore"):
        probability = 1 / (
            1
            + np.exp(
                -add_leaf_values(
                    block.log_odds, pending_trees, leaf_indices[: len(pending_trees)]
                )
            )
        )
    derivatives = np.empty(len(probability), dtype=complex)
    derivatives.real = (
        np.rint((probability - block.labels) / _QUANTIZATION_STEP) * _QUANTIZATION_STEP
    )
    derivatives.imag = (
        np.rint(probability * (1 - probability) / _QUANTIZATION_STEP)
        * _QUANTIZATION_STEP
    )
    return _GradientBlock(block.bins, leaf_indices[len(pending_trees) :], derivatives)


def _accumulate_histogram(
    histogram: np.ndarray,
    offsets: np.ndarray,
    blocks: Sequence[_GradientBlock],
    trees: np.ndarray,
) -> None:
    """Add the blocks to ``histogram`` in place, for the growing trees indexed by ``trees``.

    Rows are aggregated by node combination, and each combination's sums are then added to its node in every
    tree. If there are too many combinations for this to be efficient, each half of the trees is processed recursively.
    """
    leaf_counts = np.diff(offsets)[trees].tolist()
    num_bins = histogram.shape[2]
    if (encoded := _encode_node_combinations(blocks, trees, leaf_counts)) is None:
        for half in (trees[::2], trees[1::2]):
            _accumulate_histogram(histogram, offsets, blocks, half)
        return
    codes, observed_codes = encoded
    code_offsets = np.zeros(math.prod(leaf_counts), np.int64)
    code_offsets[observed_codes] = num_bins * np.arange(len(observed_codes))
    sums = np.zeros((len(histogram), len(observed_codes) * num_bins), dtype=complex)
    for block, block_codes in zip(blocks, codes, strict=True):
        row_offsets = code_offsets.take(block_codes)
        flat_indices = np.empty(len(block_codes), np.int64)
        for feature_sums, feature_bins in zip(sums, block.bins, strict=True):
            np.add.at(
                feature_sums,
                np.add(row_offsets, feature_bins, out=flat_indices),
                block.derivatives,
            )

    membership = np.zeros((offsets[-1], len(observed_codes)))
    membership[
        offsets[trees, None] + np.unravel_index(observed_codes, leaf_counts),
        np.arange(len(observed_codes)),
    ] = 1
    histogram += (
        membership @ sums.view(float).reshape(len(sums), len(observed_codes), -1)
    ).view(complex)


def _encode_node_combinations(
    blocks: Sequence[_GradientBlock], trees: np.ndarray, leaf_counts: Sequence[int]
) -> tuple[list[np.ndarray], np.ndarray] | None:
    """Encode each row's leaf indices in these trees as one integer.

    Return the codes per block and the distinct codes, or None if there are too many combinations.
    """
    if len(trees) > 1 and math.prod(leaf_counts) > _MAX_COMBINATIONS:
        return None
    codes = [np.zeros(len(block.derivatives), np.int32) for block in blocks]
    is_observed = np.zeros(math.prod(leaf_counts), bool)
    for block, block_codes in zip(blocks, codes, strict=True):
        for tree_idx, leaf_count in zip(trees, leaf_counts, strict=True):
            block_codes *= leaf_count
            block_codes += block.places[tree_idx]
        is_observed[block_codes.astype(np.int64)] = True
    if len(trees) > 1 and is_observed.sum() * _ROWS_PER_COMBINATION > sum(
        map(len, codes)
    ):
        return None
    return codes, np.flatnonzero(is_observed)
