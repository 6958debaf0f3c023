"""Histogram-based decision trees for the gradient-boosted model.

Nodes are indexed in level order: the root is 0, and node i has children 2i + 1 and 2i + 2. A node
without a split routes all its rows left, so every tree is complete and a whole batch of rows can
traverse it one level at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from cardsift.modelling.arrays import pick

# Sentinel threshold for a node without a split. No bin index exceeds it.
NO_SPLIT = 255

# L2 regularisation on leaf values, and the minimum Hessian sum required in a leaf.
_L2_PENALTY = 1.0
_MIN_CHILD_HESSIAN = 1.0
_MIN_SPLIT_GAIN = 1e-6


class Tree(NamedTuple):
    """An array-backed decision tree.

    Each internal node has a ``feature``, a ``cut`` (the highest bin routed left) and a ``gain``. Every node has a
    ``value``: the log-odds contribution for a leaf, or the weighted mean of its leaves for an internal node. Gains
    and values stay empty until ``finished`` is called.
    """

    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    value: np.ndarray

    @classmethod
    def seedling(cls) -> Tree:
        return cls(
            np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0), np.empty(0)
        )

    @property
    def depth(self) -> int:
        return len(self.feature).bit_length()

    def path(self, bins: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each row's node index at every level, from the root down. ``bins`` has shape (features, rows)."""
        num_rows = bins.shape[1]
        flat_bins = bins.ravel()
        offsets = self.feature * num_rows
        row_indices = np.arange(num_rows)
        node = np.zeros(num_rows, np.int64)
        yield node
        for _ in range(self.depth):
            node = (
                2 * node
                + 1
                + (
                    flat_bins.take(offsets.take(node) + row_indices)
                    > self.cut.take(node)
                )
            )
            yield node

    def grown(self, histogram: np.ndarray) -> tuple[Tree, np.ndarray]:
        """Add a level using each leaf's best split. Return the tree and the new leaves' gradient and Hessian sums.

        ``histogram`` holds the gradient and Hessian sums by feature, leaf and bin.
        """
        left = (
            histogram.cumsum(axis=3).swapaxes(1, 2).reshape(2, histogram.shape[2], -1)
        )
        total = left[:, :, -1:]
        right = total - left
        gains = _split_gains(left, right)

        nodes = np.arange(len(gains))
        num_bins = histogram.shape[3]
        has_split = gains.any(axis=1)
        best = np.where(has_split, gains.argmax(axis=1), num_bins - 1)
        features = np.append(self.feature, best // num_bins)
        thresholds = np.append(self.cut, np.where(has_split, best % num_bins, NO_SPLIT))
        child_sums = np.stack(
            [left[:, nodes, best], right[:, nodes, best]], axis=2
        ).reshape(2, -1)
        return self._replace(feature=features, cut=thresholds), child_sums

    def finished(self, leaf_sums: np.ndarray, learning_rate: float) -> Tree:
        """Compute split gains from the leaf sums, and set each leaf to a Newton step scaled by the learning rate.

        Splits with no remaining gain and no descendant splits are pruned.
        """
        thresholds = self.cut.copy()
        gain = np.zeros(len(self.cut))
        leaf_sums, subtree_has_split = leaf_sums.copy(), np.zeros(
            leaf_sums.shape[1], bool
        )
        for level in reversed(range(self.depth)):
            nodes, sums_by_node = slice(
                2**level - 1, 2 ** (level + 1) - 1
            ), leaf_sums.reshape(2, 2**level, -1)
            left, right = (
                half.sum(axis=2) for half in np.split(sums_by_node, 2, axis=2)
            )
            gain[nodes] = _split_gains(left, right)
            subtree_has_split = (gain[nodes] > 0) | subtree_has_split.reshape(
                -1, 2
            ).any(axis=1)
            thresholds[nodes][~subtree_has_split] = NO_SPLIT
            sums_by_node[:, ~subtree_has_split] = 0
            sums_by_node[:, ~subtree_has_split, 0] = (left + right)[
                :, ~subtree_has_split
            ]

        gradient, hessian = leaf_sums
        level_values = [-learning_rate * gradient / (hessian + _L2_PENALTY)]
        while len(hessian) > 1:
            child_values = level_values[0].reshape(-1, 2)
            child_hessians = hessian.reshape(-1, 2)
            hessian = child_hessians.sum(axis=1)
            right_fraction = np.divide(
                child_hessians[:, 1],
                hessian,
                out=np.zeros_like(hessian),
                where=hessian > 0,
            )
            level_values.insert(
                0,
                child_values[:, 0]
                + right_fraction * (child_values[:, 1] - child_values[:, 0]),
            )
        return Tree(self.feature, thresholds, gain, np.concatenate(level_values))


def to_bins(vectors: np.ndarray, bin_edges: np.ndarray) -> np.ndarray:
    """Return the bin index of every value, with shape (features, vectors)."""
    per_feature = zip(np.ascontiguousarray(vectors.T), bin_edges, strict=True)
    upper_edge_counts = [
        (values <= edges[:, None]).view(np.uint8).sum(axis=0, dtype=np.uint8)
        for values, edges in per_feature
    ]
    return np.uint8(bin_edges.shape[1]) - np.array(upper_edge_counts)


def iter_leaf_indices(trees: Sequence[Tree], bins: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the leaf index of every row for each tree. Leaves are indexed left to right.

    Each distinct split is evaluated once for all rows. A node's rows are stored as a bitset, which its split masks.
    """
    num_features, num_rows = bins.shape
    is_used = np.zeros((num_features, NO_SPLIT + 1), bool)
    thresholds = np.arange(NO_SPLIT + 1, dtype=np.uint8)
    for tree in trees:
        is_used[tree.feature, tree.cut] = True
    per_feature = zip(bins, is_used, strict=True)
    split_masks = np.concatenate(
        [
            np.packbits(values > thresholds[used, None], axis=1)
            for values, used in per_feature
        ]
    )
    mask_index = is_used.cumsum().reshape(is_used.shape) - 1

    for tree in trees:
        goes_right = split_masks.take(mask_index[tree.feature, tree.cut], axis=0)
        node_masks = np.full((1, split_masks.shape[1]), 0xFF, np.uint8)
        leaf_indices = np.zeros(num_rows, np.min_scalar_type(len(tree.feature)))
        for level in range(tree.depth):
            right = goes_right[2**level - 1 : 2 ** (level + 1) - 1]
            right &= node_masks
            leaf_indices += leaf_indices + np.unpackbits(
                np.bitwise_or.reduce(right), count=num_rows
            )
            if level + 1 < tree.depth:
                parent_masks = node_masks
                node_masks = np.empty((2 * len(right), right.shape[1]), np.uint8)
                np.bitwise_xor(parent_masks, right, out=node_masks[::2])
                node_masks[1::2] = right
        yield leaf_indices


def predict_log_odds(
    trees: Sequence[Tree], bins: np.ndarray, base_margin: np.ndarray | float = 0.0
) -> np.ndarray:
    """Return each row's ``base_margin`` plus its leaf value from every tree."""
    return add_leaf_values(
        base_margin + np.zeros(bins.shape[1]), trees, iter_leaf_indices(trees, bins)
    )


def add_leaf_values(
    base_margin: np.ndarray, trees: Sequence[Tree], leaf_indices: Iterable[np.ndarray]
) -> np.ndarray:
    """Return ``base_margin`` plus each tree's leaf values at the indices from ``iter_leaf_indices``."""
    leaf_values = (
        pick(tree.value[len(tree.feature) :], idx)
        for tree, idx in zip(trees, leaf_indices, strict=True)
    )
    return sum(leaf_values, base_margin)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _split_gains(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the gain of each split, or 0 if the gain or either child's Hessian sum is below its minimum."""
    gains = (
        _loss_reduction(left) + _loss_reduction(right) - _loss_reduction(left + right)
    )
    return np.where(
        (left[1] < _MIN_CHILD_HESSIAN)
        | (right[1] < _MIN_CHILD_HESSIAN)
        | (gains < _MIN_SPLIT_GAIN),
        0,
        gains,
    )


def _loss_reduction(sums: np.ndarray) -> np.ndarray:
    """Return the loss reduction from one Newton step, given the gradient and Hessian sums."""
    gradient, hessian = sums
    return gradient**2 / (hessian + _L2_PENALTY) / 2
