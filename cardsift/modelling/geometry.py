"""Euclidean distance routines that run within each task of the nearest-neighbour search."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cardsift.modelling.arrays import to_matrix

PAIR_SCHEMA = "id long, neighbour_id long, distance double"

# Distances are computed for this many pairs at a time, which bounds a task's memory.
_MAX_PAIRS_PER_BATCH = 1 << 20
# Well above the rounding error of a squared distance, relative to the points' squared norms.
_DISTANCE_EPSILON = 1e-12


class Points(NamedTuple):
    ids: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch | pa.Table) -> Points:
        return cls(batch["id"].to_numpy(), to_matrix(batch["features"]))


class Cells(NamedTuple):
    """Each cell's centroid, point count and radius (the distance from the centroid to its farthest point)."""

    centres: np.ndarray
    sizes: np.ndarray
    reaches: np.ndarray


def closest_pairs(
    queries: Points, candidates: Points, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query point's k nearest candidates, excluding itself and breaking ties by lower id.

    A matrix product shortlists the candidates, with a margin for rounding error. Their distances are then
    computed directly, so a pair's distance does not depend on which other points share its task.
    """
    augmented_candidates = np.vstack(
        [-2 * candidates.vectors.T, _squared_norms(candidates.vectors)]
    )
    for batch in _batch_slices(len(queries.ids), len(candidates.ids)):
        ids = queries.ids[batch]
        vectors = queries.vectors[batch]
        query_idx, candidate_idx = _find_candidate_pairs(
            vectors, augmented_candidates, k + 1
        )
        not_self = ids[query_idx] != candidates.ids[candidate_idx]
        query_idx = query_idx[not_self]
        candidate_idx = candidate_idx[not_self]

        distance = np.sqrt(
            np.cumsum(
                (vectors[query_idx] - candidates.vectors[candidate_idx]) ** 2, axis=1
            )[:, -1]
        )
        order = np.lexsort((candidates.ids[candidate_idx], distance, query_idx))
        top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
        pairs = {
            "id": ids[query_idx[top_k]],
            "neighbour_id": candidates.ids[candidate_idx[top_k]],
        }
        yield pa.RecordBatch.from_pydict({**pairs, "distance": distance[top_k]})


def find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's cell (the index of its nearest centroid) and its distance to that centroid."""
    batches = _batch_slices(len(vectors), len(centroids))
    cells = np.concatenate(
        [
            _pairwise_squared_distances(vectors[batch], centroids).argmin(axis=1)
            for batch in batches
        ]
    )
    return cells.astype(np.int32), np.sqrt(_squared_norms(vectors - centroids[cells]))


def select_cells_to_probe(
    vectors: np.ndarray,
    own_cells: np.ndarray,
    search_radii: np.ndarray,
    cells: Cells,
    depth_range: tuple[float, float],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cells that each vector must probe next, as a flat array and a count per vector.

    A vector's own cell comes first, followed by the others in order of centroid distance. A cell's probe depth is
    the number of points in the cells before it, and only depths in the half-open ``depth_range`` are selected. A cell
    is also pruned if its bounding ball, or the hyperplane between it and the vector's own cell, is outside the
    search radius.
    """
    (centroids, sizes, cell_radii), probe_cells, probe_counts = cells, [], []
    for batch in _batch_slices(len(vectors), len(centroids)):
        own_cell = own_cells[batch, None]
        radius = search_radii[batch, None]
        lower_bounds = _pairwise_squared_distances(
            vectors[batch], centroids, -_DISTANCE_EPSILON
        )
        order = np.argsort(
            np.where(np.arange(len(centroids)) == own_cell, -np.inf, lower_bounds),
            axis=1,
            kind="stable",
        )
        depth = np.empty_like(order)
        np.put_along_axis(
            depth, order, np.cumsum(sizes[order], axis=1) - sizes[order], axis=1
        )

        own_upper_bound = np.take_along_axis(
            _pairwise_squared_distances(vectors[batch], centroids, +_DISTANCE_EPSILON),
            own_cell,
            axis=1,
        )
        centroid_distances = np.sqrt(
            _pairwise_squared_distances(
                centroids[own_cell[:, 0]], centroids, +_DISTANCE_EPSILON
            )
        )
        with np.errstate(invalid="ignore"):
            pruned_by_plane = (
                lower_bounds - own_upper_bound > 2 * radius * centroid_distances
            )
        pruned_by_ball = (
            lower_bounds > (1 + _DISTANCE_EPSILON) * (radius + cell_radii) ** 2
        )

        should_probe = (
            (depth >= depth_range[0])
            & (depth < depth_range[1])
            & (sizes > 0)
            & ~pruned_by_plane
            & ~pruned_by_ball
        )
        probe_cells.append(np.nonzero(should_probe)[1].astype(np.int32))
        probe_counts.append(should_probe.sum(axis=1))
    return np.concatenate(probe_cells), np.concatenate(probe_counts)


def _find_candidate_pairs(
    vectors: np.ndarray, augmented_candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs that cover at least each vector's k nearest candidates, including ties."""
    num_candidates = augmented_candidates.shape[1]
    squared_norms = _squared_norms(vectors)
    # Squared distances minus the query vector's own squared norm.
    partial_distances = (
        np.column_stack([vectors, np.ones(len(vectors))]) @ augmented_candidates
    )
    # Each group's minimum belongs to a different candidate, so the minima give a cheap bound on the k-th distance.
    group_minima = np.minimum.reduceat(
        partial_distances,
        np.arange(0, num_candidates, num_candidates // (64 * k) + 1),
        axis=1,
    )
    kth = min(k, num_candidates) - 1
    threshold = np.partition(group_minima, kth, axis=1)[:, kth]
    threshold += _DISTANCE_EPSILON * (squared_norms + np.abs(threshold))
    return np.divmod(
        np.flatnonzero(~(partial_distances > threshold[:, None])), num_candidates
    )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _pairwise_squared_distances(
    left: np.ndarray, right: np.ndarray, margin: float = 0.0
) -> np.ndarray:
    """Return pairwise squared distances. A positive margin gives upper bounds, a negative one lower bounds."""
    distances = (-2 * left) @ right.T
    distances += (1 + margin) * _squared_norms(left)[:, None]
    distances += (1 + margin) * _squared_norms(right)
    return distances


def _batch_slices(row_count: int, pairs_per_row: int) -> Iterator[slice]:
    batch_size = max(_MAX_PAIRS_PER_BATCH // pairs_per_row, 1)
    return (
        slice(start, start + batch_size) for start in range(0, row_count, batch_size)
    )
