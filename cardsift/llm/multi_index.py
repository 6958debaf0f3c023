"""Binary quantization of vectors and exact Hamming range search using multi-index hashing.

See Gong and Lazebnik (2011) for the rotation, and Norouzi, Punjani and Fleet (2012) for the index.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np

from cardsift.llm.ragged import lengths_to_offsets, concat_ranges

CODE_BITS = 64


def learn_rotation(unit_vectors: np.ndarray, seed: int, rounds: int = 30) -> np.ndarray:
    """Learn an orthogonal projection, one column per bit, that minimizes the sign quantization error."""
    rotation = _nearest_orthogonal(
        np.random.default_rng(seed).normal(size=(unit_vectors.shape[1], CODE_BITS))
    )
    for _ in range(rounds):
        # Adding the current rotation stabilizes the dimensions that the sample leaves unconstrained.
        rotation = _nearest_orthogonal(
            unit_vectors.T @ np.sign(unit_vectors @ rotation) + rotation
        )
    return rotation


def compute_binary_codes(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    return np.packbits(vectors @ rotation > 0, bitorder="little").view("<u8")


def _nearest_orthogonal(matrix: np.ndarray) -> np.ndarray:
    u, _, vt = np.linalg.svd(matrix, full_matrices=False)
    return u @ vt


class MultiIndex:
    """An index with one hash table per code substring, sized so that each bucket holds about one code.

    With m tables, step r of a search probes table ``r % m`` for the keys that differ from the query's in ``r // m``
    bits. A code missed by steps 0 to r differs in at least r + 1 bits, so those steps find every code within radius r.
    """

    def __init__(self, codes: np.ndarray) -> None:
        num_tables = math.ceil(CODE_BITS / max(round(math.log2(len(codes))), 4))
        bit_offsets = CODE_BITS * np.arange(num_tables + 1) // num_tables
        widths = np.diff(bit_offsets)
        self._codes = codes
        self._shifts = bit_offsets[:-1].astype(np.uint64)
        self._masks = ((1 << widths) - 1).astype(np.uint64)
        self._first_buckets = np.arange(num_tables) << widths.max()

        buckets = self._buckets(codes[:, None]).ravel()
        self._members = np.argsort(buckets, kind="stable") // num_tables
        self._sizes = np.bincount(buckets, minlength=num_tables << widths.max())
        self._starts = lengths_to_offsets(self._sizes)

        table_ids = np.repeat(np.arange(num_tables), 1 << widths)
        flip_masks = concat_ranges(np.zeros(num_tables, np.int64), 1 << widths)
        steps = np.bitwise_count(flip_masks).astype(np.int64) * num_tables + table_ids
        order = np.argsort(steps, kind="stable")
        self._probe_tables = table_ids[order]
        self._probe_flips = flip_masks[order]
        self._first_probes = np.searchsorted(steps[order], np.arange(CODE_BITS + 2))

    def widening_search(self, query_code: np.uint64) -> Callable[[int], np.ndarray]:
        """Return an incremental search function to call with increasing radii. No probe is repeated.

        Each call returns the indices of all codes within that radius of ``query_code``, excluding earlier results.
        """
        query_buckets, distances, searched_radius = (
            self._buckets(query_code),
            np.full(len(self._codes), CODE_BITS + 1, np.int8),
            -1,
        )

        def expand_search(radius: int) -> np.ndarray:
            nonlocal searched_radius
            probes = slice(
                self._first_probes[searched_radius + 1], self._first_probes[radius + 1]
            )
            buckets = (
                query_buckets.take(self._probe_tables[probes])
                ^ self._probe_flips[probes]
            )
            candidates = self._members.take(
                concat_ranges(self._starts.take(buckets), self._sizes.take(buckets))
            )
            distances[candidates] = np.bitwise_count(
                self._codes.take(candidates) ^ query_code
            )
            new_matches, searched_radius = (
                np.flatnonzero((distances > searched_radius) & (distances <= radius)),
                radius,
            )
            return new_matches

        return expand_search

    def _buckets(self, codes: np.ndarray | np.uint64) -> np.ndarray:
        return (codes >> self._shifts & self._masks).astype(
            np.int64
        ) + self._first_buckets
