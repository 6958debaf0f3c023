"""An FM-index over a sequence of integers (Ferragina and Manzini, 2000), with vectorised phrase queries."""

from __future__ import annotations

import numpy as np

_ONE = np.uint64(1)


class RankedBits:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = np.concatenate(
            [[0], np.cumsum(np.bitwise_count(self._words), dtype=np.int64)]
        )
        self.zeros = len(bits) - int(self._before[-1])

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & _ONE
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        low_bits_mask = (_ONE << (positions & 63).astype(np.uint64)) - _ONE
        return self._before[word_indices] + np.bitwise_count(
            self._words[word_indices] & low_bits_mask
        )


class WaveletTree:
    """A pointerless wavelet tree with one bit vector per level (Claude and Navarro, 2012).

    Each level stably partitions the symbols on one bit, least significant first, with zeros before ones. The leaves
    are therefore sorted by symbol, and traversing from a position to a leaf gives the number of smaller symbols
    plus the rank of the leaf's symbol at that position.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = (symbols & (1 << bit)) != 0
            self._levels.append(RankedBits(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def leaf_ranks(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map positions to leaf ranks for ``symbols``, which default to the symbols stored at those positions."""
        for bit, level in enumerate(self._levels):
            go_right = level[positions] if symbols is None else symbols >> bit & 1
            ranks = level.rank(positions)
            positions = np.where(go_right, level.zeros + ranks, positions - ranks)
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The text must end with a zero and contain no other zeros.

    Only tied suffixes are re-sorted after the first round, so the cost of a long repeat depends only on its length.
    """
    size = len(text)
    symbol_bits = max(int(text.max()).bit_length(), 1)
    prefix_length = min(63 // symbol_bits, size)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys[: size - offset] |= text[offset:]

    suffixes = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied = np.arange(size)
    while len(tied):
        order = np.argsort(keys)
        keys, starts = keys[order], suffixes[tied[order]]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        suffixes[tied], ranks[starts] = starts, np.maximum.accumulate(
            np.where(is_boundary[:-1], tied, 0)
        )
        tied = tied[~(is_boundary[:-1] & is_boundary[1:])]
        keys = ranks[suffixes[tied]] * size + ranks[suffixes[tied] + prefix_length]
        prefix_length = 2 * prefix_length
    return suffixes


class FMIndex:
    """An index over positive symbols: a wavelet tree of the Burrows-Wheeler transform plus a sampled suffix array.

    The suffix array is sampled at every ``sampling``-th text position.
    """

    def __init__(self, symbols: np.ndarray, sampling: int = 8) -> None:
        text = np.append(symbols, 0)
        text = text.astype(np.min_scalar_type(text.max()))
        suffixes = build_suffix_array(text)
        is_sampled = suffixes % sampling == 0
        self._size = len(text)
        self._preceding = WaveletTree(text[suffixes - 1])
        self._sampled = RankedBits(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for each row of ``phrases``.

        Short rows are left-padded with zeros, and every other symbol must occur in the text. Returns the rank of
        the first matching suffix and the match count for each phrase.
        """
        bounds = np.zeros((2, len(phrases)), np.int64)
        bounds[1] = self._size
        for symbols in phrases.T[::-1]:
            active = np.flatnonzero((bounds[0] < bounds[1]) & (symbols > 0))
            bounds[:, active] = self._preceding.leaf_ranks(
                bounds[:, active], symbols[active]
            )
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, ranks: np.ndarray) -> np.ndarray:
        """Return the text position for each suffix rank, applying LF-mapping until a sampled suffix is reached."""
        positions = np.empty(len(ranks), np.int64)
        pending = np.arange(len(ranks))
        steps = 0
        while len(pending):
            is_sampled = self._sampled[ranks]
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(ranks[is_sampled])] + steps
            )
            ranks = self._preceding.leaf_ranks(ranks[~is_sampled])
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions
