"""Bit-sliced Hamming distance search over 64-bit fingerprints, with 64 comparisons per machine word.

Fingerprints are transposed into bit planes: a block of 64 becomes 64 words, one per bit position, in which each
fingerprint occupies one lane. Comparing a probe with a block accumulates the differing bits into vertical counters
with a carry-save adder. A lane is pruned when its counter overflows, and a block when it has no active lanes left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from cardsift.llm.ragged import lengths_to_offsets, concat_ranges

_COMPARISON_BATCH_SIZE = 1 << 14
_PLANES_BETWEEN_CHECKS = 8


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes, with one row per bit position and one word per block of 64."""
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % 64)))
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(
        "<i8"
    )


def find_lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with the lanes of its block selected by ``masks``.

    Returns the indices of the comparisons with a match within ``radius``, and bitmasks of the matching lanes.
    """
    # Initialize the counters so that they overflow at radius + 1 differing bits.
    counter_width = max(radius.bit_length(), 1)
    counters = [
        np.full(len(probes), -(~radius >> digit & 1)) for digit in range(counter_width)
    ]
    active = np.arange(len(probes))
    for bit in range(0, 64, 2):
        low_diff, high_diff = (
            planes[plane].take(blocks) ^ -(probes >> plane & 1)
            for plane in (bit, bit + 1)
        )
        partial_sum = counters[0] ^ low_diff
        counters[0], carry = (
            partial_sum ^ high_diff,
            counters[0] & low_diff | partial_sum & high_diff,
        )
        for digit in range(1, counter_width):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        masks = masks & ~carry
        if (bit + 2) % _PLANES_BETWEEN_CHECKS == 0:
            nonzero = np.flatnonzero(masks)
            active, probes, blocks, masks, *counters = (
                arr[nonzero] for arr in (active, probes, blocks, masks, *counters)
            )
            if not len(active):
                break
    return active, masks


def close_pairs(
    fingerprints: np.ndarray, buckets: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all same-bucket pairs within Hamming distance ``radius``, in bounded batches.

    ``buckets`` must be sorted in ascending order.
    """
    planes = to_bit_planes(fingerprints)
    last_in_bucket = np.searchsorted(buckets, buckets, "right") - 1
    probe_indices = np.flatnonzero(np.arange(len(buckets)) < last_in_bucket)
    block_counts = (last_in_bucket[probe_indices] >> 6) - (probe_indices + 1 >> 6) + 1
    offsets = lengths_to_offsets(block_counts)
    split_points = np.searchsorted(
        offsets, np.arange(_COMPARISON_BATCH_SIZE, offsets[-1], _COMPARISON_BATCH_SIZE)
    )
    for batch, counts in zip(
        np.split(probe_indices, split_points),
        np.split(block_counts, split_points),
        strict=True,
    ):
        probes = np.repeat(batch, counts)
        blocks = concat_ranges(batch + 1 >> 6, counts)
        after_probe = -1 << np.maximum(probes + 1 - 64 * blocks, 0)
        after_bucket = -2 << np.minimum(last_in_bucket[probes] - 64 * blocks, 63)
        matches, masks = find_lanes_within_radius(
            planes, fingerprints[probes], blocks, after_probe & ~after_bucket, radius
        )
        match_idx, lane = np.nonzero(_unpack_bits(masks))
        yield probes[matches][match_idx], 64 * blocks[matches][match_idx] + lane


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<i8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )
