"""Executor-side conversions between Arrow list arrays and NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return a matrix with one row per vector. The input must be non-empty, with vectors of equal length."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def to_lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def pick(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather values at flat indices known to be in range. Skips NumPy's bounds check, which would double the runtime."""
    return values.take(indices.astype(np.intp, copy=False), mode="wrap")
