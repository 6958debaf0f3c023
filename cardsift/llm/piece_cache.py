"""Token ID cache that avoids re-encoding repeated pieces of text."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardsift.llm.blocks import TextBlock
from cardsift.llm.ragged import to_binary_array, unpack_list_array

_MAX_CACHED_PIECE_BYTES = 64


class PieceCache:
    """LRU cache of token IDs for up to ``capacity`` short pieces."""

    def __init__(self, capacity: int = 600_000) -> None:
        self._capacity = capacity
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(
        self,
        block: TextBlock,
        find_starts: Callable[[TextBlock], np.ndarray],
        encode_uncached: Callable[[pa.BinaryArray], pa.ListArray],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a block's token IDs and per-text offsets. ``find_starts`` gives the byte offset of each piece."""
        id_chunks, text_offsets = [], 0
        for start, end in block.stretches(find_starts):
            # Look ahead, because how a chunk's trailing whitespace is split depends on the next character.
            chunk = block.part(start, end)
            starts = find_starts(block.part(start, end + 1))
            starts = starts[: np.searchsorted(starts, len(chunk.data))]
            pieces = to_binary_array(
                chunk.data, np.append(starts, len(chunk.data))
            ).dictionary_encode()
            ids, offsets = unpack_list_array(
                self._look_up(pieces.dictionary, encode_uncached).take(pieces.indices)
            )
            id_chunks.append(ids)
            text_offsets += offsets[np.searchsorted(starts, chunk.offsets)]
        return np.concatenate(id_chunks), text_offsets

    def _look_up(
        self,
        pieces: pa.BinaryArray,
        encode_uncached: Callable[[pa.BinaryArray], pa.ListArray],
    ) -> pa.ListArray:
        piece_indices = pc.index_in(self._pieces, pieces)
        is_used = piece_indices.is_valid()
        is_unused = piece_indices.is_null()
        hit_indices = piece_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(pieces)), hit_indices)
        order = np.empty(len(pieces), np.int64)
        order[np.concatenate([hit_indices, miss_indices])] = np.arange(len(pieces))
        ids = pa.concat_arrays(
            [self._ids.filter(is_used), encode_uncached(pieces.take(miss_indices))]
        ).take(order)

        is_cacheable = pc.less_equal(pc.binary_length(pieces), _MAX_CACHED_PIECE_BYTES)
        self._pieces = pa.concat_arrays(
            [pieces.filter(is_cacheable), self._pieces.filter(is_unused)]
        )[: self._capacity]
        self._ids = pa.concat_arrays(
            [ids.filter(is_cacheable), self._ids.filter(is_unused)]
        )[: self._capacity]
        return ids
