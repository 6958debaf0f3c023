"""Byte-level BPE encoding and decoding using a token ranks file, without special tokens."""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, arrow_udf

from cardsift.llm.blocks import TextBlock, annotate
from cardsift.llm.piece_cache import PieceCache
from cardsift.llm.pretokenize import Pretokenizer
from cardsift.llm.ragged import (
    to_binary_array,
    unpack_binary_array,
    to_list_array,
    unpack_list_array,
    lengths_to_offsets,
)
from cardsift.session import broadcast_value

_NO_MERGE = 2**31 - 1
# Vectorized merging takes one iteration per merge, so longer pieces are cheaper to encode individually.
_MAX_VECTORIZED_PIECE_BYTES = 96


def encode(docs_df: DataFrame, ranks_file: str, column: str = "text") -> DataFrame:
    """Add ``token_ids`` and ``token_ends``, the exclusive end offset of each token in the text's UTF-8 bytes.

    Both are empty for a null or empty text.
    """
    codec = broadcast_value(docs_df.sparkSession, BytePairCodec.from_file(ranks_file))

    def encode_block(block: TextBlock) -> tuple[pa.Array, pa.Array]:
        ids, offsets = codec.value.encode(block)
        ends = np.cumsum(codec.value.token_bytes[ids]) - np.repeat(
            block.offsets[:-1], np.diff(offsets)
        )
        return to_list_array(ids, offsets), to_list_array(
            ends.astype(np.int32), offsets
        )

    return annotate(
        docs_df, column, "token_ids array<int>, token_ends array<int>", encode_block
    )


def decode(df: DataFrame, ranks_file: str, column: str = "token_ids") -> DataFrame:
    """Decode token ids into a binary ``decoded`` column, which may end with a partial UTF-8 character.

    A null list is treated as empty, and null ids are skipped. An out-of-range id raises an error.
    """
    codec = broadcast_value(df.sparkSession, BytePairCodec.from_file(ranks_file))

    @arrow_udf("binary")
    def to_bytes(ids: pa.Array) -> pa.Array:
        return codec.value.decode(*unpack_list_array(ids))

    return df.withColumn("decoded", to_bytes(array_compact(column)))


def round_trip(docs_df: DataFrame, ranks_file: str, column: str = "text") -> DataFrame:
    """Encode and decode in one pass to validate a vocabulary against a corpus.

    Adds ``n_tokens``, ``packed_ids`` (little-endian uint32 values) and ``decoded``. Null text is treated as empty.
    """
    codec = broadcast_value(docs_df.sparkSession, BytePairCodec.from_file(ranks_file))

    def round_trip_block(block: TextBlock) -> tuple[np.ndarray, pa.Array, pa.Array]:
        ids, offsets = codec.value.encode(block)
        return (
            np.diff(offsets),
            to_binary_array(ids.astype("<u4"), offsets),
            codec.value.decode(ids, offsets),
        )

    return annotate(
        docs_df,
        column,
        "n_tokens long, packed_ids binary, decoded binary",
        round_trip_block,
    )


class BytePairCodec:
    """BPE encoder and decoder in which a token's id is its rank. The vocabulary must contain all 256 single bytes.

    A piece found in the vocabulary is encoded as a single token. Otherwise, the adjacent pair that forms the
    lowest-ranked token is merged, with ties going to the leftmost pair, until no merge is possible.
    """

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [by_rank.get(rank, b"") for rank in range(max(by_rank) + 1)], pa.binary()
        )
        self.token_bytes = pc.binary_length(self._tokens).to_numpy()
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int64
        )
        self._merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(self._merges), dtype=np.int64)
        self._pair_ranks = np.array([*self._merges.values(), _NO_MERGE], np.int64)
        self._pretokenizer = Pretokenizer()
        self._cache = PieceCache()

    @classmethod
    def from_file(cls, path: str) -> BytePairCodec:
        """Load a ranks file with one Base64-encoded token and its rank per line."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return the block's token ids as a flat array, along with per-text offsets."""
        return self._cache.encode(
            block, self._pretokenizer.piece_starts, self._encode_pieces
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
        data, token_offsets = unpack_binary_array(self._tokens.take(ids))
        return to_binary_array(data, token_offsets[offsets])

    def _encode_pieces(self, pieces: pa.BinaryArray) -> pa.ListArray:
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        is_long = pc.binary_length(pieces).to_numpy() > _MAX_VECTORIZED_PIECE_BYTES
        short_idx = np.flatnonzero((vocab_ids < 0) & ~is_long)
        parts = [
            (np.flatnonzero(vocab_ids >= 0), vocab_ids[vocab_ids >= 0]),
            *self._merge_in_step(pieces.take(short_idx), short_idx),
        ]
        for piece_idx in np.flatnonzero((vocab_ids < 0) & is_long):
            ids = self._merge_by_heap(pieces[piece_idx].as_py())
            parts.append((np.full(len(ids), piece_idx), ids))
        piece_indices, ids = map(np.concatenate, zip(*parts))
        offsets = lengths_to_offsets(np.bincount(piece_indices, minlength=len(pieces)))
        return to_list_array(
            ids[np.argsort(piece_indices, kind="stable")].astype(np.int32), offsets
        )

    def _merge_in_step(
        self, pieces: pa.BinaryArray, piece_indices: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Apply vectorized merges, one per piece per iteration. Returns (piece indices, token ids) array pairs."""
        data, offsets = unpack_binary_array(pieces)
        ids = self._byte_ids[data]
        lengths = np.diff(offsets)
        results = []
        while len(piece_indices):
            offsets = lengths_to_offsets(lengths)
            ranks = self._pair_ranks[
                self._pairs.get_indexer(ids << 32 | np.roll(ids, -1))
            ]
            ranks[offsets[1:] - 1] = _NO_MERGE
            best_pos = (
                np.minimum.reduceat(ranks << 32 | np.arange(len(ids)), offsets[:-1])
                & 0xFFFFFFFF
            )
            can_merge = ranks[best_pos] != _NO_MERGE
            best_pos = best_pos[can_merge]
            is_active = np.repeat(can_merge, lengths)
            results.append(
                (
                    np.repeat(piece_indices[~can_merge], lengths[~can_merge]),
                    ids[~is_active],
                )
            )
            ids[best_pos], is_active[best_pos + 1] = ranks[best_pos], False
            ids = ids[is_active]
            lengths = lengths[can_merge] - 1
            piece_indices = piece_indices[can_merge]
        return results

    def _merge_by_heap(self, piece: bytes) -> np.ndarray:
        """Encode one piece in O(n log n) using a heap and a linked list. Removed and sentinel nodes hold -1."""
        ids = array(
            "q",
            np.pad(
                self._byte_ids[np.frombuffer(piece, np.uint8)], 1, constant_values=-1
            ).tobytes(),
        )
        prev_pos = array("i", range(-1, len(ids) - 1))
        next_pos = array("i", range(1, len(ids) + 1))

        def get_pair_rank(pos: int) -> int | None:
            return self._merges.get(ids[pos] << 32 | ids[next_pos[pos]])

        heap = sorted(
            rank << 32 | pos
            for pos in range(1, len(piece))
            if (rank := get_pair_rank(pos)) is not None
        )
        while heap:
            rank, pos = divmod(heapq.heappop(heap), 1 << 32)
            if get_pair_rank(pos) != rank:
                continue
            right_pos = next_pos[pos]
            ids[pos], ids[right_pos] = rank, -1
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            for changed_pos in (prev_pos[pos], pos):
                if (rank := get_pair_rank(changed_pos)) is not None:
                    heapq.heappush(heap, rank << 32 | changed_pos)
        return np.fromiter((token for token in ids if token >= 0), np.int64)
