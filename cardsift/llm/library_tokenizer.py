"""A tokenizer file of the ``tokenizers`` library, applied to blocks of text."""

from __future__ import annotations

import json
import os
import string
from functools import cached_property

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cardsift.llm.blocks import TextBlock
from cardsift.llm.piece_cache import PieceCache

_BEFORE_FIRST, _BEFORE_SECOND = 1, 2


class LibraryTokenizer:
    """Gives the ids that the library gives for each whole text, with special tokens read as ordinary text.

    The texts of a plain byte-level BPE are cut into words where it would start a token anyway, so that the library
    sees a word once and not at each occurrence. Other tokenizers get uncut texts.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._cuts = _build_word_boundary_table() * _is_plain_byte_level(
            json.loads(definition)
        )
        self._cache = PieceCache()
        self.largest_id = max(Tokenizer.from_str(definition).get_vocab().values())

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and the offset of each text in them."""
        return self._cache.encode(block, self._word_starts, self._encode_pieces)

    def _word_starts(self, block: TextBlock) -> np.ndarray:
        cuts = self._cuts.take(block.data[:-1].astype(np.uint16) << 8 | block.data[1:])
        starts = np.zeros(len(block.data) + 1, bool)
        starts[:-2] = cuts == _BEFORE_FIRST
        # What follows the last byte of a text belongs to the next one.
        starts[block.offsets[1:] - 1] = False
        starts[1:-1] |= cuts == _BEFORE_SECOND
        starts[block.offsets] = True
        return np.flatnonzero(starts[:-1])

    def _encode_pieces(self, pieces: pa.BinaryArray) -> pa.ListArray:
        texts = pieces.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        ids = [
            encoding.ids
            for first in range(0, len(texts), 512)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[first : first + 512], add_special_tokens=False
            )
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core; the library would start a thread for each core of the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _build_word_boundary_table() -> np.ndarray:
    """For each pair of bytes, where a token is sure to start.

    That is at white space before a visible character, and at punctuation after a letter. Beyond ASCII, all white
    space begins with one of the bytes C2, E1, E2 and E3.
    """
    cuts = np.zeros((256, 256), np.uint8)
    cuts[
        np.ix_(
            list(b" \n"), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
        )
    ] = _BEFORE_FIRST
    cuts[
        np.ix_(list(string.ascii_letters.encode()), list(string.punctuation.encode()))
    ] = _BEFORE_SECOND
    return cuts.ravel()


def _is_plain_byte_level(definition: dict) -> bool:
    splitter = definition.get("pre_tokenizer") or {}
    return (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space")
        and not definition.get("normalizer")
        and all(token["special"] for token in definition.get("added_tokens", []))
    )
