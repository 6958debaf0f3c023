r"""Vectorized pre-tokenization: find the boundaries at which byte-level BPE splits text before merging.

The splits match the pattern ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
Each code point maps to a character class, and each class to a transition function of a small DFA. Composition is
associative, so a parallel prefix scan computes the state after every character without a sequential pass. Whether a
character starts a piece is then determined by the previous, current and next states.
"""

from __future__ import annotations

import sys
from enum import IntEnum
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardsift.llm.blocks import TextBlock
from cardsift.llm.ragged import to_binary_array

# Code points with the Unicode White_Space property.
_WHITE_SPACE = [
    *(0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
]

# EDGE marks the boundary between texts. STMD, RV, L and E are the letters that occur in contractions.
_CharClass = IntEnum(
    "_Class", "EDGE SPACE WHITE DIGIT SYMBOL APOSTROPHE LETTER STMD RV L E", start=0
)
# QUOTE is an apostrophe that starts a piece; QUOTE_RV and QUOTE_L are partial matches of 're, 've and 'll.
_State = IntEnum(
    "_State",
    "EDGE SPACE WHITE DIGITS SYMBOLS LETTERS QUOTE QUOTE_RV QUOTE_L CONTRACTION",
    start=0,
)

_DEFAULT_TRANSITIONS = {
    _CharClass.EDGE: _State.EDGE,
    _CharClass.SPACE: _State.SPACE,
    _CharClass.WHITE: _State.WHITE,
    _CharClass.DIGIT: _State.DIGITS,
    _CharClass.SYMBOL: _State.SYMBOLS,
}
_CONTRACTION_TRANSITIONS = {
    (_State.QUOTE, _CharClass.STMD): _State.CONTRACTION,
    (_State.QUOTE, _CharClass.RV): _State.QUOTE_RV,
    (_State.QUOTE, _CharClass.L): _State.QUOTE_L,
    (_State.QUOTE_RV, _CharClass.E): _State.CONTRACTION,
    (_State.QUOTE_L, _CharClass.L): _State.CONTRACTION,
}
# For each run state, the previous states after which it continues the current piece.
_CONTINUATION_STATES = {
    _State.LETTERS: (_State.LETTERS, _State.QUOTE_RV, _State.QUOTE_L),
    _State.DIGITS: (_State.DIGITS,),
    _State.SYMBOLS: (_State.SYMBOLS, _State.QUOTE),
}


def _next_state(state: _State, char_class: _CharClass) -> _State:
    if char_class == _CharClass.APOSTROPHE:
        return (
            _State.SYMBOLS
            if state in (_State.SPACE, _State.SYMBOLS, _State.QUOTE)
            else _State.QUOTE
        )
    return _CONTRACTION_TRANSITIONS.get(
        (state, char_class), _DEFAULT_TRANSITIONS.get(char_class, _State.LETTERS)
    )


def _starts_piece(prev_state: _State, state: _State, next_state: _State) -> bool:
    whitespace_states = (_State.SPACE, _State.WHITE)
    if state in whitespace_states:
        return prev_state not in whitespace_states or next_state not in (
            *whitespace_states,
            _State.EDGE,
        )
    if state in (_State.QUOTE_RV, _State.QUOTE_L):
        return next_state != _State.CONTRACTION
    return state != _State.CONTRACTION and prev_state not in (
        _State.SPACE,
        *_CONTINUATION_STATES.get(state, ()),
    )


def _classify_code_points() -> np.ndarray:
    """Return the character class of every code point. Uses Arrow's Unicode tables, which are newer than Python's."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[0xD800:0xE000] = 0
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    characters = to_binary_array(
        data, np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    ).cast(pa.string())
    classes = np.full(len(code_points), _CharClass.SYMBOL, np.uint8)
    classes[pc.utf8_is_numeric(characters).to_numpy(zero_copy_only=False)] = (
        _CharClass.DIGIT
    )
    classes[pc.utf8_is_alpha(characters).to_numpy(zero_copy_only=False)] = (
        _CharClass.LETTER
    )
    classes[_WHITE_SPACE] = _CharClass.WHITE
    classes[ord(" ")], classes[ord("'")] = _CharClass.SPACE, _CharClass.APOSTROPHE
    for char_class in (_CharClass.STMD, _CharClass.RV, _CharClass.L, _CharClass.E):
        classes[[ord(letter) for letter in char_class.name.lower()]] = char_class
    return classes


class Pretokenizer:
    """Table-driven DFA. Transition functions have integer ids, so composing two takes a single lookup.

    Constant functions come first, and each one's id equals its target state.
    """

    def __init__(self) -> None:
        transitions = [
            tuple(_next_state(state, char_class) for state in _State)
            for char_class in _CharClass
        ]
        functions = list(
            dict.fromkeys([(state,) * len(_State) for state in _State] + transitions)
        )
        for function in functions:
            extensions = dict.fromkeys(
                _compose_transitions(function, step) for step in transitions
            )
            functions += [
                composed for composed in extensions if composed not in functions
            ]
        compositions = [
            functions.index(_compose_transitions(first, second))
            for first, second in product(functions, repeat=2)
        ]
        self._functions = len(functions)
        self._states = len(_State)
        self._composed = np.array(compositions, np.uint8)
        self._function_of = np.array(
            [functions.index(step) for step in transitions], np.uint8
        )[_classify_code_points()]
        self._starts = np.array(
            [_starts_piece(*states) for states in product(_State, repeat=3)]
        )
        self._edge = int(_State.EDGE)

    def piece_starts(self, block: TextBlock) -> np.ndarray:
        """Return the starting byte offset of each piece in the block."""
        code_points = np.frombuffer(
            block.data.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        char_starts = np.flatnonzero((block.data & 0xC0) != 0x80)
        boundaries = np.searchsorted(char_starts, block.offsets)
        states = self._scan(
            np.insert(self._function_of.take(code_points), boundaries, self._edge)
        ).astype(np.uint16)
        is_piece_start = self._starts.take(
            (states[:-2] * self._states + states[1:-1]) * self._states + states[2:]
        )
        return char_starts[np.flatnonzero(is_piece_start[states[1:-1] != self._edge])]

    def _scan(self, function_ids: np.ndarray) -> np.ndarray:
        """Compute prefix compositions in place. A prefix is resolved once it is constant; the first always is."""
        pending = np.flatnonzero(function_ids >= self._states)
        stride = 1
        while len(pending):
            pair_indices = (
                function_ids[pending - stride].astype(np.uint16) * self._functions
                + function_ids[pending]
            )
            function_ids[pending] = composed = self._composed.take(pair_indices)
            pending = pending[composed >= self._states]
            stride = 2 * stride
        return function_ids


def _compose_transitions(
    first: tuple[_State, ...], second: tuple[_State, ...]
) -> tuple[_State, ...]:
    return tuple(second[state] for state in first)
