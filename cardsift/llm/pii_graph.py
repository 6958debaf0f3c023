"""Build the skip-chain CRF graph for a block of texts.

Texts are tokenized on whitespace. Only tokens that are capitalized or contain a digit or an at sign are PII
candidates and become nodes; the rest have a fixed label and only provide context features. Chain edges connect
adjacent tokens. Skip edges connect all similar tokens in a document, at any distance, to a single hub: the first
with its own evidence, or else the first occurrence. The edge count stays linear even if a text repeats one word.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardsift.llm.blocks import TextBlock
from cardsift.llm.pii_patterns import PII_KINDS, Span, find_pattern_spans
from cardsift.llm.ragged import unpack_binary_array
from cardsift.llm.skip_chain import UNOBSERVED, Graph

# Label 0 is non-PII text; the remaining labels are the PII kinds.
LABELS = (None, *PII_KINDS)

# Cue words that often appear shortly before PII, in English, German, French and Spanish.
CUES = {
    "name": "mr mrs ms dr dear name author signed regards sincerely herr frau monsieur madame señor señora".split(),
    "phone": "call phone tel mobile fax telefon téléphone teléfono".split(),
    "card": "card visa mastercard karte carte tarjeta".split(),
}

# Words allowed between a cue and the PII value that follows it.
CONNECTIVES = {
    "name": ["is", "ist"],
    "phone": "is at on me us number".split(),
    "card": "is number ending in".split(),
}
# Cues up to this length are treated as abbreviations, so a trailing period does not end the sentence.
ABBREVIATED = 3

OPENERS = "\"'“‘«([{<¿¡"
CLOSERS = "\"'”’»)]}>.,;:!?"
_AT_SIGN_PATTERN = r"@|\(at\)|\[at\]"
_PII_CANDIDATE_PATTERN = rf"^\P{{L}}*\p{{Lu}}|[0-9]|{_AT_SIGN_PATTERN}"
# Maps a token's last byte to a 1-based punctuation code, or 0 for any other byte.
_TRAILING_PUNCTUATION_CODES = np.array(
    [b".,:;!?".find(byte) + 1 for byte in range(256)]
)
# Number of distinct positions tracked in the run of tokens after a cue.
_PLACES = 4

# Each template is a (token attribute, offset from the node) pair. One extra feature encodes the preceding cue.
_FEATURE_TEMPLATES = (
    *(("word", offset) for offset in (-1, 0)),
    *(("shape", offset) for offset in (-1, 0, 1)),
    *(("form", offset) for offset in (-2, -1, 0)),
    *(("tail", offset) for offset in (-1, 0)),
    ("cue", 0),
)


@dataclass(frozen=True)
class Lexicon:
    """Vocabulary of words and word shapes with dedicated features. Out-of-vocabulary values share one feature."""

    words: pa.StringArray
    shapes: pa.StringArray

    def first_features(self) -> np.ndarray:
        """Return each template's first feature index, then the repeated-token feature index and the feature count."""
        sizes = {
            "word": len(self.words) + 1,
            "shape": len(self.shapes) + 1,
            "form": 4 + len(LABELS),
        }
        sizes |= {"tail": _TRAILING_PUNCTUATION_CODES.max() + 1, "cue": len(CUES) + 1}
        return np.cumsum(
            [
                0,
                *(sizes[attribute] for attribute, _ in _FEATURE_TEMPLATES),
                sizes["cue"] * _PLACES,
                1,
            ]
        )


class Tokens:
    """A tokenized block. Per node, ``texts`` holds the text index and ``starts``/``ends`` the code point offsets."""

    def __init__(self, block: TextBlock) -> None:
        words = block.words(lower=False)
        encoded = words.values.dictionary_encode()
        distinct_tokens = encoded.dictionary.cast(pa.string())
        self._type_of = encoded.indices.to_numpy()
        self._offsets = words.offsets
        stripped = pc.utf8_rtrim(pc.utf8_ltrim(distinct_tokens, OPENERS), CLOSERS)
        self._words = pc.utf8_lower(stripped)
        data, offsets = unpack_binary_array(distinct_tokens)
        cue_kinds = np.repeat(np.arange(len(CUES) + 1), [1, *map(len, CUES.values())])
        self._cues = cue_kinds[_numbers(self._words, pa.array(chain(*CUES.values())))]
        is_abbreviation = (self._cues > 0) & (
            pc.utf8_length(self._words).to_numpy() <= ABBREVIATED
        )
        self._tails = (
            _TRAILING_PUNCTUATION_CODES[data[offsets[1:] - 1]] * ~is_abbreviation
        )

        self._is_open = pc.match_substring_regex(
            distinct_tokens, _PII_CANDIDATE_PATTERN
        ).to_numpy(zero_copy_only=False)
        candidates = stripped.filter(self._is_open).to_numpy(zero_copy_only=False)
        self._shapes = pa.array(map(_shape, candidates), pa.string())
        self._forms = list(map(_classify_token_form, candidates))
        self._keys = (
            pa.array(map(_similarity_key, candidates), pa.string())
            .dictionary_encode()
            .indices
        )

        self._nodes = np.flatnonzero(self._is_open[self._type_of])
        self.texts = np.searchsorted(words.offsets, self._nodes, "right") - 1
        self.starts = block.code_point_positions(self.texts, words.starts[self._nodes])
        self.ends = block.code_point_positions(self.texts, words.ends[self._nodes])
        self._follows = (np.diff(self._nodes) == 1) & (np.diff(self.texts) == 0)
        on_new_line = block.data[words.starts[self._nodes[1:]] - 1] == ord("\n")
        # Whether each node is adjacent to the next, with no punctuation or line break between them.
        self.runs_on = (
            self._follows
            & ~on_new_line
            & (self._tails[self._type_of[self._nodes[:-1]]] == 0)
        )

    def lexicon(self, min_count: int = 6) -> Lexicon:
        """Build a lexicon of the words and shapes that occur at least ``min_count`` times."""
        counts = np.bincount(self._type_of, minlength=len(self._words))

        def filter_frequent(
            values: pa.StringArray, weights: np.ndarray
        ) -> pa.StringArray:
            encoded = values.dictionary_encode()
            return encoded.dictionary.filter(
                np.bincount(encoded.indices, weights) >= min_count
            )

        return Lexicon(
            filter_frequent(self._words, counts),
            filter_frequent(self._shapes, counts[self._is_open]),
        )

    def labels(
        self, spans_by_text: Mapping[int, list[Span]], default: int = UNOBSERVED
    ) -> np.ndarray:
        """Return the label of the span each node overlaps, or ``default``. Spans are keyed by text index."""
        labels = np.full(len(self._nodes), default)
        starts = self.texts << 32 | self.starts
        ends = self.texts << 32 | self.ends
        for text_index, spans in spans_by_text.items():
            for span in spans:
                first_node = np.searchsorted(
                    ends, text_index << 32 | span.start, "right"
                )
                labels[
                    first_node : np.searchsorted(starts, text_index << 32 | span.end)
                ] = LABELS.index(span.kind)
        return labels

    def graph(self, lexicon: Lexicon, observed: np.ndarray) -> Graph:
        attributes = {
            "word": _numbers(self._words, lexicon.words),
            "shape": self._for_all_types(_numbers(self._shapes, lexicon.shapes)),
            "form": self._for_all_types(self._forms),
            "tail": self._tails,
            "cue": self._cues,
        }
        cues, positions = self._introductions()
        values = [
            *(
                self._at(attributes[name], offset)
                for name, offset in _FEATURE_TEMPLATES
            ),
            cues * _PLACES + positions,
        ]
        chain_sources = (
            np.flatnonzero(self.runs_on),
            np.flatnonzero(self._follows & ~self.runs_on),
        )
        skip_edges = self._skip_edges(2 * (observed != UNOBSERVED) + (cues > 0))

        # Repeats of a token with evidence are labelled only through their edges. If their context features counted,
        # a few repeats in uninformative positions, such as the start of a sentence, would outweigh the evidence.
        *feature_offsets, repeat_feature, _ = lexicon.first_features()
        features = (
            np.stack(values, dtype=np.int32)
            + np.array(feature_offsets, np.int32)[:, None]
        )
        features[:, skip_edges[0][1]] = repeat_feature
        return Graph(
            features,
            observed,
            [*((left, left + 1) for left in chain_sources), *skip_edges],
        )

    def _introductions(self) -> tuple[np.ndarray, np.ndarray]:
        """Return, per node, the cue preceding its run of nodes in the same sentence and its position in that run."""
        active_cues = self._cues * (
            self._tails != _TRAILING_PUNCTUATION_CODES[ord(".")]
        )
        is_connective = (
            _numbers(self._words, pa.array(chain(*CONNECTIVES.values()))) > 0
        )
        cues = np.zeros(len(self._nodes), np.int64)
        for offset in (-3, -2, -1):
            cues = np.where(
                self._at(is_connective, offset), cues, self._at(active_cues, offset)
            )
        node_indices = np.arange(len(self._nodes))
        is_run_start = (cues > 0) | np.append(True, ~self.runs_on)[: len(cues)]
        run_starts = np.maximum.accumulate(node_indices * is_run_start)
        return cues[run_starts], np.minimum(node_indices - run_starts, _PLACES - 1)

    def _for_all_types(self, candidate_values: np.ndarray | list[int]) -> np.ndarray:
        values = np.zeros(len(self._words), np.int64)
        values[self._is_open] = candidate_values
        return values

    def _at(self, attribute: np.ndarray, offset: int) -> np.ndarray:
        """Return the attribute of the token at ``offset`` from each node, or 0 if it is outside the node's text."""
        token_indices = self._nodes + offset
        in_bounds = (self._offsets[self.texts] <= token_indices) & (
            token_indices < self._offsets[self.texts + 1]
        )
        return attribute[self._type_of.take(token_indices, mode="clip")] * in_bounds

    def _skip_edges(self, evidence: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Build two sets of skip edges: from hubs with evidence and from hubs without."""
        similarity_keys = self._at(
            self._for_all_types(self._keys.fill_null(-1).to_numpy() + 1), 0
        )
        group_keys = self.texts << 32 | similarity_keys
        nodes = np.flatnonzero(similarity_keys)
        nodes = nodes[np.lexsort((-evidence[nodes], group_keys[nodes]))]
        hubs = nodes[np.searchsorted(group_keys[nodes], group_keys[nodes])]
        edge_masks = (
            (hubs != nodes) & (evidence[hubs] > 0),
            (hubs != nodes) & (evidence[hubs] == 0),
        )
        return [(hubs[mask], nodes[mask]) for mask in edge_masks]


def _numbers(values: pa.StringArray, vocabulary: pa.StringArray) -> np.ndarray:
    """Return each value's 1-based index in ``vocabulary``, or 0 if it is missing."""
    return pc.index_in(values, vocabulary).fill_null(-1).to_numpy() + 1


def _shape(token: str) -> str:
    """Return the word shape, e.g. ``Xx`` for Smith, ``XX`` for NATO and ``ddd-dddd`` for 555-0123."""
    if token.isalpha() and token[1:].islower():
        return "Xx"
    full_shape = "".join(
        "d" if c.isdigit() else "X" if c.isupper() else "x" if c.isalpha() else c
        for c in token
    )
    return re.sub(r"(?<=x)x+|(?<=XX)X+", "", full_shape)


def _classify_token_form(token: str) -> int:
    """Return the form code: 1 (word), 2 (has an at sign), 3 (has a digit) or 4+ (PII match, even if obfuscated)."""
    if token.isalpha():
        return 1
    if spans := find_pattern_spans(
        re.sub(_AT_SIGN_PATTERN, "@", token).replace("[.]", ".")
    ):
        return 3 + LABELS.index(spans[0].kind)
    return (
        2
        if re.search(_AT_SIGN_PATTERN, token)
        else 3 if re.search("[0-9]", token) else 1
    )


def _similarity_key(token: str) -> str | None:
    """Return the key that groups similar tokens: the email local part, last four digits or case-folded letters."""
    if token.isalpha():
        key = token.casefold()
    elif mailbox := re.match(rf"(.+?)(?:{_AT_SIGN_PATTERN})", token):
        key = f"{mailbox[1].casefold()}@"
    else:
        key = (
            re.sub("[^0-9]", "", token)[-4:]
            or re.sub(r"['’]s$|\W", "", token).casefold()
        )
    return key if len(key) > 1 else None
