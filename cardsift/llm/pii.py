"""PII detection and masking using patterns and a skip-chain conditional random field (CRF).

Pattern matches are always reported, and their token labels are treated as observed. The CRF labels all other tokens.
Its skip edges propagate evidence across the document: a name introduced once with a title is detected wherever it
recurs, as is a phone number repeated without its country code or a card referenced by its last digits.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, octet_length

from cardsift.llm.blocks import TextBlock, annotate, temp_column_name, sanitize_text
from cardsift.llm.pii_examples import generate_labelled_text
from cardsift.llm.pii_graph import CLOSERS, LABELS, OPENERS, Lexicon, Tokens
from cardsift.llm.pii_patterns import Span, sort_spans, find_pattern_spans
from cardsift.llm.sampling import bounded_sample
from cardsift.llm.skip_chain import UNOBSERVED, RandomField
from cardsift.session import broadcast_value

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"
# In a numeric table, every token becomes a graph node of about 500 bytes. Such a block must still fit in task memory.
_BLOCK_BYTES = 512 << 10
# Fallback context for synthetic mentions when the corpus has too few suitable documents.
_PII_FREE_TEXT = (
    "The notes were read out and nobody had much to add. It was late by then, and most of us went home. "
    * 4
)


@dataclass(frozen=True)
class PiiModel:
    """PII detector that reports a token when the marginal probability of its label is at least ``threshold``."""

    lexicon: Lexicon
    field: RandomField
    threshold: float = 0.8

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        sample_docs: int = 500,
        max_doc_bytes: int = 2000,
        seed: int = 42,
    ) -> PiiModel:
        """Train on an unannotated corpus; see ``pii_examples``. Even an empty corpus produces a usable model.

        Args:
            docs: DataFrame with ``doc_id`` (used only for sampling) and ``text`` columns.
            sample_docs: Maximum number of documents to sample for training.
            max_doc_bytes: Maximum size of a sampled document. Longer documents are still scanned at inference time.
            seed: Random seed for the synthetic mentions.
        """
        short_docs = docs.select("doc_id", sanitize_text("text").alias("text")).filter(
            octet_length("text") <= max_doc_bytes
        )
        base_texts = [
            row.text
            for row in bounded_sample(
                short_docs, sample_docs, ["doc_id", "text"]
            ).collect()
        ]
        base_texts = [text for text in base_texts if len(text.split()) >= 30] + [
            _PII_FREE_TEXT
        ]
        rng = Random(seed)
        return cls.from_examples(
            [
                generate_labelled_text(base_texts[i % len(base_texts)], rng)
                for i in range(sample_docs)
            ]
        )

    @classmethod
    def from_examples(cls, examples: Sequence[tuple[str, list[Span]]]) -> PiiModel:
        """Train on texts in which every PII span is annotated."""
        block = TextBlock(pa.array([text for text, _ in examples], pa.string()))
        tokens = Tokens(block)
        labels = tokens.labels(
            {text_idx: spans for text_idx, (_, spans) in enumerate(examples)}, default=0
        )
        # Leave pattern matches unobserved in every third text, so the CRF also learns to find PII the patterns miss.
        is_observed = (tokens.labels(_find_pattern_matches(block)) == labels) & (
            tokens.texts % 3 > 0
        )
        lexicon = tokens.lexicon()
        graph = tokens.graph(lexicon, np.where(is_observed, labels, UNOBSERVED))
        return cls(
            lexicon,
            RandomField.fit(graph, labels, (len(LABELS), lexicon.first_features()[-1])),
        )

    def find(self, docs: DataFrame, column: str = "text") -> DataFrame:
        """Add ``pattern_spans`` (pattern matches) and ``spans`` (pattern matches plus model predictions).

        Both are empty for null text. Offsets are in code points, and spans are sorted by start and then by kind.
        Matches of different patterns may overlap.
        """
        broadcast_model = broadcast_value(docs.sparkSession, self)

        def find_block_spans(block: TextBlock) -> list[list[list[Span]]]:
            return [
                [spans.get(text_idx, []) for text_idx in range(len(block))]
                for spans in broadcast_model.value.spans(block)
            ]

        return annotate(
            docs,
            column,
            f"pattern_spans {_SPANS_SCHEMA}, spans {_SPANS_SCHEMA}",
            find_block_spans,
            _BLOCK_BYTES,
        )

    def mask(self, docs: DataFrame, column: str = "text") -> DataFrame:
        """Replace PII spans with placeholders such as ``[EMAIL]``. Null texts and texts without PII are unchanged."""
        broadcast_model = broadcast_value(docs.sparkSession, self)
        masked_col = temp_column_name()

        def mask_block(block: TextBlock) -> list[list[str | None]]:
            _, spans = broadcast_model.value.spans(block)
            return [
                [
                    (
                        _mask_spans(block.texts[i].as_py(), spans[i])
                        if i in spans
                        else None
                    )
                    for i in range(len(block))
                ]
            ]

        annotated_df = annotate(
            docs, column, f"{masked_col} string", mask_block, _BLOCK_BYTES
        )
        return annotated_df.withColumn(column, coalesce(masked_col, column)).drop(
            masked_col
        )

    def spans(
        self, block: TextBlock
    ) -> tuple[dict[int, list[Span]], dict[int, list[Span]]]:
        """Return the pattern matches and all spans, each keyed by text index. Texts with none are omitted."""
        matches = _find_pattern_matches(block)
        tokens = Tokens(block)
        observed = tokens.labels(matches)
        marginals = self.field.marginals(tokens.graph(self.lexicon, observed))
        labels = marginals.argmax(axis=0) * (
            (marginals.max(axis=0) >= self.threshold) & (observed == UNOBSERVED)
        )

        pii_indices = np.flatnonzero(labels)
        span_continues = np.append(tokens.runs_on & (labels[:-1] == labels[1:]), False)
        spans = {text_idx: list(text_spans) for text_idx, text_spans in matches.items()}
        texts = {
            text_idx: block.texts[text_idx].as_py()
            for text_idx in set(tokens.texts[pii_indices].tolist())
        }
        for first, last in zip(
            pii_indices[~span_continues[pii_indices - 1]],
            pii_indices[~span_continues[pii_indices]],
            strict=True,
        ):
            text_idx, span = int(tokens.texts[first]), Span(
                LABELS[labels[first]], tokens.starts[first], tokens.ends[last]
            )
            spans.setdefault(text_idx, []).append(_trim_span(span, texts[text_idx]))
        return matches, {
            text_idx: sort_spans(text_spans) for text_idx, text_spans in spans.items()
        }


def _find_pattern_matches(block: TextBlock) -> dict[int, list[Span]]:
    candidates = pc.indices_nonzero(
        pc.match_substring_regex(block.texts, "[0-9@]")
    ).to_pylist()
    return {
        text_idx: spans
        for text_idx in candidates
        if (spans := find_pattern_spans(block.texts[text_idx].as_py()))
    }


def _trim_span(span: Span, text: str) -> Span:
    """Trim surrounding punctuation and any possessive suffix, preserving the parentheses around an area code."""
    right_trimmed = re.sub("['’]s$", "", text[span.start : span.end].rstrip(CLOSERS))
    trimmed = right_trimmed.lstrip(
        OPENERS.replace("(", "") if ")" in right_trimmed else OPENERS
    )
    return Span(
        span.kind,
        int(span.start) + len(right_trimmed) - len(trimmed),
        int(span.start) + len(right_trimmed),
    )


def _mask_spans(text: str, spans: list[Span]) -> str:
    """Mask spans repeatedly until no pattern matches, since masking one number can expose an adjacent valid one."""
    while spans:
        pieces, cursor = [], 0
        for span in spans:
            if span.start >= cursor:
                pieces += [text[cursor : span.start], f"[{span.kind.upper()}]"]
            cursor = max(cursor, span.end)
        text = "".join([*pieces, text[cursor:]])
        spans = find_pattern_spans(text)
    return text
