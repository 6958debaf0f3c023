"""Compression-based language identification: predict the language whose model encodes a text in the fewest bits.

Each language has a byte-level context tree for prediction by partial matching (PPM; Cleary and Witten, 1984), with
escape method C and exclusion (Moffat, 1990). The statistics are frozen after fitting, so the code length of a byte
depends only on the preceding few bytes, and a text block needs one lookup per distinct n-gram.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, octet_length

from cardsift.llm.blocks import TextBlock, annotate, iter_text_blocks, sanitize_text
from cardsift.llm.ragged import list_sums
from cardsift.llm.sampling import bounded_sample
from cardsift.session import broadcast_value

UNDETERMINED = "und"


def extract_byte_ngrams(block: TextBlock, order: int) -> np.ndarray:
    """Pack each byte and its ``order`` preceding bytes into a big-endian integer.

    Each text is left-padded with 0xFF, which never occurs in UTF-8.
    """
    padded = np.concatenate([np.zeros(7, np.uint8), block.data])
    ngrams = np.ndarray(len(block.data), ">i8", padded, strides=(1,)).astype(np.int64)
    for depth in range(order):
        positions = block.offsets[:-1] + depth
        ngrams[positions[positions < block.offsets[1:]]] |= -1 << 8 * (depth + 1)
    ngrams &= _low_bytes_mask(order + 1)
    return ngrams


def _iter_ngram_chunks(
    block: TextBlock, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield byte n-grams in bounded chunks, regardless of text length, each with the offsets of all texts."""
    for start in range(0, len(block.data), block.stretch_bytes):
        context_start = max(start - order, 0)
        end = start + block.stretch_bytes
        ngrams = extract_byte_ngrams(block.part(context_start, end), order)
        yield ngrams[start - context_start : end - context_start], block.offsets.clip(
            start, end
        ) - start


def _low_bytes_mask(n_bytes: int) -> int:
    return (1 << 8 * n_bytes) - 1


@dataclass(frozen=True)
class _ContextTreeLevel:
    """The nodes of a context tree at one depth.

    Attributes:
        grams: Observed n-grams, each a context followed by one byte.
        counts: Occurrence count of each n-gram.
        contexts: Distinct contexts, one per node.
        totals: Sum of the n-gram counts for each node.
        escapes: Number of distinct n-grams for each node, used as its escape weight.
        excluded: Total count of each node's bytes in its parent, where they are excluded after an escape.
    """

    grams: pd.Index
    counts: np.ndarray
    contexts: pd.Index
    totals: np.ndarray
    escapes: np.ndarray
    excluded: np.ndarray


class ContextTree:
    """A static PPM model for one language, built from its highest-order n-gram counts."""

    def __init__(
        self, max_order_ngrams: np.ndarray, ngram_counts: np.ndarray, order: int
    ) -> None:
        self._levels: list[_ContextTreeLevel] = []
        for depth in range(order + 1):
            ngram_ids, ngrams = pd.factorize(
                max_order_ngrams & _low_bytes_mask(depth + 1)
            )
            node_ids, contexts = pd.factorize(ngrams >> 8)
            counts = np.bincount(ngram_ids, ngram_counts)
            if self._levels:
                parent = self._levels[-1]
                parent_counts = parent.counts[
                    parent.grams.get_indexer(ngrams & _low_bytes_mask(depth))
                ]
            else:
                parent_counts = np.ones(len(ngrams))
            node_stats = (
                np.bincount(node_ids, weights)
                for weights in (counts, None, parent_counts)
            )
            self._levels.append(
                _ContextTreeLevel(
                    pd.Index(ngrams), counts, pd.Index(contexts), *node_stats
                )
            )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of the last byte of each n-gram.

        An escape from the root falls back to a uniform distribution over the bytes that are not excluded.
        """
        probability = np.ones(len(ngrams))
        excluded = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for depth, level in reversed(list(enumerate(self._levels))):
            suffixes = ngrams[pending] & _low_bytes_mask(depth + 1)
            node_ids = level.contexts.get_indexer(suffixes >> 8)
            ngram_ids = level.grams.get_indexer(suffixes)
            weights = np.where(
                ngram_ids >= 0, level.counts[ngram_ids], level.escapes[node_ids]
            )[node_ids >= 0]
            matched = pending[node_ids >= 0]
            node_ids = node_ids[node_ids >= 0]
            probability[matched] *= weights / (
                level.totals[node_ids] + level.escapes[node_ids] - excluded[matched]
            )
            excluded[matched] = level.excluded[node_ids]
            pending = pending[ngram_ids < 0]
        probability[pending] /= 256 - excluded[pending]
        return -np.log2(probability)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier with one context tree per language, stored in alphabetical order."""

    trees: dict[str, ContextTree]
    order: int

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        order: int = 4,
        docs_per_language: int = 2000,
        max_grams: int = 1_000_000,
    ) -> LanguageIdentifier:
        """Fit on the ``text`` and ``lang`` columns. Rows missing either are ignored, and duplicate texts count once.

        Args:
            train_df: Labelled training documents. ``doc_id`` is used only for sampling.
            order: Maximum context length in bytes, at most 6.
            docs_per_language: Maximum number of whole documents to sample per language.
            max_grams: Maximum number of n-grams in the model, which is broadcast. N-grams are ranked by relative
                frequency within their language, so that low-resource languages are not crowded out.
        """
        if not 0 <= order <= 6:
            raise ValueError("A context and its byte must fit into seven bytes.")
        docs = train_df.select(
            "doc_id", col("lang").cast("string"), sanitize_text("text").alias("text")
        )
        sample = bounded_sample(
            docs.dropna(subset="lang"), docs_per_language, ["doc_id", "text"], by="lang"
        )
        language_bytes = F.sum(octet_length("text")).over(Window.partitionBy("lang"))
        texts = (
            sample.select("lang", "text").distinct().withColumn("total", language_bytes)
        )

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for lang in batch["lang"].unique():
                    lang_batch = batch.filter(pc.equal(batch["lang"], lang))
                    chunks = (
                        _iter_ngram_chunks(block, order)
                        for block in iter_text_blocks(lang_batch["text"])
                    )
                    for chunk, _ in chain.from_iterable(chunks):
                        ngrams, counts = np.unique(chunk, return_counts=True)
                        labels = {
                            name: pa.repeat(lang_batch[name][0], len(ngrams))
                            for name in ("lang", "total")
                        }
                        yield pa.record_batch({**labels, "gram": ngrams, "n": counts})

        counts = (
            texts.mapInArrow(count_ngrams, "lang string, total long, gram long, n long")
            .groupBy("lang", "total", "gram")
            .agg(F.sum("n").alias("n"))
            .orderBy(desc(col("n") / col("total")), "gram", "lang")
            .limit(max_grams)
        )
        by_lang = counts.toArrow().to_pandas().groupby("lang")
        return cls(
            {
                lang: ContextTree(pdf.gram.to_numpy(), pdf.n.to_numpy(), order)
                for lang, pdf in by_lang
            },
            order,
        )

    def predict(
        self,
        docs: DataFrame,
        text_col: str = "text",
        max_bits_per_byte: float = math.inf,
    ) -> DataFrame:
        """Add ``lang_pred``, its posterior probability ``score`` under equal priors, and its ``bits_per_byte``.

        Ties are broken alphabetically. Text that is null or has no letters is labelled ``und``, with score 0 and
        null ``bits_per_byte``, as is all text if the model has no languages. The posterior is normalised over the
        trained languages only. To reject other languages, set ``max_bits_per_byte`` to a value such as 8: text
        that exceeds this threshold under its best model is also labelled ``und``.
        """
        model = broadcast_value(docs.sparkSession, self)
        schema = "lang_pred string, score double, bits_per_byte double"
        return annotate(
            docs,
            text_col,
            schema,
            lambda block: model.value._identify(block, max_bits_per_byte),
        )

    def code_lengths(self, block: TextBlock) -> np.ndarray:
        """Return the code length in bits of each text (rows) under each language model (columns)."""
        totals = np.zeros((len(block), len(self.trees)))
        for chunk, offsets in _iter_ngram_chunks(block, self.order):
            ngram_ids, ngrams = pd.factorize(chunk, size_hint=len(chunk) // 32)
            byte_code_lengths = (
                tree.code_lengths(ngrams).take(ngram_ids)
                for tree in self.trees.values()
            )
            totals += np.column_stack(
                [list_sums(bits, offsets) for bits in byte_code_lengths]
            )
        return totals

    def _identify(self, block: TextBlock, max_bits_per_byte: float) -> tuple:
        if not self.trees:
            return (
                [UNDETERMINED] * len(block),
                np.zeros(len(block)),
                [None] * len(block),
            )
        bits = self.code_lengths(block)
        min_bits = bits.min(axis=1)
        bits_per_byte = min_bits / np.maximum(np.diff(block.offsets), 1)
        has_letter = pc.match_substring_regex(block.texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        is_known = has_letter & (bits_per_byte <= max_bits_per_byte)
        return (
            np.where(
                is_known,
                np.array(list(self.trees), object)[bits.argmin(axis=1)],
                UNDETERMINED,
            ),
            np.where(is_known, 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1), 0.0),
            np.ma.masked_array(bits_per_byte, ~is_known),
        )
