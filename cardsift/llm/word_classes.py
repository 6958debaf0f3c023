"""Two-stage exchange clustering of a large vocabulary into word classes.

Reassigning a very frequent word changes the class counts enough to affect the next move, so the most frequent words
are clustered sequentially on a fixed-size bigram matrix. Each remaining word barely changes the counts, so those
words are partitioned across tasks and reassigned in parallel against the same counts (Uszkoreit and Brants, 2008).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.llm.blocks import iter_text_blocks
from cardsift.llm.exchange import (
    find_best_classes,
    count_class_bigrams,
    exchange_classes,
    log_likelihood,
)
from cardsift.llm.ragged import (
    unpack_binary_array,
    to_list_array,
    unpack_list_array,
    lengths_to_offsets,
    parent_indices,
)
from cardsift.session import broadcast_value

# Symbol id and class id of the end token, which also marks the start of each text.
END_SYMBOL = 0

_NEIGHBOURS_PER_FLUSH = 4_000_000
_WORDS_PER_TASK = 8192
_CONTEXTS_SCHEMA = "symbol int, cells array<int>, counts array<int>"


@dataclass(frozen=True)
class Symbols:
    """The symbols to cluster, in id order: the end token, the suffix buckets, then the in-vocabulary words."""

    words: pa.BinaryArray
    endings: int

    def __len__(self) -> int:
        return 1 + self.endings + len(self.words)

    def of(self, words: pa.BinaryArray) -> np.ndarray:
        vocab_indices = pc.index_in(words, self.words).fill_null(-1).to_numpy()
        return 1 + np.where(
            vocab_indices >= 0,
            self.endings + vocab_indices,
            assign_suffix_buckets(words, self.endings),
        )

    def paths(self, batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """Yield the symbol ids for each block of ``text``, with the end token before, between and after the texts."""
        for batch in batches:
            for block in iter_text_blocks(batch["text"]):
                words = block.words()
                encoded = words.values.dictionary_encode()
                yield np.insert(
                    self.of(encoded.dictionary)[encoded.indices],
                    words.offsets,
                    END_SYMBOL,
                )


@dataclass(frozen=True)
class WordClasses:
    """The class assignment of each symbol, and the class bigram counts over the training corpus."""

    symbols: Symbols
    class_of: np.ndarray
    bigrams: np.ndarray

    @classmethod
    def exchanged_in_turn(
        cls, texts_df: DataFrame, symbols: Symbols, n_classes: int, n_sweeps: int
    ) -> WordClasses:
        """Cluster a few thousand symbols sequentially, using a single pass over the texts."""
        bigrams = _count_bigrams(
            texts_df, symbols, np.arange(len(symbols)), len(symbols)
        )
        assignments = exchange_classes(bigrams, n_classes, n_sweeps)
        return cls(
            symbols,
            assignments,
            count_class_bigrams(bigrams, assignments, n_classes + 1),
        )

    def exchanged_at_once(
        self, texts_df: DataFrame, words: pa.BinaryArray, n_sweeps: int
    ) -> WordClasses:
        """Move ``words`` from their suffix buckets into the vocabulary and reassign their classes in parallel.

        Each sweep scans the texts twice: once to count the words' contexts, and once to recompute exact class bigram
        counts. Parallel moves can conflict, so a sweep is accepted only if it improves the log-likelihood.
        """
        symbols = replace(
            self.symbols, words=pa.concat_arrays([self.symbols.words, words])
        )
        best = WordClasses(
            symbols,
            np.append(self.class_of, self.class_of[self.symbols.of(words)]),
            self.bigrams,
        )
        for _ in range(n_sweeps if len(words) else 0):
            assignments = best._sweep(texts_df, first_symbol=len(self.symbols))
            if np.array_equal(assignments, best.class_of):
                break
            bigrams = _count_bigrams(texts_df, symbols, assignments, len(self.bigrams))
            if log_likelihood(bigrams) <= log_likelihood(best.bigrams):
                break
            best = WordClasses(symbols, assignments, bigrams)
        return best

    def _sweep(self, texts_df: DataFrame, first_symbol: int) -> np.ndarray:
        """Return the class assignments after moving each symbol from ``first_symbol`` onwards to its best class."""
        spark = texts_df.sparkSession
        model_bc = broadcast_value(spark, self)
        n_partitions = max(
            len(self.symbols) // _WORDS_PER_TASK + 1,
            spark.sparkContext.defaultParallelism,
        )
        moves = (
            texts_df.mapInArrow(
                lambda batches: model_bc.value._contexts(batches, first_symbol),
                _CONTEXTS_SCHEMA,
            )
            .repartition(n_partitions, "symbol")
            .mapInArrow(
                lambda batches: model_bc.value._moves(batches),
                "symbol long, target long",
            )
            .toArrow()
        )
        assignments = self.class_of.copy()
        assignments[moves["symbol"].to_numpy()] = moves["target"].to_numpy()
        return assignments

    def _contexts(
        self, batches: Iterator[pa.RecordBatch], first_symbol: int
    ) -> Iterator[pa.RecordBatch]:
        """Count each symbol's successor classes (first half of the cells) and predecessor classes (second half).

        Counts are pre-aggregated to one row per symbol per flush, so frequent words add little shuffle skew.
        """
        n_classes, buffer = len(self.bigrams), []
        for ids in self.symbols.paths(batches):
            positions = np.flatnonzero(ids >= first_symbol)
            for step, cell_offset in ((1, 0), (-1, n_classes)):
                buffer.append(
                    ids[positions] * 2 * n_classes
                    + cell_offset
                    + self.class_of[ids[positions + step]]
                )
            if sum(map(len, buffer)) >= _NEIGHBOURS_PER_FLUSH:
                yield from _flush_counts(buffer, 2 * n_classes)
        if buffer:
            yield from _flush_counts(buffer, 2 * n_classes)

    def _moves(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Incrementally aggregate one partition's context counts and choose the best class for each symbol."""
        symbol_to_row = np.full(len(self.symbols), -1)
        contexts = np.zeros((0, 2 * len(self.bigrams)))
        for batch in batches:
            symbols, (cells, offsets) = batch["symbol"].to_numpy(), unpack_list_array(
                batch["cells"]
            )
            new_symbols = np.unique(symbols[symbol_to_row[symbols] < 0])
            symbol_to_row[new_symbols] = len(contexts) + np.arange(len(new_symbols))
            contexts = np.pad(contexts, ((0, len(new_symbols)), (0, 0)))
            flat_indices = (
                symbol_to_row[symbols][parent_indices(offsets)] * contexts.shape[1]
                + cells
            )
            contexts += np.bincount(
                flat_indices, batch["counts"].flatten(), contexts.size
            ).reshape(contexts.shape)
        symbols = np.flatnonzero(symbol_to_row >= 0)
        targets = find_best_classes(
            contexts[symbol_to_row[symbols]], self.class_of[symbols], self.bigrams
        )
        yield pa.record_batch({"symbol": symbols, "target": targets})


def assign_suffix_buckets(words: pa.BinaryArray, n_buckets: int) -> np.ndarray:
    """Assign each word to a bucket by hashing its last two bytes."""
    data, offsets = unpack_binary_array(words)
    penultimate_bytes = np.where(np.diff(offsets) > 1, data[offsets[1:] - 2], 0).astype(
        np.int64
    )
    return (penultimate_bytes * 131 + data[offsets[1:] - 1]) % n_buckets


def _flush_counts(buffer: list[np.ndarray], n_cells: int) -> list[pa.RecordBatch]:
    """Aggregate the buffered ``symbol * n_cells + cell`` keys into one row of counts per symbol and clear the buffer."""
    keys = np.concatenate(buffer)
    buffer.clear()
    keys, counts = np.unique(keys, return_counts=True)
    sizes = np.bincount(keys // n_cells)
    symbols = np.flatnonzero(sizes).astype(np.int32)
    offsets = lengths_to_offsets(sizes[sizes > 0])
    list_arrays = (
        to_list_array(values.astype(np.int32), offsets)
        for values in (keys % n_cells, counts)
    )
    return pa.table([symbols, *list_arrays], ["symbol", "cells", "counts"]).to_batches(
        _WORDS_PER_TASK
    )


def _count_bigrams(
    texts_df: DataFrame, symbols: Symbols, labels: np.ndarray, n_labels: int
) -> np.ndarray:
    """Map each symbol to its label and return the ``n_labels`` x ``n_labels`` matrix of bigram counts."""
    lookup_bc = broadcast_value(texts_df.sparkSession, (symbols, labels))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (symbols, labels), counts = lookup_bc.value, np.zeros(
            n_labels * n_labels, np.int64
        )
        for sequence in map(labels.take, symbols.paths(batches)):
            np.add.at(counts, sequence[:-1] * n_labels + sequence[1:], 1)
        pairs = np.flatnonzero(counts)
        yield from pa.table({"pair": pairs, "n": counts[pairs]}).to_batches(1 << 16)

    totals = (
        texts_df.mapInArrow(count_partition, "pair long, n long")
        .groupBy("pair")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    return np.bincount(
        totals["pair"].to_numpy(), totals["n"].to_numpy(), n_labels * n_labels
    ).reshape(n_labels, n_labels)
