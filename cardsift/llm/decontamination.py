"""Detect benchmark contamination in training documents, using one FM-index per corpus shard.

A word is a run of letters, digits and non-ASCII characters, with A-Z lowercased. Each task indexes the words of
its documents one shard at a time, runs a backward search for every benchmark window, and merges the matches into
spans. The corpus is never shuffled, so duplicates and skewed sources add no extra cost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_union,
    col,
    concat,
    concat_ws,
    length,
    lit,
    octet_length,
    size,
    sort_array,
    substring,
    try_element_at,
    when,
    zip_with,
)

from cardsift.llm.blocks import (
    BLOCK_BYTES,
    TextBlock,
    annotate,
    temp_column_name,
    sanitize_text,
)
from cardsift.llm.fm_index import FMIndex
from cardsift.llm.ragged import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from cardsift.operators.ordering import with_running_totals
from cardsift.session import broadcast_value
from cardsift.sources.scratch import materialize

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_SPANS_SCHEMA = (
    "array<struct<first_word: long, end_word: long, start: long, end: long>>"
)
# Sentinel appended to every document in the indexed text. Word ids start at the next value.
_DOCUMENT_END = 1
_PHRASE_BATCH_SIZE = 1 << 16


def find_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = BLOCK_BYTES,
    benchmark_bytes: int = 24 << 20,
) -> DataFrame:
    """Annotate each document with its benchmark overlap.

    Adds ``n_words``; ``n_hit``, the number of words covered by a matching window; ``contaminated``; ``item_ids``,
    deduplicated and sorted as strings; and ``spans``, the runs of matched words as end-exclusive word and code point
    offsets. Null or empty text has no words, and an item with no words matches nothing. An item with a null id still
    matches but is omitted from ``item_ids``. If the benchmark is empty, no document is contaminated.

    Args:
        docs: DataFrame with a ``text`` column.
        benchmark: DataFrame with ``item_id`` and ``text`` columns.
        window: Window size in words. A shorter item forms a single window.
        shard_bytes: Bytes of text per index. Bounds task memory and does not affect the result.
        benchmark_bytes: Size of each broadcast benchmark chunk, to within one item. A larger benchmark takes
            multiple passes over the corpus and gives the same result. Preparing a chunk uses up to about 35 times
            its size in driver memory, and its broadcast is about three times its size.
    """
    n_words, spans, items, new_spans, new_items = (temp_column_name() for _ in range(5))
    df = docs.withColumns(
        {spans: array().cast(_SPANS_SCHEMA), items: array().cast("array<string>")}
    )
    schema = f"{n_words} long, {new_spans} {_SPANS_SCHEMA}, {new_items} array<string>"
    for pass_index, chunk in enumerate(
        _iter_benchmark_chunks(benchmark, benchmark_bytes)
    ):
        windows = broadcast_value(docs.sparkSession, _BenchmarkWindows(chunk, window))
        df = materialize(df) if pass_index else df
        df = annotate(
            df,
            "text",
            schema,
            lambda shard, windows=windows: windows.value.find(shard),
            shard_bytes,
        )
        merged_spans = (
            _merge_spans(concat(spans, new_spans)) if pass_index else col(new_spans)
        )
        df = df.withColumns(
            {spans: merged_spans, items: array_union(items, new_items)}
        ).drop(new_spans, new_items)
    output_columns = {
        "n_words": col(n_words),
        "n_hit": aggregate(
            spans,
            lit(0).cast("long"),
            lambda acc, span: acc + span.end_word - span.first_word,
        ),
        "contaminated": size(spans) > 0,
        "item_ids": sort_array(items),
        "spans": col(spans),
    }
    return df.withColumns(output_columns).drop(n_words, spans, items)


def remove_spans(text_col: str = "text", spans_col: str = "spans") -> Column:
    """Return the text with the spans from ``find_overlap`` removed. Null text stays null."""
    starts = concat(array(lit(0)), col(spans_col)["end"])
    ends = concat(col(spans_col)["start"], array(length(text_col)))
    clean_segments = zip_with(
        starts, ends, lambda start, end: substring(text_col, start + 1, end - start)
    )
    return when(col(text_col).isNotNull(), array_join(clean_segments, ""))


def _merge_spans(spans: Column) -> Column:
    """Sort the spans and merge any that overlap or are adjacent."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        extended = last.withField("end_word", span.end_word).withField("end", span.end)
        return (
            when(
                last.isNull() | (last.end_word < span.first_word),
                array_append(acc, span),
            )
            .when(
                last.end_word < span.end_word,
                array_append(F.slice(acc, 1, size(acc) - 1), extended),
            )
            .otherwise(acc)
        )

    return aggregate(sort_array(spans), array().cast(_SPANS_SCHEMA), merge_span)


def _iter_benchmark_chunks(
    benchmark: DataFrame, chunk_bytes: int
) -> Iterator[pa.Table]:
    """Yield the benchmark items in chunks of about ``chunk_bytes``. Always yields at least one chunk."""
    items = benchmark.select(
        col("item_id").cast("string"), sanitize_text("text").alias("text")
    )
    items = items.withColumn(
        "bytes", octet_length(concat_ws("", "item_id", "text")) + 8
    )
    total_bytes = items.agg(F.sum("bytes")).first()[0] or 0
    if total_bytes <= chunk_bytes:
        yield items.toArrow()
        return
    items_with_offsets = materialize(
        with_running_totals(items, [], ["text"], {"end": "bytes"})
    )
    for start in range(0, total_bytes, chunk_bytes):
        yield items_with_offsets.where(
            col("end").between(start + 1, start + chunk_bytes)
        ).toArrow()


class _BenchmarkWindows:
    """The distinct windows of a benchmark chunk, stored as word ranges and mapped to their source items."""

    def __init__(self, items: pa.Table, window_size: int) -> None:
        words = TextBlock(items["text"].combine_chunks()).words(_SEPARATORS)
        encoded = words.values.dictionary_encode()
        item_lengths = np.diff(words.offsets)
        window_counts = np.where(
            item_lengths > 0, np.maximum(item_lengths - window_size + 1, 1), 0
        )
        item_indices = np.repeat(np.arange(len(item_lengths)), window_counts)
        ends = concat_ranges(words.offsets[1:] - window_counts + 1, window_counts)
        starts = ends - np.minimum(item_lengths, window_size)[item_indices]
        word_ids = encoded.indices.to_numpy()

        # Deduplicate the windows one word at a time: after each step, windows with the same prefix share an id.
        window_ids = np.zeros(len(ends), np.int64)
        for positions in (starts + offset for offset in range(window_size)):
            next_word_ids = np.where(
                positions < ends, word_ids.take(positions, mode="clip") + 1, 0
            )
            window_ids, unique_keys = pd.factorize(window_ids << 32 | next_word_ids)
        self._starts, self._ends = np.empty((2, len(unique_keys)), np.int32)
        self._starts[window_ids], self._ends[window_ids] = starts, ends

        self._length = window_size
        self._numbers = word_ids
        self._vocabulary = encoded.dictionary
        self._item_ids = items["item_id"].combine_chunks()
        has_item_id = self._item_ids.is_valid().to_numpy(zero_copy_only=False)[
            item_indices
        ]
        self._items = _collect_distinct_by_key(
            window_ids[has_item_id], item_indices[has_item_id], len(unique_keys)
        )

    def find(self, shard: TextBlock) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """Return the word count, merged spans and matching item ids for each document."""
        words = shard.words(_SEPARATORS)
        encoded = words.values.dictionary_encode()
        index = FMIndex(
            np.insert(
                encoded.indices.to_numpy() + _DOCUMENT_END + 1,
                words.offsets[1:],
                _DOCUMENT_END,
            )
        )

        word_to_symbol = pc.add(
            pc.index_in(self._vocabulary, encoded.dictionary), _DOCUMENT_END + 1
        ).fill_null(0)
        symbols = word_to_symbol.to_numpy().astype(np.int32)[self._numbers]
        candidates = self._possible(index, symbols)
        first_ranks, counts = _search(
            index, symbols, self._starts[candidates], self._ends[candidates]
        )
        positions = index.locate(concat_ranges(first_ranks, counts))
        windows = np.repeat(candidates, counts)

        doc_starts = words.offsets + np.arange(len(words.offsets))
        starts, ends = _merge_intervals(
            positions, self._ends[windows] - self._starts[windows]
        )
        doc_indices = np.searchsorted(doc_starts, starts, "right") - 1
        fields = {
            "first_word": starts - doc_starts[doc_indices],
            "end_word": ends - doc_starts[doc_indices],
            "start": shard.code_point_positions(
                doc_indices, words.starts[starts - doc_indices]
            ),
            "end": shard.code_point_positions(
                doc_indices, words.ends[ends - doc_indices - 1]
            ),
        }
        spans = to_list_array(
            pa.record_batch(fields).to_struct_array(),
            np.searchsorted(starts, doc_starts),
        )
        doc_windows = _collect_distinct_by_key(
            np.searchsorted(doc_starts, positions, "right") - 1, windows, len(shard)
        )
        return np.diff(words.offsets), spans, self._items_of(doc_windows)

    def _possible(self, index: FMIndex, symbols: np.ndarray) -> np.ndarray:
        """Return the candidate windows: short windows and those whose seed is in the index. No others can match.

        Seeds are half-window phrases, spaced so that every full-length window contains one. A single search can
        therefore prune all windows that share a seed.
        """
        seed_length = (self._length + 1) // 2
        stride = self._length - seed_length + 1
        seed_starts = np.arange(0, len(symbols) - seed_length + 1, stride)
        _, counts = _search(index, symbols, seed_starts, seed_starts + seed_length)
        has_seed_match = np.append(counts > 0, False).take(
            (self._starts + stride - 1) // stride, mode="clip"
        )
        return np.flatnonzero(
            has_seed_match | (self._ends - self._starts < self._length)
        )

    def _items_of(self, doc_windows: pa.ListArray) -> pa.ListArray:
        item_ids = [[] for _ in range(len(doc_windows))]
        for doc_index in np.unique(parent_indices(doc_windows.offsets.to_numpy())):
            item_indices = self._items.take(doc_windows[doc_index].values).flatten()
            item_ids[doc_index] = self._item_ids.take(item_indices.unique()).to_pylist()
        return pa.array(item_ids, pa.list_(pa.string()))


def _search(
    index: FMIndex, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Run ``index.search`` on ranges of symbols in bounded batches. Symbol 0 marks an out-of-vocabulary word."""
    results = np.zeros((2, len(starts)), np.int64)
    for batch in np.array_split(
        np.arange(len(starts)), len(starts) // _PHRASE_BATCH_SIZE + 1
    ):
        positions = ends[batch, None] + np.arange(
            (starts[batch] - ends[batch]).min(initial=0), 0
        )
        is_padding = positions < starts[batch, None]
        phrases = np.where(is_padding, 0, symbols.take(positions, mode="clip"))
        in_vocabulary = ((phrases > 0) | is_padding).all(axis=1)
        results[:, batch[in_vocabulary]] = index.search(phrases[in_vocabulary])
    return results


def _collect_distinct_by_key(
    keys: np.ndarray, values: np.ndarray, n_keys: int
) -> pa.ListArray:
    """Return the distinct values for each key in ``range(n_keys)``."""
    pairs = np.sort(keys << 32 | values)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return to_list_array(
        (pairs & 0xFFFFFFFF).astype(np.int32),
        np.searchsorted(pairs >> 32, np.arange(n_keys + 1)),
    )


def _merge_intervals(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals and return the resulting starts and ends."""
    starts, ends = np.sort(starts), np.sort(starts + lengths)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.concatenate([starts[:1], starts[gaps + 1]]), np.concatenate(
        [ends[gaps], ends[-1:]]
    )
