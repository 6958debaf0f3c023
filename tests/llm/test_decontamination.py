"""Test that FM-index search returns the same matches as a brute-force scan."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardsift.llm import queries, queries_sql
from cardsift.llm.decontamination import find_overlap, remove_spans
from cardsift.llm.fm_index import FMIndex, build_suffix_array
from cardsift.llm.ragged import concat_ranges
from cardsift.sources.tables import create_small_dataframe
from tests.comparing import assert_same_rows
from tests.llm.corpus import column, documents, run_sql

ITEM_SCHEMA = "item_id long, text string"
symbols = st.lists(st.sampled_from([1, 2, 70_000]), min_size=1, max_size=60)


@given(symbols, st.integers(1, 4))
@settings(deadline=None)
def test_suffix_array_is_sorted_for_repetitive_text(pattern, repeats):
    text = pattern * repeats + [0]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@given(symbols, st.data())
@settings(deadline=None)
def test_backward_search_locates_every_occurrence(text, data):
    pattern = data.draw(st.lists(st.sampled_from(text), min_size=1, max_size=4))
    index = FMIndex(np.array(text), sampling=5)
    positions = index.locate(concat_ranges(*index.search(np.array([[0, *pattern]]))))
    assert sorted(positions) == [
        start
        for start in range(len(text))
        if text[start : start + len(pattern)] == pattern
    ]


def test_overlap_matches_sql_ngram_join(spark, odd_corpus):
    expected = run_sql(queries_sql.BENCHMARK_OVERLAP, odd_corpus)
    assert max(expected["n_items"].to_pylist()) > 1
    assert_same_rows(queries.benchmark_overlap(spark, odd_corpus), expected)


def test_span_merging_and_removal_are_independent_of_shard_and_benchmark_batch_size(
    spark,
):
    docs = documents(
        spark, ["é A b, c d; e f g. Keep b c d!", "a b", "c d x", None, "q a b c"]
    )
    benchmark_df = create_small_dataframe(
        spark,
        [(10, "a b c d"), (9, "e f"), (11, "b c"), (None, "q"), (12, "...")],
        ITEM_SCHEMA,
    )
    overlap_df = find_overlap(docs, benchmark_df, window=3)
    assert column(overlap_df, "spans") == [
        [(1, 7, 2, 15), (9, 12, 24, 29)],
        [],
        [],
        [],
        [(0, 4, 0, 7)],
    ]
    assert column(overlap_df, "item_ids") == [
        ["10", "11", "9"],
        [],
        [],
        [],
        ["10", "11"],
    ]
    assert column(overlap_df.withColumn("text", remove_spans()), "text") == [
        "é  g. Keep !",
        "a b",
        "c d x",
        None,
        "",
    ]

    sharded_df = find_overlap(
        docs, benchmark_df, window=3, shard_bytes=1, benchmark_bytes=25
    )
    assert sorted(sharded_df.collect()) == sorted(overlap_df.collect())


@pytest.mark.parametrize("window", [1, 5, 10])
def test_matches_full_ngram_at_any_offset_but_not_shorter_ngram(spark, window):
    items = [
        [f"{prefix}{i}" for i in range(size)]
        for prefix, size in (("a", 13), ("b", 10), ("c", 24))
    ]
    ngrams = [
        item[start : start + window]
        for item in items
        for start in range(len(item) - window + 1)
    ]
    docs = documents(
        spark, [" ".join(words) for ngram in ngrams for words in (ngram, ngram[1:])]
    )
    overlap_df = find_overlap(
        docs,
        create_small_dataframe(spark, enumerate(map(" ".join, items)), ITEM_SCHEMA),
        window,
        shard_bytes=1,
    )
    assert column(overlap_df, "n_hit") == [window, 0] * len(ngrams)


def test_multi_megabyte_benchmark_is_searched_in_one_pass(spark):
    words = np.random.default_rng(0).integers(1000, 1100, (4000, 300)).astype(str)
    benchmark_df = create_small_dataframe(
        spark, enumerate(map(" ".join, words)), ITEM_SCHEMA
    )
    texts = [
        " ".join(map(str, range(1000, 1100))),
        " ".join([*words[0, :12], "and", *words[-1, -10:], *words[7, :9]]),
    ]
    overlap_df = find_overlap(documents(spark, texts), benchmark_df)
    assert not overlap_df.inputFiles()
    assert sorted(overlap_df.select("n_hit", "item_ids").collect()) == [
        (0, []),
        (22, ["0", "3999"]),
    ]


def test_empty_benchmark_flags_no_documents(spark):
    overlap_df = find_overlap(
        documents(spark, ["a b", None]), create_small_dataframe(spark, [], ITEM_SCHEMA)
    )
    assert sorted(overlap_df.select("n_words", "n_hit", "contaminated").collect()) == [
        (0, 0, False),
        (2, 0, False),
    ]
