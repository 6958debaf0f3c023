"""Tests that near-duplicate groups match an all-pairs comparison, regardless of how the work is partitioned."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from cardsift.llm import queries
from cardsift.llm.bit_slices import close_pairs
from cardsift.llm.components import LINK_SCHEMA, connected_components
from cardsift.llm.simhash import SimHash, compute_fingerprints
from cardsift.session import overridden
from cardsift.sources.tables import create_small_dataframe
from tests.comparing import get_physical_plan
from tests.llm.corpus import (
    make_text_block,
    measure_peak_memory_per_byte,
    read_table_rows,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def compute_hamming_distances(fingerprints):
    unsigned = np.asarray(fingerprints).astype(np.uint64)
    return np.bitwise_count(unsigned[:, None] ^ unsigned)


def reference_connected_components(fingerprints, labels):
    adjacency = compute_hamming_distances(fingerprints) <= 3
    labels = np.array(labels)
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, labels.max()).min(axis=1), labels
    ):
        labels = min_labels
    return labels.tolist()


def make_near_duplicate_fingerprints(count, seed):
    """Generate fingerprints by flipping up to five bits of earlier ones, forming chains, clusters and near misses."""
    rng = np.random.default_rng(seed)
    fingerprints = [0, -1]
    while len(fingerprints) < count:
        flip_mask = np.bitwise_or.reduce(1 << rng.integers(0, 64, rng.integers(1, 6)))
        fingerprints.append(
            fingerprints[rng.integers(len(fingerprints))] ^ int(flip_mask)
        )
    return np.unique(fingerprints)


@given(st.text("aB é東\n", max_size=80), st.integers(1, 24))
@settings(deadline=None)
def test_fingerprint_is_independent_of_chunk_size(text, chunk_bytes):
    (fingerprint,) = (
        compute_fingerprints(make_text_block([text], chunk_bytes), 3, 42)
        .view(np.uint64)
        .tolist()
    )
    assert fingerprint == reference_fingerprint(text)


def test_fingerprinting_peak_memory_is_below_input_size():
    assert (
        measure_peak_memory_per_byte(lambda block: compute_fingerprints(block, 3, 42))
        < 1
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 9])
def test_bit_sliced_comparison_finds_pairs_within_each_bucket(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.choice(make_near_duplicate_fingerprints(2000, radius), 2000)
    buckets = np.repeat(np.arange(6), [1, 63, 64, 2, 70, 1800])
    expected = np.triu(
        (compute_hamming_distances(fingerprints) <= radius)
        & (buckets[:, None] == buckets),
        1,
    )
    actual = [
        pair
        for left, right in close_pairs(fingerprints, buckets, radius)
        for pair in zip(left, right)
    ]
    assert actual == list(zip(*np.nonzero(expected)))


def test_tiling_large_buckets_preserves_connected_components(spark):
    fingerprints = make_near_duplicate_fingerprints(600, 1)
    df = create_small_dataframe(
        spark, [(value,) for value in fingerprints.tolist()], "fingerprint long"
    )
    roots = dict(connected_components(SimHash(tile_size=40).links(df)).collect())
    assert [
        roots.get(value, value) for value in fingerprints
    ] == reference_connected_components(fingerprints, fingerprints)


def test_long_permuted_chain_and_star_form_two_components(spark):
    chain = np.random.default_rng(0).permutation(400).tolist()
    edges = [*zip(chain, chain[1:]), *((2000, leaf) for leaf in range(1000, 1300))]
    edges_df = create_small_dataframe(
        spark, [(max(edge), min(edge)) for edge in edges], LINK_SCHEMA
    )
    expected = [(node, 0) for node in range(1, 400)] + [
        (node, 1000) for node in (*range(1001, 1300), 2000)
    ]
    assert sorted(connected_components(edges_df).collect()) == expected


def test_fingerprints_and_groups_match_brute_force(spark, odd_corpus):
    docs = read_table_rows(odd_corpus, "documents")
    fingerprints = [reference_fingerprint(doc["text"]) for doc in docs]
    ids = [10**9 if doc["doc_id"] is None else doc["doc_id"] for doc in docs]
    groups = reference_connected_components(np.array(fingerprints, np.uint64), ids)
    expected = Counter(
        (doc["doc_id"], f"{value:016x}", group)
        for doc, value, group in zip(docs, fingerprints, groups)
    )
    assert (
        Counter(map(tuple, queries.near_duplicates(spark, odd_corpus).collect()))
        == expected
    )


def test_deduplicate_keeps_one_row_per_group_and_shuffles_text_once(spark):
    rows = [
        (5, "a b c"),
        (5, "a b c"),
        (7, "A  b c"),
        (None, "a b c"),
        (5, "d e f"),
        (None, "g h"),
        (9, ""),
        (8, None),
    ]
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        deduplicated_df = SimHash().deduplicate(
            create_small_dataframe(spark, rows, "doc_id long, text string")
        )
        assert (
            len(
                re.findall(
                    r"\) Exchange\nInput .*first#", get_physical_plan(deduplicated_df)
                )
            )
            == 1
        )
        assert not re.search(
            r"\) Exchange\nInput .*text#", get_physical_plan(deduplicated_df)
        )
    assert Counter(map(tuple, deduplicated_df.collect())) == Counter(
        [(5, "a b c"), (5, "d e f"), (None, "g h"), (8, None)]
    )


def test_deduplicate_breaks_ties_independently_of_row_order(spark):
    rows = [(1, "a b c", "blog"), (1, "a b c", None)]
    schema = "doc_id long, text string, source string"
    forward_df, reversed_df = (
        SimHash().deduplicate(create_small_dataframe(spark, data, schema))
        for data in (rows, rows[::-1])
    )
    assert forward_df.collect() == reversed_df.collect()
