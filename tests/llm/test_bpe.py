"""Test that byte-level BPE matches tiktoken's token IDs and decodes them back to the original text."""

from __future__ import annotations

import base64
import sys
from collections import Counter
from hashlib import sha256
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cardsift.llm import bpe, queries
from cardsift.llm.piece_cache import PieceCache
from cardsift.llm.pretokenize import Pretokenizer
from cardsift.llm.ragged import to_binary_array
from cardsift.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_text_block,
    column,
    documents,
    measure_peak_memory_per_byte,
    read_table_rows,
)

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def ranks_file():
    return queries.get_tokenizer_path(queries.MULTILINGUAL_RANKS)


@pytest.fixture(scope="module")
def library(ranks_file):
    entries = map(bytes.split, Path(ranks_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "test", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def codec(ranks_file):
    return bpe.BytePairCodec.from_file(ranks_file)


def test_pretokenizer_matches_regex_on_all_short_texts():
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product(" \n'srlex1.", repeat=length)
    ]
    block = make_text_block([*texts, "'" * 300 + "s", "l" * 300 + "'ll"])
    pieces = to_binary_array(
        block.data, np.append(Pretokenizer().piece_starts(block), len(block.data))
    )
    split = regex.compile(PRETOKENIZER_PATTERN).findall
    assert pieces.cast(pa.string()).to_pylist() == [
        piece for text in block.texts.to_pylist() for piece in split(text)
    ]


def test_encoding_matches_tiktoken_across_unicode_planes(codec, library):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, sys.maxunicode + 1, 97),
    ]
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    assert codec.encode(make_text_block([text]))[0].tolist() == library.encode_ordinary(
        text
    )


def test_merges_match_tiktoken_for_short_and_long_pieces(codec, library):
    @settings(max_examples=200, deadline=None)
    @given(
        st.lists(
            st.text(max_size=30) | st.text("aenté", min_size=80, max_size=130),
            min_size=1,
            max_size=4,
        )
    )
    def check(texts):
        ids, offsets = codec.encode(make_text_block(texts))
        assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == list(
            map(library.encode_ordinary, texts)
        )
        assert codec.decode(ids, offsets).to_pylist() == [
            text.encode() for text in texts
        ]

    check()


@pytest.mark.parametrize("stretch_bytes", [1, 7, 40])
def test_token_ids_are_independent_of_chunk_size(codec, library, stretch_bytes):
    fragments = [*" \n\u2003'rle1.é東", "  ", "'re", "'ll"]
    text = "".join(np.random.default_rng(stretch_bytes).choice(fragments, 300))
    ids, offsets = codec.encode(make_text_block([text], stretch_bytes))
    assert ids.tolist() == library.encode_ordinary(text) and offsets.tolist() == [
        0,
        len(ids),
    ]


def test_encoding_long_text_has_low_memory_overhead(codec):
    assert measure_peak_memory_per_byte(codec.encode) < 4


def test_full_cache_evicts_least_recently_used_pieces():
    cache, cache_misses = PieceCache(capacity=2), []

    def encode_uncached(pieces):
        cache_misses.extend(pieces.to_pylist())
        return pa.array(
            [list(piece) for piece in pieces.to_pylist()], pa.list_(pa.int32())
        )

    for text in ("aab", "cb", "ab"):
        ids, _ = cache.encode(
            make_text_block([text]),
            lambda chunk: np.arange(len(chunk.data)),
            encode_uncached,
        )
        assert bytes(ids.tolist()) == text.encode()
    assert cache_misses == [b"a", b"b", b"c", b"a"]


def test_round_trip_digests_match_tiktoken_ids_and_original_text(
    spark, odd_corpus, library
):
    def build_expected_row(doc):
        text = doc["text"] or ""
        ids = np.array(library.encode_ordinary(text), "<u4")
        return (
            doc["doc_id"],
            len(ids),
            sha256(ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    rows = queries.bpe_round_trip(spark, odd_corpus).collect()
    assert Counter(map(tuple, rows)) == Counter(
        map(build_expected_row, read_table_rows(odd_corpus, "documents"))
    )


def test_offsets_and_decoding_reconstruct_original_text(spark, ranks_file, library):
    for row in bpe.decode(
        bpe.encode(documents(spark, EDGE_CASE_TEXTS[:10]), ranks_file), ranks_file
    ).collect():
        text = (row.text or "").encode()
        assert row.decoded == text
        tokens = [text[start:end] for start, end in pairwise([0, *row.token_ends])]
        assert tokens == library.decode_tokens_bytes(row.token_ids)

    null_ids_df = create_small_dataframe(
        spark,
        [(0, None), (1, [None, *library.encode_ordinary("a")])],
        "doc_id long, ids array<long>",
    )
    assert column(bpe.decode(null_ids_df, ranks_file, "ids"), "decoded") == [b"", b"a"]
