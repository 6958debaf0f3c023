"""Tests that token files store each document's library token IDs in order and support random access to sequences."""

from __future__ import annotations

import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cardsift.llm import queries
from cardsift.llm.library_tokenizer import LibraryTokenizer
from cardsift.llm.token_files import PackingSettings, TokenFiles, write_token_files
from cardsift.session import overridden
from tests.llm.corpus import make_text_block, documents, read_table_rows


@pytest.fixture(scope="module")
def tokenizer_file():
    return queries.get_tokenizer_path(queries.LIBRARY_TOKENIZER)


@pytest.fixture(scope="module")
def library_ids(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_splitting_at_word_boundaries_preserves_token_ids(tokenizer_file, library_ids):
    tokenizer = LibraryTokenizer(Path(tokenizer_file).read_text(encoding="utf-8"))

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.text(" \n\t\x1c\x85\xa0 　'sre1.éж東🙂", max_size=12),
            min_size=1,
            max_size=4,
        )
    )
    @example(["a\n\n", "", "b  ", "c"])
    def assert_ids_match_library(texts):
        ids, offsets = tokenizer.encode(make_text_block(texts))
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
            map(library_ids, texts)
        )

    assert_ids_match_library()


def test_token_ids_are_independent_of_chunk_size(tokenizer_file, library_ids):
    tokenizer = LibraryTokenizer(Path(tokenizer_file).read_text(encoding="utf-8"))
    text = "".join(np.random.default_rng(0).choice([*" \n\u2003'sre1.é東", "  "], 600))
    for chunk_bytes in (1, 7, 40):
        assert tokenizer.encode(make_text_block([text], chunk_bytes))[
            0
        ].tolist() == library_ids(text)


def test_other_tokenizer_types_encode_text_without_splitting():
    path = queries.get_tokenizer_path("word_bpe_49k.json")
    text = "Some  MIXED text,\nin two lines"
    ids, _ = LibraryTokenizer(Path(path).read_text(encoding="utf-8")).encode(
        make_text_block([text], stretch_bytes=4)
    )
    assert (
        ids.tolist()
        == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    )


def test_token_files_round_trip_all_documents_in_order(spark, odd_corpus, library_ids):
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows = sorted(
            queries.token_files(spark, odd_corpus).collect(), key=lambda row: row.start
        )
    docs = read_table_rows(odd_corpus, "documents")
    encoded = [
        (doc["doc_id"], np.array([*library_ids(doc["text"]), 2], "<u4")) for doc in docs
    ]
    expected = Counter((doc_id, len(ids), zlib.crc32(ids)) for doc_id, ids in encoded)
    assert (
        Counter((row.doc_id, row.n_tokens, row.ids_crc32) for row in rows) == expected
    )
    assert [row.start for row in rows] == np.cumsum(
        [0] + [row.n_tokens for row in rows[:-1]]
    ).tolist()
    assert [row.doc_id for row in rows] == [
        *sorted(doc_id for doc_id, _ in encoded if doc_id is not None),
        None,
    ]


def test_sequences_support_zero_copy_random_access(
    spark, tmp_path, tokenizer_file, library_ids
):
    texts = [None, "one two three", "word " * 40, "", "# a b"]
    output_dir = tmp_path / "token files"
    write_token_files(
        documents(spark, texts),
        str(output_dir),
        tokenizer_file,
        PackingSettings(2, 4, batch_sequences=3),
    )
    (output_dir / "shard-000000-999999.arrows").write_bytes(
        b"what a lost executor left half written"
    )
    sequences = TokenFiles(spark, str(output_dir)).sequences()

    reversed_sequences = [sequences[index] for index in reversed(range(len(sequences)))]
    assert all(
        ids.shape == (4,) and ids.dtype == np.uint16 and not ids.flags.owndata
        for ids, _ in reversed_sequences
    )
    tokens = [
        token
        for ids, mask in reversed_sequences[::-1]
        for token in ids[mask.to_numpy(zero_copy_only=False)]
    ]
    assert tokens == [token for text in texts for token in (*library_ids(text), 2)]
    with pytest.raises(IndexError):
        sequences[len(sequences)]

    shard = TokenFiles(spark, str(output_dir)).shards().first()
    assert pa.ipc.open_stream(output_dir / shard.file).schema.field(
        "input_ids"
    ).type == pa.list_(pa.uint16(), 4)
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, texts), str(output_dir), tokenizer_file, PackingSettings(2)
        )


def test_uses_uint32_when_token_id_exceeds_16_bits(spark, tmp_path, tokenizer_file):
    token_files = write_token_files(
        documents(spark, [""]),
        str(tmp_path / "wide"),
        tokenizer_file,
        PackingSettings(70_000),
    )
    assert np.frombuffer(
        token_files.documents().first().packed_ids, "<u4"
    ).tolist() == [70_000]
