"""Test that code lengths match a reference PPM coder and identify the language of held-out documents."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from cardsift.llm import queries
from cardsift.llm.language_id import (
    ContextTree,
    LanguageIdentifier,
    extract_byte_ngrams,
)
from cardsift.llm.sampling import bounded_sample
from tests.llm.corpus import (
    make_text_block,
    column,
    documents,
    measure_peak_memory_per_byte,
    read_table_rows,
)

TRAINING_TEXTS = ["abracadabra", "", "a cab, a bar", "ärger"]


def build_context_tree(texts, order):
    return ContextTree(
        *np.unique(
            extract_byte_ngrams(make_text_block(texts), order), return_counts=True
        ),
        order,
    )


def reference_code_length(train_texts, text, order):
    counts_by_context = defaultdict(Counter)
    for padded in (b"\xff" * order + train_text.encode() for train_text in train_texts):
        for pos in range(order, len(padded)):
            for depth in range(order + 1):
                counts_by_context[padded[pos - depth : pos]][padded[pos]] += 1
    bits, padded = 0.0, b"\xff" * order + text.encode()
    for pos in range(order, len(padded)):
        excluded = set()
        for byte_counts in filter(
            None,
            (
                counts_by_context[padded[pos - depth : pos]]
                for depth in range(order, -1, -1)
            ),
        ):
            total = sum(
                count for byte, count in byte_counts.items() if byte not in excluded
            ) + len(byte_counts)
            bits += math.log2(total / byte_counts.get(padded[pos], len(byte_counts)))
            if padded[pos] in byte_counts:
                break
            excluded |= set(byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("stretch_bytes", [1, 5, 1000])
@pytest.mark.parametrize("order", [0, 2, 6])
def test_code_lengths_match_reference_coder(order, stretch_bytes):
    texts = ["abracadabra", "", "b", "cabra zürich", "ärbar"]
    model = LanguageIdentifier({"xx": build_context_tree(TRAINING_TEXTS, order)}, order)
    bits = model.code_lengths(make_text_block(texts, stretch_bytes))[:, 0]
    assert bits == pytest.approx(
        [reference_code_length(TRAINING_TEXTS, text, order) for text in texts]
    )


def test_peak_memory_is_below_input_size_for_long_text():
    assert (
        measure_peak_memory_per_byte(
            LanguageIdentifier(
                {"xx": build_context_tree(TRAINING_TEXTS, 4)}, 4
            ).code_lengths
        )
        < 1
    )


@pytest.mark.parametrize("context", [b"abr", b"zab", b"zzz", b"\xff\xff\xff"])
def test_next_byte_probabilities_sum_to_one(context):
    bits = build_context_tree(TRAINING_TEXTS, 3).code_lengths(
        int.from_bytes(context) << 8 | np.arange(256)
    )
    assert np.exp2(-bits).sum() == pytest.approx(1)


def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_tables, tmp_path
):
    docs = read_table_rows(medium_tables, "documents")
    true_labels = {
        doc["doc_id"]: doc["lang"]
        for doc in docs
        if zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 0
    }
    mislabelled = [
        {**doc, "lang": "wrong"} if doc["doc_id"] in true_labels else doc
        for doc in docs
    ]
    pq.write_table(pa.Table.from_pylist(mislabelled), tmp_path / "documents.parquet")
    held_out_df = queries.language_id(spark, str(tmp_path)).filter("held_out")
    predictions = dict(held_out_df.select("doc_id", "lang_pred").collect())
    assert predictions.keys() == true_labels.keys()
    assert (
        np.mean([predictions[doc_id] == lang for doc_id, lang in true_labels.items()])
        >= 0.98
    )


def test_texts_without_letters_are_undetermined(spark, odd_corpus):
    rows = queries.language_id(spark, odd_corpus).collect()
    assert len(rows) == len(read_table_rows(odd_corpus, "documents"))
    assert {row.doc_id for row in rows if row.lang_pred == "und"} == {
        1000,
        1001,
        1002,
        1004,
    }
    assert all(
        0.25 <= row.score <= 1 if row.lang_pred != "und" else row[3:] == (0, None)
        for row in rows
    )


def test_ties_break_alphabetically_and_fit_ignores_null_labels(spark):
    tied_df = documents(spark, ["same text"], "nl").union(
        documents(spark, ["same text"], "af")
    )
    assert LanguageIdentifier.fit(tied_df).predict(tied_df).select(
        "lang_pred", "score"
    ).first() == ("af", 0.5)
    assert (
        LanguageIdentifier.fit(documents(spark, ["text"], None))
        .predict(tied_df)
        .first()
        .lang_pred
        == "und"
    )


def test_ngram_limit_retains_low_resource_language(spark):
    high_resource_df = documents(
        spark,
        [f"the quick brown fox jumps over the lazy dog {i}" for i in range(50)],
        "en",
    )
    low_resource_df = documents(spark, ["hyvää yötä"], "fi")
    model = LanguageIdentifier.fit(
        high_resource_df.union(low_resource_df), max_grams=40
    )
    assert column(
        model.predict(documents(spark, ["the lazy fox", "yötä"])), "lang_pred"
    ) == ["en", "fi"]


def test_fit_ignores_duplicate_texts(spark):
    baseline_model, duplicates_model = (
        LanguageIdentifier.fit(
            documents(spark, TRAINING_TEXTS + TRAINING_TEXTS[:1] * num_copies)
        )
        for num_copies in (0, 40)
    )
    assert duplicates_model.code_lengths(
        make_text_block(TRAINING_TEXTS)
    ) == pytest.approx(baseline_model.code_lengths(make_text_block(TRAINING_TEXTS)))


def test_max_bits_per_byte_rejects_unseen_script(spark):
    model = LanguageIdentifier({"xx": build_context_tree(TRAINING_TEXTS, 2)}, 2)
    docs = documents(spark, ["abra", "слово"])
    assert column(model.predict(docs, max_bits_per_byte=8), "lang_pred") == [
        "xx",
        "und",
    ]


def test_sample_is_bounded_per_label_and_independent_of_partitioning(spark):
    df = spark.range(3000).withColumn(
        "label", when(col("id") < 3, "rare").otherwise("common")
    )
    sample, repartitioned_sample = (
        set(bounded_sample(input_df, 10, ["id"], "label").collect())
        for input_df in (df, df.repartition(3))
    )
    assert sample == repartitioned_sample
    assert Counter(row.label for row in sample) == {"rare": 3, "common": 10}
