"""Named queries that apply the operators to the tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from cardsift.llm import bpe
from cardsift.llm.class_lm import ClassBigramModel
from cardsift.llm.decontamination import find_overlap
from cardsift.llm.language_id import LanguageIdentifier
from cardsift.llm.licenses import scan_licenses
from cardsift.llm.main_text import with_main_text
from cardsift.llm.pii import PiiModel
from cardsift.llm.simhash import SimHash
from cardsift.llm.token_files import PackingSettings, write_token_files
from cardsift.llm.vector_search import VectorIndex
from cardsift.sources.scratch import new_scratch_path

LIBRARY_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(num_buckets: int) -> Column:
    """Flag about 1 in ``num_buckets`` documents as held out, by CRC32 of ``doc_id``. Null ids are always held out."""
    return coalesce(
        crc32(col("doc_id").cast("string")) % num_buckets == 0, lit(True)
    ).alias("held_out")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as training sequences, then read back each document's offset and checksum."""
    docs_df = read_table(spark, data_dir, "documents")
    output_dir = new_scratch_path(spark, "tokens")
    files = write_token_files(
        docs_df,
        output_dir,
        get_tokenizer_path(LIBRARY_TOKENIZER),
        PackingSettings(end_id=2),
    )
    return files.documents().select(
        "doc_id", "start", "n_tokens", crc32("packed_ids").alias("ids_crc32")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, using a model trained with a 20% holdout."""
    docs_df = read_table(spark, data_dir, "documents")
    predictions_df = LanguageIdentifier.fit(docs_df.filter(~held_out(5))).predict(
        docs_df
    )
    return predictions_df.select(
        "doc_id", held_out(5), "lang_pred", "score", "bits_per_byte"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pattern match counts, a digest of those matches, and all detected PII spans."""
    docs_df = read_table(spark, data_dir, "documents")

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter("pattern_spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(column: str) -> Column:
        return array_join(
            transform(
                column, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    pii_df = PiiModel.fit(docs_df).find(docs_df)
    digest = sha2(format_spans("pattern_spans"), 256).alias("base_sha256")
    return pii_df.select(
        "doc_id",
        *map(count_matches, ("email", "ip", "card", "phone")),
        digest,
        format_spans("spans").alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per document, the number of words covered by benchmark 10-grams and a digest of the matched item ids."""
    overlap_df = find_overlap(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th embedding, excluding self-matches."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return VectorIndex.build(embeddings_df).search(
        embeddings_df.filter(col("vec_id") % 20 == 0), k=20
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages_df = with_main_text(read_table(spark, data_dir, "pages"))
    return pages_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded bytes."""
    round_trip_df = bpe.round_trip(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(MULTILINGUAL_RANKS)
    )
    digests = [
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]
    return round_trip_df.select("doc_id", "n_tokens", *digests)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licenses and supporting sentence ids as comma-separated lists."""
    licenses_df = scan_licenses(read_table(spark, data_dir, "documents"))
    list_columns = (
        array_join(name, ",").alias(name)
        for name in ("licenses", "sentence_ids", "unmatched_ids")
    )
    return licenses_df.select("doc_id", "license_category", *list_columns)


def perplexity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a class bigram model and a unigram baseline, both trained with a 10% holdout."""
    docs_df = read_table(spark, data_dir, "documents")
    model = ClassBigramModel.fit(docs_df.filter(~held_out(10)))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    columns = (
        "doc_id",
        held_out(10),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )
    return model.score(docs_df).select(*columns)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups_df = SimHash().groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )
