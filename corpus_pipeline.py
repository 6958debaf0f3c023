"""Convert raw documents to token IDs: language filtering, near-deduplication, decontamination, PII masking, encoding.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full output
of the previous stage. All but the last preserve their input columns, regardless of name. Nulls in columns that a stage
does not mention pass through, texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from cardsift.llm import bpe
from cardsift.llm.decontamination import find_overlap
from cardsift.llm.language_id import LanguageIdentifier
from cardsift.llm.pii import PiiModel
from cardsift.llm.queries import (
    MULTILINGUAL_RANKS,
    held_out,
    read_table,
    get_tokenizer_path,
)
from cardsift.llm.simhash import SimHash
from cardsift.sources.scratch import materialize

# Keep a document only if its predicted language is at least as likely as all others combined.
MIN_LANGUAGE_SCORE = 0.5
# Text reaches this code length only if most of its bytes are unseen, e.g. a script that no training language uses.
MAX_BITS_PER_BYTE = 14


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with null text, no letters or no confident prediction. Drop all if there are no training labels."""
    model = LanguageIdentifier.fit(docs.filter(~held_out(5)))
    predictions_df = model.predict(
        _wrap_in_doc_struct(docs), max_bits_per_byte=MAX_BITS_PER_BYTE
    )
    return predictions_df.filter(col("score") >= MIN_LANGUAGE_SCORE).select("doc.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each SimHash cluster. Exact duplicate rows are also reduced to one."""
    return SimHash().deduplicate(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word n-gram with the ``benchmark`` table. Null or empty text counts as clean."""
    overlap_df = find_overlap(
        _wrap_in_doc_struct(docs), read_table(spark, sf_dir, "benchmark")
    )
    return overlap_df.filter(~col("contaminated")).select("doc.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` for modified texts. No rows are dropped."""
    masked_df = PiiModel.fit(docs).mask(_wrap_in_doc_struct(docs))
    n_chars = when(col("text") != col("doc.text"), length("text")).otherwise(
        col("doc.n_chars")
    )
    doc = col("doc").withField("text", col("text")).withField("n_chars", n_chars)
    return masked_df.select(doc.alias("doc")).select("doc.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``token_ids`` for each row. Null or empty text produces no tokens."""
    encoded_df = bpe.encode(docs, get_tokenizer_path(MULTILINGUAL_RANKS))
    return encoded_df.select(
        "doc_id", size("token_ids").cast("long").alias("n_tokens"), "token_ids"
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each result in the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _wrap_in_doc_struct(docs: DataFrame) -> DataFrame:
    """Select ``text`` and the full row as a ``doc`` struct, so operator outputs cannot overwrite input columns."""
    return docs.select(struct("*").alias("doc"), "text")


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a corpus into token ids for training."
    )
    parser.add_argument(
        "tables", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    run(
        SparkSession.builder.appName("cardsift corpus").getOrCreate(), args.tables
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
