"""Small test datasets for the corpus operators. All texts are synthetic."""

from __future__ import annotations

import tracemalloc
import zlib
from collections.abc import Callable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cardsift.llm.blocks import BLOCK_BYTES, TextBlock
from cardsift.sources.tables import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "x",
    "12 34",
    "Two Words",
    "two  words\n",
    "ÉCOLE école straße 東京 🙂 \x00 İ  end",
    "it's we'RE 'll  '' <|endoftext|> # \r\n\r\n",
    "слово за словом и снова слово",
    "a" * 30_000,
    "the same line again and again\n" * 9_000,
]


def make_text_block(
    texts: Sequence[str], stretch_bytes: int = BLOCK_BYTES
) -> TextBlock:
    return TextBlock(pa.array(texts, pa.string()), stretch_bytes)


def measure_peak_memory_per_byte(func: Callable[[TextBlock], object]) -> float:
    """Return peak Python and NumPy memory per input byte while ``func`` processes a text of about 100 chunks."""
    block = make_text_block(
        ["a long text goes on and on " * 60_000], stretch_bytes=1 << 14
    )
    tracemalloc.start()
    try:
        func(block)
        return tracemalloc.get_traced_memory()[1] / len(block.data)
    finally:
        tracemalloc.stop()


def documents(
    spark: SparkSession, texts: Sequence[str | None], lang: str | None = "en"
) -> DataFrame:
    rows = [
        (doc_id, text, lang, None, text and len(text) or 0)
        for doc_id, text in enumerate(texts)
    ]
    return create_small_dataframe(spark, rows, DOCUMENT_SCHEMA).coalesce(2)


def column(df: DataFrame, name: str) -> list:
    return [
        row[name]
        for row in sorted(
            df.select("doc_id", name).collect(), key=lambda row: row.doc_id
        )
    ]


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def write_edge_case_corpus(source_dir: str, target_dir: Path) -> None:
    """Copy the corpus, adding edge-case texts, null and duplicate IDs, duplicate rows and output column name collisions."""
    docs = read_table_rows(source_dir, "documents")
    items = read_table_rows(source_dir, "benchmark")
    docs += [
        {"doc_id": 1000 + i, "text": text} for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs += [docs[3], docs[3], {**docs[4], "doc_id": None}, {**docs[5], "doc_id": 6}]
    docs += [
        {
            "doc_id": -7,
            "text": f"é {items[2]['text'].upper()}, {items[10]['text']}",
            "lang": "en",
        }
    ]
    items += [
        items[2],
        {"item_id": 900, "text": "two, words"},
        {"item_id": None, "text": "x"},
        {"item_id": 901},
    ]
    for name, rows in (("documents", docs), ("benchmark", items)):
        table = pa.Table.from_pylist(rows)
        for colliding_name in (
            "score",
            "Spans",
            "fingerprint",
            "n_tokens",
            "held_out",
            "contaminated",
            "doc",
            "row",
            "a.b",
        ):
            table = table.append_column(colliding_name, pa.repeat("kept", len(table)))
        pq.write_table(table, target_dir / f"{name}.parquet")
