from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import write_edge_case_corpus


@pytest.fixture(scope="session")
def odd_corpus(small_tables: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = tmp_path_factory.mktemp("odd_corpus")
    write_edge_case_corpus(small_tables, output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_corpus(small_tables: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = tmp_path_factory.mktemp("empty_corpus")
    for table in ("documents", "benchmark", "embeddings", "pages"):
        pq.write_table(
            pq.read_schema(f"{small_tables}/{table}.parquet").empty_table(),
            output_dir / f"{table}.parquet",
        )
    return str(output_dir)
