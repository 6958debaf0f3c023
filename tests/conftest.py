from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from cardsift.session import SKEWED_GROUP_ROWS, overridden
from cardsift.sources.catalog import Namespace
from tests.awkward import write_edge_case_tables
from tests.comparing import TABLES


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a non-UTC time zone to catch results that depend on the session time zone.

    As on a cluster, Python workers cannot import from the working directory.
    """
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.executorEnv.PYTHONSAFEPATH", "1")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_folder() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=4,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(data_folder: str) -> str:
    return f"{data_folder}/sf0.001"


@pytest.fixture(scope="session")
def medium_tables(data_folder: str) -> str:
    return f"{data_folder}/sf0.01"


@pytest.fixture(scope="session")
def large_tables(data_folder: str) -> str:
    return f"{data_folder}/sf0.1"


@pytest.fixture(scope="session")
def awkward_tables(small_tables: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory containing the small tables with edge-case rows appended."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(Path(small_tables), output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_tables(small_tables: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = tmp_path_factory.mktemp("empty")
    for table in TABLES:
        pq.write_table(
            pq.read_schema(f"{small_tables}/{table}.parquet").empty_table(),
            output_dir / f"{table}.parquet",
        )
    return str(output_dir)


@pytest.fixture
def namespace(spark: SparkSession, tmp_path: Path) -> Namespace:
    return Namespace(
        spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "the team's tables")
    )


@pytest.fixture
def small_groups_are_busy(spark: SparkSession) -> Iterator[None]:
    """Lower the skew threshold so that small groups exercise the skew-handling code path."""
    settings = {
        SKEWED_GROUP_ROWS.key: 12,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, settings):
        yield
