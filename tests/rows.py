"""Helpers for building small test inputs. All payments, cards and files are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardsift.functions.clock import TIME_ORIGIN
from cardsift.schema import COMPONENTS, VALUE_COLUMNS

HOUR = 3600
DAY = 24 * HOUR

HEADER = ",".join(["Time", *map(str.upper, COMPONENTS), "Amount", "Class"])


def at(seconds: float | None) -> datetime | None:
    return None if seconds is None else TIME_ORIGIN + timedelta(seconds=seconds)


def payment(
    payment_id: int,
    seconds: float | None = 0,
    card: str | None = "card_a",
    amount: float | None = 10.0,
    label: int | None = 0,
    arrived: float | None = None,
    **components: float | None,
) -> dict:
    """Build a payment feed row. By default, arrival time equals event time and components are seeded by the ID."""
    rng = random.Random(payment_id)
    return {
        "id": payment_id,
        "transaction_ts": at(seconds),
        "card_id": card,
        **{name: rng.gauss(0, 1) for name in COMPONENTS},
        **components,
        "amount": amount,
        "class": label,
        "raw_loaded_at": at(arrived if arrived is not None else seconds or 0),
    }


def raw_row(
    row_id: int,
    seconds: float | None = 0.0,
    amount: float | None = 10.0,
    label: int | None = 0,
    load: int = 1,
    **components: float | None,
) -> dict:
    """Build a raw table row. Components default to 0."""
    values = {
        "time_seconds": seconds,
        **dict.fromkeys(COMPONENTS, 0.0),
        **components,
        "amount": amount,
    }
    return {"id": row_id, **values, "class": label, "raw_loaded_at": at(load * DAY)}


def label_update(
    update_id: int, payment_id: int, label: int | None, day: float
) -> dict:
    return {
        "update_id": update_id,
        "id": payment_id,
        "class": label,
        "reported_at": at(day * DAY),
    }


def logged_score(payment_id: int, name: str, score: float | None) -> dict:
    return {"id": payment_id, "name": name, "score": score, "scored_at": at(0)}


def csv_line(label: str = "0", **fields: object) -> str:
    """Build a CSV line. Fields other than the label default to 1."""
    return ",".join([*(str(fields.get(name, 1)) for name in VALUE_COLUMNS[:-1]), label])


def create_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), schema=to_arrow_schema(schema))


def create_dataframe(
    spark: SparkSession, rows: Iterable[dict], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def deliver(input_dir: Path, rows: Iterable[dict], schema: StructType) -> None:
    """Write the rows to a new Parquet file in a watched input directory."""
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        create_arrow_table(rows, schema),
        input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
    )


def write_csv(
    directory: Path, filename: str, lines: Iterable[str], ending: str = "\n"
) -> None:
    directory.mkdir(exist_ok=True)
    (directory / filename).write_bytes(
        "".join(line + ending for line in (HEADER, *lines)).encode()
    )


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect a small DataFrame into a dict by unique key. Values are tuples if multiple columns are requested."""
    rows = df.select(key, *columns).toArrow().to_pylist()
    values_by_key = {row[key]: tuple(row[name] for name in columns) for row in rows}
    assert len(values_by_key) == len(rows), f"{key} is not unique"
    return (
        values_by_key
        if len(columns) > 1
        else {row_key: value for row_key, (value,) in values_by_key.items()}
    )
