"""Column names and schemas for the input tables and the feature table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from cardsift.functions.clock import ntz_to_utc

COMPONENTS = tuple(f"v{number}" for number in range(1, 29))
NUMERIC_COLUMNS = (*COMPONENTS, "amount")
VALUE_COLUMNS = ("time_seconds", *NUMERIC_COLUMNS, "class")
FEED_COLUMNS = (
    "id",
    "transaction_ts",
    "card_id",
    *NUMERIC_COLUMNS,
    "class",
    "raw_loaded_at",
)

VELOCITY = "transactions_per_user_last_24h"
AVG_SPEND = "avg_amount_last_7days"
ROW_FEATURES = ("transaction_hour", "is_night_transaction", "transaction_amount_log")

FEATURE_TABLE_COLUMNS = (
    "id",
    "transaction_ts",
    "card_id",
    "card_bucket",
    *NUMERIC_COLUMNS,
    "class",
    *ROW_FEATURES,
    VELOCITY,
    AVG_SPEND,
)
CARD_FEATURE_COLUMNS = tuple(
    name for name in FEATURE_TABLE_COLUMNS if name != "card_bucket"
)

# Input columns for all models, in feature vector order.
MODEL_FEATURES = (
    "transaction_amount_log",
    "transaction_hour",
    "is_night_transaction",
    VELOCITY,
    AVG_SPEND,
    *COMPONENTS,
)

_COLUMN_TYPES = {
    **dict.fromkeys(("id", "update_id", "line_no", VELOCITY), LongType()),
    **dict.fromkeys(("class", "card_bucket", "transaction_hour"), IntegerType()),
    **dict.fromkeys(("time_seconds", *NUMERIC_COLUMNS), DoubleType()),
    **dict.fromkeys(("transaction_amount_log", AVG_SPEND, "score"), DoubleType()),
    **dict.fromkeys(("card_id", "name", "file_name", "line"), StringType()),
    **dict.fromkeys(
        ("transaction_ts", "raw_loaded_at", "scored_at", "reported_at"), TimestampType()
    ),
    "is_night_transaction": BooleanType(),
}

# Stored as column comments on the published feature table.
COLUMN_DESCRIPTIONS = {
    "id": "Number that identifies the transaction; no two rows share it.",
    "transaction_ts": "The instant at which the payment was made, to the microsecond.",
    "card_id": "The card that paid, or the pseudo-card assigned where the source names none.",
    "amount": "Money paid; negative for a refund. A missing amount is filled with the median.",
    "transaction_amount_log": "Natural logarithm of the amount plus one; empty for amounts of -1 or less.",
    "transaction_hour": "UTC hour in which the payment was made, from 0 to 23.",
    "is_night_transaction": "Whether the payment was made from midnight until just before 06:00 UTC.",
    VELOCITY: "How many payments the card made in the 24 hours up to and including this one.",
    AVG_SPEND: "What the card paid on average in the seven days before this payment; 0 if nothing.",
    "class": "The verdict on the payment: 1 for fraud, 0 for legitimate or not known.",
    **{
        name: f"Anonymised component {number} of {len(COMPONENTS)}; gaps are filled with its median."
        for number, name in enumerate(COMPONENTS, start=1)
    },
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def schema_of(columns: Iterable[str]) -> StructType:
    """Build a schema for the given columns. Each column has the same type in every table."""
    return StructType([StructField(name, _COLUMN_TYPES[name]) for name in columns])


CSV_SCHEMA = schema_of(VALUE_COLUMNS)
RAW_SCHEMA = schema_of(("id", *VALUE_COLUMNS, "raw_loaded_at"))
FEED_SCHEMA = schema_of(FEED_COLUMNS)
LINE_ARCHIVE_SCHEMA = schema_of(("file_name", "line_no", "line"))
SCORE_LOG_SCHEMA = schema_of(("id", "name", "score", "scored_at"))
LABEL_UPDATE_SCHEMA = schema_of(("update_id", "id", "class", "reported_at"))
FEATURE_TABLE_SCHEMA = schema_of(FEATURE_TABLE_COLUMNS)
CARD_FEATURE_SCHEMA = schema_of(CARD_FEATURE_COLUMNS)


def enforce_schema(df: DataFrame, schema: StructType, source_name: str) -> DataFrame:
    """Select the columns in ``schema``, or raise a ``SchemaError`` listing all mismatches.

    ``timestamp_ntz`` columns are accepted as timestamps and interpreted as UTC.
    """
    actual_types = dict(df.dtypes)
    errors = []
    for field in schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif (actual_types[field.name], expected_type) == (
            "timestamp_ntz",
            "timestamp",
        ):
            df = df.withColumn(field.name, ntz_to_utc(field.name))
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"Cannot use {source_name}: {'; '.join(errors)}.")
    return df.select(*schema.names)
