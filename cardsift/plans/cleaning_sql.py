"""DuckDB reference SQL for the cleaning queries."""

from cardsift.plans.common_sql import (
    CARD_FEATURES,
    NUMERIC_COLUMNS_SQL,
    RAW_CTE,
    ROW_FEATURES,
    VALUE_COLUMNS_SQL,
    format_per_column,
    impute_missing_sql,
)
from cardsift.schema import MODEL_FEATURES

_DEDUPLICATED_CTE = f"kept AS (SELECT * FROM raw QUALIFY row_number() OVER (PARTITION BY {VALUE_COLUMNS_SQL} ORDER BY id) = 1)"

# Timestamps outside years 1 to 9999 become NULL.
_TIMESTAMP = """CASE WHEN time_seconds >= -63492595200 AND time_seconds < 252045302400
    THEN timezone('UTC', TIMESTAMP '2013-01-01' + to_microseconds(round(time_seconds * 1e6)::BIGINT))
    END AS transaction_ts"""

_HASH_INPUT = format_per_column(
    "rtrim(rtrim({c}::DECIMAL(38, 6)::VARCHAR, '0'), '.')",
    ("time_seconds", "amount"),
    " || '|' || ",
)
_CARD_BUCKET = f"((row_number() OVER (ORDER BY md5({_HASH_INPUT}) NULLS LAST, id) - 1) % 2000)::INT AS card_bucket"
_CARD_ID = "'card_' || lpad(card_bucket::VARCHAR, 4, '0') AS card_id"

# Requires a preceding CTE named raw.
CLEANING_CTE = f"""{_DEDUPLICATED_CTE}, filled AS ({impute_missing_sql("kept")}),
dealt AS (SELECT *, {_TIMESTAMP}, {_CARD_BUCKET} FROM filled),
carded AS (SELECT *, {_CARD_ID} FROM dealt),
clean AS (
    SELECT id, transaction_ts, card_id, card_bucket, {NUMERIC_COLUMNS_SQL}, class, {ROW_FEATURES}, {CARD_FEATURES}
    FROM carded
)"""

DEDUPLICATED_TRANSACTIONS = f"WITH {RAW_CTE}, {_DEDUPLICATED_CTE} SELECT * FROM kept"

COLUMN_MEDIANS = f"WITH {RAW_CTE}, {_DEDUPLICATED_CTE} " + format_per_column(
    "SELECT '{c}' AS column_name, count({c}) AS value_count, quantile_disc({c}, 0.5) AS median FROM kept",
    between=" UNION ALL ",
)

IMPUTED_TRANSACTIONS = f"""
WITH {RAW_CTE}, {_DEDUPLICATED_CTE}, filled AS ({impute_missing_sql("kept")})
SELECT filled.* EXCLUDE (raw_loaded_at),
    {format_per_column("(kept.{c} IS NULL AND filled.{c} IS NOT NULL)::INT", between=" + ")}
        + (kept.class IS NULL)::INT AS filled_values
FROM filled JOIN kept ON kept.id = filled.id"""

TIME_AND_AMOUNT_FEATURES = f"""
WITH {RAW_CTE}, timed AS (SELECT id, amount, {_TIMESTAMP} FROM raw)
SELECT id, transaction_ts, timezone('UTC', transaction_ts)::DATE AS date, {ROW_FEATURES} FROM timed"""

PSEUDO_CARDS = f"WITH {RAW_CTE} SELECT id, card_bucket, {_CARD_ID} FROM (SELECT id, {_CARD_BUCKET} FROM raw)"

FEATURE_TABLE = f"WITH {RAW_CTE}, {CLEANING_CTE} SELECT * FROM clean"

_VARIABLES = ("amount", *MODEL_FEATURES)
_CORRELATION_TEMPLATE = f"""
SELECT '{{c}}' AS variable_1, unnest([{format_per_column("'{c}'", _VARIABLES)}]) AS variable_2,
    nullif(unnest([{format_per_column("corr({{c}}::DOUBLE, {c}::DOUBLE)", _VARIABLES)}]), 'NaN'::DOUBLE) AS correlation_value
FROM clean"""
CORRELATIONS = f"WITH {RAW_CTE}, {CLEANING_CTE} {format_per_column(_CORRELATION_TEMPLATE, _VARIABLES, ' UNION ALL ')}"

FEATURE_TABLE_WITH_DATABASE_HOUR = (
    f"SELECT *, transaction_hour AS database_hour FROM ({FEATURE_TABLE})"
)
