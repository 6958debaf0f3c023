"""DuckDB reference SQL for the loading queries."""

from cardsift.plans.cleaning_sql import CLEANING_CTE
from cardsift.plans.common_sql import (
    NUMERIC_COLUMNS_SQL,
    RAW_CTE,
    VALUE_COLUMNS_SQL,
    format_per_column,
)
from cardsift.schema import VALUE_COLUMNS

_CAST_COLUMNS = ", ".join(
    f"CASE WHEN isfinite(try_cast(texts[{position}] AS DOUBLE)) THEN try_cast(texts[{position}] AS DOUBLE) END AS {name}"
    for position, name in enumerate(VALUE_COLUMNS[:-1], start=1)
)

VALIDATED_LINES_CTE = rf"""body AS (
    SELECT * FROM csv_lines QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name)
), fields AS (
    SELECT *, list_transform(
        regexp_extract_all(line || ',', '((?:"[^"]*"|[^,"])*),', 1),
        lambda field: trim(regexp_replace(trim(field, ' '), '^"([^"]*)"$', '\1'), ' ')
    ) AS texts
    FROM body
), readings AS (
    SELECT *, len(texts) = 31 AND length(regexp_replace(line, '[^"]', '', 'g')) % 2 = 0 AS whole,
        list_position(list_transform(texts, lambda text, place: text = '' OR CASE
            WHEN place = 31 THEN regexp_full_match(text, '[+-]?[0-9]+') AND try_cast(text AS INT) IS NOT NULL
            ELSE regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity')
        END), false) AS first_bad
    FROM fields
), judged AS (
    SELECT file_name, line_no, line, {_CAST_COLUMNS}, try_cast(texts[31] AS INT) AS class,
        CASE WHEN NOT whole THEN 'field_count' WHEN first_bad > 0 THEN 'bad_value' END AS reason,
        CASE WHEN whole THEN [{format_per_column("'{c}'", VALUE_COLUMNS)}][first_bad] END AS bad_column
    FROM readings
)"""

_ACCEPTED_ROWS_CTE = f"""raw AS (
    SELECT row_number() OVER (ORDER BY file_name, line_no) AS id, {VALUE_COLUMNS_SQL} FROM judged
    WHERE file_name NOT IN (SELECT file_name FROM judged WHERE reason IS NOT NULL)
)"""

# Excludes the load timestamp, which differs between runs.
VALID_FILE_ROWS = f"WITH {VALIDATED_LINES_CTE}, {_ACCEPTED_ROWS_CTE} SELECT * FROM raw"

QUARANTINED_LINES = f"""
WITH {VALIDATED_LINES_CTE} SELECT file_name, line_no, reason, bad_column, line FROM judged WHERE reason IS NOT NULL"""

FEATURE_TABLE_FROM_CSV = f"WITH {VALIDATED_LINES_CTE}, {_ACCEPTED_ROWS_CTE}, {CLEANING_CTE} SELECT * FROM clean"

_PROFILE_TEMPLATE = """
SELECT '{c}' AS column_name, count(usable) AS value_count, count(*) - count({c}) AS null_count,
    count({c}) - count(usable) AS non_finite_count, count(DISTINCT usable) AS distinct_count,
    min(usable) AS min_value, max(usable) AS max_value, avg(usable) AS mean_value,
    stddev_pop(usable) AS stddev_value
FROM (SELECT {c}, CASE WHEN isfinite({c}) THEN {c}::DOUBLE END AS usable FROM transactions_raw)"""
COLUMN_PROFILE = format_per_column(_PROFILE_TEMPLATE, VALUE_COLUMNS, " UNION ALL ")

LOAD_AUDIT = f"""
WITH {RAW_CTE}, marked AS (
    SELECT *, id > min(id) OVER (PARTITION BY {VALUE_COLUMNS_SQL}) AS repeated,
        count(DISTINCT class) OVER (PARTITION BY time_seconds, {NUMERIC_COLUMNS_SQL}) AS labels
    FROM raw
)
SELECT raw_loaded_at, count(*) AS loaded_rows, count(*) FILTER (repeated) AS duplicate_rows,
    count(*) FILTER ({format_per_column("{c} IS NULL", VALUE_COLUMNS, " OR ")}) AS incomplete_rows,
    count(*) FILTER (time_seconds < 0 OR amount <= -1 OR class NOT IN (0, 1)) AS invalid_rows,
    count(*) FILTER (class IS NOT NULL AND labels > 1) AS conflicting_rows
FROM marked GROUP BY raw_loaded_at"""
