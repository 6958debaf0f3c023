"""Shared DuckDB SQL fragments. Input tables are exposed as views with the same names."""

from __future__ import annotations

from collections.abc import Iterable

from cardsift.schema import NUMERIC_COLUMNS, VALUE_COLUMNS


def format_per_column(
    template: str, columns: Iterable[str] = NUMERIC_COLUMNS, between: str = ", "
) -> str:
    """Substitute each column name for ``{c}`` in the template and join the results with ``between``."""
    return between.join(template.format(c=column) for column in columns)


def impute_missing_sql(table: str) -> str:
    """Build a query that imputes null numeric values with the column median and null labels with 0."""
    imputed_columns = format_per_column(
        f"coalesce({{c}}, (SELECT quantile_disc({{c}}, 0.5) FROM {table})) AS {{c}}"
    )
    return f"SELECT * REPLACE ({imputed_columns}, coalesce(class, 0) AS class) FROM {table}"


def safe_divide(numerator: str, denominator: str) -> str:
    """Build a division expression that returns 0 if the denominator is 0 or either operand is NULL."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


NUMERIC_COLUMNS_SQL = format_per_column("{c}")
VALUE_COLUMNS_SQL = format_per_column("{c}", VALUE_COLUMNS)
_FINITE_OR_NULL_TEMPLATE = "CASE WHEN isfinite({c}) THEN {c} END AS {c}"

RAW_CTE = f"""raw AS (
    SELECT * REPLACE ({format_per_column(_FINITE_OR_NULL_TEMPLATE, ("time_seconds", *NUMERIC_COLUMNS))}) FROM transactions_raw
)"""

PAYMENTS_CTE = f"""payments AS (
    SELECT DISTINCT * REPLACE ({format_per_column(_FINITE_OR_NULL_TEMPLATE)}),
        coalesce(class = 1, false) AS fraud,
        timezone('UTC', transaction_ts)::DATE AS date,
        hour(timezone('UTC', transaction_ts))::INT AS transaction_hour
    FROM card_transactions
), placed AS (
    SELECT * FROM payments WHERE card_id IS NOT NULL AND transaction_ts IS NOT NULL
)"""

FRAUD_COUNTS = (
    "count(*) AS total_transactions, count(*) FILTER (fraud) AS fraud_transactions"
)
FRAUD_RATE = "count(*) FILTER (fraud) / nullif(count(*), 0) AS fraud_rate"

_CARD_WINDOW = "PARTITION BY card_id ORDER BY epoch_us(transaction_ts)"
VELOCITY_24H = f"count(*) OVER ({_CARD_WINDOW} RANGE BETWEEN 86400000000 PRECEDING AND CURRENT ROW)"
AVG_AMOUNT_7D = f"avg(amount) OVER ({_CARD_WINDOW} RANGE BETWEEN 604800000000 PRECEDING AND 1000000 PRECEDING)"

ROW_FEATURES = """
    hour(timezone('UTC', transaction_ts))::INT AS transaction_hour,
    coalesce(hour(timezone('UTC', transaction_ts)) <= 5, false) AS is_night_transaction,
    ln(CASE WHEN amount > -1 THEN amount + 1 END) AS transaction_amount_log"""
CARD_FEATURES = f"""
    {VELOCITY_24H} AS transactions_per_user_last_24h,
    coalesce({AVG_AMOUNT_7D}, 0) AS avg_amount_last_7days"""

LATEST_LABEL_UPDATES_CTE = """winners AS (
    SELECT * FROM label_updates WHERE class IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY reported_at DESC, update_id DESC) = 1
)"""
