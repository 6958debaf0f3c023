"""DuckDB reference SQL for the card feature queries."""

from cardsift.plans.common_sql import (
    CARD_FEATURES,
    AVG_AMOUNT_7D,
    NUMERIC_COLUMNS_SQL,
    PAYMENTS_CTE,
    ROW_FEATURES,
    VELOCITY_24H,
    impute_missing_sql,
)

FEED_FEATURES_CTE = f"""{PAYMENTS_CTE}, filled AS ({impute_missing_sql("placed")}),
features AS (SELECT id, transaction_ts, card_id, {NUMERIC_COLUMNS_SQL}, class, {ROW_FEATURES}, {CARD_FEATURES} FROM filled)"""

CARD_VELOCITY = f"""
WITH {PAYMENTS_CTE} SELECT id, card_id, transaction_ts, {VELOCITY_24H} AS transactions_per_user_last_24h FROM placed"""

CARD_AVG_SPEND = f"""
WITH {PAYMENTS_CTE} SELECT id, card_id, transaction_ts, coalesce({AVG_AMOUNT_7D}, 0) AS avg_amount_last_7days FROM placed"""

CARD_SNAPSHOT = f"""
WITH {PAYMENTS_CTE}, aged AS (
    SELECT *, max(transaction_ts) OVER () AS as_of, epoch_us(as_of) - epoch_us(transaction_ts) AS age FROM placed
)
SELECT card_id, as_of, max(transaction_ts) AS last_tx_ts,
    last(amount ORDER BY transaction_ts, id) AS last_amount,
    count(*) FILTER (age <= 86400000000) AS transactions_per_user_last_24h,
    coalesce(avg(amount) FILTER (age BETWEEN 1000000 AND 604800000000), 0) AS avg_amount_last_7days
FROM aged GROUP BY card_id, as_of"""

AMOUNT_ANOMALIES = f"""
WITH {PAYMENTS_CTE}, compared AS (SELECT *, {AVG_AMOUNT_7D} AS typical FROM placed)
SELECT id, card_id, transaction_ts, amount, typical AS avg_amount_last_7days, amount / typical AS ratio, class
FROM compared WHERE typical >= 0.000001 AND round(amount / typical, 6) > 5"""

CARD_FEATURE_TABLE = f"WITH {FEED_FEATURES_CTE} SELECT * FROM features"

TABLE_LOOKUPS = f"""
WITH {FEED_FEATURES_CTE}, shown AS (
    SELECT id, transaction_ts, card_id, amount, class, transaction_hour, transactions_per_user_last_24h,
        avg_amount_last_7days
    FROM features
)
SELECT 'time' AS lookup, * FROM shown
WHERE transaction_ts >= '2013-01-10 12:00:00+00' AND transaction_ts < '2013-01-12 00:00:00+00'
UNION ALL SELECT 'card', * FROM shown WHERE card_id = 'card_00000007'
UNION ALL SELECT 'class', * FROM shown WHERE class = 1
UNION ALL SELECT 'hour', * FROM shown WHERE transaction_hour = 4"""
