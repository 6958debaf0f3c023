"""DuckDB reference SQL for the incremental queries, computed as full rebuilds."""

from cardsift.plans.common_sql import (
    CARD_FEATURES,
    PAYMENTS_CTE,
    RAW_CTE,
    VALUE_COLUMNS_SQL,
    LATEST_LABEL_UPDATES_CTE,
)
from cardsift.plans.summaries_sql import PERIOD_AGGREGATES

DEDUPLICATED_WITH_COUNTS = f"""
WITH {RAW_CTE}
SELECT *, count(*) OVER (PARTITION BY {VALUE_COLUMNS_SQL}) AS copies FROM raw
QUALIFY id = min(id) OVER (PARTITION BY {VALUE_COLUMNS_SQL})"""

DAILY_SUMMARY_WITH_LATE_ROWS = f"""
WITH {PAYMENTS_CTE}
SELECT date, {PERIOD_AGGREGATES},
    count(*) FILTER (timezone('UTC', raw_loaded_at)::DATE > date) AS late_transactions
FROM payments WHERE date IS NOT NULL GROUP BY date"""

ROLLING_CARD_FEATURES = f"WITH {PAYMENTS_CTE} SELECT id, card_id, transaction_ts, {CARD_FEATURES} FROM placed"

LATEST_LABELS = f"""
WITH {PAYMENTS_CTE}, {LATEST_LABEL_UPDATES_CTE}
SELECT id, card_id, transaction_ts, payments.class AS original_class,
    coalesce(winners.class, payments.class, 0) AS class, update_id, reported_at
FROM payments LEFT JOIN winners USING (id)"""

DAILY_RESTATEMENT = f"""
WITH {PAYMENTS_CTE}, {LATEST_LABEL_UPDATES_CTE}, judged AS (
    SELECT date, fraud, coalesce(winners.class = 1, fraud) AS fraud_in_the_end
    FROM payments LEFT JOIN winners USING (id) WHERE date IS NOT NULL
)
SELECT date, count(*) AS total_transactions, count(*) FILTER (fraud) AS fraud_before,
    count(*) FILTER (fraud_in_the_end) AS fraud_after,
    count(*) FILTER (fraud_in_the_end AND NOT fraud) AS newly_fraud,
    count(*) FILTER (fraud AND NOT fraud_in_the_end) AS cleared,
    fraud_before / count(*) AS rate_before, fraud_after / count(*) AS rate_after
FROM judged GROUP BY date"""
