"""DuckDB reference SQL for the output of each streaming query after all input is processed."""

from cardsift.plans.common_sql import (
    FRAUD_COUNTS,
    PAYMENTS_CTE,
    FRAUD_RATE,
    VALUE_COLUMNS_SQL,
    LATEST_LABEL_UPDATES_CTE,
)
from cardsift.plans.loading_sql import VALIDATED_LINES_CTE
from cardsift.plans.scorers_sql import CONFUSION_COUNTS, PRECISION_AND_RECALL

VALID_LINES = f"WITH {VALIDATED_LINES_CTE} SELECT file_name, {VALUE_COLUMNS_SQL} FROM judged WHERE reason IS NULL"

DEDUPLICATED_PAYMENTS = "SELECT DISTINCT * FROM card_transactions"

CARD_RISK_PROFILES = f"""
WITH {PAYMENTS_CTE}
SELECT card_id, {FRAUD_COUNTS}, {FRAUD_RATE}, avg(amount) AS avg_amount, max(amount) AS max_amount,
    max(transaction_ts) AS last_tx_ts, max(transaction_ts) FILTER (fraud) AS last_fraud_ts,
    fraud_rate > 0.015 AS is_high_risk
FROM payments WHERE card_id IS NOT NULL GROUP BY card_id"""

NIGHT_ALERTS = f"""
WITH {PAYMENTS_CTE}
SELECT id, card_id, transaction_ts, amount, count(*) OVER so_far AS night_count,
    coalesce(sum(amount) OVER so_far, 0) AS night_spend
FROM placed WHERE transaction_hour <= 5
WINDOW so_far AS (PARTITION BY card_id, date ORDER BY raw_loaded_at, id)"""

POINT_IN_TIME_CARD_FEATURES = f"""
WITH {PAYMENTS_CTE}, arrived AS (
    SELECT id, card_id, transaction_ts, amount, epoch_us(transaction_ts) AS t,
        row_number() OVER (ORDER BY raw_loaded_at, id) AS turn
    FROM placed WHERE epoch_us(raw_loaded_at) - epoch_us(transaction_ts) <= 604800000000
)
SELECT own.id, own.card_id, own.transaction_ts,
    count(*) FILTER (seen.t >= own.t - 86400000000) AS transactions_per_user_last_24h,
    coalesce(avg(seen.amount) FILTER (seen.t <= own.t - 1000000), 0) AS avg_amount_last_7days
FROM arrived own JOIN arrived seen
    ON seen.card_id = own.card_id AND seen.turn <= own.turn AND seen.t BETWEEN own.t - 604800000000 AND own.t
GROUP BY ALL"""

METRICS_FROM_LABEL_UPDATES = f"""
WITH {LATEST_LABEL_UPDATES_CTE}, scored AS (
    SELECT DISTINCT id, name, score > 0.5 AS flagged, class = 1 AS fraud
    FROM model_scores JOIN winners USING (id) WHERE isfinite(score)
)
SELECT name, {CONFUSION_COUNTS}, {PRECISION_AND_RECALL} FROM scored GROUP BY name"""
