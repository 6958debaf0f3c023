"""DuckDB reference SQL for the summary queries."""

from cardsift.plans.common_sql import (
    FRAUD_COUNTS,
    PAYMENTS_CTE,
    FRAUD_RATE,
    format_per_column,
)
from cardsift.plans.risk_sql import HIGH_RISK_CARDS, SAFE_HIGH_VOLUME_CARDS
from cardsift.plans.scorers_sql import AUC_RANKING, CLASSIFICATION_METRICS

PERIOD_AGGREGATES = f"{FRAUD_COUNTS}, avg(amount) AS avg_amount, max(amount) AS max_amount, min(amount) AS min_amount, {FRAUD_RATE}"

CLASS_BALANCE = f"""
WITH {PAYMENTS_CTE}
SELECT coalesce(payments.class, 0) AS class, count(*) AS n, count(*) FILTER (payments.class IS NULL) AS assumed,
    count(*) / (SELECT count(*) FROM payments) AS share
FROM payments GROUP BY 1"""

OVERALL_SUMMARY = f"""
WITH {PAYMENTS_CTE}
SELECT {FRAUD_COUNTS}, {FRAUD_RATE}, avg(amount) AS avg_amount, max(amount) AS max_amount,
    count(DISTINCT card_id) AS unique_users
FROM payments"""

HOURLY_SUMMARY = f"""
WITH {PAYMENTS_CTE}
SELECT date, transaction_hour, {PERIOD_AGGREGATES}, (transaction_hour <= 5)::INT AS is_night
FROM payments WHERE date IS NOT NULL GROUP BY date, transaction_hour"""

DAILY_SUMMARY = f"WITH {PAYMENTS_CTE} SELECT date, {PERIOD_AGGREGATES} FROM payments WHERE date IS NOT NULL GROUP BY date"

CARD_SUMMARY = f"""
WITH {PAYMENTS_CTE}, cards AS (
    SELECT card_id, {FRAUD_COUNTS}, avg(amount) AS avg_amount, max(amount) AS max_amount,
        max(transaction_ts) AS last_tx_ts, {FRAUD_RATE}
    FROM payments WHERE card_id IS NOT NULL GROUP BY card_id
)
SELECT *, (fraud_rate > (SELECT {FRAUD_RATE} FROM payments))::INT AS is_risky FROM cards"""

HOUR_PROFILE = f"""
WITH {PAYMENTS_CTE}
SELECT transaction_hour, count(*) FILTER (NOT fraud) AS legit_transactions,
    count(*) FILTER (fraud) AS fraud_transactions, {FRAUD_RATE}
FROM payments WHERE date IS NOT NULL GROUP BY transaction_hour"""

PEAK_PERIODS = f"""
WITH {PAYMENTS_CTE}, timed AS (SELECT * FROM payments WHERE date IS NOT NULL), periods AS (
    SELECT 'date_hour' AS grain, date, transaction_hour, {FRAUD_COUNTS}, {FRAUD_RATE} FROM timed GROUP BY 2, 3
    UNION ALL SELECT 'date', date, NULL, {FRAUD_COUNTS}, {FRAUD_RATE} FROM timed GROUP BY date
    UNION ALL SELECT 'hour', NULL, transaction_hour, {FRAUD_COUNTS}, {FRAUD_RATE} FROM timed GROUP BY transaction_hour
)
SELECT * FROM periods
QUALIFY row_number() OVER (PARTITION BY grain ORDER BY fraud_rate DESC, date, transaction_hour) = 1"""


def _round_half_even(expr: str, places: int) -> str:
    return f"round_even({expr} * {10**places}, 0) / {10**places}"


# Excludes the run date, which changes between runs.
KPI_SUMMARY = f"""
WITH peaks AS ({PEAK_PERIODS}),
best AS (SELECT * FROM ({AUC_RANKING}) JOIN ({CLASSIFICATION_METRICS}) USING (name) WHERE rank = 1)
SELECT total_transactions, fraud_transactions, {_round_half_even("fraud_rate * 100", 3)} AS fraud_rate,
    {_round_half_even("avg_amount", 2)} AS avg_transaction_amount, {_round_half_even("max_amount", 2)} AS max_transaction_amount,
    unique_users,
    (SELECT transaction_hour FROM peaks WHERE grain = 'date_hour') AS peak_fraud_hour,
    (SELECT date::VARCHAR FROM peaks WHERE grain = 'date') AS peak_fraud_date,
    (SELECT name FROM best) AS best_model,
    {format_per_column(f"(SELECT {_round_half_even('{c}', 4)} FROM best) AS best_model_{{c}}", ("roc_auc", "accuracy", "f1"))}
FROM ({OVERALL_SUMMARY})"""


def _page(page: str, item_expr: str, from_clause: str, *measures: str) -> str:
    return f"""
    SELECT '{page}' AS page, {item_expr} AS item, unnest([{format_per_column("'{c}'", measures)}]) AS measure,
        unnest([{format_per_column("{c}::DOUBLE", measures)}]) AS value
    {from_clause}"""


_FROM_OVERVIEW = f"FROM (SELECT *, (SELECT max(avg_roc_auc) FROM ({AUC_RANKING})) AS avg_roc_auc FROM ({KPI_SUMMARY}))"
_FROM_NOTABLE_CARDS = f"""FROM ({CARD_SUMMARY})
    WHERE card_id IN (SELECT card_id FROM ({HIGH_RISK_CARDS}) UNION SELECT card_id FROM ({SAFE_HIGH_VOLUME_CARDS}))"""
_FROM_SCORER_METRICS = (
    f"FROM ({CLASSIFICATION_METRICS}) JOIN ({AUC_RANKING}) USING (name)"
)
_FROM_HOUR_PROFILE = f"FROM ({HOUR_PROFILE})"
_ZERO_PADDED_HOUR = "lpad(transaction_hour::VARCHAR, 2, '0')"

DASHBOARD_METRICS = " UNION ALL ".join(
    [
        _page(
            "overview",
            "'all'",
            _FROM_OVERVIEW,
            "total_transactions",
            "fraud_transactions",
            "fraud_rate",
            "avg_roc_auc",
        ),
        _page(
            "temporal",
            _ZERO_PADDED_HOUR,
            _FROM_HOUR_PROFILE,
            "legit_transactions",
            "fraud_transactions",
            "fraud_rate",
        ),
        _page(
            "behaviour",
            "card_id",
            _FROM_NOTABLE_CARDS,
            "total_transactions",
            "avg_amount",
            "fraud_rate",
        ),
        _page(
            "models",
            "name",
            _FROM_SCORER_METRICS,
            "accuracy",
            "precision",
            "recall",
            "f1",
            "roc_auc",
        ),
    ]
)
