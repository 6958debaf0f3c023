"""DuckDB reference SQL for the risk queries."""

from cardsift.plans.common_sql import (
    FRAUD_COUNTS,
    PAYMENTS_CTE,
    FRAUD_RATE,
    VELOCITY_24H,
    format_per_column,
    safe_divide,
)
from cardsift.schema import COMPONENTS

_CARDS_CTE = f"""{PAYMENTS_CTE}, cards AS (
    SELECT card_id, {FRAUD_COUNTS}, {FRAUD_RATE}, avg(amount) AS avg_amount
    FROM payments WHERE card_id IS NOT NULL GROUP BY card_id
)"""

HIGH_RISK_CARDS = f"""
WITH {_CARDS_CTE}
SELECT (row_number() OVER (ORDER BY fraud_rate DESC, card_id))::INT AS rank, * EXCLUDE (avg_amount)
FROM cards WHERE fraud_rate > 0.015 QUALIFY rank <= 3"""

SAFE_HIGH_VOLUME_CARDS = f"""
WITH {_CARDS_CTE}
SELECT card_id, total_transactions, avg_amount FROM cards
WHERE total_transactions >= 140 AND fraud_transactions = 0"""

SPEND_RISK_CORRELATION = f"""
WITH {_CARDS_CTE}
SELECT count(avg_amount) AS cards, nullif(corr(avg_amount, fraud_rate), 'NaN'::DOUBLE) AS correlation_value
FROM cards"""

WATCH_LIST_BACKTEST = f"""
WITH {PAYMENTS_CTE}, marked AS (
    SELECT *, count(*) FILTER (fraud) OVER earlier / nullif(count(*) OVER earlier, 0) > 0.015 AS watched
    FROM placed
    WINDOW earlier AS (
        PARTITION BY card_id ORDER BY date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
SELECT date, {FRAUD_COUNTS}, count(DISTINCT card_id) FILTER (watched) AS watched_cards,
    count(*) FILTER (watched) AS watched_transactions, count(*) FILTER (watched AND fraud) AS watched_frauds,
    {safe_divide("watched_frauds", "watched_transactions")} AS "precision",
    {safe_divide("watched_frauds", "fraud_transactions")} AS recall
FROM marked GROUP BY date"""

NIGHT_DAY_COMPARISON = f"""
WITH {PAYMENTS_CTE}, timed AS (SELECT * FROM payments WHERE transaction_ts IS NOT NULL)
SELECT CASE WHEN transaction_hour <= 5 THEN 'night' ELSE 'day' END AS period, {FRAUD_COUNTS}, {FRAUD_RATE},
    count(*) FILTER (fraud) / nullif((SELECT count(*) FROM timed WHERE fraud), 0) AS fraud_share,
    coalesce(sum(amount) FILTER (fraud), 0) AS fraud_amount,
    coalesce(sum(amount) FILTER (NOT fraud), 0) AS legit_amount,
    count(DISTINCT card_id) FILTER (NOT fraud) AS legit_cards
FROM timed GROUP BY period"""

RISK_BY_VELOCITY = f"""
WITH {PAYMENTS_CTE}, counted AS (SELECT *, {VELOCITY_24H} AS velocity FROM placed)
SELECT pow(2, floor(log2(velocity)))::BIGINT AS velocity_band, transaction_hour <= 5 AS is_night_transaction,
    {FRAUD_COUNTS}, {FRAUD_RATE}, count(DISTINCT card_id) AS cards
FROM counted GROUP BY 1, 2"""

_CLASS_STATS_TEMPLATE = """
SELECT '{c}' AS feature,
    count({c}) FILTER (NOT fraud) AS legit_count, avg({c}) FILTER (NOT fraud) AS legit_mean,
    stddev_pop({c}) FILTER (NOT fraud) AS legit_stddev,
    count({c}) FILTER (fraud) AS fraud_count, avg({c}) FILTER (fraud) AS fraud_mean,
    stddev_pop({c}) FILTER (fraud) AS fraud_stddev,
    nullif(corr({c}, fraud::INT), 'NaN'::DOUBLE) AS label_correlation
FROM payments"""
FEATURE_STATS_BY_CLASS = f"WITH {PAYMENTS_CTE} {format_per_column(_CLASS_STATS_TEMPLATE, between=' UNION ALL ')}"

FRAUD_RATE_BY_DECILE = f"""
WITH {PAYMENTS_CTE}, cells AS (
    SELECT fraud, unnest([{format_per_column("'{c}'", COMPONENTS)}]) AS feature, unnest([{format_per_column("{c}", COMPONENTS)}]) AS value
    FROM payments
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY feature ORDER BY value) - 1 AS smaller,
        count(*) OVER (PARTITION BY feature) AS n
    FROM cells WHERE value IS NOT NULL
)
SELECT feature, (1 + 10 * smaller // n)::INT AS decile, min(value) AS min_value, max(value) AS max_value,
    {FRAUD_COUNTS}, {FRAUD_RATE}
FROM ranked GROUP BY 1, 2"""

INPUT_DRIFT = f"""
WITH {PAYMENTS_CTE}, cells AS (
    SELECT CASE WHEN day > 7 THEN date END AS date,
        unnest([{format_per_column("'{c}'")}]) AS feature, unnest([{format_per_column("{c}")}]) AS value
    FROM (SELECT *, dense_rank() OVER (ORDER BY date) AS day FROM payments WHERE date IS NOT NULL)
), ranked AS (
    SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value) AS place,
        count(*) OVER (PARTITION BY feature) AS n
    FROM cells WHERE date IS NULL AND value IS NOT NULL
), bins AS (
    SELECT feature, value AS upper FROM ranked WHERE place IN [(k * n + 9) // 10 FOR k IN range(1, 10)]
    UNION SELECT feature, unnest(['infinity'::DOUBLE, NULL]) FROM (SELECT DISTINCT feature FROM cells)
), counts AS (
    SELECT date, cells.feature, upper, count(*) AS n
    FROM cells ASOF LEFT JOIN (FROM bins WHERE upper IS NOT NULL) cuts
        ON cells.feature = cuts.feature AND value <= upper
    GROUP BY ALL
), shares AS (
    SELECT periods.*, bins.upper,
        (coalesce(n, 0) + 0.5::DOUBLE)
            / (total + count(*) OVER (PARTITION BY periods.date, periods.feature) / 2) AS share
    FROM (SELECT date, feature, count(*) AS total, count(*) - count(value) AS nulls FROM cells GROUP BY ALL) periods
    JOIN bins USING (feature)
    LEFT JOIN counts ON counts.feature = periods.feature AND counts.date IS NOT DISTINCT FROM periods.date
        AND counts.upper IS NOT DISTINCT FROM bins.upper
)
SELECT p.date, p.feature, p.total AS total_transactions, p.nulls AS null_count,
    sum((p.share - q.share) * ln(p.share / q.share)) AS psi
FROM shares p JOIN shares q ON p.feature = q.feature AND p.upper IS NOT DISTINCT FROM q.upper
WHERE p.date IS NOT NULL AND q.date IS NULL GROUP BY ALL"""
