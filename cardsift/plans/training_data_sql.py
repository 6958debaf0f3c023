"""DuckDB reference SQL for the training data queries that do not use random sampling."""

from cardsift.plans.cards_sql import FEED_FEATURES_CTE
from cardsift.plans.common_sql import PAYMENTS_CTE, format_per_column
from cardsift.schema import COMPONENTS, MODEL_FEATURES

FEATURE_MATRIX = f"""
WITH {FEED_FEATURES_CTE}
SELECT id, [{format_per_column("{c}::DOUBLE", MODEL_FEATURES)}] AS features, (class = 1)::INT AS label
FROM features WHERE {format_per_column("{c} IS NOT NULL", MODEL_FEATURES, " AND ")}"""

_Z_SCORE_TEMPLATE = """({c} - avg({c}) FILTER (is_train) OVER ())
    / coalesce(nullif(stddev_pop({c}) FILTER (is_train) OVER (), 0), 1) AS {c}"""

STANDARDISED_FEATURES = f"""
WITH {PAYMENTS_CTE} SELECT id, is_train, {format_per_column(_Z_SCORE_TEMPLATE)} FROM (SELECT *, class IS NOT NULL AS is_train FROM payments)"""

FRAUD_NEIGHBOURS = f"""
WITH {PAYMENTS_CTE}, frauds AS (
    SELECT * FROM payments WHERE fraud AND {format_per_column("{c} IS NOT NULL", COMPONENTS, " AND ")}
), pairs AS (
    SELECT a.id, b.id AS neighbour_id,
        sqrt({format_per_column("(a.{c} - b.{c}) * (a.{c} - b.{c})", COMPONENTS, " + ")}) AS distance
    FROM frauds a JOIN frauds b ON a.id <> b.id
)
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY distance, neighbour_id))::INT AS rank, neighbour_id,
    distance
FROM pairs QUALIFY rank <= 5"""
