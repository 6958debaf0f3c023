"""DuckDB reference SQL for the model evaluation queries."""

from cardsift.plans.common_sql import PAYMENTS_CTE, safe_divide

_SCORED_CTE = f"""{PAYMENTS_CTE}, scored AS (
    SELECT DISTINCT id, name, score, fraud, date, score > 0.5 AS flagged
    FROM model_scores JOIN payments USING (id) WHERE isfinite(score)
)"""

CONFUSION_COUNTS = """
    count(*) FILTER (flagged AND fraud) AS tp, count(*) FILTER (flagged AND NOT fraud) AS fp,
    count(*) FILTER (NOT flagged AND fraud) AS fn, count(*) FILTER (NOT flagged AND NOT fraud) AS tn"""
PRECISION_AND_RECALL = f'{safe_divide("tp", "tp + fp")} AS "precision", {safe_divide("tp", "tp + fn")} AS recall'

# Compute AUC from the Mann-Whitney U statistic, assigning tied scores their mean rank.
_MEAN_RANK = "rank() OVER (PARTITION BY {0} ORDER BY score) + (count(*) OVER (PARTITION BY {0}, score) - 1) / 2"
_FRAUD_COUNT = "count(*) FILTER (fraud)"
_AUC = f"""(sum(place) FILTER (fraud) - {_FRAUD_COUNT} * ({_FRAUD_COUNT} + 1) / 2)
    / nullif({_FRAUD_COUNT} * count(*) FILTER (NOT fraud), 0)"""

CLASSIFICATION_METRICS = f"""
WITH {_SCORED_CTE}
SELECT name, {CONFUSION_COUNTS}, (tp + tn) / count(*) AS accuracy, {PRECISION_AND_RECALL},
    {safe_divide("2 * tp", "2 * tp + fp + fn")} AS f1
FROM scored GROUP BY name"""

AUC_RANKING = f"""
WITH {_SCORED_CTE}, areas AS (
    SELECT name, {_FRAUD_COUNT} AS positives, count(*) FILTER (NOT fraud) AS negatives, {_AUC} AS roc_auc
    FROM (SELECT *, {_MEAN_RANK.format("name")} AS place FROM scored) GROUP BY name
)
SELECT *, (row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, name))::INT AS rank,
    avg(roc_auc) OVER () AS avg_roc_auc
FROM areas"""

THRESHOLD_CURVE = f"""
WITH {_SCORED_CTE}, sweep AS (
    SELECT DISTINCT name, score AS threshold,
        count(*) FILTER (fraud) OVER (PARTITION BY name ORDER BY score DESC) AS tp,
        count(*) FILTER (NOT fraud) OVER (PARTITION BY name ORDER BY score DESC) AS fp,
        count(*) FILTER (fraud) OVER (PARTITION BY name) AS positives,
        count(*) FILTER (NOT fraud) OVER (PARTITION BY name) AS negatives
    FROM scored
), curve AS (
    SELECT name, threshold, tp, fp, {safe_divide("tp", "tp + fp")} AS "precision", {safe_divide("tp", "positives")} AS recall,
        {safe_divide("fp", "negatives")} AS false_positive_rate, {safe_divide("2 * tp", "tp + fp + positives")} AS f1
    FROM sweep
)
SELECT *, row_number() OVER (PARTITION BY name ORDER BY f1 DESC, threshold DESC) = 1 AS is_best FROM curve"""

DAILY_METRICS = f"""
WITH {_SCORED_CTE}, days AS (
    SELECT name, date, {CONFUSION_COUNTS}, {_AUC} AS roc_auc
    FROM (SELECT *, {_MEAN_RANK.format("name, date")} AS place FROM scored WHERE date IS NOT NULL)
    GROUP BY name, date
)
SELECT name, date, tp + fp + fn + tn AS scored, tp + fn AS frauds, tp + fp AS flagged, {PRECISION_AND_RECALL},
    roc_auc
FROM days"""
