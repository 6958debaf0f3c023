"""DDL schemas for reading CSV reports, keyed by report name."""

_COUNT_FIELDS = "total_transactions long, fraud_transactions long"
_METRIC_FIELDS = "accuracy double, precision double, recall double, f1 double"

REPORT_SCHEMAS = {
    "kpi_summary": (
        f"{_COUNT_FIELDS}, fraud_rate double, avg_transaction_amount double, max_transaction_amount double, "
        "unique_users long, peak_fraud_hour int, peak_fraud_date string, best_model string, "
        "best_model_roc_auc double, best_model_accuracy double, best_model_f1 double, run_date string"
    ),
    "fraud_summary_by_hour": (
        f"date date, transaction_hour int, {_COUNT_FIELDS}, avg_amount double, max_amount double, "
        "min_amount double, fraud_rate double, is_night int"
    ),
    "fraud_summary_by_user": (
        f"card_id string, {_COUNT_FIELDS}, avg_amount double, max_amount double, last_tx_ts timestamp, "
        "fraud_rate double, is_risky int"
    ),
    "model_performance_summary": f"name string, {_METRIC_FIELDS}, roc_auc double",
    "classification_metrics": f"name string, tp long, fp long, fn long, tn long, {_METRIC_FIELDS}",
    "roc_auc_ranking": "name string, positives long, negatives long, roc_auc double, rank int, avg_roc_auc double",
    "feature_descriptions": "`column` string, description string",
    "page_figures": "page string, item string, measure string, value double",
}
