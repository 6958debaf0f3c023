"""Fraud label definitions and the score threshold for flagging payments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

LEGITIMATE = 0
FRAUD = 1

# A score strictly above this flags the payment.
FLAG_THRESHOLD = 0.5


def is_fraud(column: str = "class") -> Column:
    """Return true for class 1; any other class, including null, is legitimate."""
    return col(column).eqNullSafe(FRAUD)


def fraud_label(column: str = "class") -> Column:
    """Return the binary training label: 1 for fraud, otherwise 0."""
    return is_fraud(column).cast("int")


def is_flagged(threshold: float = FLAG_THRESHOLD) -> Column:
    """Return whether the ``score`` column exceeds the threshold."""
    return col("score") > threshold
