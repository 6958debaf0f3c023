"""Descriptive statistics relating the anonymised components to fraud, without fitting a model."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, stddev_pop, when

from cardsift.functions.labels import FRAUD, LEGITIMATE, fraud_label
from cardsift.functions.numbers import literal, pearson
from cardsift.operators.long_form import map_slots_to_names, unpivot_columns
from cardsift.operators.quantiles import exact_quantiles
from cardsift.operators.summaries import fraud_counts, with_fraud_rate
from cardsift.schema import COMPONENTS, NUMERIC_COLUMNS


def compare_features_by_class(
    payments: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Compute each feature's count, mean and standard deviation per class, and its correlation with fraud."""

    def build_class_aggs(prefix: str, label: int) -> list[Column]:
        value = when(col("label") == label, col("value"))
        return [
            count(value).alias(f"{prefix}_count"),
            avg(value).alias(f"{prefix}_mean"),
            stddev_pop(value).alias(f"{prefix}_stddev"),
        ]

    unpivoted_df = unpivot_columns(
        payments, columns, fraud_label().alias("label")
    ).filter(col("value").isNotNull())
    stats_df = unpivoted_df.groupBy("slot").agg(
        *build_class_aggs("legit", LEGITIMATE),
        *build_class_aggs("fraud", FRAUD),
        pearson("value", "label").alias("label_correlation"),
    )
    return map_slots_to_names(stats_df, columns, "feature").fillna(
        0, ["legit_count", "fraud_count"]
    )


def compute_fraud_rate_by_decile(
    payments: DataFrame, columns: Sequence[str] = COMPONENTS
) -> DataFrame:
    """Compute the fraud rate per decile of each feature. Scans ``payments`` three times.

    A value's decile is one plus the number of exact decile boundaries it exceeds. Equal values
    therefore share a decile, and no ranking is needed.
    """
    probabilities = [Fraction(decile, 10) for decile in range(1, 10)]
    bin_edges = [
        quantiles.values
        for quantiles in exact_quantiles(payments, columns, probabilities).values()
    ]
    edges_exceeded_sql = " + ".join(
        f"int(value > borders[{i}])" for i in range(len(probabilities))
    )
    deciles_df = (
        unpivot_columns(payments, columns, "class")
        .filter(col("value").isNotNull())
        .withColumn("borders", literal(bin_edges)[col("slot")])
        .groupBy("slot", expr(f"1 + {edges_exceeded_sql}").alias("decile"))
        .agg(
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            *fraud_counts(),
        )
    )
    return map_slots_to_names(
        with_fraud_rate(deciles_df), columns, "feature", how="inner"
    )
