"""Data quality checks on the raw table, to review before cleaning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    stddev_pop,
    when,
)

from cardsift.functions.labels import FRAUD, LEGITIMATE
from cardsift.functions.numbers import finite_or_null
from cardsift.operators.cleaning import nullify_non_finite
from cardsift.operators.long_form import map_slots_to_names, unpivot_columns
from cardsift.schema import VALUE_COLUMNS


def profile_columns(df: DataFrame, columns: Sequence[str] = VALUE_COLUMNS) -> DataFrame:
    """Profile each column: null and non-finite counts, plus distinct count and statistics of finite values."""
    values = unpivot_columns(df, columns).withColumn("usable", finite_or_null("value"))
    stats = values.groupBy("slot").agg(
        count("usable").alias("value_count"),
        count_if(col("value").isNull()).alias("null_count"),
        (count("value") - count("usable")).alias("non_finite_count"),
        F.min("usable").alias("min_value"),
        F.max("usable").alias("max_value"),
        avg("usable").alias("mean_value"),
        stddev_pop("usable").alias("stddev_value"),
    )
    # Count separately: a combined aggregation would shuffle all the other aggregates with every distinct value.
    distinct_counts = values.groupBy("slot").agg(
        count_distinct("usable").alias("distinct_count")
    )
    count_columns = ["value_count", "null_count", "non_finite_count", "distinct_count"]
    profile = map_slots_to_names(
        stats.join(distinct_counts, "slot"), columns, "column_name"
    ).fillna(0, count_columns)
    return profile.select(
        "column_name",
        *count_columns,
        "min_value",
        "max_value",
        "mean_value",
        "stddev_value",
    )


def audit_loads(raw: DataFrame) -> DataFrame:
    """Count the rows in each load that are duplicated, incomplete, out of range or have conflicting labels.

    Duplicates within a load are aggregated first, so a window partition has one row per load and label
    regardless of how often a payment is duplicated.
    """
    payment_columns = [name for name in VALUE_COLUMNS if name != "class"]
    payment_window = Window.partitionBy(*payment_columns)
    payment_label_window = payment_window.orderBy("class").rangeBetween(
        Window.currentRow, Window.currentRow
    )
    label = col("class")
    deduplicated = (
        nullify_non_finite(raw)
        .groupBy(*VALUE_COLUMNS, "raw_loaded_at")
        .agg(count("*").alias("copies"), F.min("id").alias("id"))
        .withColumns(
            {
                "holds_original": col("id") == F.min("id").over(payment_label_window),
                "disputed": F.min(label).over(payment_window)
                < F.max(label).over(payment_window),
            }
        )
    )
    incomplete = expr(" OR ".join(f"`{name}` IS NULL" for name in VALUE_COLUMNS))
    out_of_range = (
        (col("time_seconds") < 0)
        | (col("amount") <= -1)
        | ~label.isin(LEGITIMATE, FRAUD)
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("copies")).otherwise(0))

    return deduplicated.groupBy("raw_loaded_at").agg(
        F.sum("copies").alias("loaded_rows"),
        (F.sum("copies") - count_if("holds_original")).alias("duplicate_rows"),
        count_rows_where(incomplete).alias("incomplete_rows"),
        count_rows_where(out_of_range).alias("invalid_rows"),
        count_rows_where(col("disputed") & label.isNotNull()).alias("conflicting_rows"),
    )
