"""Deduplication and missing value imputation.

Deduplication uses aggregation rather than window functions: partial aggregation removes duplicates before the
shuffle, so even a payment that was loaded a billion times causes no skew.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit, min_by

from cardsift.functions.labels import LEGITIMATE
from cardsift.functions.numbers import finite_or_null
from cardsift.operators.quantiles import MEDIAN, exact_quantiles
from cardsift.schema import NUMERIC_COLUMNS, VALUE_COLUMNS
from cardsift.session import MAX_DUPLICATE_IDS
from cardsift.sources.scratch import materialize


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every double column."""
    return df.withColumns(
        {name: finite_or_null(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def deduplicate_payments(feed: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate the at-least-once feed, selecting ``id`` and ``columns``, or all columns if none are given."""
    return nullify_non_finite(
        feed.select("id", *columns) if columns else feed
    ).distinct()


def has_card_and_time() -> Column:
    """Return a predicate for payments with a non-null card ID and timestamp."""
    return col("card_id").isNotNull() & col("transaction_ts").isNotNull()


def get_card_payments(feed: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated payments that have a card ID and timestamp, selecting those two, ``id`` and ``columns``."""
    return deduplicate_payments(
        feed.filter(has_card_and_time()), "card_id", "transaction_ts", *columns
    )


def deduplicate_stored_rows(df: DataFrame) -> DataFrame:
    """Return the distinct rows of a materialized table in a form that is cheap to scan repeatedly.

    Only rows that share an ``id`` can be duplicates, so only those are compared and materialized. All other rows
    are read directly from the source.
    """
    # A null id is treated as 0, which at worst adds one row to the comparison.
    join_key = coalesce("id", lit(0))
    duplicate_ids = materialize(
        df.groupBy(join_key.alias("_id")).count().filter(col("count") > 1).select("_id")
    )
    if duplicate_ids.count() > MAX_DUPLICATE_IDS.of(df.sparkSession):
        return materialize(df.distinct())
    unique_df, duplicate_df = (
        df.join(broadcast(duplicate_ids), join_key == col("_id"), how)
        for how in ("left_anti", "left_semi")
    )
    # Adding 0 normalises -0.0 to 0.0, as ``distinct`` does.
    normalised_cols = {
        name: expr(f"`{name}` + 0D") for name, dtype in df.dtypes if dtype == "double"
    }
    deduplicated_df = unique_df.withColumns(normalised_cols).unionByName(
        materialize(duplicate_df.distinct())
    )
    # This coalesce merges no partitions; it acts as a whole-stage codegen boundary. Without it, downstream operators
    # push the scan's generated method over the JVM's JIT size limit, making it several times slower.
    return deduplicated_df.coalesce(2**31 - 1)


def deduplicate_by_keys(
    df: DataFrame, keys: Sequence[str] = VALUE_COLUMNS
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the lowest ``id``.

    Nulls compare equal, and NaN and infinite values are treated as null.
    """
    non_key_aggs = [
        min_by(name, "id").alias(name)
        for name in df.columns
        if name not in (*keys, "id")
    ]
    return (
        nullify_non_finite(df)
        .groupBy(*keys)
        .agg(F.min("id").alias("id"), *non_key_aggs)
        .select(*df.columns)
    )


def compute_fill_values(
    df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> dict[str, float]:
    """Return the exact median of each column, omitting columns with no values. Scans ``df`` twice."""
    return {
        name: median
        for name, (count, [median]) in exact_quantiles(df, columns, MEDIAN).items()
        if count
    }


def impute_missing(df: DataFrame, medians: Mapping[str, float]) -> DataFrame:
    """Impute missing numeric values with the column median, and default missing labels to legitimate."""
    return df.fillna({**medians, "class": LEGITIMATE})


def imputed_value_count(medians: Mapping[str, float]) -> Column:
    """Count the values in each row that ``impute_missing`` would replace."""
    return expr(" + ".join(f"int(`{name}` IS NULL)" for name in (*medians, "class")))
