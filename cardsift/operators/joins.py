"""Join helpers for potentially skewed keys, such as a card or a file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cardsift.sources.scratch import materialize


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table that has at most one row per key.

    The lookup table is materialized first, so Spark knows its size and broadcasts it only if it is small.
    Otherwise both sides are plain shuffles, and adaptive query execution can split skewed partitions. It cannot
    do that when one side comes directly from an aggregation on the join key.
    """
    return df.join(materialize(lookup_df), join_key, how)


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Equi-join two DataFrames, treating null keys as equal."""
    right_aliases = {key: f"_right_{key}" for key in join_keys}
    condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )
