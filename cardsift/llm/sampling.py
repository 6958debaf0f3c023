"""Deterministic, size-bounded sampling for model training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, create_map, lit, pmod, row_number, xxhash64

from cardsift.llm.blocks import temp_column_name

_HASH_RANGE = 1 << 53


def bounded_sample(
    df: DataFrame, size: int, key_columns: list[Column | str], by: str | None = None
) -> DataFrame:
    """Sample at most ``size`` distinct rows, either overall or per value of the non-null label column ``by``.

    Rows with the smallest hash of ``key_columns`` are selected, so the sample does not depend on partitioning.
    A count-based prefilter keeps about twice the sample size, and only those rows are shuffled.
    """
    stratum = col(by) if by else lit("")
    row_hash = pmod(xxhash64(*key_columns), lit(_HASH_RANGE))
    counts = df.groupBy(stratum).count().collect()
    if not counts:
        return df
    thresholds = create_map(
        *(
            lit(x)
            for value, count in counts
            for x in (value, (2 * size + 64) / count * _HASH_RANGE)
        )
    )
    candidates_df = df.filter(row_hash < thresholds[stratum]).distinct()
    if not by:
        return candidates_df.orderBy(row_hash, *df.columns).limit(size)
    rank_col = temp_column_name()
    ranked_df = candidates_df.withColumn(
        rank_col,
        row_number().over(Window.partitionBy(by).orderBy(row_hash, *df.columns)),
    )
    return ranked_df.filter(col(rank_col) <= size).drop(rank_col)
