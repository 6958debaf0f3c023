"""Approximate distinct card counts from one mergeable HyperLogLog sketch per day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    unix_date,
    xxhash64,
)

from cardsift.functions.clock import utc_date

# 2^14 registers: about 8 KB per sketch, with a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14


def estimate_active_cards(payments: DataFrame) -> DataFrame:
    """Return each date's payment count and its approximate daily, trailing 7-day and cumulative distinct cards.

    This avoids grouping by card, and the window processes only one sketch per calendar day.
    """
    daily_df = payments.groupBy(utc_date().alias("date")).agg(
        count("*").alias("total_transactions"),
        # Hash first because the sketch would skip an empty string.
        hll_sketch_agg(xxhash64("card_id"), _HLL_LG_CONFIG_K).alias("cards"),
    )

    def estimate_cards_since(start_offset: int) -> Column:
        window = Window.orderBy(unix_date("date")).rangeBetween(
            start_offset, Window.currentRow
        )
        return _estimate_cardinality(hll_union_agg("cards").over(window))

    return daily_df.select(
        "date",
        "total_transactions",
        _estimate_cardinality(col("cards")).alias("cards_day"),
        estimate_cards_since(-6).alias("cards_7d"),
        estimate_cards_since(Window.unboundedPreceding).alias("cards_to_date"),
    )


def _estimate_cardinality(sketch: Column) -> Column:
    """Estimate the distinct count after a self-union, as an unmerged sketch's estimate depends on insertion order."""
    return hll_sketch_estimate(hll_union(sketch, sketch))
