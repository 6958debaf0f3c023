"""Long-format helpers for computing a statistic over many columns in one small grouped aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, posexplode

from cardsift.sources.tables import create_small_dataframe


def as_array(columns: Sequence[str]) -> Column:
    """Combine the columns into an array of doubles."""
    return expr(f"array({', '.join(f'double(`{column}`)' for column in columns)})")


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], *id_columns: Column | str
) -> DataFrame:
    """Unpivot to one row per value, with ``slot`` (the index in ``columns``) and ``value`` (a double)."""
    return df.select(*id_columns, posexplode(as_array(columns)).alias("slot", "value"))


def map_slots_to_names(
    stats: DataFrame, columns: Sequence[str], name_column: str, how: str = "left"
) -> DataFrame:
    """Replace ``slot`` with the column name. By default, columns missing from ``stats`` get a row of nulls."""
    names = create_small_dataframe(
        stats.sparkSession, enumerate(columns), f"slot int, `{name_column}` string"
    )
    return names.join(stats, "slot", how).drop("slot")
