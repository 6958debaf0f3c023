"""Feature drift relative to a baseline, which can be detected long before labels are available."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    count_if,
    expr,
    lit,
    log,
    transform,
    unix_date,
    when,
    zip_with,
)

from cardsift.functions.clock import utc_date
from cardsift.functions.numbers import literal
from cardsift.operators.long_form import map_slots_to_names, unpivot_columns
from cardsift.operators.quantiles import exact_quantiles
from cardsift.schema import NUMERIC_COLUMNS
from cardsift.sources.scratch import materialize

_DECILES = [Fraction(decile, 10) for decile in range(1, 10)]


def compute_daily_psi(
    payments: DataFrame,
    columns: Sequence[str] = NUMERIC_COLUMNS,
    baseline_days: int = 7,
) -> DataFrame:
    """Compute the population stability index (``psi``) per feature for each UTC date after the baseline.

    The baseline is the first ``baseline_days`` dates. Its distinct deciles are the bin edges, with a separate bin
    for nulls. Each bin gets a pseudocount of 0.5 so that empty bins have a non-zero proportion. ``payments`` must
    be a materialized table with non-null timestamps; its rows are only counted, never sorted. The output also
    includes each date's ``total_transactions`` and ``null_count``.
    """
    dated_df = payments.withColumn("date", utc_date())
    baseline_dates = (
        dated_df.select("date").distinct().orderBy("date").limit(baseline_days)
    )
    is_after_baseline = unix_date("date") > lit(
        baseline_dates.agg(F.max(unix_date("date"))).first()[0]
    )
    deciles = exact_quantiles(
        dated_df.filter(~is_after_baseline), columns, _DECILES
    ).values()
    bin_edges = [sorted(set(quantiles.values) - {None}) for quantiles in deciles]

    # Bin 0 holds nulls. Features with fewer edges are padded with infinity, which no value exceeds.
    padded_edges = literal(
        [edges + [float("inf")] * (len(_DECILES) - len(edges)) for edges in bin_edges]
    )
    edges_exceeded_sql = " + ".join(
        f"int(value > cuts[{i}])" for i in range(len(_DECILES))
    )
    bin_counts = array(
        *(count_if(col("bin") == bin_index) for bin_index in range(len(_DECILES) + 2))
    )
    counts_df = materialize(
        unpivot_columns(
            dated_df, columns, when(is_after_baseline, col("date")).alias("date")
        )
        .withColumn("cuts", padded_edges[col("slot")])
        .withColumn("bin", expr(f"coalesce(1 + {edges_exceeded_sql}, 0)"))
        .groupBy("date", "slot")
        .agg(count("*").alias("total_transactions"), bin_counts.alias("counts"))
    )

    def psi_term(actual: Column, expected: Column) -> Column:
        return (actual - expected) * log(actual / expected)

    num_bins = literal([len(edges) + 2 for edges in bin_edges])[col("slot")]
    proportions = transform(
        F.slice("counts", 1, num_bins),
        lambda n: (n + 0.5) / (col("total_transactions") + num_bins / 2),
    )
    baseline_df = counts_df.filter(col("date").isNull()).select(
        "slot", proportions.alias("expected")
    )
    psi = aggregate(
        zip_with(proportions, "expected", psi_term),
        lit(0.0),
        lambda acc, term: acc + term,
    )
    psi_df = (
        counts_df.filter(col("date").isNotNull())
        .join(baseline_df, "slot")
        .withColumn("psi", psi)
    )
    daily_df = map_slots_to_names(psi_df, columns, "feature", how="inner")
    return daily_df.select(
        "date",
        "feature",
        "total_transactions",
        col("counts")[0].alias("null_count"),
        "psi",
    )
