"""Train/test split predicates.

Each predicate is a row-level filter that is computed once. Applying it requires no shuffle or join.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, shiftright, unix_micros, when

from cardsift.functions.draws import SEED, random_long
from cardsift.operators.ordering import with_row_index

TEST_FRACTION = Fraction(1, 4)

# The test threshold is resolved 12 bits at a time, so a scan returns at most 4096 counts per label.
_BUCKET_BIT_SHIFTS = (52, 40, 28, 16, 4, 0)
# Rows are counted in periods of 2**34 microseconds, nearly five hours, so a scan returns 1,836 counts per year.
_PERIOD_BITS = 34


def split_name(is_test: Column) -> Column:
    """Map the test predicate to the string ``train`` or ``test``."""
    return when(is_test, "test").otherwise("train")


def build_stratified_test_filter(
    df: DataFrame, test_fraction: Fraction = TEST_FRACTION, seed: int = SEED
) -> Column:
    """Return a predicate that selects exactly ceil(test_fraction * n) rows, stratified by label.

    Each row gets a pseudo-random value derived only from its unique ``id``, and the rows with the lowest values
    per ``label`` form the test set. The threshold is found by radix selection rather than sorting: a few scans of
    those two columns narrow it down, most significant bits first.
    """
    random_value = random_long("id", "split", seed)
    bucket_counts = _count_draws_by_bucket(df, random_value, _BUCKET_BIT_SHIFTS[0])
    quotas = allocate_class_quotas(
        {label: sum(counts.values()) for label, counts in bucket_counts.items()},
        test_fraction,
    )
    is_test = lit(False)
    for shift, next_shift in zip(
        _BUCKET_BIT_SHIFTS, (*_BUCKET_BIT_SHIFTS[1:], None), strict=True
    ):
        leading_bits = shiftright(random_value, shift)
        is_unresolved, remaining_quotas = lit(False), {}
        for label, quota in quotas.items():
            bucket, rank_in_bucket = _find_bucket_for_rank(quota, bucket_counts[label])
            if rank_in_bucket == bucket_counts[label][bucket]:
                is_test |= (col("label") == label) & (leading_bits <= bucket)
            else:
                is_unresolved |= (col("label") == label) & (leading_bits == bucket)
                remaining_quotas[label] = rank_in_bucket
        if not remaining_quotas:
            return is_test
        if next_shift is not None:
            quotas, bucket_counts = remaining_quotas, _count_draws_by_bucket(
                df.filter(is_unresolved), random_value, next_shift
            )
    raise ValueError("Rows cannot be split exactly while some of them share an id.")


def allocate_class_quotas(
    class_sizes: Mapping[int, int], test_fraction: Fraction
) -> dict[int, int]:
    """Allocate test rows per label by largest remainder, omitting zero quotas. Ties go to the lower label."""
    total = sum(class_sizes.values())
    test_size = math.ceil(test_fraction * total)
    quotas = {label: test_size * size // total for label, size in class_sizes.items()}
    by_remainder = sorted(
        class_sizes,
        key=lambda label: (-(test_size * class_sizes[label] % total), label),
    )
    for label in by_remainder[: test_size - sum(quotas.values())]:
        quotas[label] += 1
    return {label: quota for label, quota in quotas.items() if quota}


def build_temporal_test_filter(
    df: DataFrame, timestamp_col: str, test_fraction: Fraction = TEST_FRACTION
) -> Column:
    """Return a predicate that selects the last ceil(test_fraction * n) rows by ``timestamp_col``, then ``id``.

    Per-period counts locate the period that contains the cutoff, so only that period's rows are sorted.
    """
    ts_micros = unix_micros(timestamp_col)
    period = coalesce(shiftright(ts_micros, _PERIOD_BITS), lit(-(2**62)))
    counts = dict(df.groupBy(period).count().collect())
    total = sum(counts.values())
    test_size = math.ceil(test_fraction * total)
    if not 0 < test_size <= total:
        return lit(False)
    cutoff_period, rank = _find_bucket_for_rank(total - test_size + 1, counts)
    indexed_df = with_row_index(
        df.filter(period == cutoff_period).select(ts_micros.alias("at"), "id"),
        ["at", "id"],
    )
    (cutoff,) = indexed_df.filter(col("position") == rank - 1).collect()
    return (ts_micros > cutoff.at) | (
        (ts_micros == cutoff.at) & (col("id") >= cutoff.id)
    )


def _count_draws_by_bucket(
    df: DataFrame, random_value: Column, shift: int
) -> dict[int, dict[int, int]]:
    bucket_counts: dict[int, dict[int, int]] = defaultdict(dict)
    for label, bucket, count in (
        df.groupBy("label", shiftright(random_value, shift)).count().collect()
    ):
        bucket_counts[label][bucket] = count
    return bucket_counts


def _find_bucket_for_rank(rank: int, counts: Mapping[int, int]) -> tuple[int, int]:
    """Return the bucket that contains a 1-based ascending rank, and the rank within that bucket."""
    for bucket in sorted(counts):
        if rank <= counts[bucket]:
            return bucket, rank
        rank -= counts[bucket]
    raise ValueError("The rows changed between two scans; split a stored table.")
