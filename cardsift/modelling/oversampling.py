"""Synthetic minority oversampling (SMOTE; Chawla, Bowyer, Hall and Kegelmeyer, 2002)."""

from __future__ import annotations

import math
import warnings

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, explode, expr, lit, sequence, size

from cardsift.functions.draws import SEED, random_below, random_fraction
from cardsift.functions.labels import FRAUD, LEGITIMATE
from cardsift.modelling.neighbours import find_nearest_neighbours
from cardsift.operators.ordering import with_row_index
from cardsift.sources.scratch import materialize
from cardsift.sources.tables import create_small_dataframe

SYNTHETIC_SCHEMA = (
    "label int, features array<double>, base_id long, neighbour_id long, step double"
)

_ROWS_PER_TASK = 500_000
# If segments average more steps than this, each is split into several buckets to spread it across tasks.
_STEPS_PER_BUCKET = 64


def generate_smote_samples(
    df: DataFrame, k: int = 5, seed: int = SEED, tolerance: float = 0.0
) -> DataFrame:
    """Generate the synthetic rows needed to balance the two classes.

    Each sample is interpolated at a random fraction ``step`` between a minority-class row and one of its k nearest
    neighbours. Samples are numbered first and then assigned a random pair, so the work is spread evenly even when
    a handful of frauds has to balance billions of payments. With k or fewer minority-class rows there
    are too few neighbours, so the function warns and returns no rows.

    Each pair is materialised with its steps, so scanning the result needs no join or shuffle.

    Args:
        df: Rows with a unique ``id``, a 0/1 ``label`` and a ``features`` array; scanned three times.
        k: The number of neighbours to choose from.
        seed: The seed for all random sampling.
        tolerance: Above 0, allows an approximate neighbour search; see ``find_nearest_neighbours``.
    """
    spark = df.sparkSession
    class_counts = {FRAUD: 0, LEGITIMATE: 0} | dict(
        df.groupBy("label").count().collect()
    )
    minority, majority = sorted(class_counts, key=class_counts.get)
    num_samples = class_counts[majority] - class_counts[minority]
    if num_samples and class_counts[minority] <= k:
        warnings.warn(
            f"Too few rows to oversample: label {minority} has {class_counts[minority]}, and more than {k} are needed.",
            stacklevel=2,
        )
    if not num_samples or class_counts[minority] <= k:
        return create_small_dataframe(spark, [], SYNTHETIC_SCHEMA)

    segments = _build_neighbour_pairs(
        df.filter(col("label") == minority).select("id", "features"), k, tolerance
    )
    buckets = materialize(
        _with_interpolation_steps(
            segments, class_counts[minority] * k, num_samples, seed
        )
    )
    # Build one expression per dimension, because Spark has no codegen for higher-order array functions.
    (num_features,) = buckets.select(size("base")).first()
    feature_exprs = (
        f"base[{axis}] + step * (neighbour[{axis}] - base[{axis}])"
        for axis in range(num_features)
    )
    interpolated = expr(f"array({', '.join(feature_exprs)})")
    return buckets.withColumn("step", explode("steps")).select(
        lit(minority).alias("label"),
        interpolated.alias("features"),
        "base_id",
        "neighbour_id",
        "step",
    )


def _with_interpolation_steps(
    segments: DataFrame, num_segments: int, num_steps: int, seed: int
) -> DataFrame:
    """Assign ``num_steps`` random interpolation steps to random segments, collected per bucket as ``steps``."""
    spark = segments.sparkSession
    num_partitions = max(
        num_steps // _ROWS_PER_TASK, spark.sparkContext.defaultParallelism
    )
    num_buckets = math.ceil(num_steps / num_segments / _STEPS_PER_BUCKET)
    join_keys = ["segment", "lot"]
    samples = spark.range(0, num_steps, numPartitions=num_partitions).select(
        random_below(num_segments, "id", "segment", seed).alias("segment"),
        (col("id") % num_buckets).cast("int").alias("lot"),
        random_fraction("id", "step", seed).alias("step"),
    )
    steps = (
        samples.repartition(num_partitions, *join_keys)
        .groupBy(join_keys)
        .agg(collect_list("step").alias("steps"))
    )
    buckets = segments.withColumn(
        "lot", explode(sequence(lit(0), lit(num_buckets - 1)))
    )
    return (
        buckets.repartition(num_partitions, *join_keys)
        .join(steps, join_keys)
        .drop(*join_keys)
    )


def _build_neighbour_pairs(
    minority_rows: DataFrame, k: int, tolerance: float
) -> DataFrame:
    """Return every (row, neighbour) pair with both vectors and a consecutive, zero-based ``segment`` index."""
    indexed = with_row_index(minority_rows, ["id"])
    bases = indexed.withColumnsRenamed({"id": "base_id", "features": "base"})
    neighbours = indexed.select(
        col("id").alias("neighbour_id"), col("features").alias("neighbour")
    )
    pairs = find_nearest_neighbours(indexed, k, tolerance).withColumnRenamed(
        "id", "base_id"
    )
    segment = (col("position") * k + col("rank") - 1).alias("segment")
    joined = pairs.join(bases, "base_id").join(neighbours, "neighbour_id")
    return joined.select(segment, "base_id", "neighbour_id", "base", "neighbour")
