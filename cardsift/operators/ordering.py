"""Row indexes and running totals that avoid sending a large group to a single task.

Spark evaluates a window partition in a single task. These operators range-partition large groups, process
the partitions in parallel, and propagate only one total per partition as an offset.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from cardsift.functions.numbers import literal
from cardsift.operators.joins import null_safe_join
from cardsift.session import SKEWED_GROUP_ROWS, task_rows
from cardsift.sources.scratch import materialize

Order = Sequence[Column | str]

# monotonically_increasing_id stores the row number in this many low bits and the partition ID in the high bits.
_ROW_BITS = 33


def with_row_index(rows: DataFrame, order: Order) -> DataFrame:
    """Add ``position``, a zero-based global row index. ``order`` must have no ties."""
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = materialize(sorted_rows.withColumn("_tag", monotonically_increasing_id()))
    partition_id = shiftright("_tag", _ROW_BITS).cast("int")
    sizes = dict(tagged.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    position = literal(list(offsets))[partition_id] + col("_tag").bitwiseAND(
        2**_ROW_BITS - 1
    )
    return tagged.withColumn("position", position).drop("_tag")


def split_skewed_groups(
    rows: DataFrame, by: Sequence[str], most_rows: float = math.inf
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into regular groups and skewed groups too large for one task (None if there are none).

    This rescans ``rows``, so the input should be materialized. Callers whose tasks hold a whole group in
    memory can lower the group size limit with ``most_rows``.
    """
    row_count = rows.count()
    limit = min(task_rows(rows.sparkSession, row_count), most_rows)
    if row_count <= limit:
        return rows, None
    # At most row_count / limit groups can exceed the limit, which is one per task.
    skewed_counts = (
        rows.groupBy(*by)
        .agg(count("*").alias("_rows"))
        .filter(col("_rows") > limit)
        .toArrow()
    )
    if not skewed_counts.num_rows:
        return rows, None
    if sum(skewed_counts["_rows"].to_pylist()) == row_count:
        return rows.filter(lit(False)), rows
    skewed_keys = rows.sparkSession.createDataFrame(skewed_counts.drop_columns("_rows"))
    return null_safe_join(rows, skewed_keys, by, "left_anti"), null_safe_join(
        rows, skewed_keys, by, "left_semi"
    )


def with_running_totals(
    rows: DataFrame,
    by: Sequence[str],
    order: Order,
    totals: Mapping[str, str],
    *,
    largest_group: int | None = None,
) -> DataFrame:
    """Add running totals within each group, up to and including the current row.

    Args:
        rows: The input rows, ideally materialized.
        by: The grouping columns. If empty, the whole table is one group.
        order: The sort order within a group. Tied rows are summed in arbitrary order.
        totals: A mapping from each output column to the input column it sums.
        largest_group: An upper bound on group size, if known. Providing it skips counting the rows.
    """
    if largest_group is None and not by:
        largest_group = rows.count()
    if largest_group is not None:
        fits_one_task = largest_group <= SKEWED_GROUP_ROWS.of(rows.sparkSession)
        return (_running_totals_by_window if fits_one_task else sliced_totals)(
            rows, by, order, totals
        )
    regular, skewed = split_skewed_groups(rows, by)
    result = _running_totals_by_window(regular, by, order, totals)
    return (
        result
        if skewed is None
        else result.unionByName(sliced_totals(skewed, by, order, totals))
    )


def sliced_totals(
    rows: DataFrame, by: Sequence[str], order: Order, totals: Mapping[str, str]
) -> DataFrame:
    """Range-partitioned variant of ``with_running_totals`` for groups known to be large.

    Each partition of a group starts with an extra offset row holding the total of the preceding partitions.
    """
    partitioned = materialize(
        rows.repartitionByRange(*by, *order).withColumn("_slice", spark_partition_id())
    )
    measures = list(dict.fromkeys(totals.values()))
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*by, "_slice")
        .agg(*(F.sum(measure).alias(measure) for measure in measures))
        .withColumns(
            {measure: F.sum(measure).over(preceding_window) for measure in measures}
        )
        .withColumn("_opening", lit(True))
    )
    combined = partitioned.withColumn("_opening", lit(False)).unionByName(
        offsets, allowMissingColumns=True
    )
    summed = _running_totals_by_window(
        combined, [*by, "_slice"], [desc("_opening"), *order], totals
    )
    return summed.filter(~col("_opening")).drop("_slice", "_opening")


def _running_totals_by_window(
    rows: DataFrame, by: Sequence[str], order: Order, totals: Mapping[str, str]
) -> DataFrame:
    running_window = (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return rows.withColumns(
        {name: F.sum(measure).over(running_window) for name, measure in totals.items()}
    )
