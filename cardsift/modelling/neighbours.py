"""A k-nearest-neighbour self-join that uses the same algorithm at every data size.

Points are partitioned into Voronoi cells around centroids. Each point searches its own cell first, and then probes
only cells that can still hold a closer point (Lu, Shen, Chen and Ooi, 2012). Skewed cells are split into tiles of
bounded size. A task returns at most k pairs per point, never all pairs, and excess duplicates skip the search.

In 28 or more dimensions few cells can be pruned, so the exact search stays close to quadratic. A ``tolerance``
lets the search stop at the nearest cells, once an audit of sampled points shows that the error is small enough.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    expr,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from cardsift.functions.draws import random_below, random_fraction
from cardsift.functions.numbers import literal
from cardsift.modelling.arrays import to_lists, to_matrix
from cardsift.modelling.geometry import (
    PAIR_SCHEMA,
    Cells,
    Points,
    select_cells_to_probe,
    closest_pairs,
    find_nearest_centroids,
)
from cardsift.session import TILE_POINTS, broadcast_value
from cardsift.sources.scratch import materialize
from cardsift.sources.tables import create_small_dataframe

# The centroids are broadcast, so their number is capped (17 MB at 33 dimensions).
_FEWEST_CELLS, _MOST_CELLS = 4, 65_536
# An approximate search starts with this many cells' worth of candidates, and doubles that as needed.
_INITIAL_PROBE_CELLS = 8
# The probability that an audit accepts a result that exceeds the tolerance.
_AUDIT_FAILURE_PROBABILITY = 1e-6
# The minimum number of pairs that justifies a task, and the maximum that one task should compare.
_FEWEST_PAIRS, _MOST_PAIRS = 1 << 24, 1 << 32


def find_nearest_neighbours(
    points: DataFrame, k: int = 5, tolerance: float = 0.0
) -> DataFrame:
    """Return ``id``, ``rank``, ``neighbour_id`` and Euclidean ``distance`` for each point's k nearest neighbours.

    Ties are broken by lower id. Every point gets k neighbours, or all other points if there are fewer.

    Args:
        points: A materialised DataFrame with a unique ``id`` and a ``features`` array of finite numbers.
        k: The number of neighbours.
        tolerance: The fraction by which the sum of all distances may exceed that of the true neighbours.
            With 0 the search is exact.
    """
    points = points.select("id", "features")
    candidates = materialize(_limit_duplicate_points(points, k + 1))
    if not (count := candidates.count()):
        return _rank_top_k(
            create_small_dataframe(points.sparkSession, [], PAIR_SCHEMA), k
        )
    index = _CellIndex.build(candidates.drop("copy"), count, k, tolerance)
    pairs = index.close_pairs(tolerance) if tolerance else index.closest_pairs()
    if count < points.count():
        first_copies = candidates.filter(col("copy") <= k).select(
            "features", col("id").alias("neighbour_id")
        )
        duplicate_pairs = points.join(candidates, "id", "left_anti").join(
            first_copies, "features"
        )
        pairs = pairs.unionByName(
            duplicate_pairs.select("id", "neighbour_id", lit(0.0).alias("distance"))
        )
    return _rank_top_k(pairs, k)


def _rank_top_k(pairs: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("id").orderBy("distance", "neighbour_id")
    )
    return pairs.select("id", rank.alias("rank"), "neighbour_id", "distance").filter(
        col("rank") <= k
    )


def _limit_duplicate_points(points: DataFrame, count: int) -> DataFrame:
    """Keep the ``count`` lowest ids per feature vector. Only the k + 1 lowest can ever be a neighbour.

    Spark applies this limit within each task before the shuffle, so even a very large group of duplicates is cheap.
    """
    duplicate_rank = row_number().over(Window.partitionBy("features").orderBy("id"))
    return points.withColumn("copy", duplicate_rank).filter(col("copy") <= count)


def _assign_cells(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add ``cell``, the index of the nearest centroid, and ``reach``, the distance to that centroid."""
    broadcast_centroids = broadcast_value(points.sparkSession, centroids)

    @arrow_udf("cell int, reach double")
    def assign_cell(features: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            find_nearest_centroids(to_matrix(features), broadcast_centroids.value),
            ["cell", "reach"],
        )

    return points.withColumn("place", assign_cell("features")).select(
        "id", "features", "place.*"
    )


@dataclass(frozen=True)
class _CellIndex:
    """An index that stores each point with the cell of its nearest centroid."""

    points: DataFrame
    k: int
    cells: Broadcast[Cells]
    sizes: np.ndarray

    @classmethod
    def build(
        cls, points: DataFrame, count: int, k: int, tolerance: float
    ) -> _CellIndex:
        spark = points.sparkSession
        # An exact search probes most cells for each point, so cells should be about as large as a tile.
        cell_size = max(
            math.isqrt(count), 1 if tolerance else TILE_POINTS.of(spark) // 2
        )
        num_cells = min(max(math.ceil(count / cell_size), _FEWEST_CELLS), _MOST_CELLS)
        sample_key = random_fraction("id", "centres")
        centroids = (
            points.filter(sample_key < (2 * num_cells + 100) / count)
            .orderBy(sample_key)
            .limit(num_cells)
            .toArrow()["features"]
        )
        if tolerance:
            # One k-means iteration balances the cells. Casting to float masks differences from summation order.
            means = ", ".join(
                f"float(avg(features[{axis}]))" for axis in range(len(centroids[0]))
            )
            centroids = (
                _assign_cells(points, to_matrix(centroids))
                .groupBy("cell")
                .agg(expr(f"array({means})"))
                .toArrow()[1]
            )
        centroids = np.unique(np.nan_to_num(to_matrix(centroids)).astype(float), axis=0)

        assigned_points = materialize(_assign_cells(points, centroids))
        cells = Cells(
            centroids, np.zeros(len(centroids), np.int64), np.zeros(len(centroids))
        )
        for cell, size, radius in (
            assigned_points.groupBy("cell").agg(F.count("*"), F.max("reach")).collect()
        ):
            cells.sizes[cell], cells.reaches[cell] = size, radius
        return cls(
            assigned_points.drop("reach"), k, broadcast_value(spark, cells), cells.sizes
        )

    def closest_pairs(self) -> DataFrame:
        own_cell_pairs = self._search_at_home()
        return own_cell_pairs.unionByName(
            self._wave(self._seekers(own_cell_pairs), (1, math.inf))
        )

    def close_pairs(self, tolerance: float) -> DataFrame:
        """Probe increasingly distant cells in rounds, until none is left or the result passes an audit."""
        pairs = self._search_at_home()
        depth_range = (1, self.k + 1 + _INITIAL_PROBE_CELLS * self.sizes.mean())
        while True:
            pairs = self._keep_best(
                pairs, self._wave(self._seekers(pairs), depth_range)
            )
            if depth_range[1] >= self.sizes.sum():
                return pairs
            pairs, passed = self._audit(pairs, tolerance, f"audit at {depth_range[1]}")
            if passed:
                return pairs
            depth_range = (depth_range[1], 2 * depth_range[1])

    def _audit(
        self, pairs: DataFrame, tolerance: float, salt: str
    ) -> tuple[DataFrame, bool]:
        """Search a sample exactly, and return the refined pairs and whether the total error is within tolerance.

        Points are sampled with probability proportional to their summed distances, so the largest contributors are
        always included. With inverse probability weighting, no sampled point adds more than ``max_contribution`` to
        the estimate, so a Chernoff bound holds for any distribution of distances.
        """
        total_distance = pairs.agg(F.sum("distance")).first()[0]
        if not total_distance:
            return pairs, True
        max_error = total_distance * tolerance / (1 + tolerance)
        log_inv_failure_prob = math.log(1 / _AUDIT_FAILURE_PROBABILITY)
        max_contribution = max_error / (8 * log_inv_failure_prob)
        queries = self._seekers(pairs).withColumn(
            "chance", least(col("summed") / max_contribution, lit(1.0))
        )
        sample = materialize(
            queries.filter(random_fraction("id", salt) < col("chance"))
        )
        refined_pairs = self._keep_best(pairs, self._wave(sample, (1, math.inf)))

        refined_sums = refined_pairs.groupBy("id").agg(F.sum("distance").alias("least"))
        weighted_error = F.sum((col("summed") - col("least")) / col("chance"))
        estimated_error = (
            sample.join(refined_sums, "id").agg(weighted_error).first()[0] or 0.0
        )
        return refined_pairs, estimated_error <= max_error - math.sqrt(
            2 * log_inv_failure_prob * max_error * max_contribution
        )

    def _keep_best(self, pairs: DataFrame, new_pairs: DataFrame) -> DataFrame:
        return materialize(
            _rank_top_k(
                pairs.unionByName(new_pairs).repartition("id").distinct(), self.k
            ).drop("rank")
        )

    def _seekers(self, pairs: DataFrame) -> DataFrame:
        """Return the query points with their current ``summed`` neighbour distances and search ``radius``."""
        radius = when(F.count("*") == self.k, F.max("distance")).alias("radius")
        distance_stats = pairs.groupBy("id").agg(
            radius, F.sum("distance").alias("summed")
        )
        return self.points.join(distance_stats, "id", "left").fillna(
            math.inf, ["radius"]
        )

    def _search_at_home(self) -> DataFrame:
        return materialize(
            _rank_top_k(self._search(self.points, self.sizes), self.k).drop("rank")
        )

    def _wave(self, queries: DataFrame, depth_range: tuple[float, float]) -> DataFrame:
        """Return each query's nearest pairs from the cells whose probe depth is in ``depth_range``."""
        cells = self.cells

        @arrow_udf("array<int>")
        def select_cells(
            features: pa.Array, own_cells: pa.Array, radii: pa.Array
        ) -> pa.Array:
            vectors = to_matrix(features)
            return to_lists(
                *select_cells_to_probe(
                    vectors,
                    own_cells.to_numpy(),
                    radii.to_numpy(),
                    cells.value,
                    depth_range,
                )
            )

        probe_lists = materialize(
            queries.select(
                "id",
                "features",
                select_cells("features", "cell", "radius").alias("cell"),
            )
        )
        probes = probe_lists.withColumn("cell", explode("cell"))
        probe_counts = np.zeros_like(self.sizes)
        for cell, count in probes.groupBy("cell").count().collect():
            probe_counts[cell] = count
        return self._search(probes, probe_counts)

    def _search(self, probes: DataFrame, probe_counts: np.ndarray) -> DataFrame:
        """Search each probed cell, salting queries by ``lane`` and candidates by ``shard`` to bound the tile size."""
        k, spark = self.k, probes.sparkSession
        tile_points = TILE_POINTS.of(spark)
        min_tasks = 4 * spark.sparkContext.defaultParallelism
        # Size the partitions explicitly, because a tile's cost depends on its pair count rather than its bytes.
        pair_counts = probe_counts * self.sizes.astype(float)
        shard_counts = self.sizes // tile_points + 1
        pairs_per_task = min(
            max(pair_counts.sum() / min_tasks, _FEWEST_PAIRS), _MOST_PAIRS
        )
        lane_counts = (
            np.maximum(
                probe_counts // tile_points,
                pair_counts / shard_counts // pairs_per_task,
            ).astype(np.int64)
            + 1
        )
        num_lanes, num_shards = (
            literal(counts.tolist())[col("cell")]
            for counts in (lane_counts, shard_counts)
        )
        num_partitions = (
            int(
                max(
                    pair_counts.sum() // pairs_per_task,
                    probe_counts.sum() // tile_points,
                )
            )
            + 1
        )

        def search_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
            if not queries.num_rows or not candidates.num_rows:
                return pa.table({})
            return pa.Table.from_batches(
                closest_pairs(Points.of(queries), Points.of(candidates), k)
            )

        tile_keys = ["cell", "lane", "shard"]
        queries = probes.withColumn("lane", _random_salt(num_lanes)).withColumn(
            "shard", _explode_salts(num_shards)
        )
        indexed_points = self.points.toDF(*self.points.columns)
        candidates = indexed_points.withColumn(
            "shard", _random_salt(num_shards)
        ).withColumn("lane", _explode_salts(num_lanes))
        queries, candidates = (
            side.repartition(num_partitions, *tile_keys).groupBy(*tile_keys)
            for side in (queries, candidates)
        )
        return queries.cogroup(candidates).applyInArrow(search_tile, PAIR_SCHEMA)


def _random_salt(num_salts: Column) -> Column:
    return random_below(num_salts, "id", "tile")


def _explode_salts(num_salts: Column) -> Column:
    return explode(sequence(lit(0), num_salts - 1))
