"""Distributed connected components for graphs too large for one machine, including those with a giant component."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from cardsift.sources.scratch import materialize

LINK_SCHEMA = "node long, root long"


def build_star_links(
    nodes: np.ndarray, edges: Iterable[tuple[np.ndarray, np.ndarray]]
) -> pa.RecordBatch:
    """Link each non-root node to the smallest node in its component using union-find.

    ``nodes`` must be sorted in ascending order, and ``edges`` holds indices into ``nodes``.
    """
    roots = np.arange(len(nodes))
    for left, right in edges:
        while (roots_differ := roots[left] != roots[right]).any():
            left = roots[left[roots_differ]]
            right = roots[right[roots_differ]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "root": nodes[roots[has_parent]]}
    )


def connected_components(
    links_df: DataFrame, links_per_partition: int = 1_000_000
) -> DataFrame:
    """Map each node to the smallest node in its component, given links from a ``node`` to a smaller ``root``.

    The smallest node itself has no output row. Each iteration redirects every link to its root's smallest root
    (pointer jumping), halving path lengths, then contracts each partition of about ``links_per_partition`` links.
    Links are partitioned by node rather than root to avoid skew from a giant component. Each iteration is
    materialized to truncate the lineage.
    """
    links_df = materialize(links_df)
    n_partitions = max(
        links_df.count() // links_per_partition + 1,
        links_df.sparkSession.sparkContext.defaultParallelism,
    )
    while True:
        endpoints_df = links_df.unionByName(
            links_df.select(col("root").alias("node")), allowMissingColumns=True
        )
        degrees_df = endpoints_df.groupBy("node").agg(
            F.min("root").alias("higher"), count("*").alias("degree")
        )
        unconverged_df = materialize(
            degrees_df.filter(col("higher").isNotNull() & (col("degree") > 1))
        )
        if unconverged_df.isEmpty():
            return links_df
        relinked_df = links_df.join(
            unconverged_df.select(col("node").alias("root"), "higher"), "root", "left"
        )
        relinked_df = relinked_df.select(
            "node", coalesce("higher", "root").alias("root")
        )
        links_df = materialize(
            relinked_df.repartition(n_partitions, "node").mapInArrow(
                _contract, LINK_SCHEMA
            )
        )


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edge_arrays := [np.stack([batch["node"], batch["root"]]) for batch in batches]:
        nodes, node_indices = np.unique(np.hstack(edge_arrays), return_inverse=True)
        yield build_star_links(nodes, [node_indices.reshape(2, -1)])
