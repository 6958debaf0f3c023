"""Approximate maximum inner product search using multi-index hashing and exact reranking.

Rows are hash-partitioned by id into shards, and queries into blocks, both of bounded size, so duplicate vectors are
spread across all tasks. Each task indexes one shard, searches it for one query block, and emits at most k rows per
query.

The search radius is adaptive. Each query expands its Hamming radius until it covers, with a margin, the maximum
angle at which a vector could outscore the current best results. Queries with close neighbours therefore need few
probes, while unclustered data gets the larger radius needed to maintain recall.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from cardsift.llm.multi_index import (
    CODE_BITS,
    MultiIndex,
    compute_binary_codes,
    learn_rotation,
)
from cardsift.llm.ragged import unpack_list_array
from cardsift.llm.sampling import bounded_sample
from cardsift.sources.scratch import materialize

_FEWEST_SHARDS, _FEWEST_BLOCKS = 4, 2

# Factory that takes a shard's vectors and returns a function mapping a query to candidate indices and scores.
_Searcher = Callable[
    [np.ndarray], Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
]


@dataclass(frozen=True)
class VectorIndex:
    """An inner product search index. Input and query DataFrames need ``vec_id`` and ``embedding`` columns.

    A row is dropped if its id is null, or its vector is null, all zeros or contains a null or non-finite value. Rows
    are deduplicated by id, keeping the lexicographically smallest vector. Shorter vectors are zero-padded.
    """

    vectors: DataFrame
    rotation: np.ndarray
    tile_bytes: int

    @classmethod
    def build(
        cls,
        df: DataFrame,
        sample_rows: int = 8192,
        seed: int = 42,
        tile_bytes: int = 32 << 20,
    ) -> VectorIndex:
        """Materialize the vectors and learn the rotation matrix.

        Args:
            df: The vectors to index.
            sample_rows: Maximum number of rows sampled to learn the rotation.
            seed: Random seed used to initialize the rotation.
            tile_bytes: Approximate maximum size, in bytes, of the vectors in a shard or query block.
        """
        vectors_df = materialize(_clean_vectors(df))
        dim = vectors_df.agg(F.max(size("embedding"))).first()[0] or 1
        sample = _to_embedding_matrix(
            bounded_sample(vectors_df, sample_rows, ["vec_id"]).toArrow(), dim
        )
        return cls(
            vectors_df,
            learn_rotation(sample / _l2_norms(sample)[:, None], seed),
            tile_bytes,
        )

    def search(self, queries_df: DataFrame, k: int, margin: float = 1.5) -> DataFrame:
        """Return each query's approximate top k as ``query_id``, ``rank``, ``vec_id`` and exact ``score``.

        Self-matches are excluded and ties are broken by ascending id. If fewer than k rows are available, all are
        returned, and an empty index returns none. ``margin`` is in standard deviations of the Hamming distance;
        increasing it improves recall at the cost of more probes.
        """
        # Each shard is a random subset of the rows, so it rarely holds more than shard_k of the global top k.
        expected = k / self._parts(self.vectors, _FEWEST_SHARDS)
        rotation = self.rotation
        shard_k = min(math.ceil(expected + 2 * math.sqrt(expected)), k)
        return self._best(
            queries_df,
            k,
            lambda shard: _HashedShard(shard, rotation, k, shard_k, margin).candidates,
        )

    def exact_search(self, queries_df: DataFrame, k: int) -> DataFrame:
        """Return each query's exact top k by brute force, in the same format as ``search``."""
        return self._best(
            queries_df,
            k,
            lambda shard: lambda query: (np.arange(len(shard)), _scores(shard, query)),
        )

    def recall(self, queries_df: DataFrame, k: int, margin: float = 1.5) -> float:
        """Return recall@k of ``search`` against ``exact_search``, or 1 if there are no true neighbours."""
        approx_df = self.search(queries_df, k, margin).select(
            "query_id", "vec_id", lit(1).alias("found")
        )
        joined_df = self.exact_search(queries_df, k).join(
            approx_df, ["query_id", "vec_id"], "left"
        )
        return joined_df.agg(
            coalesce(avg(coalesce("found", lit(0))), lit(1.0))
        ).first()[0]

    def _parts(self, vectors_df: DataFrame, min_partitions: int) -> int:
        return max(
            math.ceil(8 * len(self.rotation) * vectors_df.count() / self.tile_bytes),
            min_partitions,
        )

    def _best(
        self, queries_df: DataFrame, k: int, make_searcher: _Searcher
    ) -> DataFrame:
        queries_df = materialize(_clean_vectors(queries_df))
        dim = len(self.rotation)
        n_shards = self._parts(self.vectors, _FEWEST_SHARDS)
        n_blocks = self._parts(queries_df, _FEWEST_BLOCKS)

        def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
            if not block.num_rows or not shard.num_rows:
                return pa.table({})
            ids, vectors = _limit_duplicate_vectors(
                shard["vec_id"].to_numpy(), _to_embedding_matrix(shard, dim), k + 1
            )
            get_candidates = make_searcher(vectors)
            results = []
            for query_id, query in zip(
                block["vec_id"].to_numpy(),
                _to_embedding_matrix(block, dim),
                strict=True,
            ):
                candidates, scores = get_candidates(query)
                eligible = np.flatnonzero(
                    ~(scores < _kth_largest(scores, k + 1))
                    & (ids[candidates] != query_id)
                )
                top_k = eligible[
                    np.lexsort((ids[candidates[eligible]], -scores[eligible]))[:k]
                ]
                results.append(
                    (
                        np.full(len(top_k), query_id),
                        ids[candidates[top_k]],
                        scores[top_k],
                    )
                )
            return pa.table(
                [np.concatenate(column) for column in zip(*results)],
                ["query_id", "vec_id", "score"],
            )

        blocks_df = queries_df.withColumn(
            "block", _hash_partition_id(n_blocks)
        ).withColumn("shard", _explode_partition_ids(n_shards))
        shards_df = self.vectors.withColumn(
            "shard", _hash_partition_id(n_shards)
        ).withColumn("block", _explode_partition_ids(n_blocks))
        tiles = blocks_df.groupBy("block", "shard").cogroup(
            shards_df.groupBy("block", "shard")
        )
        pairs_df = tiles.applyInArrow(
            search_tile, "query_id long, vec_id long, score double"
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return pairs_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= k)


class _HashedShard:
    """Searches a shard for at least k candidates that very likely include its top ``shard_k``, besides a self-match."""

    def __init__(
        self,
        vectors: np.ndarray,
        rotation: np.ndarray,
        k: int,
        shard_k: int,
        margin: float,
    ) -> None:
        self._vectors = vectors
        self._rotation = rotation
        self._k = k
        self._share = shard_k
        self._margin = margin
        self._index = MultiIndex(compute_binary_codes(vectors, rotation))
        norms = _l2_norms(vectors)
        self._shortest = norms.min()
        self._longest = norms.max()

    def candidates(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        probe = self._index.widening_search(
            *compute_binary_codes(query, self._rotation)
        )
        query_norm = _l2_norms(query)
        indices = np.empty(0, np.int64)
        scores = np.empty(0)
        radius = 9
        while True:
            hits = probe(radius)
            indices = np.append(indices, hits)
            scores = np.append(scores, _scores(self._vectors.take(hits, axis=0), query))
            has_enough = len(indices) > self._k
            target_radius = (
                self._radius_to_beat(_kth_largest(scores, self._share + 1) / query_norm)
                if has_enough
                else CODE_BITS
            )
            if target_radius <= radius:
                return indices, scores
            radius = min(target_radius, radius + 7)

    def _radius_to_beat(self, projection: float) -> int:
        """Estimate the Hamming radius that covers vectors whose projection onto the query exceeds ``projection``.

        Each bit differs between two vectors' codes with a probability of about their angle divided by pi.
        """
        cosine = projection / (self._longest if projection > 0 else self._shortest)
        p_flip = math.acos(min(cosine, 1)) / math.pi if cosine > -1 else 1
        return min(
            round(
                CODE_BITS * p_flip
                + self._margin * math.sqrt(CODE_BITS * p_flip * (1 - p_flip))
            ),
            CODE_BITS,
        )


def _clean_vectors(df: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    valid_df = df.filter(
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    return valid_df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _to_embedding_matrix(table: pa.Table, dim: int) -> np.ndarray:
    """Return the embeddings as a float64 matrix, zero-padded or truncated to ``dim`` columns.

    Truncation does not affect scores, because no indexed vector has more than ``dim`` components.
    """
    values, offsets = unpack_list_array(table["embedding"].combine_chunks())
    sizes = np.diff(offsets)
    mask = np.arange(sizes.max(initial=dim)) < sizes[:, None]
    matrix = np.zeros(mask.shape)
    matrix[mask] = values
    return matrix[:, :dim]


def _limit_duplicate_vectors(
    ids: np.ndarray, vectors: np.ndarray, max_copies: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the ``max_copies`` lowest ids per distinct vector. Ties break by id, so the rest could never be returned."""
    _, groups = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
    )
    order = np.lexsort((ids, groups))
    keep_indices = order[
        np.arange(len(ids)) - np.searchsorted(groups[order], groups[order]) < max_copies
    ]
    return ids[keep_indices], vectors[keep_indices]


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.hypot.reduce(vectors, axis=-1, initial=0)


def _scores(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute the inner product of each vector with the query.

    Unlike a matrix product, this sums every row in the same order, so identical vectors get identical scores.
    """
    return np.einsum("ij,j->i", vectors, query)


def _kth_largest(scores: np.ndarray, k: int) -> float:
    return np.partition(scores, -k)[-k] if len(scores) >= k else -math.inf


def _hash_partition_id(n_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(n_partitions - 1)))
