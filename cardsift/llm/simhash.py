"""Near-duplicate detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Fingerprints are deduplicated before comparison. The 64 bits are split into ``radius + 2`` bands. Two fingerprints
within the Hamming radius match exactly on at least two bands, so each pair of bands is used as a bucket key.
Comparisons within a bucket are bit-sliced, and each task emits only enough links to connect the matches it found,
so connectivity is fully preserved.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from cardsift.llm.bit_slices import close_pairs
from cardsift.llm.blocks import TextBlock, annotate, temp_column_name
from cardsift.llm.components import LINK_SCHEMA, connected_components, build_star_links
from cardsift.llm.ragged import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from cardsift.operators.joins import join_lookup
from cardsift.sources.scratch import materialize

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


@dataclass(frozen=True)
class SimHash:
    """Near-duplicate detector over word shingles. Text is split on ASCII whitespace and A-Z is lowercased.

    A text with fewer than ``shingle_words`` words forms a single shingle. A null text, or one without words, gets
    fingerprint zero and is linked like any other.

    Attributes:
        shingle_words: Number of words per shingle. Repeated shingles count once per occurrence.
        radius: Maximum Hamming distance between linked fingerprints.
        seed: Seed for the XXH64 shingle hashes.
        tile_size: Approximate maximum number of fingerprints a task compares at once. Does not affect the result.
    """

    shingle_words: int = 3
    radius: int = 3
    seed: int = 42
    tile_size: int = 16_384

    def with_fingerprint(self, df: DataFrame, column: str = "text") -> DataFrame:
        """Add a ``fingerprint`` long column in which a bit is set if more than half of the shingle hashes set it."""
        shingle_words = self.shingle_words
        seed = self.seed
        return annotate(
            df,
            column,
            "fingerprint long",
            lambda block: [compute_fingerprints(block, shingle_words, seed)],
        )

    def groups(self, df: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (smallest id in its connected component).

        Duplicate rows are preserved. Null ids are ignored, so ``component_id`` is null only if all of a group's ids are.
        """
        fingerprints_df = materialize(
            self.with_fingerprint(df).select("doc_id", "fingerprint")
        )
        components_df = materialize(self._linked_classes(fingerprints_df, "doc_id"))
        min_ids_df = components_df.groupBy("root").agg(
            F.min("doc_id").alias("component_id")
        )
        labels_df = join_lookup(components_df, min_ids_df, "root").select(
            "fingerprint", "component_id"
        )
        return join_lookup(fingerprints_df, labels_df, "fingerprint").select(
            "doc_id", "fingerprint", "component_id"
        )

    def deduplicate(self, df: DataFrame) -> DataFrame:
        """Keep exactly one unchanged row per near-duplicate group: the one with the smallest ``doc_id``, nulls last.

        Ties are broken by a hash of all column values, so the result does not depend on row order.
        """
        # Nullable fields match the materialized key's schema, so the join needs no cast and reuses the text shuffle.
        key_col = temp_column_name()
        id_type = df.schema["doc_id"].dataType.simpleString()
        digest = xxhash64("text", struct("*").dropFields("text").cast("string"))
        row_key = struct(col("doc_id").isNull(), "doc_id", digest)
        keyed_df = df.withColumn(
            key_col,
            row_key.cast(f"struct<unnamed: boolean, doc_id: {id_type}, digest: long>"),
        )
        components_df = self._linked_classes(self.with_fingerprint(keyed_df), key_col)
        min_keys_df = (
            components_df.groupBy("root")
            .agg(F.min(key_col).alias(key_col))
            .select(key_col)
        )
        return (
            keyed_df.dropDuplicates([key_col])
            .join(min_keys_df, key_col, "left_semi")
            .drop(key_col)
        )

    def links(self, fingerprints_df: DataFrame) -> DataFrame:
        """Return links that give the same connected components as linking every pair within the radius.

        Expects a materialized table of distinct ``fingerprint`` values. Buckets are hashed into cells. To handle
        skew, oversized cells are split into slices, and each pair of slices forms one tile.
        """
        masks = self._bucket_masks()
        num_cells = fingerprints_df.count() * len(masks) * 8 // self.tile_size + 1
        bucket_keys = [
            xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks
        ]
        bucketed_df = fingerprints_df.select(
            "fingerprint", explode(array(*bucket_keys)).alias("bucket")
        )
        bucketed_df = bucketed_df.withColumn("cell", pmod("bucket", lit(num_cells)))
        skewed_cells_df = (
            bucketed_df.groupBy("cell").count().filter(col("count") > self.tile_size)
        )

        num_slices = coalesce(ceil(2 * col("count") / self.tile_size), lit(1))
        tiles_df = (
            join_lookup(bucketed_df, skewed_cells_df, "cell", "left")
            .withColumn("own", pmod(xxhash64("fingerprint"), num_slices))
            .withColumn("other", explode(sequence(lit(0), num_slices - 1)))
            .filter((col("own") != col("other")) | (num_slices == 1))
            .select(
                "fingerprint",
                "bucket",
                "cell",
                sort_array(array("own", "other")).alias("slices"),
            )
        )
        radius = self.radius
        return tiles_df.groupBy("cell", "slices").applyInArrow(
            lambda tile: _find_tile_links(tile, radius), LINK_SCHEMA
        )

    def _linked_classes(self, fingerprints_df: DataFrame, id_col: str) -> DataFrame:
        """Return each distinct fingerprint with its minimum ``id_col`` and the ``root`` of its connected component."""
        distinct_df = materialize(
            fingerprints_df.groupBy("fingerprint").agg(F.min(id_col).alias(id_col))
        )
        roots_df = connected_components(self.links(distinct_df)).withColumnRenamed(
            "node", "fingerprint"
        )
        return distinct_df.join(roots_df, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )

    def _bucket_masks(self) -> list[int]:
        num_bands = self.radius + 2
        bands = [
            (1 << end) - (1 << start)
            for start, end in pairwise(
                64 * i // num_bands for i in range(num_bands + 1)
            )
        ]
        return (
            np.array(
                [first | second for first, second in combinations(bands, 2)], np.uint64
            )
            .view(np.int64)
            .tolist()
        )


def compute_fingerprints(block: TextBlock, shingle_words: int, seed: int) -> np.ndarray:
    """Compute the SimHash fingerprint of each text. Bit votes for long texts are accumulated in chunks."""
    chunks = block.stretches(
        lambda chunk: chunk.words().starts, overlap=shingle_words - 1
    )
    margins = sum(
        _compute_vote_margins(block.part(start, end), shingle_words, seed)
        for start, end in chunks
    )
    return np.packbits(margins > 0, bitorder="little").view("<i8")


def _compute_vote_margins(
    block: TextBlock, shingle_words: int, seed: int
) -> np.ndarray:
    """Return, per text and bit, the number of shingle hashes with the bit set minus the number with it unset."""
    words = block.words()
    word_counts = np.diff(words.offsets)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_words + 1, 1), 0
    )
    doc_indices = parent_indices(lengths_to_offsets(shingle_counts))
    lengths = np.minimum(word_counts, shingle_words)[doc_indices]
    tokens = words.values.take(
        concat_ranges(concat_ranges(words.offsets[:-1], shingle_counts), lengths)
    )
    shingles = pc.binary_join(
        to_list_array(tokens, lengths_to_offsets(lengths)), b" "
    ).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(seed)), "<u8", len(shingles)
    )
    # Building byte histograms first takes one eighth of the work of counting each bit.
    votes = [
        np.bincount(doc_indices << 8 | byte_values, minlength=len(block) << 8).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTE
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return 2 * np.hstack(votes) - shingle_counts[:, None]


def _find_tile_links(tile: pa.Table, radius: int) -> pa.Table:
    tile = tile.sort_by("bucket")
    fingerprints = tile["fingerprint"].to_numpy()
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    pairs = close_pairs(fingerprints, tile["bucket"].to_numpy(), radius)
    return pa.table(
        build_star_links(
            nodes, ((node_indices[left], node_indices[right]) for left, right in pairs)
        )
    )
