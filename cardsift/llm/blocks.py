"""Process text with NumPy inside Spark tasks, in size-bounded blocks of complete texts."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardsift.llm.ragged import to_binary_array, unpack_binary_array, lengths_to_offsets

# A task's working memory is a multiple of this size. Longer texts need more unless they are processed in chunks.
BLOCK_BYTES = 2 << 20
ASCII_SPACE = b" \t\n\x0b\x0c\r"

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@dataclass(frozen=True)
class Words:
    """The words of a block: their bytes, their byte ranges in the block, and the offsets of each text's words."""

    values: pa.BinaryArray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class TextBlock:
    """A block of consecutive texts, also exposed as a flat UTF-8 byte array with per-text offsets."""

    def __init__(self, texts: pa.Array, stretch_bytes: int = BLOCK_BYTES) -> None:
        self.texts = texts
        self.stretch_bytes = stretch_bytes
        self.data, self.offsets = unpack_binary_array(texts)

    def __len__(self) -> int:
        return len(self.texts)

    def words(self, separators: bytes = ASCII_SPACE, *, lower: bool = True) -> Words:
        """Split the texts into non-empty words on the ASCII ``separators``. ``lower`` lowercases A-Z only."""
        raw = self.data.tobytes()
        in_word = np.frombuffer(
            raw.translate(bytes(byte not in separators for byte in range(256))), bool
        )
        is_boundary = np.ones(len(raw) + 1, bool)
        is_boundary[1:-1] = in_word[:-1] != in_word[1:]
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(in_word & is_boundary[:-1])
        ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
        word_bytes = np.frombuffer(
            raw.translate(bytes(range(256)).lower() if lower else None, separators),
            np.uint8,
        )
        values = to_binary_array(word_bytes, lengths_to_offsets(ends - starts))
        return Words(values, starts, ends, np.searchsorted(starts, self.offsets))

    def part(self, start: int, end: int) -> TextBlock:
        """Return a zero-copy slice with each text clipped to a byte range, extending ``end`` to a UTF-8 boundary."""
        while end < len(self.data) and (self.data[end] & 0xC0) == 0x80:
            end += 1
        return TextBlock(to_binary_array(self.data, self.offsets.clip(start, end)))

    def stretches(
        self, find_starts: Callable[[TextBlock], np.ndarray], overlap: int = 0
    ) -> Iterator[tuple[int, int]]:
        """Yield byte ranges covering the block. A single-text block is split into chunks of about ``stretch_bytes``.

        Args:
            find_starts: Returns the start offsets of units that must not be split, such as words. It may look
                one character ahead.
            overlap: Number of units shared with the previous chunk. Each chunk has at least one new unit.
        """
        start, window_bytes = 0, self.stretch_bytes
        while len(self) == 1 and start + window_bytes < len(self.data):
            # Drop the last start offset, which may be an artifact of truncation.
            starts = start + find_starts(self.part(start, start + window_bytes))[:-1]
            if len(starts) > overlap + 1:
                yield start, starts[-1]
                start = starts[-1 - overlap]
                window_bytes = self.stretch_bytes
            else:
                window_bytes *= 2
        yield start, len(self.data)

    def code_point_positions(
        self, text_indices: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Convert byte positions in the block to code point offsets within the texts at ``text_indices``."""
        continuations = np.flatnonzero((self.data & 0xC0) == 0x80)
        text_starts = self.offsets[text_indices]
        continuation_counts = np.searchsorted(
            continuations, positions
        ) - np.searchsorted(continuations, text_starts)
        return positions - text_starts - continuation_counts


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[TextBlock]:
    """Split a batch into blocks of at most ``block_bytes``. An oversized text gets its own block."""
    _, offsets = unpack_binary_array(texts)
    start = 0
    while start < len(texts):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + block_bytes, "right")) - 1,
            start + 1,
        )
        yield TextBlock(texts[start:end])
        start = end


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless the session already configures one.

    Spark defaults to 64 MB batches, and both the JVM and the Python worker hold several copies of each batch.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "3900k")


def annotate(
    df: DataFrame,
    column: str,
    schema: str,
    block_fn: Callable[[TextBlock], Sequence],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``block_fn`` to each text block.

    ``block_fn`` must return one array per column, with one value per text. No shuffle is required, and only the
    text column leaves the JVM.
    """
    set_default_arrow_batch_size(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))

    def annotate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block in iter_text_blocks(texts, block_bytes):
                columns = [
                    pa.array(values, field.type)
                    for values, field in zip(block_fn(block), fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)
            # Workers are reused across tasks, so their memory pools would otherwise retain their peak allocation.
            for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
                pool.release_unused()

    # Mark the UDF as nondeterministic so that Spark does not re-evaluate it for filters on its result.
    result_expr = arrow_udf(annotate_batches, result_type).asNondeterministic()(
        sanitize_text(column)
    )
    temp_col = temp_column_name()
    output_cols = {name: col(temp_col)[name] for name in result_type.names}
    return df.withColumn(temp_col, result_expr).withColumns(output_cols).drop(temp_col)


def temp_column_name() -> str:
    """Return a unique temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"
