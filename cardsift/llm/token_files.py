"""Token ids packed into fixed-length sequences and stored as Arrow IPC stream files that a trainer can memory-map.

A dataset is a directory of shards plus a Parquet ``manifest`` with one row per shard. Each row of a shard is one
sequence:

* ``input_ids``: a fixed-size list of 16-bit token ids, or 32-bit ids for a larger vocabulary.
* ``attention_mask``: a fixed-size list of booleans, false only for the padding in a shard's last sequence.
* ``doc_ids``, ``doc_ends``: the documents that end in this sequence, and their exclusive end offsets.

Documents can span sequence boundaries. The manifest stores the byte offset of every record batch, so any sequence
can be read with a single seek. Each task attempt writes its own file, and the manifest lists only the attempts that
Spark commits, so executor loss and speculative execution cannot corrupt the dataset.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id, xxhash64

from cardsift.llm.blocks import iter_text_blocks, sanitize_text
from cardsift.llm.library_tokenizer import LibraryTokenizer
from cardsift.llm.ragged import (
    to_binary_array,
    to_list_array,
    unpack_list_array,
    parent_indices,
)
from cardsift.operators.ordering import with_running_totals
from cardsift.session import broadcast_value
from cardsift.sources.files import OwnedFolder, HadoopPath
from cardsift.sources.parquet import write_folder

_MANIFEST_SCHEMA = "shard long, file string, n_tokens long, n_sequences long, batch_sequences long, batch_offsets array<long>"


@dataclass(frozen=True)
class PackingSettings:
    """The end-of-document token id (also used for padding), tokens per sequence, and sequences per record batch."""

    end_id: int
    sequence_length: int = 2048
    batch_sequences: int = 256


@dataclass(frozen=True)
class _TokenChunk:
    """A slice of the token stream, with the documents that end in it and their exclusive end offsets."""

    ids: np.ndarray
    doc_ids: pa.Array
    ends: np.ndarray

    def followed_by(self, other: _TokenChunk) -> _TokenChunk:
        ends = np.concatenate([self.ends, other.ends + len(self.ids)])
        return _TokenChunk(
            np.concatenate([self.ids, other.ids]),
            pa.concat_arrays([self.doc_ids, other.doc_ids]),
            ends,
        )

    def split(self, position: int) -> tuple[_TokenChunk, _TokenChunk]:
        n_head_docs = int(np.searchsorted(self.ends, position, "right"))
        head = _TokenChunk(
            self.ids[:position], self.doc_ids[:n_head_docs], self.ends[:n_head_docs]
        )
        return head, _TokenChunk(
            self.ids[position:],
            self.doc_ids[n_head_docs:],
            self.ends[n_head_docs:] - position,
        )

    def as_sequences(self, packing: PackingSettings) -> pa.RecordBatch:
        length = packing.sequence_length
        padded = np.pad(
            self.ids, (0, -len(self.ids) % length), constant_values=packing.end_id
        )
        doc_offsets = np.searchsorted(
            self.ends, np.arange(0, len(padded) + 1, length), "right"
        )
        return pa.record_batch(
            {
                "input_ids": pa.FixedSizeListArray.from_arrays(padded, length),
                "attention_mask": pa.FixedSizeListArray.from_arrays(
                    np.arange(len(padded)) < len(self.ids), length
                ),
                "doc_ids": to_list_array(self.doc_ids, doc_offsets),
                "doc_ends": to_list_array(
                    ((self.ends - 1) % length + 1).astype(np.int32), doc_offsets
                ),
            }
        )


def write_token_files(
    docs_df: DataFrame, path: str, tokenizer_path: str, packing: PackingSettings
) -> TokenFiles:
    """Tokenize ``text`` and write the token ids, ordered by ``doc_id``, to a new directory all executors can access.

    Null or empty text produces only the end token. Rows are not deduplicated. Rows with the same id are ordered by
    text hash, and null ids sort last. An empty DataFrame produces a dataset with no shards. Other columns are
    ignored. Each shuffle partition is streamed to one shard in bounded memory.
    """
    spark = docs_df.sparkSession
    tokenizer = LibraryTokenizer(Path(tokenizer_path).read_text(encoding="utf-8"))
    id_dtype = (
        np.uint16 if max(tokenizer.largest_id, packing.end_id) < 1 << 16 else np.uint32
    )
    tokenizer_bc = broadcast_value(spark, tokenizer)
    dataset_uri = OwnedFolder(spark, path).uri()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[_TokenChunk]:
        for batch in batches:
            doc_ids = batch["doc_id"]
            for block in iter_text_blocks(batch["text"]):
                ids, offsets = tokenizer_bc.value.encode(block)
                ids = np.insert(ids.astype(id_dtype), offsets[1:], packing.end_id)
                yield _TokenChunk(
                    ids,
                    doc_ids[: len(block)],
                    offsets[1:] + np.arange(1, len(block) + 1),
                )
                doc_ids = doc_ids[len(block) :]

    # Duplicate rows are interchangeable, so salting with the source partition id can spread a skewed key across shards.
    sort_keys = [asc_nulls_last("doc_id"), "digest", "origin"]
    sorted_df = (
        docs_df.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))
        .withColumns({"digest": xxhash64("text"), "origin": spark_partition_id()})
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    manifest_df = sorted_df.mapInArrow(
        lambda batches: _write_shard(encode(batches), dataset_uri, packing),
        _MANIFEST_SCHEMA,
    )
    write_folder(manifest_df, f"{path}/manifest")
    return TokenFiles(spark, path)


def _pack_sequences(
    chunks: Iterable[_TokenChunk], packing: PackingSettings
) -> Iterator[pa.RecordBatch]:
    tokens_per_batch = packing.sequence_length * packing.batch_sequences
    pending = None
    for chunk in chunks:
        pending = pending.followed_by(chunk) if pending else chunk
        while len(pending.ids) > tokens_per_batch:
            full_chunk, pending = pending.split(tokens_per_batch)
            yield full_chunk.as_sequences(packing)
    if pending:
        yield pending.as_sequences(packing)


def _write_shard(
    chunks: Iterable[_TokenChunk], dataset_uri: str, packing: PackingSettings
) -> Iterator[pa.RecordBatch]:
    """Write one shard file and yield its manifest row."""
    batches = _pack_sequences(chunks, packing)
    if (batch := next(batches, None)) is None:
        return
    task = TaskContext.get()
    filename = f"shard-{task.partitionId():06d}-{task.taskAttemptId()}.arrows"
    file_system, file_path = _resolve_file_system(f"{dataset_uri}/{filename}")
    offsets = [batch.schema.serialize().size]
    n_tokens = 0
    n_sequences = 0
    with file_system.open_output_stream(file_path) as sink, pa.ipc.new_stream(
        sink, batch.schema
    ) as writer:
        while batch is not None:
            writer.write_batch(batch)
            offsets.append(sink.tell())
            n_tokens += batch["attention_mask"].flatten().true_count
            n_sequences += len(batch)
            batch = next(batches, None)
    entry = {
        "shard": task.partitionId(),
        "file": filename,
        "n_tokens": n_tokens,
        "n_sequences": n_sequences,
    }
    yield pa.RecordBatch.from_pylist(
        [
            {
                **entry,
                "batch_sequences": packing.batch_sequences,
                "batch_offsets": offsets,
            }
        ]
    )


class TokenFiles:
    """A dataset written by ``write_token_files``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = HadoopPath(spark, path).uri()
        self._manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")

    def shards(self) -> DataFrame:
        """Return the manifest with each shard's global token and sequence offsets."""
        totals = {"first_token": "n_tokens", "first_sequence": "n_sequences"}
        totals_df = with_running_totals(self._manifest, [], ["shard"], totals)
        return totals_df.withColumns(
            {offset: col(offset) - col(count) for offset, count in totals.items()}
        )

    def documents(self) -> DataFrame:
        """Read the stored documents as ``doc_id``, ``start``, ``n_tokens`` and ``packed_ids``.

        ``start`` is the document's global token offset, excluding padding. ``packed_ids`` holds the token ids,
        including the end token, as little-endian unsigned 32-bit integers.
        """
        dataset_uri = self._folder

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard in batch.to_pylist():
                    yield from _read_documents(
                        f"{dataset_uri}/{shard['file']}", shard["first_token"]
                    )

        shards_df = (
            self.shards()
            .select("file", "first_token")
            .repartition(max(self._manifest.count(), 1))
        )
        return shards_df.mapInArrow(
            read_shards, "doc_id long, start long, n_tokens long, packed_ids binary"
        )

    def sequences(self) -> SequenceReader:
        """Return a random-access reader for training. It holds only the manifest and needs no Spark session."""
        return SequenceReader(self._folder, self.shards().orderBy("shard").collect())


class SequenceReader:
    """Reads sequences by index. On a local file system, each sequence is a view of the memory-mapped file."""

    def __init__(self, dataset_uri: str, shards: list[Row]) -> None:
        self._folder = dataset_uri
        self._shards = shards

    def __len__(self) -> int:
        return (
            self._shards[-1].first_sequence + self._shards[-1].n_sequences
            if self._shards
            else 0
        )

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the token ids and attention mask of the sequence at ``index``."""
        if not 0 <= index < len(self):
            raise IndexError(f"There is no sequence {index} among {len(self)}.")
        shard = self._shards[
            bisect_right(self._shards, index, key=lambda shard: shard.first_sequence)
            - 1
        ]
        batch_idx, row_idx = divmod(index - shard.first_sequence, shard.batch_sequences)
        with _open(f"{self._folder}/{shard.file}") as file:
            schema = pa.ipc.read_schema(file)
            file.seek(shard.batch_offsets[batch_idx])
            batch = pa.ipc.read_record_batch(pa.ipc.read_message(file), schema)
        return (
            batch["input_ids"][row_idx].values.to_numpy(),
            batch["attention_mask"][row_idx].values,
        )


def _resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path.

    Arrow accepts Hadoop's schemes for local disks, HDFS, Google Cloud and Azure, but uses ``s3`` instead of ``s3a``.
    """
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _open(uri: str) -> pa.NativeFile:
    file_system, path = _resolve_file_system(uri)
    return (
        pa.memory_map(path)
        if isinstance(file_system, fs.LocalFileSystem)
        else file_system.open_input_file(path)
    )


def _read_documents(uri: str, start: int) -> Iterator[pa.RecordBatch]:
    remainder = np.empty(0, "<u4")
    with _open(uri) as file:
        for batch in pa.ipc.open_stream(file):
            unpadded_ids = (
                batch["input_ids"].flatten().filter(batch["attention_mask"].flatten())
            )
            ids = np.concatenate([remainder, unpadded_ids.to_numpy()], dtype="<u4")
            ends, list_offsets = unpack_list_array(batch["doc_ends"])
            offsets = np.append(
                0,
                len(remainder)
                + parent_indices(list_offsets) * batch["input_ids"].type.list_size
                + ends,
            )
            columns = [
                batch["doc_ids"].flatten(),
                start + offsets[:-1],
                np.diff(offsets),
                to_binary_array(ids, offsets),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "start", "n_tokens", "packed_ids"]
            )
            remainder, start = ids[offsets[-1] :], start + offsets[-1]
