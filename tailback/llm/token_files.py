"""Store a tokenised corpus as Arrow stream files of fixed-length sequences that training jobs can read in place.

Token ids are concatenated in ascending ``doc_id`` order and split into sequences. Each file holds
a range of documents, and only its last sequence is padded. Each row is one sequence:

``input_ids``, ``attention_mask``
    Fixed-size lists, so a batch's ids form a contiguous 2D array in memory. The mask is false on padding.
``doc_ids``, ``doc_lengths``
    The documents that start in this sequence. The end-of-document token is not a reliable delimiter,
    because a text may also encode to it.

The manifest records each file's shard index and the byte offset of each of its batches.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tailback.llm import files
from tailback.llm.arrays import sizes_to_offsets
from tailback.llm.runtime import Columns, map_partitions
from tailback.llm.vocabulary import Vocabulary

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 256

_MANIFEST_SCHEMA = (
    "file STRING, shard INT, n_documents BIGINT, n_tokens BIGINT, n_sequences BIGINT, "
    "batch_sequences INT, batch_offsets ARRAY<BIGINT>"
)


def write_token_files(
    docs_df: DataFrame,
    output_dir: str,
    vocabulary: Vocabulary,
    sequence_length: int = SEQUENCE_LENGTH,
    batch_sequences: int = SEQUENCES_PER_BATCH,
) -> DataFrame:
    """Tokenise each ``text`` in full, write the ids to the new directory ``output_dir`` and return its manifest.

    Null or empty text encodes to just the end-of-document token. Every row is written, including duplicates.
    Rows with the same ``doc_id`` are ordered by text hash, and null ids sort last. Other columns are ignored.
    Empty input produces an empty manifest. Uses one range shuffle, and each task holds one batch at a time.
    """
    uri = files.resolve_absolute_uri(docs_df.sparkSession, output_dir)
    keyed_df = docs_df.selectExpr(
        "bigint(doc_id)",
        "text",
        "xxhash64(text) AS tie",
        "spark_partition_id() AS salt",
    )
    sort_keys = [F.col("doc_id").asc_nulls_last(), "tie", "salt"]
    sorted_df = (
        keyed_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )

    def write_shard(partition: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        file_name = files.generate_file_name(".arrows")
        writer = None
        for batch in partition:
            token_ids, lengths = vocabulary.encode(batch["text"])
            writer = writer or _SequenceWriter(
                files.create_file(uri, file_name),
                token_ids.dtype,
                sequence_length,
                batch_sequences,
            )
            writer.add(batch["doc_id"].to_pylist(), lengths.tolist(), token_ids)
        if writer:
            manifest_entry = {
                "file": file_name,
                "shard": TaskContext.get().partitionId(),
                **writer.close(),
            }
            yield {column: [value] for column, value in manifest_entry.items()}

    return files.commit_manifest(
        map_partitions(sorted_df, write_shard, _MANIFEST_SCHEMA), output_dir
    )


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all documents as ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids``.

    ``ids`` stores each token id as four little-endian bytes. Padding is neither returned nor counted.
    """
    uri = files.resolve_absolute_uri(spark, input_dir)
    token_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shards_df = files.read_manifest(spark, input_dir).select(
        "file", token_offset.alias("start")
    )

    def read_shards(partition: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in (row for batch in partition for row in batch.to_pylist()):
            with files.open_file(uri, shard["file"]) as source:
                yield from _iter_documents(pa.ipc.open_stream(source), shard["start"])

    schema = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
    return map_partitions(files.repartition_by_file(shards_df), read_shards, schema)


class SequenceReader:
    """Random-access reader for the sequences in a directory (an absolute path or URI). Does not require Spark."""

    def __init__(self, input_dir: str):
        self._folder = input_dir
        self._shards = (
            pq.read_table(f"{input_dir}/manifest").sort_by("shard").to_pylist()
        )
        self._firsts = sizes_to_offsets(
            [shard["n_sequences"] for shard in self._shards]
        ).tolist()

    def __len__(self) -> int:
        return self._firsts[-1]

    def __getitem__(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a sequence's ids and attention mask. On a mounted file system, the ids are a view of the file."""
        row = self.row(number)
        return row["input_ids"].flatten().to_numpy(), row[
            "attention_mask"
        ].flatten().to_numpy(zero_copy_only=False)

    def row(self, number: int) -> pa.RecordBatch:
        """Return all columns of one sequence, using a single seek and a zero-copy slice of its batch."""
        if not 0 <= number < len(self):
            raise IndexError(f"There is no sequence {number} among {len(self)}.")
        shard_index = bisect_right(self._firsts, number) - 1
        shard = self._shards[shard_index]
        batch_index, row_index = divmod(
            number - self._firsts[shard_index], shard["batch_sequences"]
        )
        with files.open_file(self._folder, shard["file"]) as source:
            schema = pa.ipc.read_schema(source)
            source.seek(shard["batch_offsets"][batch_index])
            return pa.ipc.read_record_batch(pa.ipc.read_message(source), schema).slice(
                row_index, 1
            )


class _SequenceWriter:
    """Packs documents into one Arrow stream file, flushing each batch of sequences when it is full."""

    def __init__(
        self,
        sink: pa.NativeFile,
        token_dtype: np.dtype,
        sequence_length: int,
        batch_sequences: int,
    ):
        self._schema = pa.schema(
            {
                "input_ids": pa.list_(
                    pa.from_numpy_dtype(token_dtype), sequence_length
                ),
                "attention_mask": pa.list_(pa.bool_(), sequence_length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_lengths": pa.list_(pa.int64()),
            }
        )
        self._sink, self._stream = sink, pa.ipc.new_stream(sink, self._schema)
        self._length = sequence_length
        self._batch_sequences = batch_sequences
        self._waiting_ids = np.empty(0, token_dtype)
        self._waiting_docs: deque[tuple[int, int | None, int]] = deque()
        self._n_documents = self._n_tokens = self._n_sequences = 0
        self._batch_offsets: list[int] = []

    def add(
        self, doc_ids: list[int | None], lengths: list[int], token_ids: np.ndarray
    ) -> None:
        """Append documents, given their concatenated token ids."""
        for doc_id, length in zip(doc_ids, lengths):
            self._waiting_docs.append((self._n_tokens // self._length, doc_id, length))
            self._n_tokens += length
        self._n_documents += len(doc_ids)
        token_ids = np.concatenate([self._waiting_ids, token_ids])
        tokens_per_batch = self._length * self._batch_sequences
        while len(token_ids) >= tokens_per_batch:
            self._write(token_ids[:tokens_per_batch])
            token_ids = token_ids[tokens_per_batch:]
        self._waiting_ids = token_ids

    def close(self) -> dict[str, int | list[int]]:
        """Pad and flush any buffered tokens, close the file, and return its statistics for the manifest."""
        if len(self._waiting_ids):
            self._write(self._waiting_ids)
        self._stream.close()
        self._sink.close()
        return {
            "n_documents": self._n_documents,
            "n_tokens": self._n_tokens,
            "n_sequences": self._n_sequences,
            "batch_sequences": self._batch_sequences,
            "batch_offsets": self._batch_offsets,
        }

    def _write(self, token_ids: np.ndarray) -> None:
        padding = (0, -len(token_ids) % self._length)
        padded_arrays = [
            np.pad(token_ids, padding),
            np.pad(np.ones(len(token_ids), bool), padding),
        ]
        columns = [
            pa.FixedSizeListArray.from_arrays(values, self._length)
            for values in padded_arrays
        ]
        first_sequence, self._n_sequences = self._n_sequences, self._n_sequences + len(
            columns[0]
        )
        doc_ids = [[] for _ in range(len(columns[0]))]
        lengths = [[] for _ in range(len(columns[0]))]
        while self._waiting_docs and self._waiting_docs[0][0] < self._n_sequences:
            sequence_index, doc_id, length = self._waiting_docs.popleft()
            doc_ids[sequence_index - first_sequence].append(doc_id)
            lengths[sequence_index - first_sequence].append(length)
        batch = pa.record_batch([*columns, doc_ids, lengths], schema=self._schema)
        self._stream.write_batch(batch)
        self._batch_offsets.append(
            self._sink.tell() - pa.ipc.get_record_batch_size(batch)
        )


def _iter_documents(
    batches: Iterable[pa.RecordBatch], token_offset: int
) -> Iterator[Columns]:
    """Reassemble documents from a file's batches, yielding each once all its token ids have been read."""
    pending_docs: deque[tuple[int | None, int]] = deque()
    buffer = bytearray()
    for batch in batches:
        pending_docs.extend(
            zip(
                batch["doc_ids"].flatten().to_pylist(),
                batch["doc_lengths"].flatten().to_pylist(),
            )
        )
        unpadded_ids = (
            batch["input_ids"].flatten().filter(batch["attention_mask"].flatten())
        )
        buffer += unpadded_ids.to_numpy().astype("<u4").data
        completed_docs = {"doc_id": [], "start": [], "n_tokens": [], "ids": []}
        while pending_docs and 4 * pending_docs[0][1] <= len(buffer):
            doc_id, length = pending_docs.popleft()
            for column, value in zip(
                completed_docs.values(),
                (doc_id, token_offset, length, buffer[: 4 * length]),
            ):
                column.append(value)
            del buffer[: 4 * length]
            token_offset += length
        yield completed_docs
    if pending_docs or buffer:
        raise ValueError(
            "The token file is cut off or damaged: its ids do not add up to its documents."
        )
