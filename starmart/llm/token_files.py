"""Token ids in Arrow files of equal-length rows, for random access while training.

A shard is a pair of Arrow IPC files. ``<shard>.tokens`` holds the ids of
consecutive documents as one stream, cut into rows of ``row_tokens`` ids
(``ids``, a fixed-size list) with a ``mask`` that is false on the padding of the
last row. Every record batch but the last has ``BATCH_ROWS`` rows, so row i lies
in batch ``i // BATCH_ROWS``; the file is not compressed, so a memory-mapped row
is read without a copy. ``<shard>.docs`` names the place of each document in the
stream. Ids take two bytes when the vocabulary allows.

Shards follow one another in ascending ``doc_id`` order (NULL first; rows of one
``doc_id`` by text). NULL and empty texts hold only the end id. An empty table
gives no shard.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.encoding import TextEncoder, tokenizer_file
from starmart.llm.texts import read_documents, slices
from starmart.sources.warehouse import warehouse_root

ROW_TOKENS = 2048
BATCH_ROWS = 64
END_ID = 2

_SHARD = "shard string, first_id long, documents long, tokens long"
_PLACED = "doc_id long, start long, n_tokens long, ids_crc32 long"


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)


class ShardWriter:
    """Writes the ids of one document after another; holds one record batch at most."""

    def __init__(self, folder: str, shard: str, id_type: np.dtype, row_tokens: int = ROW_TOKENS):
        self._files, root = _open(folder)
        self._files.create_dir(root, recursive=True)
        self._id_type, self._row = np.dtype(id_type), row_tokens
        self._schema = pa.schema(
            {"ids": pa.list_(pa.from_numpy_dtype(self._id_type), row_tokens), "mask": pa.list_(pa.bool_(), row_tokens)}
        )
        self._docs_schema = pa.schema({"doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64()})
        self._sinks = [self._files.open_output_stream(f"{root}/{shard}.{kind}") for kind in ("tokens", "docs")]
        self._tokens = pa.ipc.new_file(self._sinks[0], self._schema)
        self._docs = pa.ipc.new_file(self._sinks[1], self._docs_schema)
        self._waiting = np.empty(0, self._id_type)
        self.n_tokens = self.n_documents = 0

    def write(self, doc_ids: list[int | None], ids: list[bytes]) -> None:
        sizes = np.array([len(x) // 4 for x in ids], np.int64)
        starts = self.n_tokens + np.cumsum(sizes) - sizes
        self._docs.write_batch(pa.record_batch([pa.array(doc_ids, pa.int64()), starts, sizes], schema=self._docs_schema))
        self.n_documents += len(ids)
        self.n_tokens += int(sizes.sum())
        self._waiting = np.concatenate([self._waiting, np.frombuffer(b"".join(ids), "<u4").astype(self._id_type)])
        full = self._row * BATCH_ROWS
        whole = len(self._waiting) // full * full
        for i in range(0, whole, full):
            self._batch(self._waiting[i : i + full], full)
        self._waiting = self._waiting[whole:].copy()

    def _batch(self, ids: np.ndarray, used: int) -> None:
        mask = np.arange(len(ids)) < used
        self._tokens.write_batch(
            pa.record_batch(
                [pa.FixedSizeListArray.from_arrays(pa.array(x), self._row) for x in (ids, mask)], schema=self._schema
            )
        )

    def close(self) -> None:
        if used := len(self._waiting):
            self._batch(np.pad(self._waiting, (0, -used % self._row)), used)
        for x in (self._tokens, self._docs, *self._sinks):
            x.close()


@dataclass
class Shard:
    """A shard opened for reading; local files are memory-mapped."""

    tokens: pa.ipc.RecordBatchFileReader
    documents: pa.ipc.RecordBatchFileReader

    @classmethod
    def open(cls, folder: str, shard: str) -> Shard:
        files, root = _open(folder)
        local = isinstance(files, fs.LocalFileSystem)
        read = pa.memory_map if local else files.open_input_file
        return cls(*(pa.ipc.open_file(read(f"{root}/{shard}.{kind}")) for kind in ("tokens", "docs")))

    def row(self, i: int) -> tuple[np.ndarray, pa.Array]:
        """The ids of row i, without a copy, and its mask."""
        batch = self.tokens.get_batch(i // BATCH_ROWS)
        width, at = batch.column(0).type.list_size, i % BATCH_ROWS
        ids = batch.column(0).values.slice(at * width, width)
        return ids.to_numpy(zero_copy_only=True), batch.column(1).values.slice(at * width, width)

    def stream(self) -> Iterator[np.ndarray]:
        """All ids in order, a record batch at a time, without padding."""
        for i in range(self.tokens.num_record_batches):
            batch = self.tokens.get_batch(i)
            used = batch.column(1).values.true_count
            yield batch.column(0).values.to_numpy(zero_copy_only=True)[:used]


def write_token_files(
    documents: DataFrame, folder: str, vocabulary: str, end_id: int = END_ID, row_tokens: int = ROW_TOKENS
) -> DataFrame:
    """Encode ``text`` of every document into shards under ``folder``; one row per shard, in order.

    Each task writes files of its own name, so a repeated task never touches the
    files of an earlier try; the returned rows name those that count.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, shard, first = TextEncoder.shared(vocabulary), None, uuid.uuid4().hex, None
        end = np.array([end_id], "<u4").tobytes()
        id_type = np.uint16 if max(encoder.n_ids, end_id + 1) <= 1 << 16 else np.uint32
        for batch in batches:
            at = 0
            for texts in slices(batch.column(1)):
                ids = batch.column(0).slice(at, len(texts)).to_pylist()
                at += len(texts)
                if writer is None:
                    writer, first = ShardWriter(folder, shard, id_type, row_tokens), ids[0]
                writer.write(ids, [x + end for x in encoder.encode(texts.to_pylist())])
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pylist(
                [{"shard": shard, "first_id": first, "documents": writer.n_documents, "tokens": writer.n_tokens}]
            )

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ranged = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    spark = documents.sparkSession
    # One short row per file: the list of a folder's files.
    found = ranged.mapInArrow(write, _SHARD).withColumn("part", F.spark_partition_id()).collect()
    kept = [tuple(r)[:4] for r in sorted(found, key=lambda r: r["part"])]
    return spark.createDataFrame(kept, _SHARD)


def read_token_files(shards: DataFrame, folder: str) -> DataFrame:
    """Every document's place in the stream of all shards, its length and the CRC-32 of its ids."""
    listed, before = [], 0
    for r in shards.collect():
        listed.append((r["shard"], before))
        before += r["tokens"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, before in zip(*(c.to_pylist() for c in batch.columns)):
                shard = Shard.open(folder, name)
                stream, held, at = shard.stream(), np.empty(0, np.uint16), 0
                for i in range(shard.documents.num_record_batches):
                    docs = shard.documents.get_batch(i)
                    sums = []
                    for start, size in zip(docs.column(1).to_pylist(), docs.column(2).to_pylist()):
                        while at + len(held) < start + size:
                            held, at = np.concatenate([held[start - at :], next(stream)]), start
                        sums.append(zlib.crc32(held[start - at : start - at + size].astype("<u4")))
                    starts = docs.column(1).to_numpy() + before
                    yield pa.record_batch(
                        [docs.column(0), pa.array(starts), docs.column(2), pa.array(sums, pa.int64())],
                        names=["doc_id", "start", "n_tokens", "ids_crc32"],
                    )

    spark = shards.sparkSession
    files = spark.createDataFrame(listed, "shard string, before long").repartition(max(1, len(listed)))
    return files.mapInArrow(read, _PLACED)


def documents_in_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and describe each document as read back from them."""
    target = warehouse_root(spark, "token_files", uuid.uuid4().hex)
    shards = write_token_files(read_documents(spark, folder), target, tokenizer_file())
    return read_token_files(shards, target)
