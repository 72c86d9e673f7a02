"""Packing documents into training sequences of a fixed length with little padding.

A document's ids (its text, then an end id) are first cut into full windows,
which need no partner. The rests are packed best-fit decreasing: longest first,
each into the open sequence with the least room that still takes it, found in a
segment tree over the remaining room. Rests are dealt at random into groups of
about ``GROUP_DOCUMENTS`` documents that are packed on their own; a group of
that size leaves the same share of padding as the whole corpus.

NULL and empty texts are the end id alone. Repeated rows are packed each on its
own. An empty table gives no piece.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.encoding import CACHED_PIECES, TextEncoder, tokenizer_file
from starmart.llm.texts import read_documents, slices

SEQUENCE_TOKENS = 1024
END_ID = 0
GROUP_DOCUMENTS = 10_000

_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
_PACKED = f"{_PIECES}, sequence_id long, offset long"


class OpenSequences:
    """Open sequences by remaining room: a segment tree of how many have each amount."""

    def __init__(self, size: int):
        self._leaves = 1 << size.bit_length()
        self._counts = [0] * (2 * self._leaves)
        self._open: list[list[int]] = [[] for _ in range(size + 1)]

    def _add(self, room: int, change: int) -> None:
        node = self._leaves + room
        while node:
            self._counts[node] += change
            node >>= 1

    def put(self, sequence: int, room: int) -> None:
        self._open[room].append(sequence)
        self._add(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove the sequence with the least room of at least ``length``; its number and room."""
        counts, node = self._counts, self._leaves + length
        # Climb until a subtree to the right holds a sequence, then descend to its first leaf.
        while not counts[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node *= 2
            if not counts[node]:
                node += 1
        room = node - self._leaves
        self._add(room, -1)
        return self._open[room].pop(), room


def pack_lengths(lengths: list[int], size: int) -> tuple[list[int], list[int]]:
    """Sequence number and offset of each piece; ``lengths`` must not increase."""
    rooms, sequences, offsets, opened = OpenSequences(size), [], [], 0
    for length in lengths:
        sequence, room = rooms.take(length) or (opened, size)
        opened += sequence == opened
        sequences.append(sequence)
        offsets.append(size - room)
        if room > length:
            rooms.put(sequence, room - length)
    return sequences, offsets


def cut_documents(documents: DataFrame, vocabulary: str, size: int, end_id: int, cached_pieces: int = CACHED_PIECES) -> DataFrame:
    """One row per piece of at most ``size`` ids of each document."""
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder.shared(vocabulary, cached_pieces)
        for batch in batches:
            at = 0
            for texts in slices(batch.column(1)):
                rows: list[tuple] = []
                for doc, ids in zip(batch.column(0).slice(at, len(texts)).to_pylist(), encoder.encode(texts.to_pylist())):
                    ids += end
                    for i in range(0, len(ids), 4 * size):
                        piece = ids[i : i + 4 * size]
                        rows.append((doc, i // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
                at += len(texts)
                yield pa.record_batch(
                    [pa.array(c, pa.int64()) for c in zip(*rows)],
                    names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"],
                )

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(cut, _PIECES)


def pack_documents(
    documents: DataFrame,
    vocabulary: str,
    size: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    cached_pieces: int = CACHED_PIECES,
) -> DataFrame:
    """The place of every piece: its sequence and its offset there, gapless from 0.

    ``sequence_id`` holds the group above its lower 40 bits.
    """
    groups = max(1, round(documents.count() / GROUP_DOCUMENTS))

    def pack(pieces: pd.DataFrame) -> pd.DataFrame:
        group = int(pieces["group"].iloc[0])
        order = ["length", "doc_id", "start"]
        pieces = pieces.drop(columns="group").sort_values(order, ascending=[False, True, True], ignore_index=True)
        sequences, offsets = pack_lengths(pieces["length"].tolist(), size)
        return pieces.assign(sequence_id=np.array(sequences, np.int64) + (group << 40), offset=offsets)

    pieces = cut_documents(documents, vocabulary, size, end_id, cached_pieces)
    # Windows of one long document spread over the groups too.
    group = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups))
    return pieces.withColumn("group", group).groupBy("group").applyInPandas(pack, _PACKED)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    return pack_documents(read_documents(spark, folder), tokenizer_file())
