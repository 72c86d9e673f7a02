"""Texts in Arrow batches: bounded slices and hashed words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

# Text handled at once by vectorised code, which needs some forty bytes of memory per byte of text.
SLICE_BYTES = 1 << 20

# An odd base has an inverse modulo 2**64, so that a word's hash is a difference of two prefix sums.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xD6E8FEB86659FD93)

# Bytes that belong to words: letters, digits and every byte of a non-ASCII character.
_WORD_BYTE = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])

def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive runs of whole texts of at most ``max_bytes`` bytes, or of one longer text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield texts.slice(start, stop - start)
        start = stop
    # Python workers live on after a task; what Arrow holds back would add up.
    pa.default_memory_pool().release_unused()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array and the bounds of each text; NULL is empty."""
    column = pc.fill_null(texts, "").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


@cache
def _slice_powers() -> tuple[np.ndarray, np.ndarray]:
    return _new_powers(SLICE_BYTES + 1)


def _new_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse."""
    up, down = (np.full(n, x, np.uint64) for x in (_BASE, _INVERSE))
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


@dataclass
class Words:
    """Hashed words of several texts: text i has the words ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    prefixes: np.ndarray
    bounds: np.ndarray


def hash_words(texts: pa.Array, prefix_bytes: int = 5) -> Words:
    """64-bit hashes of every word (case ignored) and of its first ``prefix_bytes`` bytes.

    A word is a run of letters, digits and non-ASCII characters. The prefix lets
    a model treat the inflected forms of a stem alike; with 0, none are hashed.
    """
    data, bounds = text_bytes(pc.utf8_lower(texts))
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = _WORD_BYTE[data]
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    # A word never reaches into the next text.
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < n)]
    opens[edges] = inside[1:-1][edges]
    closes[edges - 1] = inside[1:-1][edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    up, down = _slice_powers() if n <= SLICE_BYTES else _new_powers(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:n], out=sums[1:])

    def hashed(stop: np.ndarray) -> np.ndarray:
        h = (sums[stop] - sums[starts]) * down[starts]
        h ^= h >> np.uint64(32)
        h *= _MIX
        return h ^ (h >> np.uint64(29))

    prefixes = hashed(np.minimum(ends, starts + prefix_bytes)) if prefix_bytes else np.empty(0, np.uint64)
    return Words(hashed(ends), prefixes, np.searchsorted(starts, bounds))
