"""Fingerprints of document versions as invertible Bloom lookup tables.

A text is a set of paragraph digests: its sentences and lines, the longer ones in
pieces of ``PIECE_CHARS``. Every digest goes into three cells of a table; a cell
keeps how many digests it took, their exclusive or, and that of their checks.
Two tables subtract cell by cell, so digests that both versions share vanish.
Cells left with a single digest reveal it, removing it reveals others, and so the
paragraphs that differ are recovered. When peeling gets stuck, both texts are
entered again in tables ``GROWTH`` times as large.

The fingerprint is the smallest table as text. Likeness is the share of
paragraphs, counted in both versions, that the versions have in common. NULL and
empty texts have no paragraph; two of them have likeness 1.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.llm.texts import SLICE_BYTES

CELLS = 12
GROWTH = 4
PIECE_CHARS = 48
HASHES = 3

_SALTS = [np.uint64(x) for x in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD)]


def paragraphs(text: str | None) -> list[str]:
    lines = (text or "").replace(". ", ".\n").split("\n")
    return [x[i : i + PIECE_CHARS] for x in lines for i in range(0, len(x), PIECE_CHARS)]


def _mixed(x: np.ndarray, salt: int) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _SALTS[salt]
    return x ^ (x >> np.uint64(33))


@dataclass
class Digests:
    """Paragraph digests of several texts: ``owner`` is the text's number."""

    values: np.ndarray
    owner: np.ndarray
    texts: int

    @classmethod
    def of(cls, texts: Sequence[str | None]) -> Digests:
        digest = xxhash.xxh64_intdigest
        lists = [[digest(p) for p in paragraphs(x)] for x in texts]
        sizes = [len(x) for x in lists]
        values = np.fromiter((v for x in lists for v in x), np.uint64, sum(sizes))
        owner = np.repeat(np.arange(len(lists)), sizes)
        # A repeated paragraph has a digest of its own for each repetition.
        order = np.lexsort((values, owner))
        values, owner = values[order], owner[order]
        first = np.ones(len(values), bool)
        first[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
        starts = np.flatnonzero(first)
        repeat = np.arange(len(values)) - np.repeat(starts, np.diff([*starts, len(values)]))
        return cls(values + repeat.astype(np.uint64) * _SALTS[3], owner, len(lists))

    def counts(self) -> np.ndarray:
        return np.bincount(self.owner, minlength=self.texts)

    def of_texts(self, kept: np.ndarray) -> Digests:
        """The digests of the texts for which ``kept`` holds, numbered anew."""
        number = np.cumsum(kept) - 1
        own = kept[self.owner]
        return Digests(self.values[own], number[self.owner[own]], int(kept.sum()))


class LookupTables:
    """One table of ``cells`` cells for each of several texts."""

    def __init__(self, texts: int, cells: int):
        self.cells = cells
        self.count = np.zeros(texts * cells, np.int32)
        self.keys = np.zeros(texts * cells, np.uint64)
        self.checks = np.zeros(texts * cells, np.uint64)

    def add(self, values: np.ndarray, owner: np.ndarray, sign: np.ndarray | int) -> None:
        part = self.cells // HASHES
        check = _mixed(values, 3)
        for k in range(HASHES):
            at = owner * self.cells + k * part + (_mixed(values, k) % np.uint64(part)).astype(np.int64)
            np.add.at(self.count, at, sign)
            np.bitwise_xor.at(self.keys, at, values)
            np.bitwise_xor.at(self.checks, at, check)

    def peel(self) -> tuple[np.ndarray, np.ndarray]:
        """How many digests each text's table gave up, and whether it is empty now."""
        found = np.zeros(len(self.count) // self.cells, np.int64)
        while True:
            at = np.flatnonzero(np.abs(self.count) == 1)
            at = at[_mixed(self.keys[at], 3) == self.checks[at]]
            if not len(at):
                break
            owner, values = at // self.cells, self.keys[at]
            _, once = np.unique(np.stack([owner.astype(np.uint64), values]), axis=1, return_index=True)
            self.add(values[once], owner[once], -self.count[at[once]])
            found += np.bincount(owner[once], minlength=len(found))
        rest = (self.count != 0) | (self.keys != 0)
        return found, ~rest.reshape(-1, self.cells).any(axis=1)

    def texts(self) -> list[str]:
        """Each table as text: counts, digests and checks."""
        n = len(self.count) // self.cells
        rows = [x.reshape(n, -1) for x in (self.count.astype("<u2"), self.keys.astype("<u8"), self.checks.astype("<u4"))]
        return [base64.b64encode(b"".join(part[i].tobytes() for part in rows)).decode() for i in range(n)]


def fingerprint_texts(digests: Digests) -> list[str]:
    tables = LookupTables(digests.texts, CELLS)
    tables.add(digests.values, digests.owner, 1)
    return tables.texts()


def differing(a: Digests, b: Digests, cells: int = CELLS) -> np.ndarray:
    """How many paragraphs each text of ``a`` and its counterpart in ``b`` do not share."""
    out = np.zeros(a.texts, np.int64)
    open_texts = np.arange(a.texts)
    while len(open_texts):
        tables = LookupTables(a.texts, cells)
        tables.add(a.values, a.owner, 1)
        tables.add(b.values, b.owner, -1)
        found, whole = tables.peel()
        out[open_texts[whole]] = found[whole]
        a, b, open_texts = a.of_texts(~whole), b.of_texts(~whole), open_texts[~whole]
        cells *= GROWTH
    return out


def likeness(a: Digests, b: Digests) -> np.ndarray:
    total = a.counts() + b.counts()
    return np.where(total > 0, 1 - differing(a, b) / np.maximum(total, 1), 1.0)


def compare(text: Column, *others: Column) -> Column:
    """Struct ``fingerprints`` (of all texts, in order) and ``likeness`` (of the first to each other)."""
    kind = pa.struct({"fingerprints": pa.list_(pa.string()), "likeness": pa.list_(pa.float64())})

    @F.arrow_udf("struct<fingerprints: array<string>, likeness: array<double>>")
    def compared(first: pa.Array, *rest: pa.Array) -> pa.Array:
        columns, rows = [first, *rest], []
        sizes = sum(pc.fill_null(pc.binary_length(c), 0).to_numpy(zero_copy_only=False).astype(np.int64) for c in columns)
        slice_of = np.cumsum(sizes) // (2 * SLICE_BYTES)
        edges = [*np.flatnonzero(np.diff(slice_of, prepend=-1)), len(first)]
        for a, b in zip(edges, edges[1:]):
            digests = [Digests.of(c.slice(a, b - a).to_pylist()) for c in columns]
            prints = zip(*(fingerprint_texts(d) for d in digests))
            alike = zip(*(likeness(digests[0], d).tolist() for d in digests[1:])) if rest else ([] for _ in range(b - a))
            rows += [{"fingerprints": list(p), "likeness": list(x)} for p, x in zip(prints, alike)]
        return pa.array(rows, kind)

    return compared(text, *others)
