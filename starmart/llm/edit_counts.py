"""Token counts that follow edits without encoding the whole text again.

A text is cut into pieces at spaces between visible characters, where the
tokenizer never joins. A segment tree over the pieces holds tokens and characters
of every subtree. An edit finds its pieces by character offset, encodes them again
together with one neighbour on each side, and renews the sums above them; the rest
of the text keeps its counts.

Edits have ``start`` (character offset from 0), ``removed`` (characters) and
``inserted`` (text), and apply one after another, each to the result of those
before it. Offsets beyond the text mean its end. NULL texts are empty, and NULL or
missing edits change nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.encoding import TextEncoder
from starmart.llm.texts import slices

_GAP = re.compile(r"(?<=\S) (?=\S)")
_RECOUNTED = "doc_id long, n_tokens long, edited_tokens long, encoded_chars long, edited_chars long"


class CountedText:
    """The pieces of one text under a segment tree of tokens and characters."""

    def __init__(self, encoder: TextEncoder, text: str):
        self._encoder = encoder
        first, *rest = _GAP.split(text) if encoder.has_runs(text) else self._simple(text)
        self._plant([first, *(" " + x for x in rest)], encoder.piece_lengths(first, rest))
        self.encoded_chars = 0

    def _plant(self, pieces: list[str], tokens: list[int]) -> None:
        """A new tree over pieces whose tokens are known."""
        self.pieces = pieces
        self._leaves = 1 << max(1, len(self.pieces) - 1).bit_length()
        self._sums = np.zeros((2, 2 * self._leaves), np.int64)
        end = self._leaves + len(self.pieces)
        self._sums[0, self._leaves : end] = tokens
        self._sums[1, self._leaves : end] = [len(x) for x in self.pieces]
        level = self._leaves
        while level > 1:
            self._sums[:, level // 2 : level] = self._sums[:, level : 2 * level].reshape(2, -1, 2).sum(axis=2)
            level //= 2

    @staticmethod
    def _simple(text: str) -> list[str]:
        """As the general cut, for a text without white-space runs: a space at either end stays with its piece."""
        pieces = text.split(" ")
        if len(pieces) > 1 and pieces[0] == "":
            pieces[:2] = [" " + pieces[1]]
        if len(pieces) > 1 and pieces[-1] == "":
            pieces[-2:] = [pieces[-2] + " "]
        return pieces

    @property
    def tokens(self) -> int:
        return int(self._sums[0, 1])

    @property
    def chars(self) -> int:
        return int(self._sums[1, 1])

    def text(self) -> str:
        return "".join(self.pieces)

    def _find(self, offset: int) -> tuple[int, int]:
        """The piece that holds the character at ``offset`` and the offset inside it."""
        node, chars = 1, self._sums[1]
        while node < self._leaves:
            node *= 2
            if offset >= chars[node] and chars[node + 1]:
                offset -= int(chars[node])
                node += 1
        return node - self._leaves, offset

    def _neighbour(self, piece: int, step: int) -> int:
        """The next piece with text in a direction, or the same one at the end."""
        at = piece + step
        while 0 <= at < len(self.pieces) and not self.pieces[at]:
            at += step
        return at if 0 <= at < len(self.pieces) else piece

    def edit(self, start: int, removed: int, inserted: str) -> None:
        start = min(max(start, 0), self.chars)
        removed = min(max(removed, 0), self.chars - start)
        first, inside = self._find(start)
        last = self._find(start + removed)[0] if removed else first
        low, high = self._neighbour(first, -1), self._neighbour(last, 1)
        inside += sum(map(len, self.pieces[low:first]))
        old = "".join(self.pieces[low : high + 1])
        new = old[:inside] + inserted + old[inside + removed :]
        self.encoded_chars += len(new)
        cut, *rest = _GAP.split(new)
        slots = high - low + 1
        fresh = [cut, *(" " + x for x in rest)]
        tokens = [len(ids) // 4 for ids in self._encoder.encode(fresh)]
        if len(fresh) > slots:
            # More pieces than places: the tree grows, and all others keep their tokens.
            known = self._sums[0, self._leaves : self._leaves + len(self.pieces)].tolist()
            self._plant([*self.pieces[:low], *fresh, *self.pieces[high + 1 :]], [*known[:low], *tokens, *known[high + 1 :]])
            return
        spare = slots - len(fresh)
        for i, (piece, n) in enumerate(zip(fresh + [""] * spare, tokens + [0] * spare), low):
            self._set(i, piece, n)

    def _set(self, i: int, piece: str, tokens: int) -> None:
        self.pieces[i] = piece
        node = self._leaves + i
        change = np.array([tokens, len(piece)]) - self._sums[:, node]
        while node:
            self._sums[:, node] += change
            node //= 2


def recount(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Tokens of every ``text`` before and after its ``edits``, and how much was encoded again."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder.shared(vocabulary, plain=True)
        for batch in batches:
            at = 0
            for texts in slices(batch.column(1)):
                ids, edits = (batch.column(i).slice(at, len(texts)).to_pylist() for i in (0, 2))
                at += len(texts)
                rows = []
                whole = [x or "" for x in texts.to_pylist()]
                encoder.prepare(whole)
                for doc, text, changes in zip(ids, whole, edits):
                    counted = CountedText(encoder, text)
                    before = counted.tokens
                    for e in changes or ():
                        if e and e["start"] is not None:
                            counted.edit(e["start"], e["removed"] or 0, e["inserted"] or "")
                    rows.append((doc, before, counted.tokens, counted.encoded_chars, counted.chars))
                yield pa.record_batch(
                    [pa.array(c, pa.int64()) for c in zip(*rows)],
                    names=["doc_id", "n_tokens", "edited_tokens", "encoded_chars", "edited_chars"],
                )

    edits = F.col("edits").cast("array<struct<start: long, removed: long, inserted: string>>").alias("edits")
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), edits)
    return rows.mapInArrow(count, _RECOUNTED)
