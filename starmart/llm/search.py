"""Ranked lexical search: the best documents for each of a set of query items.

A document's score for an item sums, over the item's different terms, the term's
weight times its impact in the document:

    weight = floor(1000 * ln((2 N + 2) / (2 df + 1)))
    impact = 10^9 tf div (1000 tf + 20 m),  m = 50 + (50 n N) div L

N counts the documents that have a term, L all their terms, n those of the document,
df the documents that hold the term and tf its occurrences in the document.

Items are searched in groups, so that a task holds a bounded number of them however
many there are. One pass over the texts counts each document's occurrences of the
group's terms. Items are then cut into tiles. A tile has a small vocabulary of its
own, and its scores for a block of documents are one dense product: weights by terms
times terms by impacts. The product runs in float64; where a sum could reach 2^53, the
terms are split and the parts are added as integers, so that every score is exact.
Equal scores keep the order of ids in each block, in each task and between tasks.
"""

from __future__ import annotations

import math
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.texts import read_documents
from starmart.sources.warehouse import warehouse_root

TOP = 50

# Bytes of item texts searched in one pass; items of a tile; documents of a block.
GROUP_BYTES = 1 << 20
TILE_ITEMS = 32
BLOCK_DOCUMENTS = 2048

EXACT = 1 << 53
SHARES = 64

# Letters, digits and all bytes of non-ASCII characters make terms; only A-Z are lower-cased.
_TERMS = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERMS).split()


class Block:
    """Some documents and the impact of every item term that they hold."""

    def __init__(self, rows: pa.RecordBatch, n: int, total: int):
        lengths = 50 + 50 * rows.column("n_terms").to_numpy() * n // total
        self.size, self.terms = len(rows), rows.column("terms").flatten().to_numpy()
        held = pc.list_value_length(rows.column("terms")).to_numpy()
        self.document = np.repeat(np.arange(self.size), held)
        tf = rows.column("counts").flatten().to_numpy().astype(np.int64)
        self.impact = 1_000_000_000 * tf // (1000 * tf + 20 * lengths[self.document])

    def impacts(self, terms: np.ndarray) -> np.ndarray:
        """The impacts of some terms, given in ascending order, by documents."""
        out = np.zeros((len(terms), self.size))
        if len(terms):
            at = np.minimum(np.searchsorted(terms, self.terms), len(terms) - 1)
            hit = terms[at] == self.terms
            out[at[hit], self.document[hit]] = self.impact[hit]
        return out


@dataclass
class Tile:
    """Some items: their numbers, the terms they use and each one's weight in each item."""

    items: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def scores(self, block: Block) -> np.ndarray:
        """Exact scores, items by documents."""
        own = block.impacts(self.terms)
        found = np.zeros((len(self.items), own.shape[1]), np.int64)
        # What each term can add to a score at most bounds how many are summed at once.
        bounds = np.cumsum(self.weights.max(axis=0, initial=0) * own.max(axis=1, initial=0))
        start = 0
        while start < len(self.terms):
            before = bounds[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(bounds, before + EXACT)))
            found += (self.weights[:, start:stop] @ own[start:stop]).astype(np.int64)
            start = stop
        return found


def make_tiles(items: list[list[int]], weights: np.ndarray) -> list[Tile]:
    """Tiles of items given as lists of different term numbers."""
    tiles = []
    for start in range(0, len(items), TILE_ITEMS):
        part = items[start : start + TILE_ITEMS]
        used = np.unique(np.concatenate([np.array(x, np.int64) for x in part]))
        table = np.zeros((len(part), len(used)))
        for row, own in zip(table, part):
            at = np.searchsorted(used, own)
            row[at] = weights[own]
        tiles.append(Tile(np.arange(start, start + len(part)), used, table))
    return tiles


def best(item: np.ndarray, score: np.ndarray, order: np.ndarray, top: int) -> np.ndarray:
    """Positions of each item's highest scores, equal ones by ``order``."""
    at = np.lexsort((order, -score, item))
    starts = np.flatnonzero(np.diff(item[at], prepend=-1))
    rank = np.arange(len(at)) - np.repeat(starts, np.diff([*starts, len(at)]))
    return at[rank < top]


def _postings(documents: DataFrame, numbers: dict[bytes, int], folder: str) -> DataFrame:
    """``doc_id, n_terms, terms, counts`` of every document with a term, written under ``folder``."""
    shared = documents.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            lengths, found, times = [], [], []
            for text in batch.column(1):
                words = Counter(terms(text.as_py()))
                own = [(known[w], n) for w, n in words.items() if w in known]
                lengths.append(words.total())
                found.append([w for w, _ in own])
                times.append([n for _, n in own])
            columns = [pa.array(lengths, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int32()))]
            out = pa.record_batch([batch.column(0), *columns], names=["doc_id", "n_terms", "terms", "counts"])
            yield out.filter(pa.array(np.array(lengths, np.int64) > 0))

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows.mapInArrow(count, "doc_id long, n_terms long, terms array<int>, counts array<int>").write.parquet(folder)
    return documents.sparkSession.read.parquet(folder)


def _search_group(documents: DataFrame, texts: list[str | None], folder: str, top: int) -> DataFrame:
    """``item, doc_id, score`` of the best documents of every task for items numbered by their place."""
    spark = documents.sparkSession
    split = [sorted(set(terms(t))) for t in texts]
    numbers = {w: i for i, w in enumerate(sorted({w for words in split for w in words}))}
    postings = _postings(documents, numbers, folder)
    n, total = postings.agg(F.count(F.lit(1)), F.sum("n_terms")).first()
    holding = np.zeros(len(numbers), np.int64)
    held = postings.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df")).toArrow()
    holding[held.column("term").to_numpy()] = held.column("df").to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * int(df) + 1))) for df in holding], float)
    tiles = spark.sparkContext.broadcast(make_tiles([[numbers[w] for w in words] for words in split], weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Of each item the best so far: item, score and document.
        kept = [np.empty(0, np.int64)] * 3
        floor = np.ones(len(texts), np.int64)
        for batch in batches:
            for start in range(0, len(batch), BLOCK_DOCUMENTS):
                rows = batch.slice(start, BLOCK_DOCUMENTS)
                ids, block = rows.column("doc_id").fill_null(_NO_ID).to_numpy(), Block(rows, n, total)
                new = [kept]
                for tile in tiles.value:
                    scores = tile.scores(block)
                    row, column = np.nonzero(scores >= floor[tile.items][:, None])
                    new.append([tile.items[row], scores[row, column], ids[column]])
                item, value, order = (np.concatenate(x) for x in zip(*new))
                at = best(item, value, order, top)
                kept = [item[at], value[at], order[at]]
                full = np.flatnonzero(np.bincount(kept[0], minlength=len(texts)) == top)
                # From now on an item only looks at scores that reach its last place.
                floor[full] = kept[1][np.searchsorted(kept[0], full, side="right") - 1]
        ids = pa.array(kept[2], mask=kept[2] == _NO_ID)
        yield pa.record_batch([pa.array(kept[0]), ids, pa.array(kept[1])], names=["item", "doc_id", "score"])

    return postings.mapInArrow(score, "item long, doc_id long, score long")


# Stands for NULL among ids, after all others.
_NO_ID = np.iinfo(np.int64).max


def _item_groups(items: DataFrame) -> Iterator[list]:
    """Different rows ``(item_id, text)`` in groups of bounded size."""
    rows = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).distinct()
    group, size = [], 0
    for row in rows.orderBy("item_id", "text").toLocalIterator():
        length = len(row["text"] or "")
        if group and size + length > GROUP_BYTES:
            yield group
            group, size = [], 0
        group.append(row)
        size += length + 100
    yield group


def search(documents: DataFrame, items: DataFrame, folder: str, top: int = TOP) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` documents of every item with a score above 0.

    Equal scores go by ascending ``doc_id``, NULL last. NULL texts have no term and
    never match. Repeated documents each count and rank as rows of their own. Repeated
    items are searched once; items that share an id but not a text each have their own
    ranks. Empty tables give no row. Intermediate tables go to ``folder``.
    """
    spark = documents.sparkSession
    found = None
    for number, group in enumerate(_item_groups(items)):
        part = _search_group(documents, [r["text"] for r in group], f"{folder}/postings{number}", top)
        ids = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(group)], "item long, item_id long")
        part = part.join(F.broadcast(ids), "item").withColumn("group", F.lit(number))
        found = part if found is None else found.unionByName(part)
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    # Every task hands in its best; shares thin them out before an item's meet.
    item = ["group", "item"]
    share = F.pmod(F.xxhash64("doc_id", "score"), F.lit(SHARES))
    thinned = found.withColumn("place", F.row_number().over(Window.partitionBy(*item, share).orderBy(*order)))
    ranked = thinned.where(F.col("place") <= top).withColumn(
        "rank", F.row_number().over(Window.partitionBy(*item).orderBy(*order))
    )
    return ranked.where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's documents that come closest to each benchmark item."""
    items = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    return search(read_documents(spark, folder), items, warehouse_root(spark, "search", uuid.uuid4().hex))
