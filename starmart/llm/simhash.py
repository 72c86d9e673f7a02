"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint bit is set when it is set in more than half of the hashes of a
text's word shingles. Fingerprints within ``max_bits`` are linked, and documents
connected by links form a group.

Only different fingerprints are compared, however many copies each has. The 64
bits fall into ``BLOCKS`` blocks; two fingerprints within ``max_bits`` agree on at
least ``BLOCKS - max_bits`` of them. So every fingerprint is sent once for each
choice of that many blocks, and those that agree there meet. They are joined by
walking a binary trie against itself: node pairs descend together bit by bit and
add up their differing bits, and a pair is dropped once these exceed the limit, or
once both nodes lie in one group already. Each task passes on a spanning tree
of the links it found, and the groups of all tasks are merged by repeated
minimum exchange.

Fingerprints that meet in large numbers are split: each share is joined with
itself and with every other share, in tasks of their own.
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.texts import read_documents
from starmart.sources.warehouse import warehouse_root

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
BLOCKS = 6

# Fingerprints of one key that are joined at once, fingerprints and node pairs that a task holds.
SHARE_ROWS = 20_000
TASK_ROWS = 100_000
FRONTIER = 1 << 19

_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))
_LOWERED = bytes.maketrans(_UPPER, _LOWER)


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint; 0 for a text without words (NULL, empty or white space).

    Only A-Z are lower-cased and words end at ASCII white space only. A text with
    fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWERED).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(itertools.accumulate(map(len, words), lambda a, b: a + b + 1))
    starts = [0, *(e + 1 for e in ends[:-1])]
    last = ends[shingle_words - 1 :] or ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, last)], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a signed 64-bit number."""

    @F.arrow_udf("long")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = (simhash(x.as_py(), shingle_words) for x in texts)
            yield pa.array(np.fromiter(found, np.uint64, len(texts)).view(np.int64))

    return hashed(text)


class Groups:
    """Labels of groups over positions 0..n-1, merged in bulk."""

    def __init__(self, n: int):
        self.label = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        """Merge the groups of every pair; each label becomes the least position of its group."""
        while True:
            x, y = self.label[a], self.label[b]
            if (x == y).all():
                return
            low, high = np.minimum(x, y), np.maximum(x, y)
            np.minimum.at(self.label, high, low)
            while (self.label[self.label] != self.label).any():
                self.label = self.label[self.label]

    def uniform_runs(self) -> np.ndarray:
        """For each position, the number of label changes before it."""
        return np.concatenate([[0, 0], np.cumsum(self.label[1:] != self.label[:-1])])[: len(self.label) + 1]


def trie_links(prints: np.ndarray, buckets: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Group labels of fingerprints linked within their bucket, by walking its trie against itself.

    Rows must be sorted by bucket and fingerprint. A node is a run of rows with a
    common prefix. The walk is repeated with a growing bit limit, so that rows
    close to one another are grouped before the wider limits look at them.
    """
    n = len(prints)
    groups = Groups(n)
    if n < 2:
        return groups.label
    edges = np.flatnonzero(np.concatenate([[True], buckets[1:] != buckets[:-1], [True]]))
    roots = np.stack([edges[:-1], edges[1:]], axis=1)
    roots = roots[roots[:, 1] - roots[:, 0] > 1]
    # ones[d][i]: rows before i whose bit d, from the highest, is set.
    ones = np.zeros((64, n + 1), np.int32)
    for d in range(64):
        np.cumsum((prints >> np.uint64(63 - d)) & np.uint64(1), dtype=np.int32, out=ones[d, 1:])
    for limit in range(1, max_bits + 1):
        stack = [(0, np.hstack([roots, roots]), np.zeros(len(roots), np.int8))]
        while stack:
            depth, pairs, spent = stack.pop()
            if len(pairs) > FRONTIER:
                half = len(pairs) // 2
                stack += [(depth, pairs[half:], spent[half:]), (depth, pairs[:half], spent[:half])]
                continue
            single = (pairs[:, 1] - pairs[:, 0] == 1) & (pairs[:, 3] - pairs[:, 2] == 1)
            if single.any():
                a, b = pairs[single, 0], pairs[single, 2]
                near = np.bitwise_count(prints[a] ^ prints[b]) <= limit
                groups.link(a[near], b[near])
                pairs, spent = pairs[~single], spent[~single]
            if not len(pairs):
                continue
            # Nodes that lie in one group have nothing left to link.
            runs = groups.uniform_runs()
            one = (runs[pairs[:, 1]] == runs[pairs[:, 0] + 1]) & (runs[pairs[:, 3]] == runs[pairs[:, 2] + 1])
            done = one & (groups.label[pairs[:, 0]] == groups.label[pairs[:, 2]])
            pairs, spent = pairs[~done], spent[~done]
            count = ones[depth]
            cut = pairs[:, 1::2] - (count[pairs[:, 1::2]] - count[pairs[:, 0::2]])
            a0, a1, b0, b1 = pairs.T
            ac, bc = cut.T
            same = (a0 == b0) & (a1 == b1)
            children = [
                (np.stack([a0, ac, b0, bc], axis=1), spent, None),
                (np.stack([ac, a1, bc, b1], axis=1), spent, None),
                (np.stack([a0, ac, bc, b1], axis=1), spent + 1, None),
                (np.stack([ac, a1, b0, bc], axis=1), spent + 1, same),
            ]
            kept, costs = [], []
            for child, cost, twice in children:
                some = (child[:, 1] > child[:, 0]) & (child[:, 3] > child[:, 2]) & (cost <= limit)
                some &= ~((child[:, 0] == child[:, 2]) & (child[:, 1] - child[:, 0] == 1))
                if twice is not None:  # a node against itself meets its two halves once
                    some &= ~twice
                kept.append(child[some])
                costs.append(cost[some])
            stack.append((depth + 1, np.concatenate(kept), np.concatenate(costs).astype(np.int8)))
    return groups.label


def block_masks(max_bits: int = MAX_BITS, blocks: int = BLOCKS) -> list[int]:
    """Bit masks of every choice of blocks on which two close fingerprints may agree."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    bits = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in itertools.combinations(bits, blocks - max_bits)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` between different fingerprints that connect the same groups as all close pairs do."""
    masks = [_signed(m) for m in block_masks(max_bits)]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)])
    keyed = prints.select("print", F.explode(keys).alias("key"))
    meeting = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shares = F.ceil(F.col("n") / SHARE_ROWS).cast("int")
    own = F.pmod(F.xxhash64("print"), shares).cast("int")
    placed = keyed.join(meeting, "key").select("print", "key", own.alias("own"), F.explode(F.sequence(F.lit(0), shares - 1)).alias("other"))
    bucket = F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((2, 0), np.int64)

        def joined(rows: np.ndarray) -> pa.RecordBatch:
            found, buckets = rows[0].view(np.uint64), rows[1]
            order = np.lexsort((found, buckets))
            found, buckets = found[order], buckets[order]
            again = (found[1:] == found[:-1]) & (buckets[1:] == buckets[:-1])
            found, buckets = (x[np.concatenate([[True], ~again])[: len(x)]] for x in (found, buckets))
            label = trie_links(found, buckets, max_bits)
            linked = np.flatnonzero(label != np.arange(len(label)))
            pairs = np.unique(np.stack([found[linked], found[label[linked]]]).view(np.int64), axis=1)
            pairs = pairs[:, pairs[0] != pairs[1]]
            return pa.record_batch([pa.array(x) for x in pairs], names=["a", "b"])

        for batch in batches:
            held = np.hstack([held, np.stack([c.to_numpy() for c in batch.columns])])
            if held.shape[1] >= TASK_ROWS:
                # The last bucket may go on in the next batch.
                whole = int(np.flatnonzero(held[1] == held[1, -1])[0])
                if whole:
                    yield joined(np.ascontiguousarray(held[:, :whole]))
                    held = held[:, whole:]
        yield joined(np.ascontiguousarray(held))

    rows = placed.select("print", bucket.alias("bucket")).repartition("bucket").sortWithinPartitions("bucket")
    return rows.mapInArrow(link, "a long, b long")


def connected(links: DataFrame, folder: str) -> DataFrame:
    """The least member ``root`` of the group of every linked ``node``.

    Every node in turn passes the least of its neighbours to the larger, then to
    the smaller ones, until each group is a star around its least member. Each
    round is written under ``folder``, so a lost executor costs one round at most.
    """
    spark = links.sparkSession

    def stored(df: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        df.write.parquet(f"{folder}/{name}")
        df = spark.read.parquet(f"{folder}/{name}")
        digest = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        return df, tuple(df.agg(F.count(F.lit(1)), digest).first())

    def least(both: DataFrame) -> DataFrame:
        return both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))

    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, state = stored(ordered, "links")
    for i in itertools.count():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(least(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = large.join(least(large), "a")
        small = small.select("a", F.col("low").alias("b")).unionByName(small.select(F.col("b").alias("a"), F.col("low").alias("b")))
        edges, new = stored(small.where("a != b").distinct(), f"round{i}")
        if new == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = new


def near_duplicates(
    documents: DataFrame, folder: str, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``doc_id``, ``print``, ``text_hash``, the group's ``root`` and its least id, ``component_id``, for every row.

    Groups may share their least id where ids repeat; ``root`` is a group's own.

    NULL ids take part and never name a group unless all its ids are NULL.
    Intermediate tables go to ``folder``.
    """
    spark = documents.sparkSession
    text = F.col("text").cast("string")
    rows = documents.select("doc_id", F.xxhash64(text).alias("text_hash"), fingerprint(text, shingle_words).alias("print"))
    rows.write.parquet(f"{folder}/prints")
    rows = spark.read.parquet(f"{folder}/prints")
    prints = rows.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    roots = connected(near_links(prints, max_bits), f"{folder}/groups")
    rooted = prints.join(roots, prints["print"] == roots["node"], "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root")
    )
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rows.join(rooted.join(groups, "root").select("print", "root", "component_id"), "print")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    found = near_duplicates(read_documents(spark, folder), warehouse_root(spark, "simhash", uuid.uuid4().hex))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def _row_keys(doc_id: str, text_hash: Column) -> tuple[Column, Column]:
    return F.coalesce(F.col(doc_id).cast("string"), F.lit("null")), text_hash


def keep_one_of_each(documents: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the least id, with all its columns."""
    found = near_duplicates(documents, folder)
    # NULL ids come last; repeated rows are equal here and are thinned out below.
    chosen = found.groupBy("root").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_hash")).alias("first")
    )
    # The two keys are never NULL, so the join and the removal of repeated rows share one shuffle.
    names = [f"_key{i}_{uuid.uuid4().hex}" for i in range(2)]
    chosen = chosen.select(*(k.alias(n) for k, n in zip(_row_keys("first.doc_id", F.col("first.text_hash")), names))).distinct()
    keyed = documents.withColumns(dict(zip(names, _row_keys("doc_id", F.xxhash64(F.col("text").cast("string"))))))
    return keyed.join(chosen, names, "left_semi").dropDuplicates(names).drop(*names)
