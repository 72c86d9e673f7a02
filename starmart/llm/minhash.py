"""Near-duplicate documents by MinHash, verified step by step.

Two documents are linked when their sets of word shingles are similar enough, and
documents connected by links form a group. Texts with equal sets are copies; one
of them stands for all.

1. Every set gets a signature: its least value under each of ``HASHES`` hash
   functions. Signatures are cut into bands, and sets that agree on a whole band
   are candidates. Sets connected by candidates are brought to one task.
2. There, a candidate pair's signatures are compared batch by batch. From the
   matches so far follows the posterior distribution of the pair's similarity, and
   the pair is dropped once it is similar enough with a probability below ``MISS``.
3. Pairs that pass all batches are compared on their full sets. Only these links
   count.

Within a band's bucket, a set is only compared with those that no link connects it
to yet, so a large group of near copies costs about one comparison for each. More
candidates than a task should hold are split into shares; each pair of shares has a
task of its own. At the threshold itself a pair shares no band with a probability of
4 in a million, and less above it.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.shingles import mix, shingle_sets
from starmart.llm.simhash import Groups, connected
from starmart.llm.texts import read_documents
from starmart.sources.warehouse import warehouse_root

SHINGLE_WORDS = 5
PERCENT = 80

BANDS = 32
BAND_HASHES = 7
HASHES = BANDS * BAND_HASHES

# Hashes compared at once, and the chance at which a pair that may still be similar is given up.
BATCH = 32
MISS = 1e-6

# Shingles of a share of candidates; a task holds two shares at most, or one longer text.
SHARE_SHINGLES = 500_000

_rng = np.random.default_rng(11)
_MASKS = _rng.integers(0, 1 << 32, HASHES, np.uint32)
_FACTORS = _rng.integers(0, 1 << 31, HASHES, np.uint32) * np.uint32(2) + np.uint32(1)

_SKETCH = "row long, doc_id long, text string, n_shingles long, low long, high long, signature binary"


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The lowest 16 bits of each hash function's least value, for sets that are not empty."""
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    found = np.empty((len(sets), HASHES), np.uint16)
    for i in range(HASHES):
        found[:, i] = np.minimum.reduceat((values ^ _MASKS[i]) * _FACTORS[i], starts) & np.uint32(0xFFFF)
    return found


def sketch_documents(documents: DataFrame, folder: str, shingle_words: int) -> DataFrame:
    """Every row, numbered, with its set's size, 128-bit digest and signature, written under ``folder``."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            done = 0
            for sets in shingle_sets(batch.column(1), shingle_words):
                sizes = np.array([len(s) for s in sets])
                some = np.flatnonzero(sizes)
                digests, marks = np.zeros((2, len(sets)), np.uint64), [None] * len(sets)
                if len(some):
                    full = [sets[i] for i in some]
                    starts = np.cumsum([0, *sizes[some]])[:-1]
                    for digest, factor in zip(digests, (0xC4CEB9FE1A85EC53, 0xBF58476D1CE4E5B9)):
                        digest[some] = np.add.reduceat(mix(np.concatenate(full), factor), starts)
                    for i, signature in zip(some, signatures(full)):
                        marks[i] = signature.tobytes()
                own = batch.slice(done, len(sets))
                numbers = pa.array(np.arange(row, row + len(sets)))
                columns = [numbers, *own.columns, pa.array(sizes, pa.int64()), *(pa.array(d.view(np.int64)) for d in digests)]
                names = ["row", "doc_id", "text", "n_shingles", "low", "high", "signature"]
                yield pa.record_batch([*columns, pa.array(marks, pa.binary())], names=names)
                done, row = done + len(sets), row + len(sets)

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows.mapInArrow(sketch, _SKETCH).write.parquet(folder)
    return documents.sparkSession.read.parquet(folder)


@cache
def least_matches(percent: int) -> list[tuple[int, int]]:
    """For each number of hashes compared, the least matches with which a pair goes on.

    Before the comparison every similarity is equally likely. After m matches of n, it
    reaches t with the probability that n + 1 trials of chance t succeed m times or fewer.
    """
    t, found = percent / 100, []
    for n in range(BATCH, HASHES + 1, BATCH):
        reached = 0.0
        for m in range(n + 1):
            reached += math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
            if reached >= MISS:
                break
        found.append((n, m))
    return found


def similar_links(marks: np.ndarray, sets: list[np.ndarray], side: np.ndarray, percent: int) -> np.ndarray:
    """Verified links that connect the same groups as all similar candidate pairs do.

    Where both sides occur, only pairs across them are looked at.
    """
    groups, sizes, links = Groups(len(sets)), np.array([len(s) for s in sets]), []
    across = side.min() != side.max()
    keys = np.ascontiguousarray(marks).view(f"V{2 * BAND_HASHES}")
    bands = np.stack([np.unique(keys[:, b], return_inverse=True)[1] for b in range(BANDS)], axis=1)
    for band in range(BANDS):
        order = np.argsort(bands[:, band], kind="stable")
        runs = np.split(order, np.flatnonzero(np.diff(bands[order, band])) + 1)
        for rest in runs:
            while len(rest) > 1:
                x, rest = rest[0], rest[1:]
                apart = groups.label[rest] != groups.label[x]
                if not apart.any() and (groups.label[rest] == groups.label[rest[0]]).all():
                    break
                others = rest[apart & (side[rest] != side[x])] if across else rest[apart]
                # Pairs that agree on an earlier band were compared there.
                others = others[~(bands[others, :band] == bands[x, :band]).any(axis=1)]
                small, large = np.minimum(sizes[others], sizes[x]), np.maximum(sizes[others], sizes[x])
                others = others[100 * small >= percent * large]
                matches = np.zeros(len(others), np.int64)
                for n, least in least_matches(percent):
                    matches += (marks[others, n - BATCH : n] == marks[x, n - BATCH : n]).sum(axis=1)
                    others, matches = others[matches >= least], matches[matches >= least]
                near = []
                for y in others:
                    shared = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
                    if 100 * shared >= percent * (sizes[x] + sizes[y] - shared):
                        near.append(y)
                if near:
                    groups.link(np.full(len(near), x), np.array(near))
                    links += [(x, y) for y in near]
    return np.array(links, np.int64).reshape(-1, 2)


def near_links(sketches: DataFrame, sets: DataFrame, folder: str, shingle_words: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` between the rows that stand for similar sets."""
    width = 2 * BAND_HASHES
    key = [F.xxhash64(F.lit(i), F.expr(f"substring(signature, {i * width + 1}, {width})")) for i in range(BANDS)]
    keyed = sets.select("row", F.explode(F.array(*key)).alias("key"))
    meeting = keyed.groupBy("key").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    candidates = keyed.join(meeting, "key").where("row != first").select(F.col("row").alias("a"), F.col("first").alias("b"))
    roots = connected(candidates, f"{folder}/candidates")
    members = roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
    sized = members.join(sets.select(F.col("row").alias("node"), "n_shingles"), "node")
    shares = sized.groupBy("root").agg(F.ceil(F.sum("n_shingles") / SHARE_SHINGLES).cast("int").alias("shares"))
    own = F.pmod(F.xxhash64("node"), F.col("shares")).cast("int")
    placed = sized.join(shares, "root").select(
        F.col("node").alias("row"), "root", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("other")
    )
    rows = sketches.select("row", "text", "signature").join(placed, "row").select(
        "row", "text", "signature", "own", "root", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two")
    )

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        sets = [s for part in shingle_sets(table.column("text").combine_chunks(), shingle_words) for s in part]
        marks = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint16).reshape(-1, HASHES)
        links = similar_links(marks, sets, table.column("own").to_numpy(), percent)
        numbers = table.column("row").to_numpy()
        return pa.table({"a": numbers[links[:, 0]], "b": numbers[links[:, 1]]})

    return rows.groupBy("root", "one", "two").applyInArrow(compare, "a long, b long")


def near_duplicates(
    documents: DataFrame, folder: str, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT
) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row.

    ``component_id`` is the least id of a row's group, and ``kept`` marks the rows
    that carry it. Texts without words, NULL included, have no shingle and are linked
    with nothing. Repeated rows are copies of each other. NULL ids take part and never
    name a group unless all its ids are NULL; such rows are not kept. An empty table
    gives no row. Intermediate tables go to ``folder``.
    """
    sketches = sketch_documents(documents, f"{folder}/sketches", shingle_words)
    digest = ["low", "high"]
    sets = sketches.where("n_shingles > 0").groupBy(*digest).agg(
        F.min("row").alias("row"), F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"),
        F.first("signature").alias("signature"),
    )
    sets.write.parquet(f"{folder}/sets")
    sets = documents.sparkSession.read.parquet(f"{folder}/sets")
    roots = connected(near_links(sketches, sets, folder, shingle_words, percent), f"{folder}/groups")
    rooted = sets.join(roots, sets["row"] == roots["node"], "left").select(
        *digest, "first_id", F.coalesce("root", "row").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(least, "root").select(*digest, "component_id", F.lit(True).alias("grouped"))
    component = F.when(F.col("grouped"), F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    return (
        sketches.select("doc_id", "n_shingles", *digest)
        .join(named, digest, "left")
        .select("doc_id", "n_shingles", component)
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of the folder's documents that share at least 85 % of their five-word shingles."""
    return near_duplicates(read_documents(spark, folder), warehouse_root(spark, "minhash", uuid.uuid4().hex), percent=85)
