"""Hard negatives for contrastive training, mined from labelled vectors.

An anchor's positives are the rows of its own label with the highest scores, a score
being the inner product of two vectors rounded to whole numbers. A positive's
negatives are rows of other labels that score close to it: at most as high as the
positive, and at least ``NEAR_PERCENT`` of that.

The windows of an anchor's positives overlap. Their upper limits cut the scores into
disjoint slots, one below each limit, and every negative falls into one slot. Each
task keeps the best few of every slot, and so do the steps that combine tasks. The
best below a limit are then the best of its slot merged with those of the slot below,
so that one merge from the lowest slot upwards answers all windows.

Rows and anchors meet in a grid of blocks of bounded size, each scored by one dense
product. Ties go to the smaller id everywhere.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.lineage import pinned

SCALE = 256
POSITIVES = 5
NEGATIVES = 5
NEAR_PERCENT = 80

BLOCK_ROWS = 8192
BLOCK_ANCHORS = 1024

_HIGHEST = np.iinfo(np.int64).max


@dataclass
class Block:
    """Rows in the order of their ids, each id once."""

    table: pa.Table
    ids: np.ndarray
    labels: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> Block:
        table = table.sort_by([("id", "ascending"), ("digest", "ascending")]).combine_chunks()
        ids = table.column("id").to_numpy()
        table = table.filter(pa.array(np.append(True, ids[1:] != ids[:-1])[: len(ids)])).combine_chunks()
        return cls(table, table.column("id").to_numpy(), table.column("label").to_numpy())

    def matrix(self, width: int) -> np.ndarray:
        """Whole-number components; shorter vectors end in zeros."""
        lengths = pc.list_value_length(self.table.column("vector")).to_numpy()
        out = np.zeros((len(lengths), width))
        out[np.arange(width) < lengths[:, None]] = np.floor(SCALE * pc.list_flatten(self.table.column("vector")).to_numpy())
        return out

    def scores(self, other: Block) -> np.ndarray:
        longest = [pc.max(pc.list_value_length(x.table.column("vector"))).as_py() or 0 for x in (self, other)]
        return inner_products(self.matrix(max(longest)), other.matrix(max(longest)))


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number rows; those beyond 64 bits stop at the last number that fits."""
    bound = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if bound < 1 << 53:
        return (a @ b.T).astype(np.int64)
    exact = [np.array([int(x) for x in m.flat], object).reshape(m.shape) for m in (a, b)]
    return np.clip(exact[0] @ exact[1].T, -_HIGHEST, _HIGHEST).astype(np.int64)


def highest(scores: np.ndarray, allowed: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's ``n`` highest allowed scores, equal ones from the left."""
    if scores.shape[1] > n:
        last = np.partition(np.where(allowed, scores, -_HIGHEST), -n, axis=1)[:, -n]
        allowed = allowed & (scores >= last[:, None])
    row, column = np.nonzero(allowed)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < n
    return row[first], column[first]


_FOUND = "anchor_id long, slot int, id long, score long"


def _found(anchors: Block, rows: Block, parts: list[tuple[np.ndarray, np.ndarray]], scores: np.ndarray) -> pa.Table:
    row, column = (np.concatenate(x) for x in zip(*parts))
    slot = np.repeat(np.arange(len(parts), dtype=np.int32), [len(r) for r, _ in parts])
    return pa.table({"anchor_id": anchors.ids[row], "slot": slot, "id": rows.ids[column], "score": scores[row, column]})


def near_positives(left: pa.Table, right: pa.Table) -> pa.Table:
    """The best rows of each anchor's label, all in slot 0."""
    anchors, rows = Block.of(left), Block.of(right)
    scores = anchors.scores(rows)
    allowed = (anchors.labels[:, None] == rows.labels) & (anchors.ids[:, None] != rows.ids)
    return _found(anchors, rows, [highest(scores, allowed, POSITIVES)], scores)


def slot_negatives(left: pa.Table, right: pa.Table) -> pa.Table:
    """The best rows of other labels in each slot below the scores of an anchor's positives."""
    anchors, rows = Block.of(left), Block.of(right)
    scores = anchors.scores(rows)
    # Descending; missing positives leave empty slots at the end, equal ones leave all but the last empty.
    limits = np.full((len(anchors.ids), POSITIVES + 1), -_HIGHEST - 1)
    for own, found in zip(limits, anchors.table.column("limits").to_pylist()):
        own[: len(found)] = found
    other = anchors.labels[:, None] != rows.labels
    parts = []
    for slot in range(POSITIVES):
        within = (scores <= limits[:, slot, None]) & (scores > limits[:, slot + 1, None])
        parts.append(highest(scores, other & within, NEGATIVES))
    return _found(anchors, rows, parts, scores)


def _best(found: DataFrame, n: int) -> DataFrame:
    """The best ``n`` of every slot over all blocks, numbered from 1 by ``place``."""
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.col("score").desc(), "id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= n)


def mine_negatives(vectors: DataFrame, anchor: Column) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``anchor`` tells which of
    its rows are anchors. Rows with a NULL id, label or vector, or with a component
    that is NULL or not finite, take no part. Vectors shorter than others end in zeros.
    Repeated rows count once, and so does an id with different rows: one of them, the
    same on every run, stands for it. Anchors without positives, and positives without
    negatives, have no row.
    """
    vector = F.col("embedding").cast("array<double>")
    usable = ~F.exists("vector", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("id"), F.xxhash64("label").alias("label"), vector.alias("vector"),
        F.coalesce(anchor, F.lit(False)).alias("anchor"), F.col("label").isNotNull().alias("labelled"),
    )
    rows = rows.where(F.col("id").isNotNull() & F.col("labelled") & F.col("vector").isNotNull()).where(usable)
    rows = rows.select("id", "label", "vector", "anchor", F.xxhash64("label", "vector").alias("digest"))
    n_rows, n_anchors = rows.agg(F.count(F.lit(1)), F.count_if("anchor")).first()
    row_blocks, anchor_blocks = max(1, -(-n_rows // BLOCK_ROWS)), max(1, -(-n_anchors // BLOCK_ANCHORS))

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    def own(blocks: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")

    def meet(anchors: DataFrame, compare) -> DataFrame:
        # Renamed, as both sides come from the same rows.
        anchors = anchors.toDF(*anchors.columns)
        left = anchors.withColumn("a", own(anchor_blocks)).withColumn("b", every(row_blocks)).groupBy("a", "b")
        right = rows.withColumn("b", own(row_blocks)).withColumn("a", every(anchor_blocks)).groupBy("a", "b")
        return left.cogroup(right).applyInArrow(compare, _FOUND)

    anchors = rows.where("anchor")
    positives = pinned(_best(meet(anchors, near_positives), POSITIVES))
    limits = positives.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list("score"), False).alias("limits"))
    slots = _best(meet(anchors.join(limits, "id"), slot_negatives), NEGATIVES)
    # In the order of slots and places, the negatives below a positive are one run that starts at its slot.
    merged = slots.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("slot", "place", "id", "score"))).alias("below"))
    hundred = [F.col(c).cast("decimal(20,0)") * n for c, n in (("positive_score", NEAR_PERCENT), ("negative_score", 100))]
    windows = positives.join(merged, "anchor_id").select(
        "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
        F.posexplode(F.slice(F.filter("below", lambda x: x["slot"] >= F.col("place") - 1), 1, NEGATIVES)).alias("position", "found"),
    )
    return windows.select(
        "anchor_id", "positive_id", (F.col("position") + 1).alias("rank"), F.col("found.id").alias("negative_id"),
        "positive_score", F.col("found.score").alias("negative_score"),
    ).where(hundred[0] <= hundred[1])
