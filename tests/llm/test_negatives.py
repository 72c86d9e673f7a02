"""Mined negatives against a plain search over all rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_mining(rows: list[tuple]) -> set[tuple]:
    whole = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows}
    out = set()
    for a in (i for i in whole if i % 10 == 0):
        scores = {i: sum(x * y for x, y in zip(whole[a][0], v)) for i, (v, _) in whole.items()}
        ranked = sorted((i for i in whole if i != a), key=lambda i: (-scores[i], i))
        for p in [i for i in ranked if whole[i][1] == whole[a][1]][:5]:
            near = [
                i for i in ranked
                if whole[i][1] != whole[a][1] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]
            ]
            out |= {(a, p, r, i, scores[p], scores[i]) for r, i in enumerate(near[:5], start=1)}
    return out


@pytest.mark.parametrize("scale", [0.5, 1e5])
def test_matches_plain_mining(spark, monkeypatch, scale):
    """With ties, anchors of rare labels, several blocks, and products beyond the precision of floats."""
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 60)
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", 7)
    rng = np.random.default_rng(8)
    centres = rng.normal(0, 1, (4, 6))
    vectors = np.round(centres[rng.integers(0, 4, 300)] + rng.normal(0, 0.4, (300, 6)), 1).astype(np.float32)
    vectors = (vectors * np.float32(scale)).astype(np.float32)
    labels = np.where(np.arange(300) % 97 == 0, 9, rng.integers(0, 4, 300))
    rows = [(i, v.tolist(), int(x)) for i, (v, x) in enumerate(zip(vectors, labels))]
    found = negatives.mine_negatives(spark.createDataFrame(rows, SCHEMA).repartition(4), F.col("vec_id") % 10 == 0)
    assert {tuple(r) for r in found.collect()} == plain_mining(rows)


def test_products_beyond_64_bits_stop_there():
    a = np.array([[1.0, 2.0**40 + 1], [2.0**60, 0.0]])
    assert negatives.inner_products(a, a).tolist() == [[min(1 + (2**40 + 1) ** 2, 2**63 - 1), 2**60], [2**60, 2**63 - 1]]


def test_odd_rows(spark):
    good = [(i, [1.0, i / 10], i % 2) for i in range(8)]
    bad = [(20, None, 0), (21, [1.0, None], 1), (22, [float("nan")], 1), (23, [float("inf"), 0.0], 0), (24, [1.0, 1.0], None), (None, [1.0, 1.0], 0)]
    mined = [
        {tuple(r) for r in negatives.mine_negatives(spark.createDataFrame(rows, SCHEMA).withColumn("score", F.lit("x")), F.lit(True)).collect()}
        for rows in (good, good + bad + good[:3])
    ]
    assert mined[0] == mined[1] and mined[0]
    short = spark.createDataFrame([(1, [1.0], 0), (2, [1.0, 5.0], 0), (3, [1.0], 1), (4, [], 2)], SCHEMA)
    assert {tuple(r)[:4] for r in negatives.mine_negatives(short, F.col("vec_id") == 1).collect()} == {(1, 2, 1, 3)}
    assert negatives.mine_negatives(short.where("false"), F.lit(True)).count() == 0
