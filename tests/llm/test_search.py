"""Ranked search against a plain implementation of the same scores."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from starmart.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text: str | None) -> list[str]:
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain_search(documents: list[tuple], items: list[tuple], top: int) -> set[tuple]:
    counts = {i: Counter(plain_terms(t)) for i, t in documents}
    n, total = sum(1 for c in counts.values() if c), sum(c.total() for c in counts.values())
    df = Counter(w for c in counts.values() for w in c)
    out = set()
    for item, text in items:
        scores = []
        for i, c in counts.items():
            m = 50 + 50 * c.total() * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * m))
                for w in set(plain_terms(text))
                if c[w]
            )
            scores += [(-score, i)] if score > 0 else []
        out |= {(item, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:top], start=1)}
    return out


def test_scores_stay_exact_beyond_the_precision_of_floats():
    class Known:
        def impacts(self, terms):
            return np.full((len(terms), 3), 2.0**26 - 1)

    weights = np.full((2, 9), 2.0**26 - 3)
    weights[0, 5:] = 0
    found = search.Tile(np.arange(2), np.arange(9), weights).scores(Known())
    assert found.tolist() == [[n * (2**26 - 1) * (2**26 - 3)] * 3 for n in (5, 9)]


def test_matches_plain_search(spark, scratch, monkeypatch):
    """Also when items need several passes, tiles and blocks."""
    monkeypatch.setattr(search, "GROUP_BYTES", 2000)
    monkeypatch.setattr(search, "TILE_ITEMS", 7)
    monkeypatch.setattr(search, "BLOCK_DOCUMENTS", 50)
    rng = random.Random(4)
    words = [f"w{i}" for i in range(60)] + ["É", "é", "WORD", "word", "x-y", "_z", "日本"]
    texts = [" ".join(rng.choices(words, k=rng.choice([0, 1, 3, 20, 90]))) for _ in range(250)]
    documents = [(i, texts[i % 200]) for i in range(len(texts))]  # the last fifty repeat earlier texts, for ties
    items = [(i, " ".join(rng.choices(words + ["unknown"], k=8))) for i in range(40)] + [(40, ""), (41, None)]
    found = search.search(
        spark.createDataFrame(documents, "doc_id long, text string").repartition(5),
        spark.createDataFrame(items, "item_id long, text string"),
        scratch(),
        top=10,
    )
    assert {tuple(r) for r in found.collect()} == plain_search(documents, items, 10)


def test_odd_rows(spark, odd, empty, scratch):
    items = spark.createDataFrame([(1, "the cat"), (1, "the cat"), (None, "without"), (3, None)], "item_id long, text string")
    found = [tuple(r)[:3] for r in search.search(odd, items, scratch()).collect()]
    assert sorted(found, key=str) == [(1, 1, 1), (1, 2, 9), (None, 1, None)]
    assert search.search(empty, items, scratch()).count() == 0
    assert search.search(odd, items.where("false"), scratch()).count() == 0
