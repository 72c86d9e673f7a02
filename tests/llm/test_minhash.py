"""MinHash near duplicates against brute force on all pairs."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm import minhash
from starmart.llm.shingles import shingle_sets
from tests.llm.conftest import ODD_ROWS


def plain_shingles(text: str | None) -> set[bytes]:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    return {b" ".join(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_groups(rows: list[tuple], percent: int) -> dict[int, int]:
    sets = {i: plain_shingles(text) for i, text in rows}
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return {i: top(i) for i in sets}


def test_shingle_sets_match_plain_sets():
    texts = ["a b c d e f", "A  b\tC d e F ", "a b", "a", "", None, "a b c d e a b c d e a b c d e", "É b c d e", "é b c d e"]
    found = [s for part in shingle_sets(pa.array(texts), 5) for s in part]
    plain = [plain_shingles(t) for t in texts]
    assert [len(s) for s in found] == [len(p) for p in plain]
    for x, p in zip(found, plain):
        for y, q in zip(found, plain):
            assert len(np.intersect1d(x, y)) == len(p & q)


@pytest.mark.parametrize("share", [500_000, 2_000])
def test_groups_match_brute_force(spark, scratch, monkeypatch, share):
    """Also when a group of candidates is split into shares."""
    monkeypatch.setattr(minhash, "SHARE_SHINGLES", share)
    rng = random.Random(2)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for _ in range(6):
        text = rng.choices(words, k=rng.randint(60, 200))
        for _ in range(30):
            if rng.random() < 0.7:  # near copies drift apart, so that groups are chains
                text = list(text)
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append((len(rows) + 1, " ".join(text)))
    rows += [(1000 + i, t) for i, t in enumerate(["", " \n", "w1 w2", "W1  w2", "w2 w1"])]
    rng.shuffle(rows)
    found = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), scratch(), percent=85).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == plain_groups(rows, 85)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)
    assert {r["doc_id"]: r["n_shingles"] for r in found} == {i: len(plain_shingles(t)) for i, t in rows}


def test_a_pair_is_given_up_only_when_it_is_hardly_similar():
    limits = minhash.least_matches(80)
    assert [n for n, _ in limits] == list(range(32, 225, 32))
    assert all(0 < m < 0.8 * n for n, m in limits)


def test_odd_rows(odd, empty, scratch):
    found = [tuple(r) for r in minhash.near_duplicates(odd, scratch()).collect()]
    assert len(found) == len(ODD_ROWS)
    assert {(2, 0, 2, True), (3, 0, 3, True), (4, 0, 4, True), (9, 7, 1, False), (None, 1, None, False)} <= set(found)
    assert found.count((6, 5, 6, True)) == 2
    assert minhash.near_duplicates(empty, scratch()).count() == 0
