"""Fingerprints, near duplicates and mixing against brute force."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from starmart.llm import simhash
from starmart.llm.fingerprints import Digests, compare, likeness, paragraphs
from starmart.llm.mixing import mix_documents, source_targets, take_mix
from tests.llm.conftest import ODD_ROWS


def test_likeness_counts_shared_paragraphs():
    rng = random.Random(1)
    lines = [f"line number {i}" for i in range(60)]
    a = ["\n".join(rng.choices(lines, k=rng.randint(0, 150))) for _ in range(80)]
    b = [x if rng.random() < 0.1 else "\n".join(rng.choices(lines, k=rng.randint(0, 150))) for x in a]
    for x, y, found in zip(a, b, likeness(Digests.of(a), Digests.of(b))):
        p, q = Counter(paragraphs(x)), Counter(paragraphs(y))
        total = p.total() + q.total()
        assert found == pytest.approx(2 * (p & q).total() / total if total else 1)


def test_compare_odd_rows(odd, empty):
    found = odd.select(compare(F.col("text"), F.col("text"), F.lit(None).cast("string")).alias("c"), "text").collect()
    prints = {}
    for r in found:
        assert r["c"]["likeness"][0] == 1
        assert prints.setdefault(r["text"] or "", r["c"]["fingerprints"][0]) == r["c"]["fingerprints"][0]
    assert len(set(prints.values())) == len(prints)
    assert empty.select(compare(F.col("text"), F.col("text"))).count() == 0


def plain_simhash(text: str) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text).encode().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_bits():
    for text in ("", "one", "One two  THREE", "É a b c d e f a b c d", "x " * 50):
        assert simhash.simhash(text) == plain_simhash(text)


def test_trie_join_matches_brute_force():
    rng = np.random.default_rng(0)
    prints = rng.integers(0, 2**63, 20).astype(np.uint64)[rng.integers(0, 20, 1500)]
    for _ in range(6):
        flips = np.uint64(1) << rng.integers(0, 64, 1500).astype(np.uint64)
        prints = prints ^ np.where(rng.random(1500) < 0.6, flips, np.uint64(0))
    prints = np.unique(prints)
    buckets = np.zeros(len(prints), np.int64)
    brute = simhash.Groups(len(prints))
    brute.link(*np.nonzero(np.bitwise_count(prints[:, None] ^ prints[None]) <= 4))
    assert (simhash.trie_links(prints, buckets) == brute.label).all()


@pytest.mark.parametrize("share_rows", [20_000, 40])
def test_links_connect_all_close_fingerprints(spark, scratch, monkeypatch, share_rows):
    """Also when a key's fingerprints are split into shares."""
    monkeypatch.setattr(simhash, "SHARE_ROWS", share_rows)
    rng = np.random.default_rng(3)
    prints = np.repeat(rng.integers(0, 2**63, 4).astype(np.uint64), 150)
    for _ in range(5):
        prints = prints ^ (np.uint64(1) << rng.integers(0, 64, len(prints)).astype(np.uint64))
    prints = np.unique(prints)
    brute = simhash.Groups(len(prints))
    brute.link(*np.nonzero(np.bitwise_count(prints[:, None] ^ prints[None]) <= 4))
    signed = prints.view(np.int64).tolist()
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "print long"))
    roots = {r["node"]: r["root"] for r in simhash.connected(links, scratch()).collect()}
    pairs = {(roots.get(p, p), int(g)) for p, g in zip(signed, brute.label)}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def test_near_duplicates_odd_rows(odd, empty, scratch):
    found = {(r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(odd, scratch()).collect()}
    assert {(1, 1), (9, 1), (2, 2), (3, 2), (4, 2), (6, 6), (None, None)} <= found
    kept = simhash.keep_one_of_each(odd, scratch())
    assert kept.columns == odd.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 2, 5, 6, 10]
    assert simhash.near_duplicates(empty, scratch()).count() == 0


def test_targets_share_the_excess(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 400), (None, 90)], "source string, source_size long")
    found = {r["source"]: r["target"] for r in source_targets(sizes).collect()}
    # 2250 words to share by 5, 2, 1 and 5: first a and the NULL source reach their limits, then c is left with b.
    assert found["a"] == 20 and found[None] == 180
    assert found["b"] == pytest.approx(2050 * 2 / 3) and found["c"] == pytest.approx(2050 / 3)


def test_mix_reaches_its_targets(spark, scratch):
    rng = random.Random(5)
    rows = [(i, "w " * rng.randint(0, 30), "en", rng.choice(["a", "b", "c", None])) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    first, again = (mix_documents(docs, scratch()).toPandas() for _ in range(2))
    key = ["doc_id", "copies"]
    assert first[key].sort_values("doc_id").values.tolist() == again[key].sort_values("doc_id").values.tolist()
    assert len(first) == 3000 and first["copies"].between(0, 2).all()
    for _, source in first.groupby("source", dropna=False):
        assert (source["copies"] * source["size"]).sum() == pytest.approx(source["target"].iloc[0], abs=31)


def test_mix_includes_documents_as_often_as_expected(spark, scratch):
    """Over many documents of each class of sizes, with inclusion probabilities that differ by size."""
    rng = random.Random(8)
    rows = [(i, "w " * rng.choice([5, 20, 40, 90, 200]), rng.choice("aab")) for i in range(20_000)]
    mixed = mix_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"), scratch()).toPandas()
    chances = []
    for (_, expected), alike in mixed.groupby(["source", "expected"]):
        chances.append(expected)
        assert alike["copies"].mean() == pytest.approx(expected, abs=4 * 0.5 / len(alike) ** 0.5)
        assert alike["copies"].between(np.floor(expected), np.floor(expected) + 1).all()
    assert len(chances) == 10 and 0 < min(chances) < 1 and max(chances) <= 2
    for _, source in mixed.groupby("source"):
        assert (source["expected"] * source["size"]).sum() == pytest.approx(source["target"].iloc[0])
        assert (source["copies"] * source["size"]).sum() == pytest.approx(source["target"].iloc[0], abs=201)


def test_mix_odd_rows(odd, empty, scratch):
    mixed = mix_documents(odd, scratch())
    assert mixed.count() == len(ODD_ROWS)
    taken = take_mix(odd, scratch())
    assert taken.columns == odd.columns
    assert taken.count() == sum(r["copies"] for r in mixed.collect())
    assert mix_documents(empty, scratch()).count() == 0


def test_unrelated_texts_of_one_id_are_both_kept(spark, scratch):
    texts = [" ".join(f"{w}{i}" for i in range(60)) for w in ("apple", "stone")]
    docs = spark.createDataFrame([(1, texts[0]), (1, texts[1]), (2, texts[1])], "doc_id long, text string")
    assert {tuple(r) for r in simhash.keep_one_of_each(docs, scratch()).collect()} == {(1, t) for t in texts}
