"""Classifiers and scores on made-up texts: held-out accuracy, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import language, likelihood, quality, sampling, word_counts
from tests.llm.conftest import ODD_ROWS

# Invented syllables of two languages and invented rude words.
SYLLABLES = {"xx": ["ka", "lo", "mi", "ter", "un"], "yy": ["shra", "ö", "pfen", "gu", "ist"]}
RUDE = ["grobian", "dummkopf"]


def sentence(rng: random.Random, lang: str, n: int = 40) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def labelled(spark):
    rng, rows = random.Random(2), []
    for i in range(600):
        lang = rng.choice(["xx", "yy"])
        words = sentence(rng, lang).split(" ")
        toxic = int(rng.random() < 0.3)
        if toxic:
            words.insert(rng.randint(0, len(words)), rng.choice(RUDE))
        rows.append((i, " ".join(words), lang, "a", toxic))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, toxic int").cache()


def test_language_on_held_out_texts(labelled, odd, empty):
    dictionaries = language.learn_dictionaries(labelled, ~language.is_held_out())
    guess = language.language(F.col("text"), dictionaries)
    rows = labelled.where(language.is_held_out()).select("lang", guess.alias("g")).collect()
    assert np.mean([r["g"]["lang"] == r["lang"] for r in rows]) > 0.97
    found = {r["doc_id"]: r["g"] for r in odd.select("doc_id", guess.alias("g")).collect()}
    assert all(found[i]["lang"] == "und" and not found[i]["accepted"] for i in (2, 3, 4))
    signs = odd.sparkSession.createDataFrame([("❤️ 123",), ("☎️",), ("\u0301 7",)], "text string")
    assert {r[0]["lang"] for r in signs.select(guess).collect()} == {"und"}
    assert language.keep_identified(odd).columns == odd.columns
    assert language.keep_identified(empty).count() == 0


def test_sample_holds_the_lowest_hashes_of_each_label(spark):
    """As a full sort gives them, with a frequent label, a rare one, repeated rows and NULLs."""
    ids = spark.range(30_000).select((F.col("id") % 20_000).alias("doc_id"))
    label = F.when(F.col("doc_id") < 20, "rare").when(F.col("doc_id") % 5 > 0, "frequent")
    rows = ids.withColumn("lang", label).unionByName(spark.createDataFrame([(None, "rare")], "doc_id long, lang string"))
    hashed = rows.where("doc_id is not null and lang is not null").distinct().withColumn("h", F.xxhash64("doc_id")).collect()
    expected = set()
    for lang in ("rare", "frequent"):
        expected |= {(r["doc_id"], lang) for r in sorted((r for r in hashed if r["lang"] == lang), key=lambda r: r["h"])[:50]}
    found = [tuple(r) for r in sampling.sample_ids(rows, "lang", 50).select("doc_id", "lang").collect()]
    assert len(found) == 70 and set(found) == expected
    assert sampling.sample_ids(rows.limit(0), "lang", 50).count() == 0


def test_likelihood_prefers_words_in_their_order(labelled, odd, empty):
    """Texts of alternating words score higher than the same words shuffled."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(10)]
    usual = [(i, " ".join(words[(i + k) % 10] for k in range(60)), None, None) for i in range(200)]
    mixed = [(1000 + i, " ".join(rng.sample(words * 6, 60)), None, None) for i in range(10)]
    docs = labelled.sparkSession.createDataFrame(usual + mixed, "doc_id long, text string, lang string, source string")
    scores = {r["doc_id"]: r["log_likelihood"] / r["n_words"] for r in likelihood.score_documents(docs).collect()}
    assert min(scores[i] for i in range(200)) > max(scores[1000 + i] for i in range(10)) + 1
    found = likelihood.score_documents(odd).collect()
    assert len(found) == len(ODD_ROWS) and all(r["log_likelihood"] <= 0 for r in found)
    assert {r["log_likelihood"] for r in found if r["n_words"] == 0} == {0.0}
    assert likelihood.score_documents(empty).count() == 0


def test_chances_are_those_of_an_exact_softmax():
    """Whether or not the word itself is among those drawn."""
    rng = np.random.default_rng(4)
    vectors, states = (rng.normal(0, 1, (n, likelihood.WIDTH)).astype(np.float32) for n in (40, 7))
    share = rng.random(40)
    share /= share.sum()
    exact = np.exp(vectors @ states.T) * share[:, None]
    exact /= exact.sum(axis=0)
    for word in range(40):
        own, alone = np.repeat(vectors[word : word + 1], 7, axis=0), np.full(7, np.log(share[word]))
        for drawn in (np.arange(40), np.delete(np.arange(40), word)):
            place = np.full(7, word if len(drawn) == 40 else -1)
            found = likelihood.log_chances(states, own, alone, vectors[drawn], share[drawn].astype(np.float32), place)
            assert np.exp(found) == pytest.approx(exact[word], rel=1e-4)


def test_distinct_numbers_are_found_without_sorting():
    numbers = np.random.default_rng(2).integers(0, 500, 300)
    marks, rank = np.zeros(501, bool), np.empty(501, np.uint16)
    for part in (numbers, numbers[:40] + 1):
        found, at = likelihood._distinct(part, marks, rank)
        expected, places = np.unique(part, return_inverse=True)
        assert (found == expected).all() and (at == places).all() and not marks.any()


def test_likelihood_tells_shuffled_content_words(spark):
    """Only the rare words of a large vocabulary change places; frequent words and all counts stay."""
    rng = random.Random(6)
    topics = [[f"t{t}n{i}" for i in range(20)] for t in range(100)]

    def text(nouns: list[str]) -> str:
        return " ".join(f"the {a} of" for a in nouns)

    usual = [rng.choices(topics[i % 100], k=20) for i in range(3000)]
    mixed = [rng.choices(topics[i % 100], k=20) for i in range(100)]
    every = [w for nouns in mixed for w in nouns]
    rng.shuffle(every)
    mixed = [every[i * 20 : i * 20 + 20] for i in range(100)]
    docs = spark.createDataFrame([(i, text(nouns)) for i, nouns in enumerate(usual + mixed)], "doc_id long, text string")
    scores = {r["doc_id"]: r["log_likelihood"] / r["n_words"] for r in likelihood.score_documents(docs).collect()}
    assert np.mean([scores[i] for i in range(3000)]) > np.mean([scores[3000 + i] for i in range(100)]) + 0.5


def test_rare_words_score_alike_by_way_of_the_join(labelled, odd):
    """However many words the tasks know the counts of, every document gets the same score."""
    for docs in (labelled.limit(200), odd):
        some, every = (likelihood.score_documents(docs, known).collect() for known in (50, likelihood.KNOWN))
        key = lambda r: (r["doc_id"] is None, r["doc_id"] or 0, r["n_words"], r["log_likelihood"])
        assert len(some) == len(every) == docs.count()
        for a, b in zip(sorted(some, key=key), sorted(every, key=key)):
            assert (a["doc_id"], a["n_words"]) == (b["doc_id"], b["n_words"])
            assert a["log_likelihood"] == pytest.approx(b["log_likelihood"], rel=1e-4, abs=1e-4)


def test_words_are_counted_exactly(spark, scratch):
    """More different words than any table of fixed size keeps apart, each with its own count."""
    rows = spark.range(0, 1_500_000, 1, 6).select((F.col("id") % 1500).alias("doc_id"), F.concat(F.lit("w"), "id").alias("w"))
    docs = rows.groupBy("doc_id").agg(F.concat_ws(" ", F.collect_list("w"), F.lit("often often")).alias("text"))
    counts = word_counts.count_words(docs, scratch())
    found = counts.groupBy("total").count().collect()
    assert {r["total"]: r["count"] for r in found} == {1: 1_500_000, 3000: 1}


def test_quality_counts():
    counts = dict(zip(quality.COUNTS, quality.count_text("a b c\nx y #\na b c\n\na b c a b")))
    assert (counts["n_words"], counts["word_chars"], counts["n_symbols"], counts["n_dup_lines"]) == (13, 15, 1, 1)
    # The windows "a b c", "b c a" and "c a b" occur twice or more and cover all but two words.
    assert counts["n_repeat_words"] == 11


def test_votes_find_the_bad_kind():
    """Texts with several votes against them; a single one is outweighed by the other rules."""
    good = [[1, 0, 1], [1, 1, 1], [0, 1, 1], [1, -1, 1]]
    bad = [[1, -1, -1], [-1, -1, 0]]
    found = quality.good_probability(np.array(good + bad), np.array([500.0, 900, 300, 60, 40, 50]))
    assert (found[:4] > 0.5).all() and (found[4:] < 0.5).all()


def test_a_rule_that_errs_loses_no_good_text():
    """One rule votes against 5 % of the good texts; bad ones draw three votes, or two."""
    usual = [1] * 10
    erring = [-1, *usual[1:]]
    bad = [[1, -1, -1, -1, *usual[4:]], [1, -1, 0, -1, *usual[4:]]]
    found = quality.good_probability(np.array([usual, erring, *bad]), np.array([8550.0, 450, 900, 100]))
    assert (found[:2] > 0.9).all() and (found[2:] < 0.1).all()
    # Without any bad text too.
    assert (quality.good_probability(np.array([usual, erring]), np.array([9500.0, 500])) > 0.9).all()


def test_bad_texts_draw_several_votes(spark, scratch):
    """Made-up junk: signs after every word, words between bars, and text in capitals."""
    words = [f"{a}{b}" for a in ("ar", "be", "co", "di", "en", "fo", "gu", "ha") for b in ("lo", "mi", "ne", "pu", "ra", "se", "ti", "vu")]
    rng = random.Random(3)

    def text(join: str) -> str:
        return join.join(rng.choice(words) for _ in range(200)) + "."

    junk = [text("%%% "), text(" | "), text(" ").upper()]
    rows = [(i, text(" ")) for i in range(100)] + [(1000 + i, t) for i, t in enumerate(junk)]
    judged = quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string"), scratch()).toPandas()
    against = (judged[[f"{name}_vote" for name in quality.votes()]] < 0).sum(axis=1)
    assert (against[judged["doc_id"] >= 1000] >= 2).all() and (against[judged["doc_id"] < 1000] == 0).all()
    assert (judged["kept"] == (judged["doc_id"] < 1000)).all()


def test_quality_odd_rows(odd, empty, scratch):
    rows = quality.judge_documents(odd, scratch()).collect()
    assert len(rows) == len(ODD_ROWS)
    assert all(r["base_failed"] and not r["kept"] for r in rows if r["doc_id"] != 5)
    assert quality.judge_documents(empty, scratch()).count() == 0
