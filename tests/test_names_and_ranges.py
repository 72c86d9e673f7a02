"""Misspelt names, ranges and dated locations against brute force."""

from __future__ import annotations

import datetime
import os
import random
import tempfile

from pyspark.sql import functions as F

from starmart import jobs
from starmart.operators.names import nearest_names
from starmart.operators.ranges import join_ranges
from starmart.plans import batch, history
from starmart.sources import warehouse


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        last, row = row, [i]
        for j, y in enumerate(b, start=1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_nearest_names_match_brute_force(spark):
    """Misspellings are made up for the test by random edits."""
    rng = random.Random(6)
    letters = "abcłóż"
    known = sorted({"".join(rng.choices(letters, k=rng.randint(1, 9))) for _ in range(80)})
    names = {"", "x", "ab"}
    for town in known:
        text = list(town)
        for _ in range(rng.randint(1, 4)):
            at = rng.randrange(len(text) + 1)
            text[at : at + rng.randint(0, 1)] = rng.choices(letters, k=rng.randint(0, 1))
        names.add("".join(text))
    found = nearest_names(
        spark.createDataFrame([("r", n) for n in names] + [("other", n) for n in names], "g string, n string"),
        spark.createDataFrame([("r", k, k.upper()) for k in known], "g string, n string, label string"),
        "g", "n", "label",
    ).collect()
    expected = set()
    for n in names:
        least = min(distance(n, k) for k in known)
        if least <= 2:
            expected.add(("r", n, least, tuple(sorted(k.upper() for k in known if distance(n, k) == least))))
    assert {(r["g"], r["n"], r["edits"], tuple(r["labels"])) for r in found} == expected


def test_range_join_matches_brute_force(spark, capsys):
    rng = random.Random(7)
    values = [(rng.choice("ab"), round(rng.uniform(-20, 120), 1)) for _ in range(300)] + [("a", 10.0), ("a", None), (None, 5.0)]
    ranges = [(i, rng.choice("ab"), float(rng.randint(-20, 100)), rng.uniform(0, 40)) for i in range(60)]
    ranges = [(i, k, low, low + width) for i, k, low, width in ranges] + [(90, "a", 10.0, 10.0), (91, "a", 10.0, 20.0), (92, "b", 5.0, 1.0), (93, "a", None, 1.0)]
    left = spark.createDataFrame(values, "k string, v double")
    right = spark.createDataFrame(ranges, "i int, k string, low double, high double")
    joined = join_ranges(left, right, ["k"], "v", "low", "high", 15)
    joined.explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "NestedLoop" not in plan and "Cartesian" not in plan
    expected = [(i, k, v) for k, v in values if v is not None for i, g, low, high in ranges if k == g and low is not None and low <= v < high]
    assert sorted(tuple(r) for r in joined.select("i", "k", "v").collect()) == sorted(expected)


def test_own_bands_match_brute_force(spark, sf0001):
    star = jobs.star(spark, sf0001)
    regions = [r[0] for r in star["dim_location"].select("region").distinct().orderBy("region").collect()]
    requests = [
        (1, [], 30, 60), (2, [regions[0].upper(), f" {regions[0]}"], 0, 5000), (3, [regions[0], regions[1], None], 41, 52),
        (4, ["Zamorskie"], 30, 60), (5, [], 60, 60), (6, [], 0, 31),
    ]
    asked = spark.createDataFrame(requests, "request_id long, regions array<string>, area_from int, area_to int")
    found = {r["request_id"]: (r["offers"], r["avg_price_m2"]) for r in batch.answer_bands(star, asked).collect()}
    offers = star.fact.join(star["dim_location"], "location_key").select("region", "area", "price").collect()
    for number, names, low, high in requests:
        wanted = {n.strip().lower() for n in names if n}
        own = [r for r in offers if r["area"] is not None and low <= r["area"] < high and (not names or r["region"].lower() in wanted)]
        prices = [r["price"] / r["area"] for r in own if r["area"]]
        assert found[number][0] == len(own)
        assert (found[number][1] is None) == (not prices)
        assert not prices or abs(found[number][1] - sum(prices) / len(prices)) < 1e-6


def test_offers_keep_the_status_of_their_month(spark, sf0001):
    star = jobs.star(spark, sf0001)
    city = star["dim_location"].join(star.fact, "location_key").groupBy("city").count().orderBy(F.desc("count"), "city").first()[0]
    day = datetime.date
    rows = [(city.upper(), 2, "Regional capital", day(2022, 3, 1)), (city, 1, "National Capital", day(2023, 1, 1)), ("Nowhere", 2, "x", None)]
    root = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "history")
    found = history.location_history(star, spark.createDataFrame(rows, "city_name string, status_code int, status_name string, since date"), root).collect()
    own = sorted((r for r in found if r["city"] == city), key=lambda r: (r["location_key"], r["version"]))
    assert {(r["version"], r["valid_from"], r["valid_to"], r["status_code"]) for r in own} == {
        (1, None, day(2022, 3, 1), 3), (2, day(2022, 3, 1), day(2023, 1, 1), 2), (3, day(2023, 1, 1), None, 1)
    }
    assert sum(r["offers"] for r in found) == star.fact.count()
    assert {r["version"] for r in found if r["city"] != city} == {1}
    pointed = warehouse.read_stored(spark, root, history.FACT_VERSIONS).join(star["dim_date"], "date_key")
    early = pointed.where("version = 1 and year_month >= 202203").join(star["dim_location"].where(F.col("city") == city), "location_key")
    assert early.count() == 0 and pointed.where("version = 3").count() > 0
