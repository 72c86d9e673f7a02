"""The town master and settled areas, on made-up records."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans import areas, places
from starmart.sources import tables, warehouse


def test_each_field_is_voted_on(spark):
    rows = [
        ("Łąki", "Północ", 100, 1.0, 2.0),
        ("ŁĄKI", "Północ", 100, 1.0, 3.0),
        ("Laki", "Polnoc", 200, 1.0, 2.0),
        ("Łąki", "Północ", 200, 1.0, 3.0),
        ("La ki", "Polnoc", 5, 0.0, 0.0),
        ("Łąki", "Południe", 7, 9.0, 9.0),
    ]
    df = spark.createDataFrame(rows, "city_name string, voivodeship string, population int, longitude double, latitude double")
    found = {tuple(r) for r in places.location_master(df).withColumn("spellings", F.concat_ws("|", "spellings")).collect()}
    assert found == {
        ("Północ", "Łąki", 1.0, 2.0, 100, "Laki|ŁĄKI|Łąki", 4),
        ("Polnoc", "La ki", 0.0, 0.0, 5, "La ki", 1),
        ("Południe", "Łąki", 9.0, 9.0, 7, "Łąki", 1),
    }


def test_verdicts_at_their_edges(spark):
    rows = [  # area, price, price per metre; the implied area is 100, 0 or unknown
        (99.0, 1000.0, 10.0, "agrees", 99.0),
        (101.0, 1000.0, 10.0, "agrees", 101.0),
        (98.99, 1000.0, 10.0, "conflict", None),
        (101.01, 1000.0, 10.0, "conflict", None),
        (9900.0, 1000.0, 10.0, "lost point", 99.0),
        (10100.0, 1000.0, 10.0, "lost point", 101.0),
        (10102.0, 1000.0, 10.0, "conflict", None),
        (None, 1000.0, 10.0, "missing", 100.0),
        (0.0, 1000.0, 10.0, "missing", 100.0),
        (100.0, 1000.0, 0.0, "conflict", None),
        (None, 0.0, 10.0, "conflict", None),
        (0.0, -5.0, 10.0, "conflict", None),
    ]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "i int, area double, price double, price_per_meter double, v string, s double")
    judged = areas.judge_areas(df).orderBy("i").collect()
    assert [(r["verdict"], r["settled_area"]) for r in judged] == [(v, s) for *_, v, s in rows]
    settled = [r["area"] for r in areas.settle_areas(df).orderBy("i").collect()]
    assert settled == [s if s is not None else a for a, _, _, _, s in rows]


def test_conflicts_are_written_for_review(spark, sf001):
    root = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "review")
    kept = jobs.snapshot_import(spark, sf001)
    # Made up for the test: the first record of every file declares half its price per metre.
    wrong = F.when(F.col("record_number") == 2, F.col("price_per_meter") / 2).otherwise(F.col("price_per_meter"))
    review = areas.review_areas(spark, kept.withColumn("price_per_meter", wrong), root)
    conflicts = warehouse.read_stored(spark, root, areas.CONFLICTS)
    assert conflicts.count() == review.where("verdict = 'conflict'").count() > 0
    assert {"price", "price_per_meter", "city_name", "implied_area"} <= set(conflicts.columns)
