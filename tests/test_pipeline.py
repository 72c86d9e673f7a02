"""An eleven-record snapshot CSV taken through import, star load and reports, in both fact modes."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starmart.plans import ingest, reports
from starmart.plans import warehouse as wh
from starmart.sources.csv import bulk_load_csv, read_snapshot_csv
from starmart.sources.lookup import default_city_status
from starmart.sources.schemas import LISTING_FIELDS

# Made-up listings: a repeated record, a lost decimal point, decimal commas, floor -1,
# an empty building type and area, five rooms, a town name in two regions, and three
# bad records (no price, 300 rooms, no month).
GOLDEN_CSV = """price,price_per_meter,offer_type,floor,area,rooms,offer_type_of_building,market,city_name,voivodeship,month,year,population,longitude,latitude
500000,10000,Private,2,50,2,Block,primary,Warszawa,Masovia,January,2022,1800000,21.0,52.25
500000,10000,Private,2,50,2,Block,primary,Warszawa,Masovia,January,2022,1800000,21.0,52.25
422300,10000,Agency,1,4223,2,Block,aftermarket,Gdańsk,Pomerania,February,2022,470000,18.5,54.25
"363000,0",6000,Private,-1,"60,5",3,,aftermarket,Gdańsk,Pomerania,March,2022,470000,18.5,54.25
400000,8000,Agency,0,,4,Tenement,primary,Gdańsk,Pomerania,March,2022,470000,18.5,54.25
900000,7500,Agency,3,120,5,Block,primary,Warszawa,Masovia,March,2022,1800000,21.0,52.25
200000,5000,Private,1,40,1,Block,aftermarket,Nowa Wieś,Masovia,January,2022,900,20.5,52.0
120000,4000,Private,1,30,1,Block,aftermarket,Nowa Wieś,Pomerania,January,2022,700,18.0,54.0
,5000,Private,1,30,1,Block,primary,Warszawa,Masovia,January,2022,1800000,21.0,52.25
250000,5000,Private,1,50,300,Block,primary,Warszawa,Masovia,January,2022,1800000,21.0,52.25
250000,5000,Private,1,50,2,Block,primary,Warszawa,Masovia,,2022,1800000,21.0,52.25
"""


@pytest.fixture(scope="module")
def golden(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "offers_2022q1.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(GOLDEN_CSV)
    raw = read_snapshot_csv(spark, path)
    validated = ingest.validate_records(raw)
    staging = ingest.staged_rows(validated).select(*LISTING_FIELDS)
    return {"folder": folder, "path": path, "raw": raw, "validated": validated, "staging": staging}


def test_import_counts_and_rejects(golden):
    validated = golden["validated"]
    assert validated.count() == 11
    assert ingest.staged_rows(validated).count() == 8
    rejects = ingest.rejected_rows(validated).orderBy("record_number").collect()
    assert [r["record_number"] for r in rejects] == [10, 11, 12]
    assert [r["failed_fields"] for r in rejects] == [["price"], ["rooms"], ["month"]]
    assert rejects[0]["errors"] == ["price: missing or invalid (raw value: '')"]


def test_record_numbers_and_values(golden):
    rows = {r["record_number"]: r for r in ingest.staged_rows(golden["validated"]).collect()}
    assert sorted(rows) == [2, 3, 4, 5, 6, 7, 8, 9]
    assert rows[5]["price"] == 363000.0 and rows[5]["area"] == 60.5 and rows[5]["floor"] is None
    assert rows[5]["offer_type_of_building"] is None
    assert rows[4]["area"] == 4223.0
    assert rows[2]["source_file"] == "offers_2022q1.csv"


def test_import_summary(golden):
    summary = ingest.import_summary(golden["validated"]).collect()
    assert [(r["records"], r["staged"], r["rejected"]) for r in summary] == [(11, 8, 3)]


def test_csv_quoting_and_column_order(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "shuffled.csv")
    # Made-up record: columns in another order, a quoted comma, a doubled quote and a line break.
    text = (
        'city_name,price,offer_type_of_building,extra\n'
        '"Nowa, Wieś",100,"Block ""A""\nnorth",x\n'
        'Kraków,200,Tenement,y\n'
    )
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    rows = read_snapshot_csv(spark, path).orderBy("record_number").collect()
    assert [r["record_number"] for r in rows] == [2, 3]
    assert rows[0]["city_name"] == "Nowa, Wieś"
    assert rows[0]["offer_type_of_building"] == 'Block "A"\nnorth'
    assert rows[0]["month"] is None


def test_bulk_load_fails_on_bad_value(spark, golden):
    from py4j.protocol import Py4JJavaError

    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD_IN_PARSING(.|\\n)*363000,0"):
        bulk_load_csv(spark, golden["path"]).collect()


def _counts(report):
    return {r["table_name"]: r["rows"] for r in report.collect()}


def test_whole_job_counts(spark, golden):
    root = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "warehouse")
    rows = golden["raw"].withColumn("received_at", F.timestamp_seconds(F.lit(0)))
    assert _counts(wh.run_job(spark, rows, default_city_status(spark), root)) == {
        "staging": 8,
        "rejects": 3,
        "dim_market": 2,
        "dim_offer": 2,
        "dim_property": 7,
        "dim_date": 3,
        "dim_location": 4,
        "fact_offer_snapshot": 7,
    }


def test_refresh_replaces_the_warehouse_by_one_quarter(spark, golden):
    """The second quarter delivers three of the records, two of them equal."""
    root = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "warehouse")
    first = golden["raw"].withColumn("received_at", F.timestamp_seconds(F.lit(0)))
    second = first.where(F.col("record_number") <= 4).withColumn("source_file", F.lit("offers_2022q2.csv"))
    manifest = spark.createDataFrame(
        [("offers_2022q1.csv", "Q1 2022"), ("offers_2022q2.csv", "Q2 2022")], "file_name string, snapshot_quarter string"
    )
    rows, lookup = first.unionByName(second), default_city_status(spark)
    assert _counts(wh.refresh_quarter(spark, manifest, rows, lookup, root, "Q1 2022"))["fact_offer_snapshot"] == 7
    found = _counts(wh.refresh_quarter(spark, manifest, rows, lookup, root, "Q2 2022"))
    # Two facts that share year and rooms: one cell in the four groupings by these alone, two in the other 28.
    assert found.pop("cube_cells") == 60
    assert found == {
        "staging": 3,
        "rejects": 0,
        "dim_market": 2,
        "dim_offer": 2,
        "dim_property": 2,
        "dim_date": 2,
        "dim_location": 2,
        "fact_offer_snapshot": 2,
    }
