"""Records of CSV texts: numbering, quotes and odd line ends."""

from __future__ import annotations

import glob
import tempfile

from starmart import jobs
from starmart.sources import csv, tables
from starmart.sources.csv import csv_records, read_snapshot_csv, scan_csv_texts
from tests.compare import assert_same_rows


def test_records_are_numbered_across_quoted_lines_and_empty_lines():
    text = '\ufeffprice,extra,city_name\r\n1,x,"a, ""b""\r\nc"\r\n\r\n2\n , ,d\re,surplus\n'
    assert list(csv_records(text)) == [
        (2, {"price": "1", "extra": "x", "city_name": 'a, "b"\nc'}),
        (3, {"price": "2"}),
        (4, {"price": " ", "extra": " ", "city_name": "d\re"}),
    ]
    assert list(csv_records(None)) == list(csv_records("")) == list(csv_records("price\n")) == []


def test_scan_reads_every_file(spark, sf0001):
    scanned = jobs.csv_scan(spark, sf0001)
    files = spark.read.parquet(f"{sf0001}/snapshot_csv.parquet").collect()
    assert scanned.count() == sum(len(list(csv_records(f["content"]))) for f in files) > 0
    assert scan_csv_texts(spark.createDataFrame([("a.csv", None)], "file_name string, content string")).count() == 0


def test_record_numbers_follow_a_file_over_several_splits(spark, tmp_path):
    path = tmp_path / "offers.csv"
    path.write_text("price,city_name\n" + "".join(f"{i},town{i}\n" for i in range(2, 5002)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        rows = read_snapshot_csv(spark, str(path), multi_line=False)
        assert rows.rdd.getNumPartitions() > 1
        assert all(int(r["price"]) == r["record_number"] for r in rows.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_long_tables_are_written_as_several_files(spark, sf0001, monkeypatch):
    monkeypatch.setattr(csv, "RECORDS_PER_FILE", 300)
    rows = tables.read_staging(spark, sf0001).coalesce(1)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/csv"
    csv.write_csv(rows, path)
    assert len(glob.glob(f"{path}/*.csv")) == -(-rows.count() // 300) > 1
    assert_same_rows(csv.bulk_load_csv(spark, path), rows.collect())
