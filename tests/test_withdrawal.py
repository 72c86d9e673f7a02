"""Withdrawn files, against a fact built anew from what is left."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from starmart.plans import warehouse as wh
from starmart.plans.withdrawal import withdraw_delivery
from starmart.sources import tables, warehouse
from tests.test_streaming import _last_write


def _root():
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "warehouse")


def _removed(report):
    return {r["table_name"]: r["rows_removed"] for r in report.collect()}


@pytest.fixture(scope="module")
def loaded(spark, sf0001):
    """A warehouse of all files, with half of the largest file's records delivered once more under another name."""
    rows, root = tables.read_offer_rows(spark, sf0001), _root()
    name = rows.groupBy("source_file").count().orderBy(F.desc("count"), "source_file").first()[0]
    again = rows.where((F.col("source_file") == name) & (F.col("record_number") % 2 == 0)).withColumn("source_file", F.lit("half.csv"))
    every = rows.unionByName(again)
    wh.run_job(spark, every, tables.read_city_status(spark, sf0001), root)
    return root, name, every


def test_copies_and_unknown_files_take_no_fact(spark, loaded):
    root, _, _ = loaded
    removed = _removed(withdraw_delivery(spark, root, "half.csv", _root()))
    assert removed["staging"] > 0 and removed["fact_offer_snapshot"] == 0
    assert not any(_removed(withdraw_delivery(spark, root, "never.csv", _root())).values())
    with pytest.raises(ValueError):
        withdraw_delivery(spark, root, "half.csv", root + "/")


def test_what_stays_is_written_without_sorting(spark, loaded):
    root, name, _ = loaded
    withdraw_delivery(spark, root, name, _root())
    assert "Sort" not in _last_write(spark)
