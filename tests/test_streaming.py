"""The streamed import keeps its progress: a restart picks up only new files."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans import ingest
from starmart.sources import tables
from starmart.streaming import imports as streams
from tests.compare import assert_same_rows
from tests.conftest import duck


def test_restart_imports_new_files_once(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(scratch, "landing")
    root = os.path.join(scratch, "warehouse")
    progress = os.path.join(scratch, "progress")
    rows = tables.read_offer_rows(spark, sf001)
    cut = F.to_timestamp(F.lit("2022-07-01 00:00:00"))
    # Two deliveries land one after the other, each as its own file.
    rows.where(F.col("received_at") < cut).coalesce(1).write.parquet(os.path.join(landing, "first"))
    first = streams.read_deliveries(spark, os.path.join(landing, "*"), "*.parquet")
    streams.start_import(first, root, progress).awaitTermination()
    staged_once = ingest.stored_staging(spark, root).count()
    rows.where(F.col("received_at") >= cut).coalesce(1).write.parquet(os.path.join(landing, "second"))
    again = streams.read_deliveries(spark, os.path.join(landing, "*"), "*.parquet")
    streams.start_import(again, root, progress).awaitTermination()
    streams.start_import(again, root, progress).awaitTermination()
    result = ingest.stored_staging(spark, root)
    assert 0 < staged_once < result.count()
    assert_same_rows(result, duck(sf001).sql(ingest.SNAPSHOT_IMPORT_SQL).fetchall())


@pytest.mark.parametrize("name", ["stream_import", "stream_offers_by_month", "stream_late_rows", "stream_reject_monitor"])
def test_streams_read_a_table_of_part_files_in_several_batches(spark, sf0001, monkeypatch, name):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables.read_offer_rows(spark, sf0001).repartition(5).write.parquet(f"{folder}/offer_rows.parquet")
    monkeypatch.setattr(jobs, "FILES_PER_BATCH", 2)
    assert_same_rows(getattr(jobs, name)(spark, folder), getattr(jobs, name)(spark, sf0001).collect())


def _last_write(spark) -> str:
    """The plan of the latest write of files."""
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = [executions.apply(i).physicalPlanDescription() for i in range(executions.size())]
    return [p for p in plans if "InsertIntoHadoopFsRelationCommand" in p][-1]


@pytest.mark.parametrize("name", ["snapshot_import", "stream_import"])
def test_imports_are_written_without_sorting(spark, sf0001, name):
    getattr(jobs, name)(spark, sf0001)
    assert "Sort" not in _last_write(spark)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
