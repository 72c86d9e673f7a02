"""Writing jobs: the load by step, incremental and manifest imports, export, quarter append."""

from __future__ import annotations

import os
import tempfile
import warnings

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans import ingest
from starmart.plans import warehouse as wh
from starmart.sources import tables, warehouse
from tests.compare import assert_same_rows
from tests.conftest import duck


def _root():
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "warehouse")


def test_job_steps_in_sequence(spark, sf0001):
    rows = tables.read_offer_rows(spark, sf0001)
    lookup = tables.read_city_status(spark, sf0001)
    root = _root()
    after_import = {r[0]: r[1] for r in wh.run_job(spark, rows, lookup, root, " Import ").collect()}
    expected_staged = len(duck(sf0001).sql(ingest.SNAPSHOT_IMPORT_SQL).fetchall())
    assert after_import["staging"] == expected_staged
    assert after_import["staging"] + after_import["rejects"] == rows.count()
    assert after_import["fact_offer_snapshot"] == 0
    wh.run_job(spark, rows, lookup, root, "SCHEMA")
    star_root = warehouse.table_location(root, "star")
    assert warehouse.stored_rows(spark, star_root, "dim_market") == 0
    after_data = {r[0]: r[1] for r in wh.run_job(spark, rows, lookup, root, "data").collect()}
    assert after_data["fact_offer_snapshot"] > 0
    again = {r[0]: r[1] for r in wh.run_job(spark, rows, lookup, root, "data").collect()}
    assert again == after_data


@pytest.mark.parametrize("step", ["load", "", " "])
def test_unknown_step_writes_nothing(spark, sf0001, step):
    root = _root()
    with pytest.raises(wh.UnknownStepError):
        wh.run_job(spark, tables.read_offer_rows(spark, sf0001), tables.read_city_status(spark, sf0001), root, step)
    assert not os.path.exists(root)


def test_incremental_import_resumes_without_repeats(spark, sf001):
    rows = tables.read_offer_rows(spark, sf001)
    root = _root()
    since = "2023-01-01 00:00:00"
    # A first run sees only the deliveries up to mid-2023; the rerun sees everything.
    early = rows.where(F.col("received_at") < F.to_timestamp(F.lit("2023-07-01 00:00:00")))
    wh.import_incremental(spark, early, root, since)
    wh.import_incremental(spark, rows, root, since)
    result = wh.import_incremental(spark, rows, root, since)
    assert_same_rows(result, duck(sf001).sql(ingest.INCREMENTAL_IMPORT_SQL).fetchall())


def test_manifest_import_reports_every_listed_file(spark, sf001):
    manifest = tables.read_snapshot_files(spark, sf001)
    rows = tables.read_offer_rows(spark, sf001)
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        report = wh.import_manifest(spark, manifest, rows, _root()).collect()
    assert len(report) == manifest.count()
    summary = {r[0]: r[1:] for r in duck(sf001).sql(ingest.IMPORT_SUMMARY_SQL).fetchall()}
    for r in report:
        if r["file_name"] in summary:
            assert r["arrived"] and (r["records"], r["staged"], r["rejected"]) == summary[r["file_name"]]
        else:
            assert not r["arrived"] and (r["records"], r["staged"], r["rejected"]) == (0, 0, 0)
    if any(not r["arrived"] for r in report):
        assert any("never arrived" in str(w.message) for w in caught)


def test_repeated_manifest_import_changes_nothing(spark, sf0001):
    manifest, rows, root = tables.read_snapshot_files(spark, sf0001), tables.read_offer_rows(spark, sf0001), _root()
    first = wh.import_manifest(spark, manifest, rows, root).collect()
    assert_same_rows(wh.import_manifest(spark, manifest, rows, root), first)


def test_results_of_an_import_outlive_the_next_one(spark, sf0001):
    summary = jobs.import_summary(spark, sf0001)
    jobs.snapshot_import(spark, sf0001)
    assert_same_rows(summary, jobs.import_summary(spark, sf0001).collect())


def test_export_reads_back_by_month(spark, sf001):
    result = jobs.star_export(spark, sf001)
    star = jobs.star(spark, sf001)
    expected = (
        star.fact.join(star["dim_date"], "date_key").groupBy("year_month").agg(F.count(F.lit(1)).alias("rows"))
    )
    assert_same_rows(result, expected.collect())


def test_incremental_import_survives_a_stop_before_the_ledger(spark, sf001, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    rows = tables.read_offer_rows(spark, sf001)
    root = _root()
    since = "2023-01-01 00:00:00"
    original = DataFrameWriter.parquet

    def stop_at_ledger(self, path, *args, **kwargs):
        if path.rstrip("/").endswith(wh.LEDGER):
            raise RuntimeError("stopped before the ledger was written")
        return original(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", stop_at_ledger)
    with pytest.raises(RuntimeError):
        wh.import_incremental(spark, rows, root, since)
    monkeypatch.setattr(DataFrameWriter, "parquet", original)
    result = wh.import_incremental(spark, rows, root, since)
    assert_same_rows(result, duck(sf001).sql(ingest.INCREMENTAL_IMPORT_SQL).fetchall())


def test_imports_without_records_are_empty(spark, sf0001):
    """Nothing delivered, nothing listed, or nothing new: all tables exist, with their columns."""
    rows, manifest = tables.read_offer_rows(spark, sf0001), tables.read_snapshot_files(spark, sf0001)
    root = _root()
    assert ingest.import_snapshot(rows.where("false"), root) == {"read": 0, "staged": 0, "rejected": 0}
    assert ingest.stored_staging(spark, root).collect() == ingest.stored_rejects(spark, root).collect() == []
    assert ingest.stored_summary(spark, root).count() == 0
    assert ingest.stored_staging(spark, root).columns == list(ingest.STAGED_COLUMNS)
    with pytest.warns(UserWarning, match="never arrived"):
        report = wh.import_manifest(spark, manifest, rows.where("false"), _root()).collect()
    assert len(report) == manifest.count() and not any(r["arrived"] for r in report)
    assert wh.import_incremental(spark, rows, _root(), "2100-01-01 00:00:00").count() == 0


def test_changed_tables_give_new_answers(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    staging, lookup = tables.read_staging(spark, sf0001), tables.read_city_status(spark, sf0001)
    rows = tables.read_offer_rows(spark, sf0001)
    lookup.write.parquet(tables.table_path(folder, "city_status"))
    for n in (100, 50):
        staging.limit(n).write.mode("overwrite").parquet(tables.table_path(folder, "offer_staging"))
        rows.limit(n).write.mode("overwrite").parquet(tables.table_path(folder, "offer_rows"))
        whole = staging.limit(n).distinct().count()
        assert whole / 2 < jobs.check_row_counts(spark, folder).first()["offers"] <= whole
        assert jobs.import_summary(spark, folder).agg(F.sum("records")).first()[0] == n


def test_import_tasks_do_not_grow_with_the_table(spark, sf0001, monkeypatch):
    folder, before = _root(), spark.conf.get("spark.sql.files.maxPartitionBytes")
    files = 5 * spark.sparkContext.defaultParallelism
    tables.read_offer_rows(spark, sf0001).repartition(files).write.parquet(f"{folder}/offer_rows.parquet")
    monkeypatch.setattr(ingest, "READ_BYTES", 1 << 18)
    # Every task writes a file of staged rows.
    assert len(jobs.snapshot_import(spark, folder).inputFiles()) >= files
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before
