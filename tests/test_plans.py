"""Plan shape: no Python in the row path, no nested-loop or cartesian joins."""

from __future__ import annotations

import pytest

from starmart import jobs
from starmart.plans import cube

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")

JOBS = [
    "report_price_m2_by_city",
    "report_offers_by_city",
    "cube_by_attribute",
    "cube_cells",
    "fact_offer_snapshot_compat",
    "check_foreign_keys",
    "check_row_counts",
    "report_batch",
    "city_price_trend",
    "city_price_top3",
    "price_model",
    "import_summary",
    "offer_star_view",
]


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_python_or_nested_loops(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_import_scan_is_pruned(spark, sf001):
    df = jobs.rejects_by_field(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(outcome" in plan


@pytest.mark.parametrize("name", ["report_price_m2_by_month", "report_price_m2_by_city", "report_price_m2_by_floor"])
def test_building_a_report_runs_nothing(spark, sf001, name):
    jobs.star(spark, sf001)
    spark.sparkContext.setJobGroup(name, name)
    try:
        getattr(jobs, name)(spark, sf001)
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup(name)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


@pytest.mark.parametrize("build", [cube.cells, cube.by_attribute])
def test_cube_sums_up_before_it_expands(spark, sf001, build):
    plan = build(jobs.star(spark, sf001))._jdf.queryExecution().optimizedPlan().toString()
    for part in plan.split("Expand")[1:]:
        assert "Aggregate" in part


def test_members_in_key_order(spark, sf001):
    rows = jobs.sort_members(spark, sf001).orderBy("attribute", "position").collect()
    area = [r["member"] for r in rows if r["attribute"] == "area"]
    assert area[-1] == "100+" and area[-2] == "90-99"
    floors = [int(r["member"]) for r in rows if r["attribute"] == "floor" and r["member"]]
    assert floors == sorted(floors) and len(floors) == len(set(floors))
