"""Row numbering is contiguous, follows the order, and ignores partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart.operators.keys import number_members, number_rows, with_position


@pytest.mark.parametrize("number", [number_members, number_rows])
def test_numbers_follow_order_for_any_partitioning(spark, number):
    # Made-up labels, with NULLs and non-ASCII letters to exercise the order.
    values = [f"m{i:04d}" for i in range(500)] + ["Łódź", "Zakopane", None, "ábc"]
    expected = sorted([v for v in values if v is not None])
    expected = [None, *expected]
    for parts in (1, 3, 17):
        df = spark.createDataFrame([(v,) for v in values], "label string").repartition(parts)
        rows = number(df, "key", ["label"]).orderBy("key").collect()
        assert [r["key"] for r in rows] == list(range(1, len(values) + 1))
        assert [r["label"] for r in rows] == expected


def test_position_with_descending_order(spark):
    df = spark.createDataFrame([(3.0, "a"), (1.0, "b"), (2.0, "c")], "v double, k string")
    rows = with_position(df, [F.desc("v")]).orderBy("position").collect()
    assert [(r["position"], r["k"]) for r in rows] == [(1, "a"), (2, "c"), (3, "b")]
