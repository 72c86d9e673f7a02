"""Exact medians, valuations and the price index on small made-up values."""

from __future__ import annotations

import random
import statistics
from collections import defaultdict

import pytest
from starmart.operators.medians import exact_medians


@pytest.fixture(params=["true", "false"], ids=["few partitions", "many partitions"])
def partitions(spark, request):
    """Small inputs are gathered in one partition unless Spark is told not to."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, request.param)
    yield request.param
    spark.conf.set(name, before)


def test_medians_equal_sorted_values(spark, partitions):
    """With one group that holds most rows, groups of one row, repeats, NULL keys and NULL values."""
    rng = random.Random(3)
    rows = [("hot", 1, rng.choice([rng.gauss(0, 100), float(rng.randint(-3, 3))])) for _ in range(20_001)]
    rows += [(rng.choice(["a", "b", None]), rng.randint(1, 30), rng.choice([1.5, 2.0, rng.random(), None])) for _ in range(900)]
    rows += [("single", 1, 7.0), ("empty", 1, None), ("large", 1, 1.7e308), ("large", 1, 1.6e308)]
    groups = defaultdict(list)
    for a, b, v in rows:
        if v is not None:
            groups[a, b].append(v)
    found = exact_medians(spark.createDataFrame(rows, "a string, b int, v double").repartition(7), ["a", "b"], "v").collect()
    assert len(found) == len(groups)
    for a, b, n, median in found:
        expected = sorted(groups[a, b])
        middle = expected[(n - 1) // 2] / 2 + expected[n // 2] / 2
        assert n == len(expected) and median == pytest.approx(middle, rel=1e-12)
    assert statistics.median(groups["hot", 1]) == next(m for a, _, _, m in found if a == "hot")
