"""The stored cube after appends, and its numbers of different flats."""

from __future__ import annotations

import os
import tempfile

import pytest

from starmart import jobs
from starmart.plans import cube, cube_store
from starmart.sources import tables, warehouse
from tests.conftest import duck

MEASURED = [*cube_store.CELL, "offers", "price", "area"]


def _root():
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "warehouse")


def test_flats_are_counted_once(spark, sf001):
    root = _root()
    found = {tuple(r)[:6]: (r["offers"], r["flats"]) for r in cube_store.distinct_flats(jobs.star(spark, sf001), root).collect()}
    exact = duck(sf001).sql(
        cube.CUBE_CELLS_SQL.replace("sum(f.price) as price, sum(f.area) as area", "count(distinct (f.location_key, f.property_key, f.area)) as flats")
    ).fetchall()
    assert len(found) == len(exact)
    for *cell, offers, flats in exact:
        n, estimate = found[tuple(cell)]
        assert n == offers and abs(estimate - flats) <= (0.05 * flats if flats >= 20 else 0)
    assert warehouse.stored_rows(spark, root, cube_store.FINEST_FLATS) < len(exact)
