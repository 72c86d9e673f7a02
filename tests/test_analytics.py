"""Queries without reference SQL, checked by brute force or held-out accuracy."""

from __future__ import annotations

import math

import numpy as np

from starmart import jobs
from starmart.operators.stats import sigma_trim
from starmart.plans import analytics
from tests.conftest import duck

_PRICE_M2_BY_REGION = analytics.STAR_SQL + """
select l.region, case when f.area <> 0 then f.price / f.area end as v
from fact f join dim_location l using (location_key)
"""


def test_approx_quantiles_are_values_within_rank_tolerance(spark, sf001):
    got = {r["region"]: r for r in jobs.approx_price_m2_quantiles(spark, sf001).collect()}
    values: dict[str, list[float]] = {}
    for region, v in duck(sf001).sql(_PRICE_M2_BY_REGION).fetchall():
        if v is not None:
            values.setdefault(region, []).append(v)
    assert set(got) == set(values)
    for region, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[region]["n"] == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            v = got[region][col]
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks, f"{v} is not a value of {region}"
            target = math.ceil(q * n)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_approx_distinct_cities_within_five_percent(spark, sf001):
    got = {r["voivodeship"]: r["cities"] for r in jobs.approx_distinct_cities(spark, sf001).collect()}
    exact = dict(
        duck(sf001).sql("select voivodeship, count(distinct lower(city_name)) from offer_staging group by 1").fetchall()
    )
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def _trim(values: list[float], k: float = 3.0) -> tuple[int, int, float]:
    kept = np.array(values, dtype=float)
    while True:
        m, s = kept.mean(), kept.std()
        keep = np.abs(kept - m) <= k * s
        if keep.all():
            return len(kept), len(values) - len(kept), float(m)
        kept = kept[keep]


def test_sigma_trim_matches_brute_force_on_made_up_groups(spark):
    # Made-up groups: one with a far outlier that unmasks a second one, one constant, one single value.
    groups = {
        "a": [10.0] * 20 + [11.0] * 20 + [40.0, 1000.0],
        "b": [5.0, 5.0, 5.0],
        "c": [7.0],
    }
    rows = [(g, v) for g, vs in groups.items() for v in vs] + [("c", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: (r["kept"], r["removed"], r["mean"]) for r in sigma_trim(df, ["g"], "v").collect()}
    for g, vs in groups.items():
        kept, removed, mean = _trim(vs)
        assert got[g][:2] == (kept, removed)
        assert math.isclose(got[g][2], mean, rel_tol=1e-9)


def test_groups_without_spread_are_kept_whole(spark):
    """Three times 0.1 has a mean that rounding moves off 0.1."""
    rows = [("same", 0.1)] * 3 + [("one", 7.0)] + [("none", None)]
    got = sigma_trim(spark.createDataFrame(rows, "g string, v double"), ["g"], "v").collect()
    assert {r["g"]: (r["kept"], r["removed"]) for r in got} == {"same": (3, 0), "one": (1, 0)}


def test_outlier_trim_matches_brute_force(spark, sf001):
    sql = analytics.STAR_SQL + """
    select l.region, l.city, f.price / f.area as v
    from fact f join dim_location l using (location_key) where f.area <> 0
    """
    values: dict[tuple[str, str], list[float]] = {}
    for region, city, v in duck(sf001).sql(sql).fetchall():
        values.setdefault((region, city), []).append(v)
    got = {(r["region"], r["city"]): r for r in jobs.price_m2_outlier_trim(spark, sf001).collect()}
    assert set(got) == set(values)
    for key, vs in values.items():
        kept, removed, mean = _trim(vs)
        assert (got[key]["kept"], got[key]["removed"]) == (kept, removed), key
        assert math.isclose(got[key]["mean_price_m2"], mean, rel_tol=1e-9)


def test_price_model_held_out_accuracy(spark, sf001):
    predicted = jobs.price_model(spark, sf001)
    from starmart.plans import ingest

    truth = duck(sf001).sql(ingest.VALIDATION_SQL + "select source_file, record_number, price from v where valid and year = 2023").fetchall()
    prices = {(f, n): p for f, n, p in truth}
    rows = predicted.collect()
    assert len(rows) == len(prices)
    errors = []
    for r in rows:
        assert r["predicted_price"] > 0
        errors.append(abs(r["predicted_price"] / prices[(r["source_file"], r["record_number"])] - 1))
    assert float(np.median(errors)) <= 0.25


def _duplicates_brute_force(sf001) -> dict[str, str]:
    con = duck(sf001)
    fields = ", ".join(
        f"{c}" for c in ["price", "price_per_meter", "offer_type", "floor", "area", "rooms", "offer_type_of_building",
                         "market", "city_name", "voivodeship", "month", "year", "population", "longitude", "latitude"]
    )
    files = con.sql("select source_file, min(received_at) t, count(*) n from offer_rows group by 1 order by t, source_file").fetchall()
    expected = {}
    for i, (b, _, nb) in enumerate(files):
        for a, _, na in files[:i]:
            if na != nb:
                continue
            diff = con.sql(
                f"select count(*) from (select record_number, {fields} from offer_rows where source_file = '{a}' "
                f"except all select record_number, {fields} from offer_rows where source_file = '{b}')"
            ).fetchall()[0][0]
            if diff == 0:
                expected[b] = a
                break
    return expected


def test_duplicate_deliveries_match_brute_force(spark, sf001):
    got = {r["source_file"]: r["duplicate_of"] for r in jobs.duplicate_deliveries(spark, sf001).collect()}
    assert got == _duplicates_brute_force(sf001)


def test_duplicate_search_is_exact_under_fingerprint_collisions(spark, sf001):
    from starmart.operators.dedup import duplicate_files
    from starmart.sources import tables
    from starmart.sources.schemas import LISTING_FIELDS

    rows = tables.read_offer_rows(spark, sf001)
    found = duplicate_files(
        rows, "source_file", "record_number", list(LISTING_FIELDS), "received_at", fingerprint_buckets=2
    )
    got = {r["source_file"]: r["duplicate_of"] for r in found.collect()}
    assert got == _duplicates_brute_force(sf001)
