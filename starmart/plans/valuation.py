"""What an offer is worth beside others: typical prices of comparable flats, and a price index.

Both compare like with like. A valuation holds an offer against offers of the same
town, size and year. The index holds the mix of towns and sizes fixed, so that it
moves with prices alone and not with what happens to be on sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.medians import exact_medians
from starmart.plans.reports import fact_with
from starmart.plans.star import STAR_SQL, Star
from starmart.sources.schemas import STAR_SCHEMAS

COMPARABLE = ("region", "city", "rooms_category", "year")
STRATUM = ("region", "city", "area_category")
BASE_YEAR = 2021


def offer_valuation(star: Star) -> DataFrame:
    """Every offer with a price per m² beside the exact median of its comparables.

    Comparables are the offers of the same region, city, rooms band and year, the
    offer itself included. ``deviation`` is how far the offer lies above (or below)
    their median, as a share of it; NULL where the median is 0.
    """
    offers = fact_with(
        star,
        "dim_location",
        "dim_property",
        "dim_date",
        columns={"dim_location": ["region", "city"], "dim_property": ["rooms_category"], "dim_date": ["year"]},
    ).where(F.col("price_m2").isNotNull())
    typical = exact_medians(offers, COMPARABLE, "price_m2").withColumnsRenamed({"n": "comparables", "median": "typical_price_m2"})
    valued = offers.join(typical, list(COMPARABLE))
    return valued.select(
        *STAR_SCHEMAS["fact_offer_snapshot"].fieldNames(),
        "price_m2",
        "comparables",
        "typical_price_m2",
        F.when(F.col("typical_price_m2") != 0, F.col("price_m2") / F.col("typical_price_m2") - 1).alias("deviation"),
    )


def price_index(star: Star, base_year: int = BASE_YEAR) -> DataFrame:
    """Price level of each region and quarter, with ``base_year`` as 100.

    A stratum is one city and area band of a region. Its weight is the number of its
    offers in the base year. A quarter's index is the weighted mean price of the strata
    that it shares with the base year, over the weighted base price of the same strata;
    NULL where none is shared. ``matched_offers`` counts the quarter's offers in them.
    """
    offers = fact_with(
        star,
        "dim_location",
        "dim_property",
        "dim_date",
        columns={"dim_location": ["region", "city"], "dim_property": ["area_category"], "dim_date": ["year", "quarter"]},
    ).where(F.col("price_m2").isNotNull())
    # Both periods come from these few sums; the fact is read once.
    cells = offers.groupBy(*STRATUM, "year", "quarter").agg(F.count(F.lit(1)).alias("n"), F.sum("price_m2").alias("total"))
    base = cells.where(F.col("year") == base_year).groupBy(*STRATUM).agg(F.sum("n").alias("weight"), F.sum("total").alias("base_total"))
    compared = cells.join(base, list(STRATUM), "left")
    # The weight times the mean base price is the base year's sum.
    now, then = F.sum(F.col("weight") * F.col("total") / F.col("n")), F.sum("base_total")
    return compared.groupBy("region", "year", "quarter").agg(
        F.when(then != 0, 100 * now / then).alias("price_index"),
        F.sum("n").alias("offers"),
        F.coalesce(F.sum(F.when(F.col("weight").isNotNull(), F.col("n"))), F.lit(0)).alias("matched_offers"),
    )


# Reference SQL (DuckDB), over the star defined by STAR_SQL.
_PRICED_SQL = STAR_SQL + """
, o as (
    select f.*, price / area as price_m2, l.region, l.city, p.rooms_category, p.area_category, d.year, d.quarter
    from fact f join dim_location l using (location_key) join dim_property p using (property_key)
        join dim_date d using (date_key)
    where area <> 0
)
"""

OFFER_VALUATION_SQL = _PRICED_SQL + """
, t as (
    select region, city, rooms_category, year, count(*) as comparables, median(price_m2) as typical_price_m2
    from o group by all
)
select offer_key, market_key, date_key, location_key, property_key, area, price, price_m2, comparables,
    typical_price_m2, case when typical_price_m2 <> 0 then price_m2 / typical_price_m2 - 1 end as deviation
from o join t using (region, city, rooms_category, year)
"""

PRICE_INDEX_SQL = _PRICED_SQL + """
, b as (
    select region, city, area_category, count(*) as weight, avg(price_m2) as base_price
    from o where year = 2021 group by all
),
q as (
    select region, city, area_category, year, quarter, count(*) as n, avg(price_m2) as mean_price from o group by all
)
select region, year, quarter,
    case when sum(weight * base_price) <> 0
        then 100 * sum(weight * mean_price) filter (where weight is not null) / sum(weight * base_price) end as price_index,
    cast(sum(n) as bigint) as offers,
    cast(coalesce(sum(n) filter (where weight is not null), 0) as bigint) as matched_offers
from q left join b using (region, city, area_category) group by region, year, quarter
"""
