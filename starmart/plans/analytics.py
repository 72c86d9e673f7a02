"""Price analytics over the star: regional grids, trends, rankings and distributions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import fold
from starmart.operators.stats import approx_quantiles, sigma_trim
from starmart.plans.reports import fact_with
from starmart.plans.star import STAR_SQL, Star


def _city_m2(star: Star) -> DataFrame:
    return fact_with(star, "dim_location", columns={"dim_location": ["region", "city"]})


EARTH_RADIUS_KM = 6371.0
RING_KM = 10


def price_by_capital_distance(star: Star, city_status: DataFrame) -> DataFrame:
    """Offers and mean price per m² by nearest capital and distance from it, in rings of 10 km.

    Capitals are the towns that the lookup lists; each lies wherever one of its locations
    does. Distances are great-circle distances, also across region borders; of equally near
    capitals the first by name counts. Without capitals there are no rows.
    """
    listed = city_status.select("city_name", fold(F.col("city_name")).alias("_name"))
    located = star["dim_location"].select(fold(F.col("city")).alias("_name"), "longitude", "latitude")
    # A few points for each town of a short lookup.
    capitals = located.join(listed, "_name").select("city_name", "longitude", "latitude").distinct()
    points = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in p.asDict().items()]) for p in capitals.collect()])

    def distance(point: Column) -> Column:
        north, east = (F.radians(F.col(c) - point[c]) for c in ("latitude", "longitude"))
        circles = F.cos(F.radians("latitude")) * F.cos(F.radians(point["latitude"]))
        half = F.pow(F.sin(north / 2), 2) + circles * F.pow(F.sin(east / 2), 2)
        return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(half), F.lit(1.0)))

    empty = F.array().cast("array<struct<km:double,capital:string>>")
    nearest = F.array_min(F.concat(empty, F.transform(points, lambda p: F.struct(distance(p).alias("km"), p["city_name"].alias("capital")))))
    rings = star["dim_location"].select("location_key", nearest.alias("_near")).where(F.col("_near").isNotNull()).select(
        "location_key", "_near.capital", (F.floor(F.col("_near.km") / RING_KM) * RING_KM).cast("int").alias("from_km")
    )
    return fact_with(star).join(rings, "location_key").groupBy("capital", "from_km").agg(
        F.count(F.lit(1)).alias("offers"), F.avg("price_m2").alias("avg_price_m2")
    )


def price_m2_by_region_month(star: Star) -> DataFrame:
    """Mean price per m² and offer count for every region and month with offers."""
    df = fact_with(
        star,
        "dim_location",
        "dim_date",
        columns={"dim_location": ["region"], "dim_date": ["year_month"]},
    )
    return df.groupBy("region", "year_month").agg(
        F.count(F.lit(1)).alias("offers"), F.avg("price_m2").alias("avg_price_m2")
    )


def city_price_trend(star: Star) -> DataFrame:
    """Quarterly mean price per m² per city with the change against the previous calendar quarter."""
    df = fact_with(
        star,
        "dim_location",
        "dim_date",
        columns={"dim_location": ["region", "city"], "dim_date": ["year", "quarter"]},
    )
    quarters = (
        df.groupBy("region", "city", "year", "quarter")
        .agg(F.count(F.lit(1)).alias("offers"), F.avg("price_m2").alias("avg_price_m2"))
        .where(F.col("avg_price_m2").isNotNull())
        .withColumn("_q", F.col("year") * 4 + F.col("quarter") - 1)
    )
    # One city's quarters are a handful of rows, so partitioning by city is balanced.
    by_city = Window.partitionBy("region", "city").orderBy("_q")
    prev_q = F.lag("_q").over(by_city)
    prev_avg = F.lag("avg_price_m2").over(by_city)
    trend = quarters.withColumn(
        "prev_avg_price_m2", F.when(prev_q == F.col("_q") - 1, prev_avg)
    ).withColumn("change", F.try_divide("avg_price_m2", "prev_avg_price_m2") - 1)
    return trend.select(
        "region",
        "city",
        F.col("year").cast("int").alias("year"),
        F.col("quarter").cast("short").alias("quarter"),
        "offers",
        "avg_price_m2",
        "prev_avg_price_m2",
        "change",
    )


def city_price_top3(star: Star, k: int = 3) -> DataFrame:
    """The ``k`` cities with the highest mean price per m² in each region."""
    cities = (
        _city_m2(star)
        .groupBy("region", "city")
        .agg(F.avg("price_m2").alias("avg_price_m2"), F.count(F.lit(1)).alias("offers"))
        .where(F.col("avg_price_m2").isNotNull())
    )
    # rank <= k is planned as a per-partition group limit before the shuffle.
    ranking = Window.partitionBy("region").orderBy(F.desc("avg_price_m2"), F.asc("city"))
    ranked = cities.withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= k)
    return ranked.select("region", F.col("rank").cast("int").alias("rank"), "city", "avg_price_m2", "offers")


def price_m2_quantiles(star: Star) -> DataFrame:
    """Exact count and approximate quartiles of price per m² per region."""
    df = fact_with(star, "dim_location", columns={"dim_location": ["region"]})
    return approx_quantiles(df, ["region"], "price_m2")


def price_m2_outlier_trim(star: Star, k: float = 3.0) -> DataFrame:
    """Per city, iteratively trim price per m² beyond ``k`` deviations and report the trimmed mean."""
    trimmed = sigma_trim(_city_m2(star), ["region", "city"], "price_m2", k=k)
    return trimmed.select("region", "city", "kept", "removed", F.col("mean").alias("mean_price_m2"))


def offer_star_view(star: Star) -> DataFrame:
    """The fact with the captions of all five dimensions and the price per m²."""
    df = fact_with(
        star,
        "dim_offer",
        "dim_market",
        "dim_date",
        "dim_location",
        "dim_property",
        columns={
            "dim_offer": ["offer_type"],
            "dim_market": ["market_label"],
            "dim_date": ["label", "year_month", "year", "quarter"],
            "dim_location": ["country", "region", "city", "status_label"],
            "dim_property": ["property_type", "floor", "area_category", "rooms_category"],
        },
    )
    return df.select(
        "offer_key",
        "market_key",
        "date_key",
        "location_key",
        "property_key",
        "area",
        "price",
        "offer_type",
        "market_label",
        "label",
        "year_month",
        "year",
        "quarter",
        "country",
        "region",
        "city",
        "status_label",
        "property_type",
        "floor",
        "area_category",
        "rooms_category",
        "price_m2",
    )


# Reference SQL (DuckDB) of the price analytics, over the star defined by STAR_SQL.
_PRICE_M2 = "case when f.area <> 0 then f.price / f.area end"

PRICE_M2_BY_REGION_MONTH_SQL = STAR_SQL + f"""
select l.region, d.year_month, count(*) as offers, avg({_PRICE_M2}) as avg_price_m2
from fact f join dim_location l using (location_key) join dim_date d using (date_key)
group by all
"""

CITY_PRICE_TREND_SQL = STAR_SQL + f"""
, q as (
    select l.region, l.city, d.year, d.quarter, count(*) as offers, avg({_PRICE_M2}) as avg_price_m2
    from fact f join dim_location l using (location_key) join dim_date d using (date_key)
    group by all
    having avg({_PRICE_M2}) is not null
)
select q.region, q.city, q.year, q.quarter, q.offers, q.avg_price_m2, p.avg_price_m2 as prev_avg_price_m2,
    q.avg_price_m2 / p.avg_price_m2 - 1 as change
from q left join q p on p.region = q.region and p.city = q.city
    and p.year * 4 + p.quarter = q.year * 4 + q.quarter - 1
"""

CITY_PRICE_TOP3_SQL = STAR_SQL + f"""
, c as (
    select l.region, l.city, avg({_PRICE_M2}) as avg_price_m2, count(*) as offers
    from fact f join dim_location l using (location_key) group by all
    having avg({_PRICE_M2}) is not null
)
select region, rank, city, avg_price_m2, offers from (
    select *, cast(row_number() over (partition by region order by avg_price_m2 desc, city) as integer) as rank
    from c
) where rank <= 3
"""

OFFER_STAR_VIEW_SQL = STAR_SQL + f"""
select f.offer_key, f.market_key, f.date_key, f.location_key, f.property_key, f.area, f.price,
    o.offer_type, m.market_label, d.label, d.year_month, d.year, d.quarter, l.country, l.region, l.city,
    l.status_label, p.property_type, p.floor, p.area_category, p.rooms_category, {_PRICE_M2} as price_m2
from fact f join dim_offer o using (offer_key) join dim_market m using (market_key)
    join dim_date d using (date_key) join dim_location l using (location_key) join dim_property p using (property_key)
"""

PRICE_BY_CAPITAL_DISTANCE_SQL = STAR_SQL + """
, capitals as (
    select distinct c.city_name, l.longitude as x, l.latitude as y
    from dim_location l join city_status c on lower(c.city_name) = lower(l.city)
),
distances as (
    select l.location_key, c.city_name, 2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians(l.latitude - c.y) / 2), 2)
        + cos(radians(l.latitude)) * cos(radians(c.y)) * pow(sin(radians(l.longitude - c.x) / 2), 2)))) as km
    from dim_location l, capitals c
),
nearest as (
    select location_key, first(city_name order by km, city_name) as capital, min(km) as km from distances group by 1
)
select capital, cast(floor(km / 10) * 10 as integer) as from_km, count(*) as offers,
    avg(case when area <> 0 then price / area end) as avg_price_m2
from fact join nearest using (location_key) group by all
"""
