"""Answering queued report requests in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.ranges import join_ranges
from starmart.plans.reports import caption_key, fact_with
from starmart.plans.star import STAR_SQL, Star

# Usual width of a requested floor-area band, in m².
BAND_WIDTH = 20

REPORTS = ("offers_by_city", "price_m2_by_city")
UNKNOWN_REGION = "unknown region"
UNKNOWN_REPORT = "unknown report"
# A join key that all cities share; captions are stripped, so none equals it.
EVERY_REGION = " "


def answer_bands(star: Star, requests: DataFrame) -> DataFrame:
    """Offers and mean price per m² in each request's own floor-area band and regions.

    ``requests`` has ``request_id``, ``regions`` and the whole numbers ``area_from`` and
    ``area_to``; an area belongs to the band from the first up to, not including, the second.
    Bands may overlap or leave gaps. An empty list means all regions; unknown regions match
    nothing. Every request gets a row, also without offers.
    """
    # Bands begin and end at whole square metres, so offers are summed up by these first.
    areas = (
        fact_with(star, "dim_location", columns={"dim_location": ["region"]})
        .groupBy(caption_key(F.col("region")).alias("_region"), F.floor("area").alias("_area"))
        .agg(F.count(F.lit(1)).alias("_offers"), F.sum("price_m2").alias("_total"), F.count("price_m2").alias("_priced"))
        .withColumn("_key", F.explode(F.array("_region", F.lit(EVERY_REGION))))
    )
    keys = F.when(F.size("regions") == 0, F.array(F.lit(EVERY_REGION))).otherwise(F.array_distinct(F.transform("regions", caption_key)))
    bands = requests.select("request_id", "area_from", "area_to", F.explode(keys).alias("_key"))
    answers = join_ranges(areas, bands, ["_key"], "_area", "area_from", "area_to", BAND_WIDTH).groupBy("request_id").agg(
        F.sum("_offers").alias("_offers"), F.try_divide(F.sum("_total"), F.sum("_priced")).alias("avg_price_m2")
    )
    return requests.join(answers, "request_id", "left").select(
        "request_id", "area_from", "area_to", F.coalesce("_offers", F.lit(0)).alias("offers"), "avg_price_m2"
    )


def answer_requests(star: Star, requests: DataFrame) -> DataFrame:
    """One run over all requests: city rows of each request's regions, or an error row.

    Region captions match region labels stripped and ignoring case; an empty list
    means every region. A request naming an unknown region (or report) yields a
    single row carrying the error. City statistics are computed once for all
    requests and joined to the (request, region) pairs.
    """
    regions = star["dim_location"].select(caption_key(F.col("region")).alias("_key")).distinct()
    named = requests.select("regions", F.explode(F.transform("regions", caption_key)).alias("_key"))
    # Whether a list names an unknown region depends on the list alone.
    unknown = named.join(regions, "_key", "left_anti").select("regions").distinct().withColumn("_unknown", F.lit(True))
    checked = requests.join(unknown, "regions", "left").withColumn(
        "error",
        F.when(~F.col("report").isin(*REPORTS), F.lit(UNKNOWN_REPORT)).when(F.col("_unknown"), F.lit(UNKNOWN_REGION)),
    )
    failed = checked.where(F.col("error").isNotNull()).select(
        "request_id",
        "report",
        F.lit(None).cast("string").alias("region"),
        F.lit(None).cast("string").alias("city"),
        F.lit(None).cast("bigint").alias("offers"),
        F.lit(None).cast("double").alias("avg_price_m2"),
        "error",
    )
    keys = F.when(F.size("regions") == 0, F.array(F.lit(EVERY_REGION))).otherwise(F.array_distinct(F.transform("regions", caption_key)))
    pairs = checked.where(F.col("error").isNull()).select("request_id", "report", F.explode(keys).alias("_key"))
    cities = (
        fact_with(star, "dim_location", columns={"dim_location": ["region", "city"]})
        .groupBy("region", "city")
        .agg(F.count(F.lit(1)).alias("offers"), F.avg("price_m2").alias("avg_price_m2"))
        .withColumn("_key", F.explode(F.array(caption_key(F.col("region")), F.lit(EVERY_REGION))))
    )
    answered = pairs.join(cities, "_key")
    rows = answered.where(
        (F.col("report") == "offers_by_city") | F.col("avg_price_m2").isNotNull()
    ).select(
        "request_id",
        "report",
        "region",
        "city",
        "offers",
        F.when(F.col("report") == "price_m2_by_city", F.col("avg_price_m2")).alias("avg_price_m2"),
        F.lit(None).cast("string").alias("error"),
    )
    return rows.unionByName(failed)


# Reference SQL (DuckDB) of the request batch, over the star defined by STAR_SQL
# and the view ``report_requests``.
_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"

REPORT_BATCH_SQL = STAR_SQL + f"""
, rk as (select distinct lower(trim(region, {_WS})) as k from dim_location),
a as (select list(k) as all_keys from rk),
req as (
    select request_id, report,
        case when len(regions) = 0 then all_keys
            else list_transform(regions, lambda x: lower(trim(x, {_WS}))) end as keys,
        all_keys
    from report_requests, a
),
chk as (
    select *,
        case when report not in ('offers_by_city', 'price_m2_by_city') then 'unknown report'
            when len(list_filter(keys, lambda x: not list_contains(all_keys, x))) > 0 then 'unknown region'
        end as error
    from req
),
pairs as (select distinct request_id, report, unnest(keys) as k from chk where error is null),
cities as (
    select l.region, l.city, lower(trim(l.region, {_WS})) as k, count(*) as offers,
        avg(case when f.area <> 0 then f.price / f.area end) as avg_price_m2
    from fact f join dim_location l using (location_key) group by all
)
select p.request_id, p.report, c.region, c.city, c.offers,
    case when p.report = 'price_m2_by_city' then c.avg_price_m2 end as avg_price_m2, cast(null as varchar) as error
from pairs p join cities c using (k)
where p.report = 'offers_by_city' or c.avg_price_m2 is not null
union all
select request_id, report, null, null, null, null, error from chk where error is not null
"""
