"""Report datasets over the star: the parameterised row sets behind each report.

Each function joins the fact only to the dimensions it names (broadcast when
their stored size is small), aggregates with map-side partial aggregation, and
numbers display rows in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import fold, format_currency, indent_caption, strip_text
from starmart.operators.keys import with_position
from starmart.plans.star import STAR_SQL, Star


class UnknownMemberError(ValueError):
    """A report parameter names a member the dimension does not have."""


def price_m2(price: Column, area: Column) -> Column:
    """Price per square metre; NULL when the area is unknown or zero."""
    return F.when(area != 0, price / area)


def caption_key(c: Column) -> Column:
    """How a typed caption is matched to a member: outer spaces and case ignored."""
    return fold(strip_text(c))


def fact_with(star: Star, *dims: str, columns: dict[str, Sequence[str]] | None = None) -> DataFrame:
    """The fact joined to the named dimensions on their keys, with ``price_m2``."""
    keys = {
        "dim_offer": "offer_key",
        "dim_market": "market_key",
        "dim_date": "date_key",
        "dim_location": "location_key",
        "dim_property": "property_key",
    }
    df = star.fact.withColumn("price_m2", price_m2(F.col("price"), F.col("area")))
    for name in dims:
        dim = star.small(name)
        if columns and name in columns:
            dim = dim.select(keys[name], *columns[name])
        df = df.join(dim, keys[name])
    return df


def _measures_m2() -> list[Column]:
    return [F.avg("price_m2").alias("avg_price_m2"), F.count(F.lit(1)).alias("offers")]


def offers_overview(star: Star) -> DataFrame:
    """Offer count and total price per offer type and market."""
    df = fact_with(star, "dim_offer", "dim_market", columns={"dim_offer": ["offer_type"], "dim_market": ["market_label"]})
    return df.groupBy("offer_type", "market_label").agg(
        F.count(F.lit(1)).alias("offers"), F.sum("price").alias("price")
    )


def offers_overview_formatted(star: Star, locale: str = "en_US") -> DataFrame:
    """Overview cells with the total price also as currency text of ``locale``."""
    return offers_overview(star).withColumn("price_text", format_currency(F.col("price"), locale))


def offers_pivot(star: Star) -> DataFrame:
    """Offer type down, market across; each cell holds offer count and total price.

    Market labels become column names, so they are read from the market
    dimension (a handful of members) before the pivot is planned.
    """
    markets = sorted(r[0] for r in star["dim_market"].select("market_label").distinct().collect())
    cells = offers_overview(star)
    wide = (
        cells.groupBy("offer_type")
        .pivot("market_label", markets)
        .agg(F.first("offers").alias("offers"), F.first("price").alias("price"))
    )
    out = [F.col("offer_type")]
    for m in markets:
        out += [F.col(f"{m}_offers").cast("bigint").alias(f"{m}_offers"), F.col(f"{m}_price").alias(f"{m}_price")]
    return wide.select(*out)


def region_members(star: Star, captions: Sequence[str]) -> DataFrame:
    """Location members whose region matches one of ``captions`` (all when empty).

    A caption matching no region raises :class:`UnknownMemberError`.
    """
    loc = star["dim_location"]
    if not captions:
        return loc
    wanted = [c.strip().lower() for c in captions]
    keys = caption_key(F.col("region"))
    found = {r[0] for r in loc.where(keys.isin(wanted)).select(keys).distinct().collect()}
    missing = [c for c, w in zip(captions, wanted) if w not in found]
    if missing:
        raise UnknownMemberError(f"unknown region caption(s): {missing}")
    return loc.where(keys.isin(wanted))


def offers_by_city(star: Star, regions: Sequence[str]) -> DataFrame:
    """Offer count per city (keyed by region and name) in the chosen regions, by city."""
    loc = region_members(star, regions).select("location_key", "region", "city")
    counts = star.fact.join(loc, "location_key").groupBy("region", "city").agg(F.count(F.lit(1)).alias("offers"))
    return with_position(counts, ["city", "region"]).select("position", "region", "city", "offers")


def region_picker(star: Star) -> DataFrame:
    """An ``All`` member plus each region label, captions indented by level."""
    regions = star["dim_location"].select(F.col("region").alias("caption")).distinct().withColumn("level", F.lit(1))
    spark = star.fact.sparkSession
    everything = spark.createDataFrame([("All", 0)], "caption string, level int")
    members = everything.unionByName(regions).withColumn("indented", indent_caption(F.col("caption"), F.col("level")))
    return with_position(members, ["level", "caption"]).select("position", "caption", "level", "indented")


def offers_by_region(star: Star) -> DataFrame:
    """Offer count per region label."""
    df = fact_with(star, "dim_location", columns={"dim_location": ["region"]})
    return df.groupBy("region").agg(F.count(F.lit(1)).alias("offers"))


def price_m2_by_month(star: Star) -> DataFrame:
    """Mean price per m² per month in date order; a month without areas keeps a NULL mean."""
    df = fact_with(star, "dim_date", columns={"dim_date": ["year_month", "label"]})
    agg = df.groupBy("year_month", "label").agg(F.avg("price_m2").alias("avg_price_m2"))
    return with_position(agg, ["year_month"]).select("position", "year_month", "label", "avg_price_m2")


def price_by_month(star: Star) -> DataFrame:
    """Mean offer price per month in date order."""
    df = fact_with(star, "dim_date", columns={"dim_date": ["year_month", "label"]})
    agg = df.groupBy("year_month", "label").agg(F.avg("price").alias("avg_price"))
    return with_position(agg, ["year_month"]).select("position", "year_month", "label", "avg_price")


def offers_by_month(star: Star) -> DataFrame:
    """Offer count per month member (year and month), captioned with the month name."""
    df = fact_with(star, "dim_date", columns={"dim_date": ["year", "month", "month_label"]})
    return df.groupBy("year", "month", "month_label").agg(F.count(F.lit(1)).alias("offers"))


def offers_by_month_name(star: Star) -> DataFrame:
    """Offer count per month name, merging the same month of different years."""
    df = fact_with(star, "dim_date", columns={"dim_date": ["month_label"]})
    return df.groupBy("month_label").agg(F.count(F.lit(1)).alias("offers"))


def price_m2_by_city(star: Star, region: str) -> DataFrame:
    """Mean price per m² and offer count per city label in one region, cheapest first.

    Offers without area count but do not enter the mean; cities whose mean is
    NULL are left out. Locations of one city label with other coordinates fall
    in the same row.
    """
    loc = (
        star.small("dim_location")
        .where(caption_key(F.col("region")) == caption_key(F.lit(region)))
        .select("location_key", "city")
    )
    df = star.fact.withColumn("price_m2", price_m2(F.col("price"), F.col("area"))).join(loc, "location_key")
    agg = df.groupBy("city").agg(*_measures_m2()).where(F.col("avg_price_m2").isNotNull())
    return with_position(agg, ["avg_price_m2", "city"]).select("position", "city", "avg_price_m2", "offers")


def regions(star: Star) -> DataFrame:
    """Distinct region labels, the values of the region parameter."""
    return star["dim_location"].select("region").distinct()


def _price_m2_by_property(star: Star, attribute: str) -> DataFrame:
    df = fact_with(star, "dim_property", columns={"dim_property": [attribute]})
    agg = df.groupBy(attribute).agg(*_measures_m2()).where(F.col("avg_price_m2").isNotNull())
    return with_position(agg, ["avg_price_m2", attribute]).select("position", attribute, "avg_price_m2", "offers")


def price_m2_by_floor(star: Star) -> DataFrame:
    """Mean price per m² and offer count per floor, cheapest first; unknown floor is a group."""
    return _price_m2_by_property(star, "floor")


def price_m2_by_area(star: Star) -> DataFrame:
    """Mean price per m² and offer count per area band, cheapest first."""
    return _price_m2_by_property(star, "area_category")


def price_m2_by_rooms(star: Star) -> DataFrame:
    """Mean price per m² and offer count per rooms band, cheapest first."""
    return _price_m2_by_property(star, "rooms_category")


def top_offers_by_price(star: Star, k: int = 10) -> DataFrame:
    """Price and area of the ``k`` most expensive fact rows (area ascending, NULL first, on ties)."""
    top = star.fact.select("price", "area").orderBy(F.desc("price"), F.asc_nulls_first("area")).limit(k)
    return with_position(top, [F.desc("price"), F.asc_nulls_first("area")]).select("position", "price", "area")


# Reference SQL (DuckDB) of the report datasets, over the star defined by STAR_SQL.
_PRICE_M2 = "case when f.area <> 0 then f.price / f.area end"

OFFERS_OVERVIEW_SQL = STAR_SQL + """
select o.offer_type, m.market_label, count(*) as offers, sum(f.price) as price
from fact f join dim_offer o using (offer_key) join dim_market m using (market_key)
group by all
"""

OFFERS_BY_CITY_SQL = STAR_SQL + """
select row_number() over (order by city, region) as position, region, city, offers from (
    select l.region, l.city, count(*) as offers
    from fact f join dim_location l using (location_key)
    where lower(trim(l.region)) in ('nadbużańskie', 'przymorskie')
    group by all
)
"""

REGION_PICKER_SQL = STAR_SQL + """
select row_number() over (order by level, caption) as position, caption, level,
    repeat(' ', 3 * level) || caption as indented
from (select 'All' as caption, 0 as level union all select distinct region, 1 from dim_location)
"""

OFFERS_BY_REGION_SQL = STAR_SQL + """
select l.region, count(*) as offers from fact f join dim_location l using (location_key) group by all
"""

PRICE_M2_BY_MONTH_SQL = STAR_SQL + f"""
select row_number() over (order by year_month) as position, year_month, label, avg_price_m2 from (
    select d.year_month, d.label, avg({_PRICE_M2}) as avg_price_m2
    from fact f join dim_date d using (date_key) group by all
)
"""

PRICE_BY_MONTH_SQL = STAR_SQL + """
select row_number() over (order by year_month) as position, year_month, label, avg_price from (
    select d.year_month, d.label, avg(f.price) as avg_price from fact f join dim_date d using (date_key) group by all
)
"""

OFFERS_BY_MONTH_SQL = STAR_SQL + """
select d.year, d.month, d.month_label, count(*) as offers from fact f join dim_date d using (date_key) group by all
"""

OFFERS_BY_MONTH_NAME_SQL = STAR_SQL + """
select d.month_label, count(*) as offers from fact f join dim_date d using (date_key) group by all
"""

PRICE_M2_BY_CITY_SQL = STAR_SQL + f"""
select row_number() over (order by avg_price_m2, city) as position, city, avg_price_m2, offers from (
    select l.city, avg({_PRICE_M2}) as avg_price_m2, count(*) as offers
    from fact f join dim_location l using (location_key)
    where lower(trim(l.region)) = 'nadbużańskie'
    group by all
) where avg_price_m2 is not null
"""

REGIONS_SQL = STAR_SQL + "select distinct region from dim_location"

PRICE_M2_BY_FLOOR_SQL = STAR_SQL + f"""
select row_number() over (order by avg_price_m2, floor nulls first) as position, floor, avg_price_m2, offers from (
    select p.floor, avg({_PRICE_M2}) as avg_price_m2, count(*) as offers
    from fact f join dim_property p using (property_key) group by all
) where avg_price_m2 is not null
"""

PRICE_M2_BY_AREA_SQL = STAR_SQL + f"""
select row_number() over (order by avg_price_m2, area_category nulls first) as position,
    area_category, avg_price_m2, offers from (
    select p.area_category, avg({_PRICE_M2}) as avg_price_m2, count(*) as offers
    from fact f join dim_property p using (property_key) group by all
) where avg_price_m2 is not null
"""

PRICE_M2_BY_ROOMS_SQL = STAR_SQL + f"""
select row_number() over (order by avg_price_m2, rooms_category) as position, rooms_category, avg_price_m2, offers from (
    select p.rooms_category, avg({_PRICE_M2}) as avg_price_m2, count(*) as offers
    from fact f join dim_property p using (property_key) group by all
) where avg_price_m2 is not null
"""

OFFERS_PIVOT_SQL = STAR_SQL + """
select o.offer_type,
    nullif(count(*) filter (where m.market_label = 'aftermarket'), 0) as aftermarket_offers,
    sum(f.price) filter (where m.market_label = 'aftermarket') as aftermarket_price,
    nullif(count(*) filter (where m.market_label = 'primary'), 0) as primary_offers,
    sum(f.price) filter (where m.market_label = 'primary') as primary_price
from fact f join dim_offer o using (offer_key) join dim_market m using (market_key)
group by all
"""

TOP_OFFERS_BY_PRICE_SQL = STAR_SQL + """
select row_number() over (order by price desc, area asc nulls first) as position, price, area
from fact order by price desc, area asc nulls first limit 10
"""

OFFERS_OVERVIEW_FORMATTED_SQL = STAR_SQL + """
select o.offer_type, m.market_label, count(*) as offers, sum(f.price) as price,
    '$' || format('{:,.2f}', round(sum(f.price), 2)) as price_text
from fact f join dim_offer o using (offer_key) join dim_market m using (market_key)
group by all
"""
