"""The offers cube: measures by attribute, time and geography roll-ups, processed cells.

The cube is the fact joined to its members; its measures are the number of fact
rows, total price and total area.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators import cube as ops
from starmart.operators.keys import number_members
from starmart.plans.checks import DIMENSION_KEYS
from starmart.plans.reports import fact_with
from starmart.plans.star import STAR_SQL, Star
from starmart.sources import warehouse

def attributes() -> dict:
    """Browsable attributes and how each member is captioned."""
    return {
        "offer_type": F.col("offer_type"),
        "market": F.col("market_label"),
        "year": F.col("year").cast("string"),
        "quarter": F.col("quarter_label"),
        "month": F.col("label"),
        "country": F.col("country"),
        "region": F.col("region"),
        # A city is keyed by region and name.
        "city": F.concat(F.col("region"), F.lit(" / "), F.col("city")),
        "status": F.col("status_label"),
        "property_type": F.col("property_type"),
        "floor": F.col("floor").cast("string"),
        "area": F.col("area_category"),
        "rooms": F.col("rooms_category"),
    }

# Levels of the processed cube, most significant grouping bit first.
CELL_LEVELS = ("offer_type", "market_label", "year", "region", "rooms_category")


# Where each browsable attribute lives: its dimension and column.
ATTRIBUTE_COLUMNS = {
    "offer_type": ("dim_offer", "offer_type"),
    "market": ("dim_market", "market_label"),
    "year": ("dim_date", "year"),
    "quarter": ("dim_date", "quarter_label"),
    "month": ("dim_date", "label"),
    "year_month": ("dim_date", "year_month"),
    "country": ("dim_location", "country"),
    "region": ("dim_location", "region"),
    "city": ("dim_location", "city"),
    "status": ("dim_location", "status_label"),
    "property_type": ("dim_property", "property_type"),
    "floor": ("dim_property", "floor"),
    "area": ("dim_property", "area_category"),
    "rooms": ("dim_property", "rooms_category"),
}


class UnknownAttributeError(KeyError):
    """A cube query names an attribute the cube does not have."""


def query(star: Star, by: list[str], where: dict[str, list] | None = None) -> DataFrame:
    """Cube measures grouped by attributes, restricted to chosen members.

    ``by`` names attributes to group on (empty for grand totals) and ``where``
    maps attributes to the members to keep; a member no row carries is an error
    and a missing attribute means All. Only the dimensions the query names are
    joined, each after its own restriction.
    """
    where = where or {}
    unknown = [a for a in [*by, *where] if a not in ATTRIBUTE_COLUMNS]
    if unknown:
        raise UnknownAttributeError(f"unknown attribute(s): {unknown}")
    keys = {"dim_offer": "offer_key", "dim_market": "market_key", "dim_date": "date_key",
            "dim_location": "location_key", "dim_property": "property_key"}
    needed: dict[str, list[str]] = {}
    for attribute in [*by, *where]:
        dim, column = ATTRIBUTE_COLUMNS[attribute]
        needed.setdefault(dim, [])
        if column not in needed[dim]:
            needed[dim].append(column)
    df = star.fact
    for dim, columns in needed.items():
        members = star.small(dim).select(keys[dim], *columns)
        for attribute, wanted in where.items():
            d, column = ATTRIBUTE_COLUMNS[attribute]
            if d == dim:
                present = {r[0] for r in members.where(F.col(column).isin(list(wanted))).select(column).distinct().collect()}
                missing = [w for w in wanted if w not in present]
                if missing:
                    raise UnknownAttributeError(f"no member {missing} in {attribute}")
                members = members.where(F.col(column).isin(list(wanted)))
        df = df.join(members, keys[dim])
    grouped = [F.col(ATTRIBUTE_COLUMNS[a][1]).alias(a) for a in by]
    return df.groupBy(*grouped).agg(*ops.cube_measures())


def offer_cube(star: Star) -> DataFrame:
    """The fact with the captions of all five dimensions."""
    return fact_with(star, "dim_offer", "dim_market", "dim_date", "dim_location", "dim_property")


def measures(star: Star) -> DataFrame:
    """Grand totals: fact rows, total price and total area."""
    return ops.grand_totals(star.fact)


def by_attribute(star: Star) -> DataFrame:
    """Measures per member of every browsable attribute; NULL is a member of its own.

    The fact is first summed up by each dimension's key; only these few rows are
    expanded to the dimension's attributes.
    """
    parts = []
    for dim, key in DIMENSION_KEYS.items():
        own = {a: caption for a, caption in attributes().items() if ATTRIBUTE_COLUMNS[a][0] == dim}
        summed = star.fact.groupBy(key).agg(*ops.cube_measures())
        parts.append(ops.members_by_attribute(summed.join(star[dim], key), own))
    return reduce(DataFrame.unionByName, parts)


def sorted_members(star: Star) -> DataFrame:
    """Every attribute's members in the order of their keys: ``attribute, position, member``.

    Numbers and periods follow their value and not their text, so that ``100+``
    comes last. Members without offers are listed too; NULL is a member and first.
    """
    keys = {
        "year": ["year"],
        "quarter": ["year", "quarter"],
        "month": ["year_month"],
        "status": ["status_code"],
        "floor": ["floor"],
        "area": ["area_code"],
        "city": ["region", "city"],
    }
    parts = []
    for name, caption in attributes().items():
        order = [F.col(c) for c in keys.get(name, [])] or [caption]
        members = star[ATTRIBUTE_COLUMNS[name][0]].select(
            F.lit(name).alias("attribute"), caption.cast("string").alias("member"), *[c.alias(f"_k{i}") for i, c in enumerate(order)]
        )
        numbered = number_members(members.distinct(), "position", [f"_k{i}" for i in range(len(order))])
        parts.append(numbered.select("attribute", "position", "member"))
    return reduce(DataFrame.unionByName, parts)


def rollup_time(star: Star) -> DataFrame:
    """Measures at All, year, quarter and month."""
    df = fact_with(star, "dim_date", columns={"dim_date": ["year", "quarter", "month"]})
    cells = ops.rollup_hierarchy(df, ["year", "quarter", "month"], ["all", "year", "quarter", "month"])
    return cells.select("level", "year", "quarter", "month", "offers", "price", "area")


def rollup_geography(star: Star) -> DataFrame:
    """Measures at All, country, region and city (a city keyed by region and name)."""
    df = fact_with(star, "dim_location", columns={"dim_location": ["country", "region", "city"]})
    cells = ops.rollup_hierarchy(df, ["country", "region", "city"], ["all", "country", "region", "city"])
    return cells.select("level", "country", "region", "city", "offers", "price", "area")


def cells(star: Star) -> DataFrame:
    """Measures for every combination of the five cell levels, each with an All member."""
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
            "dim_date": ["year"],
            "dim_location": ["region"],
            "dim_property": ["rooms_category"],
        },
    )
    out = ops.cube_cells(df, CELL_LEVELS)
    return out.select("grouping_id", *CELL_LEVELS, "offers", "price", "area")


def process_cells(star: Star, root: str, name: str = "cube_cells") -> DataFrame:
    """Write the cube cells as a table replacing the previous one, and read it back."""
    spark = star.fact.sparkSession
    warehouse.write_table(cells(star), root, name)
    return warehouse.read_stored(spark, root, name)


def geography_members(star: Star) -> DataFrame:
    """Members of the geography hierarchy: All, countries, regions, cities."""
    out = ops.hierarchy_members(star["dim_location"], ["country", "region", "city"])
    return out.select("level", "caption", "parent", "indented")


# Reference SQL (DuckDB) of the cube queries, over the star defined by STAR_SQL.
CUBE_MEASURES_SQL = STAR_SQL + "select count(*) as offers, sum(price) as price, sum(area) as area from fact"

ROLLUP_TIME_SQL = STAR_SQL + """
select case grouping(d.year, d.quarter, d.month) when 7 then 'all' when 3 then 'year' when 1 then 'quarter'
        else 'month' end as level,
    d.year, d.quarter, d.month, count(*) as offers, sum(f.price) as price, sum(f.area) as area
from fact f join dim_date d using (date_key)
group by rollup (d.year, d.quarter, d.month)
"""

ROLLUP_GEOGRAPHY_SQL = STAR_SQL + """
select case grouping(l.country, l.region, l.city) when 7 then 'all' when 3 then 'country' when 1 then 'region'
        else 'city' end as level,
    l.country, l.region, l.city, count(*) as offers, sum(f.price) as price, sum(f.area) as area
from fact f join dim_location l using (location_key)
group by rollup (l.country, l.region, l.city)
"""

CUBE_CELLS_SQL = STAR_SQL + """
select cast(grouping(o.offer_type, m.market_label, d.year, l.region, p.rooms_category) as integer) as grouping_id,
    o.offer_type, m.market_label, d.year, l.region, p.rooms_category,
    count(*) as offers, sum(f.price) as price, sum(f.area) as area
from fact f join dim_offer o using (offer_key) join dim_market m using (market_key)
    join dim_date d using (date_key) join dim_location l using (location_key) join dim_property p using (property_key)
group by cube (o.offer_type, m.market_label, d.year, l.region, p.rooms_category)
"""

CUBE_BY_ATTRIBUTE_SQL = STAR_SQL + """
, v as (
    select f.price, f.area, o.offer_type, m.market_label, cast(d.year as varchar) as year, d.quarter_label,
        d.label, l.country, l.region, l.region || ' / ' || l.city as city, l.status_label, p.property_type,
        cast(p.floor as varchar) as floor, p.area_category, p.rooms_category
    from fact f join dim_offer o using (offer_key) join dim_market m using (market_key)
        join dim_date d using (date_key) join dim_location l using (location_key)
        join dim_property p using (property_key)
),
u as (
    select 'offer_type' as attribute, offer_type as member, price, area from v
    union all select 'market', market_label, price, area from v
    union all select 'year', year, price, area from v
    union all select 'quarter', quarter_label, price, area from v
    union all select 'month', label, price, area from v
    union all select 'country', country, price, area from v
    union all select 'region', region, price, area from v
    union all select 'city', city, price, area from v
    union all select 'status', status_label, price, area from v
    union all select 'property_type', property_type, price, area from v
    union all select 'floor', floor, price, area from v
    union all select 'area', area_category, price, area from v
    union all select 'rooms', rooms_category, price, area from v
)
select attribute, member, count(*) as offers, sum(price) as price, sum(area) as area from u group by all
"""

CUBE_MEMBERS_SQL = STAR_SQL + """
select level, caption, parent, repeat(' ', 3 * level) || caption as indented from (
    select 0 as level, 'All' as caption, null as parent
    union all select distinct 1, country, 'All' from dim_location
    union all select distinct 2, region, country from dim_location
    union all select distinct 3, city, region from dim_location
)
"""
