"""Towns: one master record for each, and the known town behind a misspelt name.

Snapshot files spell a town in capitals or without Polish marks, and disagree on its
coordinates and population. Each spelling would become a location of its own. Here
all records of a place vote, field by field, on what the place looks like.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import fold
from starmart.operators.names import nearest_names
from starmart.plans.ingest import VALIDATION_SQL
from starmart.plans.star import STAR_SQL

# Polish letters and the letters that stand in for them where marks are left out.
POLISH_LETTERS = "ąćęłńóśźż"
PLAIN_LETTERS = "acelnoszz"

# Fields that the master settles.
VOTED = ("city_name", "voivodeship", "population", "longitude", "latitude")


def place_key(name: Column) -> Column:
    """Equal for spellings that differ only in case or Polish marks; all other characters count."""
    return F.translate(fold(name), POLISH_LETTERS, PLAIN_LETTERS)


def _keyed(rows: DataFrame) -> DataFrame:
    return rows.withColumns({"_region_key": place_key(F.col("voivodeship")), "_city_key": place_key(F.col("city_name"))})


def location_master(rows: DataFrame) -> DataFrame:
    """One row per place, each field its most frequent value among the place's rows.

    Ties go to the smallest value, of text in code-point order. Coordinates are voted
    on in pairs. ``spellings`` lists the city names a place came with, ``records``
    counts its rows. A town name in two regions is two places.
    """
    # Each task counts the different values of a place before they are shuffled.
    places = _keyed(rows).groupBy("_region_key", "_city_key").agg(
        F.mode("voivodeship", True).alias("region"),
        F.mode("city_name", True).alias("city"),
        F.mode(F.struct("longitude", "latitude"), True).alias("at"),
        F.mode("population", True).alias("population"),
        F.array_sort(F.collect_set("city_name")).alias("spellings"),
        F.count(F.lit(1)).alias("records"),
    )
    return places.select("region", "city", "at.longitude", "at.latitude", "population", "spellings", "records")


def conform_places(rows: DataFrame, master: DataFrame) -> DataFrame:
    """The rows with every town as the master records it, so that a star loaded from them holds no town twice.

    Rows of places that the master does not hold stay as they are.
    """
    known = master.select(
        place_key(F.col("region")).alias("_region_key"),
        place_key(F.col("city")).alias("_city_key"),
        F.struct(
            F.col("city").alias("city_name"), F.col("region").alias("voivodeship"), "population", "longitude", "latitude"
        ).alias("_master"),
    )
    joined = _keyed(rows).join(known, ["_region_key", "_city_key"], "left")
    return joined.select(*[F.coalesce(F.col("_master")[c], F.col(c)).alias(c) if c in VOTED else F.col(c) for c in rows.columns])


def misspelt_towns(rows: DataFrame, locations: DataFrame) -> DataFrame:
    """The known towns closest to every town name that its region does not know.

    ``rows`` are imported records, ``locations`` the location dimension. Case never
    matters. One row per region and name as they were delivered: ``edits`` is the number
    of single characters to insert, delete or replace, where one or two are enough, and
    ``towns`` lists the region's towns at that distance. Otherwise ``edits`` is NULL and
    ``towns`` empty. Towns of other regions are never suggested.
    """
    keys = ["_region", "_name"]
    named = rows.groupBy("voivodeship", "city_name").agg(F.count(F.lit(1)).alias("records"))
    named = named.withColumns({"_region": fold(F.col("voivodeship")), "_name": fold(F.col("city_name"))})
    known = locations.select(fold(F.col("region")).alias("_region"), fold(F.col("city")).alias("_name"), "city").distinct()
    unknown = named.join(known.select(*keys).distinct(), keys, "left_anti")
    found = unknown.join(nearest_names(unknown, known, "_region", "_name", "city"), keys, "left")
    towns = F.coalesce("labels", F.array().cast("array<string>")).alias("towns")
    return found.select(F.col("voivodeship").alias("region"), "city_name", "edits", towns, "records")


_PLAIN_SQL = "translate(lower({}), 'ąćęłńóśźż', 'acelnoszz')"

# Reference SQL (DuckDB), over the view ``offer_rows``.
LOCATION_MASTER_SQL = VALIDATION_SQL + f"""
, k as (
    select {_PLAIN_SQL.format("voivodeship")} as region_key, {_PLAIN_SQL.format("city_name")} as city_key,
        voivodeship, city_name, population, longitude, latitude
    from v where valid
),
regions as (select region_key, city_key, voivodeship as x, count(*) as n from k group by all),
cities as (select region_key, city_key, city_name as x, count(*) as n from k group by all),
peoples as (select region_key, city_key, population as x, count(*) as n from k group by all),
points as (select region_key, city_key, longitude as x, latitude as y, count(*) as n from k group by all)
select r.region, c.city, p.longitude, p.latitude, o.population, s.spellings, s.records
from (select region_key, city_key, first(x order by n desc, x) as region from regions group by all) r
join (select region_key, city_key, first(x order by n desc, x) as city from cities group by all) c
    using (region_key, city_key)
join (select region_key, city_key, first(x order by n desc, x) as population from peoples group by all) o
    using (region_key, city_key)
join (
    select region_key, city_key, first(x order by n desc, x, y) as longitude, first(y order by n desc, x, y) as latitude
    from points group by all
) p using (region_key, city_key)
join (
    select region_key, city_key, list_sort(list(distinct city_name)) as spellings, count(*) as records
    from k group by all
) s using (region_key, city_key)
"""

# Star queries begin with their own WITH clause, so the import is stated as a subquery. Distances are
# counted in bytes there; Polish letters are read as digits, which are one byte and in no name.
_ONE_BYTE_SQL = "translate({}, 'ąćęłńóśźż', '123456789')"
MISSPELT_TOWNS_SQL = STAR_SQL + f"""
, kept as (
    select voivodeship, city_name, lower(voivodeship) as region_key, lower(city_name) as name_key, count(*) as records
    from ({VALIDATION_SQL} select voivodeship, city_name from v where valid) group by all
),
known as (select distinct lower(region) as region_key, lower(city) as name_key, city from dim_location),
unknown as (select * from kept anti join known using (region_key, name_key)),
near as (
    select u.voivodeship, u.city_name, k.city,
        levenshtein({_ONE_BYTE_SQL.format("u.name_key")}, {_ONE_BYTE_SQL.format("k.name_key")}) as edits
    from unknown u join known k using (region_key)
),
least as (select voivodeship, city_name, min(edits) as edits from near where edits <= 2 group by all)
select u.voivodeship as region, u.city_name, l.edits,
    coalesce((select list_sort(list(distinct n.city)) from near n
        where n.voivodeship = u.voivodeship and n.city_name = u.city_name and n.edits = l.edits), []) as towns,
    u.records
from unknown u left join least l using (voivodeship, city_name)
"""
