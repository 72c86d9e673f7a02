"""Warehouse integrity checks over staging and the star."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators import checks as ops
from starmart.plans.star import STAR_SQL, EmptyFactError, Star
from starmart.sources.schemas import (
    REQUIRED_FIELDS,
    STAGING_SCHEMA,
    STAGING_TEXT_WIDTH,
    STAR_SCHEMAS,
    STAR_TABLES,
    STAR_TEXT_WIDTHS,
)

DIMENSION_KEYS = {
    "dim_offer": "offer_key",
    "dim_market": "market_key",
    "dim_date": "date_key",
    "dim_location": "location_key",
    "dim_property": "property_key",
}


def unique_keys(star: Star, city_status: DataFrame) -> DataFrame:
    """Duplicated dimension keys and duplicated lookup city names."""
    parts = [ops.duplicate_keys(star[t], k, t) for t, k in DIMENSION_KEYS.items()]
    parts.append(ops.duplicate_keys(city_status, "city_name", "city_status"))
    return reduce(DataFrame.unionByName, parts)


def foreign_keys(star: Star, facts: dict[str, DataFrame]) -> DataFrame:
    """Fact key values without a member, per fact table and dimension."""
    dimensions = {name: (star[name], key) for name, key in DIMENSION_KEYS.items()}
    parts = [
        ops.orphan_keys(fact, dimensions).select(
            F.lit(name).alias("fact_table"), "dimension", F.col("key_value").cast("int").alias("key_value"), "rows"
        )
        for name, fact in facts.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def columns(star: Star, staging: DataFrame) -> DataFrame:
    """NULLs in required columns and over-wide texts, in staging and every star table."""
    text_cols = [f.name for f in STAGING_SCHEMA.fields if f.dataType.simpleString() == "string"]
    parts = [
        ops.column_violations(
            staging.select(*STAGING_SCHEMA.fieldNames()),
            "offer_staging",
            required=[*REQUIRED_FIELDS, "month"],
            widths={c: STAGING_TEXT_WIDTH for c in text_cols},
        )
    ]
    for name in STAR_TABLES:
        schema = STAR_SCHEMAS[name]
        required = [f.name for f in schema.fields if not f.nullable]
        parts.append(ops.column_violations(star[name], name, required, STAR_TEXT_WIDTHS[name]))
    return reduce(DataFrame.unionByName, parts)


def hierarchies(star: Star) -> DataFrame:
    """Geography members with several parents: cities in several regions, regions in several countries."""
    loc = star["dim_location"]
    return ops.multi_parent_members(loc, F.col("city"), F.col("region"), "city").unionByName(
        ops.multi_parent_members(loc, F.col("region"), F.col("country"), "region")
    )


def fact_not_empty(star: Star) -> DataFrame:
    """The fact's row count; the job fails when the fact is empty."""
    counted = star.fact.agg(F.count(F.lit(1)).alias("fact_rows"))
    return counted.select(
        F.when(F.col("fact_rows") > 0, F.col("fact_rows"))
        .otherwise(F.raise_error(F.lit("fact_offer_snapshot is empty after the load")).cast("bigint"))
        .alias("fact_rows")
    )


def require_fact(star: Star) -> int:
    """Raise :class:`EmptyFactError` when the stored fact is empty; else its row count."""
    rows = star.rows.get("fact_offer_snapshot", 0)
    if not rows:
        raise EmptyFactError("fact_offer_snapshot is empty after the load")
    return rows


def row_counts(star: Star) -> DataFrame:
    """Offers in the fact and locations in the location dimension."""
    tagged = star.fact.select(F.lit(True).alias("_fact")).unionByName(
        star["dim_location"].select(F.lit(False).alias("_fact"))
    )
    return tagged.agg(F.count_if("_fact").alias("offers"), F.count_if(~F.col("_fact")).alias("cities"))


# Reference SQL (DuckDB) of the checks, over the star defined by STAR_SQL.
CHECK_ROW_COUNTS_SQL = STAR_SQL + """
select (select count(*) from fact) as offers, (select count(*) from dim_location) as cities
"""

CHECK_FACT_NOT_EMPTY_SQL = STAR_SQL + "select count(*) as fact_rows from fact"

CHECK_UNIQUE_KEYS_SQL = STAR_SQL + """
select 'dim_offer' as table_name, cast(offer_key as varchar) as key_value, count(*) as copies
from dim_offer group by 2 having count(*) > 1
union all select 'dim_market', cast(market_key as varchar), count(*) from dim_market group by 2 having count(*) > 1
union all select 'dim_date', cast(date_key as varchar), count(*) from dim_date group by 2 having count(*) > 1
union all select 'dim_location', cast(location_key as varchar), count(*) from dim_location group by 2
    having count(*) > 1
union all select 'dim_property', cast(property_key as varchar), count(*) from dim_property group by 2
    having count(*) > 1
union all select 'city_status', city_name, count(*) from city_status group by 2 having count(*) > 1
"""

CHECK_HIERARCHIES_SQL = STAR_SQL + """
select 'city' as level, min(city) as member, list_sort(list(distinct region)) as parents
from dim_location group by lower(city) having count(distinct region) > 1
union all
select 'region', min(region), list_sort(list(distinct country))
from dim_location group by lower(region) having count(distinct country) > 1
"""

CHECK_FOREIGN_KEYS_SQL = STAR_SQL + "".join(
    f"""
{"union all " if i else ""}select '{fact}' as fact_table, '{dim}' as dimension, f.{key} as key_value, count(*) as rows
from {source} f anti join {dim} d using ({key}) group by all"""
    for i, (fact, source, dim, key) in enumerate(
        (fact_name, source, dim, key)
        for fact_name, source in (("fact_offer_snapshot", "fact"),)
        for dim, key in DIMENSION_KEYS.items()
    )
)


def _column_rule_sql(table: str, source: str, required: list[str], widths: dict[str, int], columns: list[str]) -> str:
    parts = []
    for c in columns:
        if c not in required and c not in widths:
            continue
        nulls = f"count(*) filter (where {c} is null)" if c in required else "0"
        too_long = f"count(*) filter (where length({c}) > {widths[c]})" if c in widths else "0"
        parts.append(
            f"select '{table}' as table_name, '{c}' as column_name, cast({nulls} as bigint) as nulls, "
            f"cast({too_long} as bigint) as too_long from {source}"
        )
    return "\nunion all ".join(parts)


def _check_columns_sql() -> str:
    staging_text = [f.name for f in STAGING_SCHEMA.fields if f.dataType.simpleString() == "string"]
    parts = [
        _column_rule_sql(
            "offer_staging",
            "offer_staging",
            [*REQUIRED_FIELDS, "month"],
            {c: STAGING_TEXT_WIDTH for c in staging_text},
            STAGING_SCHEMA.fieldNames(),
        )
    ]
    sources = {"fact_offer_snapshot": "fact"}
    for name in STAR_TABLES:
        schema = STAR_SCHEMAS[name]
        required = [f.name for f in schema.fields if not f.nullable]
        parts.append(
            _column_rule_sql(name, sources.get(name, name), required, STAR_TEXT_WIDTHS[name], schema.fieldNames())
        )
    return STAR_SQL + "\nunion all ".join(parts)


# One row per checked column of staging and of every star table.
CHECK_COLUMNS_SQL = _check_columns_sql()
