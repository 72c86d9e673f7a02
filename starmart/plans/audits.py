"""Data-quality audits of staging and of the imported snapshot records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import area_band_code, area_band_label, fold, month_number, repair_area
from starmart.functions.bands import REPAIR_THRESHOLD
from starmart.plans.ingest import VALIDATION_SQL
from starmart.plans.star import city_status_by_name
from starmart.sources.lookup import SMALL_TOWN
from starmart.sources.schemas import LISTING_FIELDS


def unknown_months(staging: DataFrame) -> DataFrame:
    """Staged month texts that name no calendar month, with their row counts."""
    return (
        staging.where(month_number(F.col("month")).isNull())
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def staging_duplicates(staging: DataFrame) -> DataFrame:
    """Staged rows occurring more than once (all 15 columns equal, NULL equal to NULL)."""
    return (
        staging.groupBy(*LISTING_FIELDS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def area_repair_audit(staging: DataFrame) -> DataFrame:
    """Per area band of the repaired area: staged rows, and those that needed the repair."""
    code = area_band_code(repair_area(F.col("area")))
    return (
        staging.select(code.alias("area_code"), (F.col("area") > REPAIR_THRESHOLD).alias("_repaired"))
        .groupBy("area_code")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if("_repaired").alias("repaired"))
        .select(area_band_label(F.col("area_code")).alias("area_category"), "area_code", "rows", "repaired")
    )


def city_name_variants(kept: DataFrame) -> DataFrame:
    """City names arriving in several spellings that differ only in case."""
    return (
        kept.groupBy(fold(F.col("city_name")).alias("_k"))
        .agg(
            F.mode("city_name", True).alias("city"),
            F.array_sort(F.collect_set("city_name")).alias("spellings"),
            F.count(F.lit(1)).alias("records"),
        )
        .where(F.size("spellings") > 1)
        .select("city", "spellings", "records")
    )


def city_status_match(kept: DataFrame, city_status: DataFrame) -> DataFrame:
    """Capital status of each distinct cleaned city name (case ignored, letters kept)."""
    names = kept.select("city_name").distinct()
    # A capitals lookup is short; the planner sees its size.
    status = city_status_by_name(city_status)
    matched = names.join(status, fold(names["city_name"]) == status["_name"], "left")
    return matched.select(
        "city_name",
        F.coalesce(F.col("_code"), F.lit(SMALL_TOWN[0])).alias("status_code"),
        F.coalesce(F.col("_label"), F.lit(SMALL_TOWN[1])).alias("status_name"),
    )


def approx_distinct_cities(staging: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct cities (case ignored) per region text, from HyperLogLog++ sketches."""
    return staging.groupBy("voivodeship").agg(
        F.approx_count_distinct(fold(F.col("city_name")), rsd=relative_sd).alias("cities")
    )


# Reference SQL (DuckDB) of the audits: staging audits over ``offer_staging``,
# import audits over the valid rows ``v`` of VALIDATION_SQL.
_SQL_MONTH_KNOWN = (
    "lower(trim(month, ' ' || chr(9) || chr(10) || chr(13))) in ('january', 'jan', 'february', 'feb', 'march', "
    "'mar', 'april', 'apr', 'may', 'june', 'jun', 'july', 'jul', 'august', 'aug', 'september', 'sep', 'october', "
    "'oct', 'november', 'nov', 'december', 'dec')"
)

UNKNOWN_MONTHS_SQL = f"""
select month, count(*) as rows from offer_staging where not coalesce({_SQL_MONTH_KNOWN}, false) group by month
"""

STAGING_DUPLICATES_SQL = f"""
select {", ".join(LISTING_FIELDS)}, count(*) as copies from offer_staging group by all having count(*) > 1
"""

AREA_REPAIR_AUDIT_SQL = """
with a as (
    select area,
        case when area > 1500 then cast(round(cast(area as decimal(18, 4)) * 0.01, 2) as double) else area end as clean
    from offer_staging
),
b as (
    select area, case
        when clean is null then null when clean < 20 then 1 when clean < 30 then 2 when clean < 40 then 3
        when clean < 50 then 4 when clean < 60 then 5 when clean < 70 then 6 when clean < 80 then 7
        when clean < 90 then 8 when clean < 100 then 9 else 10 end as area_code
    from a
)
select case area_code when 1 then '00-19' when 2 then '20-29' when 3 then '30-39' when 4 then '40-49'
        when 5 then '50-59' when 6 then '60-69' when 7 then '70-79' when 8 then '80-89' when 9 then '90-99'
        when 10 then '100+' end as area_category,
    area_code, count(*) as rows, count(*) filter (where area > 1500) as repaired
from b group by area_code
"""

CITY_NAME_VARIANTS_SQL = VALIDATION_SQL + """
, kept as (select city_name from v where valid),
spellings as (select lower(city_name) as k, city_name, count(*) as n from kept group by all)
select first(city_name order by n desc, city_name) as city, list_sort(list(city_name)) as spellings,
    sum(n) as records
from spellings group by k having count(*) > 1
"""

CITY_STATUS_MATCH_SQL = VALIDATION_SQL + """
, names as (select distinct city_name from v where valid),
status as (
    select lower(city_name) as k, min(status_code) as status_code,
        first(status_name order by status_code, status_name) as status_name
    from city_status group by 1
)
select n.city_name, coalesce(s.status_code, 3) as status_code, coalesce(s.status_name, 'Small town') as status_name
from names n left join status s on lower(n.city_name) = s.k
"""

_SAME_RECORD = " and ".join(f"ra.{n} is not distinct from rb.{n}" for n in LISTING_FIELDS)

# Pairwise comparison of delivered files over ``offer_rows``: a later file repeats an
# earlier one when every record number carries the same 15 fields in both.
DUPLICATE_DELIVERIES_SQL = f"""
with f as (select source_file, min(received_at) as t, count(*) as n from offer_rows group by 1),
pairs as (
    select b.source_file as later, a.source_file as earlier, a.t as earlier_t, b.n
    from f a join f b on a.n = b.n and (a.t < b.t or (a.t = b.t and a.source_file < b.source_file))
),
same as (
    select p.later, p.earlier, p.earlier_t, p.n, count(*) as equal_records
    from pairs p
    join offer_rows rb on rb.source_file = p.later
    join offer_rows ra on ra.source_file = p.earlier and ra.record_number = rb.record_number and {_SAME_RECORD}
    group by all
)
select later as source_file, first(earlier order by earlier_t, earlier) as duplicate_of
from same where equal_records = n group by later
"""
