"""The validation suite that runs after a load: one verdict per rule.

Rules about single rows are counted together, in one pass over each table. Rules
that compare rows with others (unique keys, foreign keys, hierarchies) are queries of
their own whose rows are the violations. All parts run at once and each stands alone:
a rule that is broken, or that can't even be evaluated, keeps no other from its verdict.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import month_number
from starmart.plans import checks
from starmart.plans.star import STAR_SQL, Star, run_concurrently
from starmart.sources.schemas import (
    REQUIRED_FIELDS,
    STAGING_SCHEMA,
    STAGING_TEXT_WIDTH,
    STAR_SCHEMAS,
    STAR_TABLES,
    STAR_TEXT_WIDTHS,
)

LARGEST_AREA = 4500

RULES = (
    "fact_rows",
    "unique_keys",
    "hierarchies",
    "foreign_keys",
    "required",
    "widths",
    "months",
    "price_range",
    "area_range",
    "coordinate_range",
)


def _broken(condition: Column) -> Column:
    """Rows for which the condition holds; NULL breaks no rule."""
    return F.count_if(F.coalesce(condition, F.lit(False)))


def _outside(name: str, limit: float) -> Column:
    return ~F.col(name).between(-limit, limit)


def row_rules(table: str) -> dict[str, Column]:
    """Violations of every rule about single rows of a table, as aggregates."""
    if table == "offer_staging":
        required = [*REQUIRED_FIELDS, "month"]
        widths = {f.name: STAGING_TEXT_WIDTH for f in STAGING_SCHEMA if f.dataType.simpleString() == "string"}
        own = {"months": _broken(month_number(F.col("month")).isNull())}
    else:
        required = [f.name for f in STAR_SCHEMAS[table] if not f.nullable]
        widths = STAR_TEXT_WIDTHS[table]
        own = {}
    if table == "fact_offer_snapshot":
        area = F.col("area")
        own = {
            "fact_rows": F.when(F.count(F.lit(1)) == 0, 1).otherwise(0),
            "price_range": _broken(F.col("price") <= 0),
            "area_range": _broken((area <= 0) | (area > LARGEST_AREA)),
        }
    if table == "dim_location":
        own = {"coordinate_range": _broken(_outside("longitude", 180) | _outside("latitude", 90))}
    zero = F.count_if(F.lit(False))
    nulls = sum((F.count_if(F.col(c).isNull()) for c in required), zero)
    too_long = sum((_broken(F.length(c) > width) for c, width in widths.items()), zero)
    return {"required": nulls, "widths": too_long, **own}


def validate(spark: SparkSession, staging: DataFrame, star: Star, city_status: DataFrame) -> DataFrame:
    """``rule, violations, passed`` for every rule, passed ones included.

    A rule that fails to run has NULL violations, has not passed, and is warned about.
    """

    def rows_of(name: str, table: DataFrame) -> Callable[[], dict[str, int]]:
        return lambda: table.agg(*[c.cast("bigint").alias(rule) for rule, c in row_rules(name).items()]).first().asDict()

    def counted(rule: str, violations: Callable[[], DataFrame]) -> Callable[[], dict[str, int]]:
        return lambda: {rule: violations().count()}

    parts = [(tuple(row_rules("offer_staging")), rows_of("offer_staging", staging))]
    parts += [(tuple(row_rules(name)), rows_of(name, star[name])) for name in STAR_TABLES]
    parts += [
        (("unique_keys",), counted("unique_keys", lambda: checks.unique_keys(star, city_status))),
        (("hierarchies",), counted("hierarchies", lambda: checks.hierarchies(star))),
        (("foreign_keys",), counted("foreign_keys", lambda: checks.foreign_keys(star, {"fact_offer_snapshot": star.fact}))),
    ]

    def verdict(rules: tuple[str, ...], run: Callable[[], dict[str, int]]) -> dict[str, int | None]:
        try:
            return run()
        except PySparkException as failure:
            warnings.warn(f"rules {', '.join(rules)} could not be evaluated: {failure}", stacklevel=2)
            return dict.fromkeys(rules)

    found = run_concurrently([lambda p=p: verdict(*p) for p in parts])
    report = []
    for rule in RULES:
        values = [part[rule] for part in found if rule in part]
        violations = None if None in values else sum(values)
        report.append((rule, violations, violations == 0))
    return spark.createDataFrame(report, "rule string, violations bigint, passed boolean")


# Reference SQL (DuckDB), over the star defined by STAR_SQL.
VALIDATE_SQL = f"""
with recursive keys as ({checks.CHECK_UNIQUE_KEYS_SQL}),
hierarchies as ({checks.CHECK_HIERARCHIES_SQL}),
orphans as ({checks.CHECK_FOREIGN_KEYS_SQL}),
columns as ({checks.CHECK_COLUMNS_SQL}),
ranges as ({STAR_SQL}
    select (select case when count(*) = 0 then 1 else 0 end from fact) as fact_rows,
        (select count(*) from s where month_number is null) as months,
        (select count(*) from fact where price <= 0) as price_range,
        (select count(*) from fact where area <= 0 or area > 4500) as area_range,
        (select count(*) from dim_location where abs(longitude) > 180 or abs(latitude) > 90) as coordinate_range
),
verdicts as (
    select 'unique_keys' as rule, count(*) as violations from keys
    union all select 'hierarchies', count(*) from hierarchies
    union all select 'foreign_keys', count(*) from orphans
    union all select 'required', coalesce(sum(nulls), 0) from columns
    union all select 'widths', coalesce(sum(too_long), 0) from columns
    union all select 'fact_rows', fact_rows from ranges
    union all select 'months', months from ranges
    union all select 'price_range', price_range from ranges
    union all select 'area_range', area_range from ranges
    union all select 'coordinate_range', coordinate_range from ranges
)
select rule, cast(violations as bigint) as violations, violations = 0 as passed from verdicts
"""
