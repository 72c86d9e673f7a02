"""Settling doubtful floor areas.

A sender declares an offer's price, its price per metre and its area. Two of them
give the third, so the area can be checked, found where it is missing, and told from
one that lost its decimal point. What stays in conflict goes to a table for manual review.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.ingest import RECORD_KEYS, VALIDATION_SQL
from starmart.sources import warehouse

TOLERANCE = 0.01
REVIEWED = "area_review"
CONFLICTS = "area_conflicts"


def judge_areas(rows: DataFrame) -> DataFrame:
    """The rows with ``implied_area``, ``verdict`` and ``settled_area``.

    The implied area is the price over the price per metre. Verdicts, the first that holds:

    - ``conflict``: there is no implied area above 0;
    - ``missing``: the area is unknown or 0, and the implied area takes its place;
    - ``agrees``: the area is within 1 % of the implied one, and stays;
    - ``lost point``: a hundredth of it is, and takes its place;
    - ``conflict``: anything else; nothing is settled.
    """
    area, implied = F.col("area"), F.col("implied_area")

    def near(value):
        return F.abs(value - implied) <= TOLERANCE * implied

    verdict = (
        F.when(implied.isNull() | ~(implied > 0), "conflict")
        .when(area.isNull() | (area == 0), "missing")
        .when(near(area), "agrees")
        .when(near(area / 100), "lost point")
        .otherwise("conflict")
    )
    settled = F.when(F.col("verdict") == "agrees", area).when(F.col("verdict") == "lost point", area / 100)
    return (
        rows.withColumn("implied_area", F.when(F.col("price_per_meter") != 0, F.col("price") / F.col("price_per_meter")))
        .withColumn("verdict", verdict)
        .withColumn("settled_area", settled.when(F.col("verdict") == "missing", implied))
    )


def settle_areas(rows: DataFrame) -> DataFrame:
    """The rows with settled areas; those in conflict keep the area they came with."""
    judged = judge_areas(rows).withColumn("area", F.coalesce("settled_area", "area"))
    return judged.select(*rows.columns)


def review_areas(spark: SparkSession, rows: DataFrame, root: str) -> DataFrame:
    """Every row whose area does not agree, with its verdict.

    The review is stored under ``root``. Conflicts are written there once more, as a table
    of their own with all fields of the record, for someone to decide on.
    """
    doubtful = judge_areas(rows).where(F.col("verdict") != "agrees")
    warehouse.write_table(doubtful, root, REVIEWED)
    stored = warehouse.read_stored(spark, root, REVIEWED)
    conflicts = stored.where(F.col("verdict") == "conflict").drop("verdict", "settled_area")
    warehouse.write_table(conflicts, root, CONFLICTS)
    return stored.select(*RECORD_KEYS, "area", "implied_area", "verdict", "settled_area")


# Reference SQL (DuckDB), over the view ``offer_rows``.
AREA_REVIEW_SQL = VALIDATION_SQL + """
, i as (
    select source_file, record_number, area, case when price_per_meter <> 0 then price / price_per_meter end as implied
    from v where valid
),
j as (
    select *, case
        when implied is null or implied <= 0 then 'conflict'
        when area is null or area = 0 then 'missing'
        when abs(area - implied) <= 0.01 * implied then 'agrees'
        when abs(area / 100 - implied) <= 0.01 * implied then 'lost point'
        else 'conflict' end as verdict
    from i
)
select source_file, record_number, area, implied as implied_area, verdict,
    case verdict when 'lost point' then area / 100 when 'missing' then implied end as settled_area
from j where verdict <> 'agrees'
"""
