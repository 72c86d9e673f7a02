"""Dated versions of locations: an offer counts under the status its town had at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import fold
from starmart.plans.star import Star
from starmart.sources import warehouse
from starmart.sources.lookup import SMALL_TOWN

VERSIONS = "dim_location_version"
FACT_VERSIONS = "fact_offer_version"


def location_versions(locations: DataFrame, statuses: DataFrame) -> DataFrame:
    """One row per location and version, in time order from 1, without gaps or overlaps.

    ``statuses`` has ``city_name``, ``status_code``, ``status_name`` and ``since``, the day
    from which the status holds; NULL means always. Towns are matched ignoring case. Before
    its first status a town is a small town. Of several statuses from one day the most
    senior counts. ``valid_from`` is NULL for the first version, ``valid_to`` (the next
    version's first day) for the last.
    """
    dated = statuses.groupBy(fold(F.col("city_name")).alias("_name"), "since").agg(
        F.min(F.struct("status_code", "status_name")).alias("_status")
    )
    always = dated.groupBy("_name").agg(
        F.collect_list(F.struct("since", "_status.status_code", F.col("_status.status_name").alias("status_label"))).alias("_found")
    )
    before = F.struct(
        F.lit(None).cast("date").alias("since"), F.lit(SMALL_TOWN[0]).alias("status_code"), F.lit(SMALL_TOWN[1]).alias("status_label")
    )
    found = F.coalesce("_found", F.array().cast(always.schema["_found"].dataType))
    complete = F.when(F.exists(found, lambda s: s["since"].isNull()), found).otherwise(F.concat(F.array(before), found))
    members = locations.join(always, fold(locations["city"]) == always["_name"], "left")
    rows = members.select("location_key", "city", "region", F.inline(complete))
    time = Window.partitionBy("location_key").orderBy(F.col("since").asc_nulls_first())
    return rows.select(
        "location_key",
        F.row_number().over(time).alias("version"),
        "city",
        "region",
        F.col("since").alias("valid_from"),
        F.lead("since").over(time).alias("valid_to"),
        "status_code",
        "status_label",
    )


def location_history(star: Star, statuses: DataFrame, root: str) -> DataFrame:
    """Write the versions and every fact's version, and count each version's offers.

    The versions are stored under ``root``, and so is the fact with the number of the
    version that was valid on the first day of its month.
    """
    spark = star.fact.sparkSession
    warehouse.write_table(location_versions(star["dim_location"], statuses), root, VERSIONS)
    versions = warehouse.read_stored(spark, root, VERSIONS)
    months = star["dim_date"].select("date_key", F.make_date("year", "month", F.lit(1)).alias("_month"))
    periods = versions.select("location_key", "version", "valid_from", "valid_to")
    valid = F.coalesce(F.col("_month") >= F.col("valid_from"), F.lit(True)) & F.coalesce(F.col("_month") < F.col("valid_to"), F.lit(True))
    pointed = star.fact.join(months, "date_key").join(periods, "location_key").where(valid)
    warehouse.write_table(pointed.select(*star.fact.columns, "version"), root, FACT_VERSIONS)
    counts = warehouse.read_stored(spark, root, FACT_VERSIONS).groupBy("location_key", "version").agg(F.count(F.lit(1)).alias("_offers"))
    return (
        versions.join(counts, ["location_key", "version"], "left")
        .withColumn("offers", F.coalesce("_offers", F.lit(0)))
        .drop("_offers")
    )
