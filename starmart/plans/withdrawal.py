"""Taking a delivered file out of a loaded warehouse when its sender withdraws it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.lineage import pinned
from starmart.plans import ingest
from starmart.plans.star import Star, build_fact, read_star
from starmart.plans.warehouse import null_safe
from starmart.sources import warehouse
from starmart.sources.schemas import DIMENSION_TABLES, LISTING_FIELDS, STAR_TABLES


def unsupported_facts(staging: DataFrame, file_name: str, star: Star) -> DataFrame:
    """The facts that only the file's records give.

    Facts carry the price of their offers as it is, so other files' records are looked up
    only where price and year occur in the file too. Of what these give, only facts of the
    file are kept and compared.
    """
    ours = pinned(staging.where(F.col("source_file") == file_name).select(*LISTING_FIELDS))
    rivals = staging.where(F.col("source_file") != file_name).join(ours.select("price", "year").distinct(), ["price", "year"], "left_semi")
    dims = star.dimensions()
    facts = pinned(build_fact(ours, dims))
    given = build_fact(rivals.select(*LISTING_FIELDS), dims, deduplicate=False)
    return pinned(facts.subtract(given.join(facts, null_safe(given, facts, facts.columns), "left_semi")))


def withdraw_delivery(spark: SparkSession, root: str, file_name: str, target: str) -> DataFrame:
    """Write the warehouse under ``root`` without the records of one file to ``target``.

    Staging and rejects lose the file's records. The fact loses those rows that no record
    left in staging gives, so a file delivered twice can be withdrawn once without loss.
    Dimensions keep all members and keys, members without facts included. A file that
    never arrived, or was withdrawn before, takes nothing away.

    The old warehouse stays whole, so readers can go on until the new one is complete and
    a stopped withdrawal is simply repeated. Summaries of the fact, such as the stored cube,
    are not carried over. Returns ``table_name, rows_before, rows_removed`` per table.
    """
    if target.rstrip("/") == root.rstrip("/"):
        raise ValueError("a withdrawal needs a new folder for the remaining warehouse")
    imported = ingest.read_import(spark, root)
    if imported is None:
        raise FileNotFoundError(f"no import under {root}")
    star = read_star(spark, warehouse.table_location(root, "star"))
    new_star = warehouse.table_location(target, "star")

    gone = unsupported_facts(ingest.stored_staging(spark, root), file_name, star)
    left = star.fact.join(gone, null_safe(star.fact, gone, star.fact.columns), "left_anti")
    written = {name: warehouse.write_table(star[name], new_star, name) for name in DIMENSION_TABLES}
    written["fact_offer_snapshot"] = warehouse.write_table(left, new_star, "fact_offer_snapshot")
    with warehouse.open_writers(spark, len((ingest.STAGED, ingest.REJECTED))):
        warehouse.write_table(imported.where(F.col("source_file") != file_name), target, "import", partition_by=[ingest.OUTCOME])

    ours = F.col("source_file") == file_name
    counts = {r[0]: r[1:] for r in imported.groupBy(ingest.OUTCOME).agg(F.count(F.lit(1)), F.count_if(ours)).collect()}
    report = [(name, *counts.get(outcome, (0, 0))) for name, outcome in (("staging", ingest.STAGED), ("rejects", ingest.REJECTED))]
    report += [(name, star.rows[name], star.rows[name] - written[name]) for name in STAR_TABLES]
    return spark.createDataFrame(report, "table_name string, rows_before bigint, rows_removed bigint")
