"""Warehouse jobs: the full load by step, manifest and incremental imports, export and refresh."""

from __future__ import annotations

import warnings
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.keys import number_rows
from starmart.operators.lineage import pinned
from starmart.plans import cube as cube_plans
from starmart.plans import ingest
from starmart.plans.ingest import VALIDATION_SQL
from starmart.plans.star import (
    STAR_SQL,
    DIMENSION_BUILDERS,
    Dimensions,
    build_fact,
    create_star_tables,
    load_star,
    read_star,
)
from starmart.sources import warehouse
from starmart.sources.schemas import DIMENSION_TABLES, LISTING_FIELDS, NATURAL_KEYS, STAR_SCHEMAS, STAR_TABLES

STEPS = ("all", "import", "schema", "data")


class UnknownStepError(ValueError):
    """The job was asked for a step it does not have."""


def parse_step(step: str) -> str:
    name = step.strip().lower()
    if name not in STEPS:
        raise UnknownStepError(f"unknown step {step!r}; allowed: All, Import, Schema, Data")
    return name


def table_counts(spark: SparkSession, root: str, star_root: str) -> DataFrame:
    """Rows of staging, rejects and the six star tables (0 for a table not yet written)."""
    counts = []
    imported = ingest.read_import(spark, root)
    if imported is None:
        counts += [("staging", 0), ("rejects", 0)]
    else:
        by = {r[0]: r[1] for r in imported.groupBy(ingest.OUTCOME).count().collect()}
        counts += [("staging", by.get(ingest.STAGED, 0)), ("rejects", by.get(ingest.REJECTED, 0))]
    for name in STAR_TABLES:
        counts.append((name, warehouse.stored_rows(spark, star_root, name) or 0))
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def run_job(
    spark: SparkSession,
    offer_rows: DataFrame,
    city_status: DataFrame,
    root: str,
    step: str = "All",
) -> DataFrame:
    """The whole warehouse load from raw records, or one of its steps.

    ``import`` replaces staging and rejects; ``schema`` creates missing star
    tables; ``data`` loads each star table from staging only if it is empty and
    fails when the fact stays empty. Step names ignore case and outer spaces; an
    unknown name raises before anything is written, and a failing step stops the
    later ones. Returns the row count of every table afterwards.
    """
    name = parse_step(step)
    star_root = warehouse.table_location(root, "star")
    if name in ("all", "import"):
        ingest.import_snapshot(offer_rows, root)
    if name in ("all", "schema"):
        create_star_tables(spark, star_root)
    if name in ("all", "data"):
        if ingest.read_import(spark, root) is None:
            raise FileNotFoundError("the data step needs an imported staging table")
        staging = ingest.stored_staging(spark, root).select(*LISTING_FIELDS)
        load_star(spark, staging, city_status, star_root, mode="if_empty")
    return table_counts(spark, root, star_root)


def import_manifest(spark: SparkSession, manifest: DataFrame, offer_rows: DataFrame, root: str) -> DataFrame:
    """Import every delivered file the manifest lists and report each file's outcome.

    Records of listed files are validated and appended to staging and rejects in
    one pass, in delivery order. The stored records tell which files an earlier
    run imported; those are not imported again. Files the manifest lists but nobody delivered are reported with
    ``arrived = false`` and zero counts (and a warning), never imported, and do
    not stop the others; a resent file is imported under its own name.
    """
    names = manifest.select(F.col("file_name").alias("source_file")).distinct()
    earlier = ingest.read_import(spark, root)
    if earlier is not None:
        names = names.join(earlier.select("source_file").distinct(), "source_file", "left_anti")
    listed = offer_rows.join(names, "source_file", "left_semi")
    ordered = listed.repartitionByRange("received_at", "source_file", "record_number").sortWithinPartitions(
        "received_at", "source_file", "record_number"
    )
    ingest.write_import(ingest.validate_records(ordered), root, mode="append")
    stored = ingest.read_import(spark, root)
    per_file = stored.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col(ingest.OUTCOME) == ingest.STAGED).alias("staged"),
        F.count_if(F.col(ingest.OUTCOME) == ingest.REJECTED).alias("rejected"),
    )
    report = manifest.join(per_file, manifest["file_name"] == per_file["source_file"], "left").select(
        "file_name",
        "snapshot_quarter",
        "delivered_at",
        F.col("records").isNotNull().alias("arrived"),
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("staged", F.lit(0)).cast("bigint").alias("staged"),
        F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
    )
    missing = report.where(~F.col("arrived")).count()
    if missing:
        warnings.warn(f"{missing} listed snapshot file(s) never arrived", stacklevel=2)
    return report


LEDGER = "import_ledger"


def import_incremental(spark: SparkSession, offer_rows: DataFrame, root: str, since: str) -> DataFrame:
    """Append the records of files received after ``since`` (UTC) and not yet imported.

    Each file's staged rows and rejects are written to partitions of their own
    with dynamic partition overwrite, and the file enters the ledger only after
    its rows are written. A run stopped between the two re-imports the file on
    restart and replaces its partitions, so no file is lost or imported twice and
    earlier files are never touched. Returns the staged rows of all files
    imported so far.
    """
    ledger = warehouse.read_stored(spark, root, LEDGER)
    cutoff = F.to_timestamp(F.lit(f"{since}+00:00"))
    pending = offer_rows.where(F.col("received_at") > cutoff)
    if ledger is not None:
        pending = pending.join(ledger.select("source_file"), "source_file", "left_anti")
    validated = ingest.validate_records(pending)
    outcome = F.when(ingest.is_valid(), F.lit(ingest.STAGED)).otherwise(F.lit(ingest.REJECTED))
    out = validated.select(
        *ingest.RECORD_KEYS,
        "received_at",
        *LISTING_FIELDS,
        F.when(~ingest.is_valid(), F.col("errors")).alias("errors"),
        F.when(~ingest.is_valid(), F.col("failed_fields")).alias("failed_fields"),
        F.when(~ingest.is_valid(), F.col("raw")).alias("raw"),
        outcome.alias(ingest.OUTCOME),
        F.col("source_file").alias("delivery"),
    )
    # Rebalancing gathers the rows of a file and splits only the large ones.
    with warehouse.short_reads(spark, ingest.READ_BYTES):
        (
            out.hint("rebalance", "delivery")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(ingest.OUTCOME, "delivery")
            .parquet(warehouse.table_location(root, "import"))
        )
    done = pending.groupBy("source_file").agg(F.min("received_at").alias("received_at"))
    done.withColumn("imported_at", F.current_timestamp()).write.mode("append").parquet(
        warehouse.table_location(root, LEDGER)
    )
    return ingest.stored_staging(spark, root)


def export_star(spark: SparkSession, star_root: str, target: str) -> DataFrame:
    """Write the six star tables to ``target``, the fact split by month, and verify the copy.

    The copy is compared with the source by row count and an order-independent
    checksum per table; a mismatch raises. Returns the fact rows per ``year_month``
    as read back from the target.
    """
    star = read_star(spark, star_root)
    for name in DIMENSION_TABLES:
        warehouse.write_table(star[name], target, name)
    fact = star.fact.join(star.small("dim_date").select("date_key", "year_month"), "date_key")
    columns = [*STAR_SCHEMAS["fact_offer_snapshot"].fieldNames(), "year_month"]
    # Rebalancing gathers the rows of a month and splits only the large ones.
    warehouse.write_table(fact.select(*columns).hint("rebalance", "year_month"), target, "fact_offer_snapshot", partition_by=["year_month"])
    for name in STAR_TABLES:
        original = star[name]
        copy = warehouse.read_stored(spark, target, name).select(*original.columns)
        if _checksum(original) != _checksum(copy):
            raise RuntimeError(f"exported {name} does not read back identically")
    back = warehouse.read_stored(spark, target, "fact_offer_snapshot")
    return back.groupBy(F.col("year_month").cast("int").alias("year_month")).agg(F.count(F.lit(1)).alias("rows"))


def _checksum(df: DataFrame) -> tuple:
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).alias("h"),
    ).first()
    return (row["n"], row["h"])


def append_quarter(spark: SparkSession, staging: DataFrame, city_status: DataFrame, star_root: str) -> DataFrame:
    """Merge newly staged offers into an existing star, keeping every existing key.

    New members of each dimension get keys after the largest existing key, in the
    dimension's own order. Members are told apart by their natural keys, ignoring case:
    existing ones stay as they are, also where the lookup has since given their town
    another status. New fact rows are those not already in the fact. Returns rows before
    and after per table.

    New facts are first written to a journal, one numbered append at a time. From there,
    summaries of the fact are brought up to date without reading older facts, and an
    append that was stopped half-way is completed by the next one.
    """
    finish_append(spark, star_root)
    before = read_star(spark, star_root)
    report = []
    merged: dict[str, DataFrame] = {}
    for name in DIMENSION_TABLES:
        key = STAR_SCHEMAS[name].fieldNames()[0]
        existing, natural = before[name], list(NATURAL_KEYS[name])
        candidates = DIMENSION_BUILDERS[name](staging, city_status).drop(key)
        fresh = candidates.join(existing.select(*natural), _same_member(candidates, existing, natural), "left_anti")
        top = existing.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]
        numbered = number_rows(fresh, key, natural).withColumn(key, F.col(key) + F.lit(top))
        numbered.select(*STAR_SCHEMAS[name].fieldNames()).write.mode("append").parquet(
            warehouse.table_location(star_root, name)
        )
        merged[name] = warehouse.read_stored(spark, star_root, name)
    dims = Dimensions(
        market=merged["dim_market"],
        offer=merged["dim_offer"],
        property=merged["dim_property"],
        date=merged["dim_date"],
        location=merged["dim_location"],
    )
    new_facts = _not_in(before.fact, build_fact(staging, dims))
    number = appends_done(spark, star_root) + 1
    warehouse.write_table(new_facts, star_root, f"{JOURNAL}/append={number}")
    _add_facts(spark, star_root, number, _journalled(spark, star_root, number))
    after = read_star(spark, star_root)
    for name in STAR_TABLES:
        report.append((name, before.rows[name], after.rows[name]))
    return spark.createDataFrame(report, "table_name string, rows_before bigint, rows_after bigint")


JOURNAL = "appended_facts"
APPENDS = "fact_appends"
FACT_SCHEMA = STAR_SCHEMAS["fact_offer_snapshot"]


def appends_done(spark: SparkSession, star_root: str) -> int:
    """How many numbered appends the fact holds."""
    done = warehouse.read_stored(spark, star_root, APPENDS)
    return 0 if done is None else done.agg(F.max("append")).first()[0]


def _journalled(spark: SparkSession, star_root: str, number: int) -> DataFrame | None:
    return warehouse.read_stored(spark, star_root, f"{JOURNAL}/append={number}", FACT_SCHEMA)


def appended_facts(spark: SparkSession, star_root: str, first: int, last: int) -> DataFrame:
    """The facts that the appends ``first`` to ``last`` added."""
    return reduce(DataFrame.unionByName, [_journalled(spark, star_root, n) for n in range(first, last + 1)])


def finish_append(spark: SparkSession, star_root: str) -> None:
    """Complete an append that stopped after its facts were written to the journal."""
    number = appends_done(spark, star_root) + 1
    facts = _journalled(spark, star_root, number)
    if facts is not None:
        present = warehouse.read_stored(spark, star_root, "fact_offer_snapshot")
        _add_facts(spark, star_root, number, pinned(_not_in(present, facts)))


def _add_facts(spark: SparkSession, star_root: str, number: int, facts: DataFrame) -> None:
    facts.write.mode("append").parquet(warehouse.table_location(star_root, "fact_offer_snapshot"))
    spark.createDataFrame([(number,)], "append int").write.mode("append").parquet(
        warehouse.table_location(star_root, APPENDS)
    )


def _not_in(fact: DataFrame, rows: DataFrame) -> DataFrame:
    """Fact rows that ``fact`` does not hold yet; only the months of the rows can hold them."""
    months = rows.select("date_key").distinct()
    same_months = fact.join(months, "date_key", "left_semi").select(*fact.columns)
    return rows.join(same_months, null_safe(rows, same_months, fact.columns), "left_anti")


def _same_member(left: DataFrame, right: DataFrame, columns: list[str]):
    """Equality of all columns, texts ignoring case and NULL equal to NULL."""
    texts = {name for name, kind in left.dtypes if kind == "string"}
    sides = [[F.lower(df[c]) if c in texts else df[c] for c in columns] for df in (left, right)]
    return reduce(lambda a, b: a & b, [x.eqNullSafe(y) for x, y in zip(*sides)])


def null_safe(left: DataFrame, right: DataFrame, columns: list[str]):
    """Equality of all columns, NULL equal to NULL."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


def refresh_quarter(
    spark: SparkSession,
    manifest: DataFrame,
    offer_rows: DataFrame,
    city_status: DataFrame,
    root: str,
    quarter: str,
) -> DataFrame:
    """Import the files of one snapshot quarter, reload the star and reprocess the cube.

    Returns row counts of staging, rejects, the star tables and the cube cells.
    """
    files = manifest.where(F.col("snapshot_quarter") == quarter).select(F.col("file_name").alias("source_file"))
    ingest.import_snapshot(offer_rows.join(files, "source_file", "left_semi"), root)
    star_root = warehouse.table_location(root, "star")
    staging = ingest.stored_staging(spark, root).select(*LISTING_FIELDS)
    load_star(spark, staging, city_status, star_root, mode="overwrite")
    cells = cube_plans.process_cells(read_star(spark, star_root), root)
    counts = table_counts(spark, root, star_root)
    cube_rows = spark.createDataFrame([("cube_cells", cells.count())], "table_name string, rows bigint")
    return counts.unionByName(cube_rows)


# Reference SQL (DuckDB): star table sizes of a load from ``offer_staging``, rows per
# month of an exported fact, and the manifest report of an import of ``offer_rows``.
STAR_LOAD_SQL = STAR_SQL + """
select 'dim_market' as table_name, count(*) as rows from dim_market
union all select 'dim_offer', count(*) from dim_offer
union all select 'dim_property', count(*) from dim_property
union all select 'dim_date', count(*) from dim_date
union all select 'dim_location', count(*) from dim_location
union all select 'fact_offer_snapshot', count(*) from fact
"""

STAR_EXPORT_SQL = STAR_SQL + """
select d.year_month, count(*) as rows from fact f join dim_date d using (date_key) group by all
"""

MANIFEST_IMPORT_SQL = VALIDATION_SQL + """
, per_file as (
    select source_file, count(*) as records, count(*) filter (where valid) as staged,
        count(*) filter (where not valid) as rejected
    from v group by source_file
)
select m.file_name, m.snapshot_quarter, m.delivered_at, p.records is not null as arrived,
    coalesce(p.records, 0) as records, coalesce(p.staged, 0) as staged, coalesce(p.rejected, 0) as rejected
from snapshot_files m left join per_file p on p.source_file = m.file_name
"""
