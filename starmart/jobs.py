"""Runnable jobs over a delivery folder.

Every function here takes ``(spark, folder)``, where ``folder`` holds the input
tables as ``<name>.parquet`` (``offer_rows``, ``offer_staging``, ``city_status``,
``snapshot_files``, ``report_requests``), and returns a DataFrame.

Jobs over the star first load it from ``offer_staging`` into a warehouse folder
under ``spark.checkpoint.dir``, then query the stored tables. Within one
application the star is built once for every state of its input tables. Jobs that
write (imports, loads, exports) write under that folder too, each run into a folder
of its own.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans import analytics, areas, audits, batch, checks, cube_store, ingest, places, reports, validation, valuation, withdrawal
from starmart.plans import cube as cube_plans
from starmart.plans import model as price_models
from starmart.plans import star as star_plans
from starmart.plans import warehouse as warehouse_plans
from starmart.plans.star import Star, load_star, read_star
from starmart.operators.dedup import duplicate_files
from starmart.functions import month_number
from starmart.sources import tables
from starmart.sources.csv import scan_csv_texts
from starmart.streaming import imports as streams
from starmart.sources.schemas import LISTING_FIELDS
from starmart.sources.warehouse import warehouse_root

# Default parameters of the parameterised jobs.
DEFAULT_REGION = "Nadbużańskie"
DEFAULT_REGIONS = ("Nadbużańskie", "Przymorskie")
INCREMENTAL_SINCE = "2023-01-01 00:00:00"
CURRENCY_LOCALE = "en_US"
FILES_PER_BATCH = 200
WITHDRAWN_FILE = "offers_2023q1_feed0000.csv"

_STARS: dict[str, Star] = {}


def folder_tag(folder: str) -> str:
    """A short stable name for an input folder, used to keep outputs apart."""
    path = os.path.abspath(folder)
    base = "".join(ch if ch.isalnum() else "_" for ch in os.path.basename(path.rstrip("/")))
    return f"{base}-{hashlib.sha1(path.encode()).hexdigest()[:10]}"


def output_root(spark: SparkSession, folder: str, name: str) -> str:
    return warehouse_root(spark, folder_tag(folder), name)


def fresh_root(spark: SparkSession, folder: str, name: str) -> str:
    """A new, empty output folder for one run of a writing job."""
    return output_root(spark, folder, f"{name}-{uuid.uuid4().hex[:12]}")


def star_root(spark: SparkSession, folder: str) -> str:
    """Where the star of the folder's present tables is stored."""
    return output_root(spark, folder, f"star-{tables.fingerprint(spark, folder, 'offer_staging', 'city_status')}")


def star(spark: SparkSession, folder: str) -> Star:
    """The star loaded from the folder's staging table and city lookup; a new one once these have changed."""
    root = star_root(spark, folder)
    if root not in _STARS:
        staging = tables.read_staging(spark, folder)
        lookup = tables.read_city_status(spark, folder)
        load_star(spark, staging, lookup, root, mode="if_empty")
        _STARS[root] = read_star(spark, root)
    return _STARS[root]


def _staging(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_staging(spark, folder)


_IMPORTS: dict[str, str] = {}


def imported(spark: SparkSession, folder: str) -> str:
    """Root of this application's latest import of the folder's present records."""
    key = _import_key(spark, folder)
    if key not in _IMPORTS:
        snapshot_import(spark, folder)
    return _IMPORTS[key]


def _import_key(spark: SparkSession, folder: str) -> str:
    return output_root(spark, folder, f"import-{tables.fingerprint(spark, folder, 'offer_rows')}")


def _kept(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.stored_staging(spark, imported(spark, folder))


def _rejects(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.stored_rejects(spark, imported(spark, folder))


# Import of raw snapshot records


def snapshot_import(spark: SparkSession, folder: str) -> DataFrame:
    """Import the folder afresh; later jobs read this import, earlier results keep theirs."""
    root, key = fresh_root(spark, folder, "import"), _import_key(spark, folder)
    ingest.import_snapshot(tables.read_offer_rows(spark, folder), root)
    _IMPORTS[key] = root
    return ingest.stored_staging(spark, root)


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    return scan_csv_texts(spark.read.parquet(f"{folder.rstrip('/')}/snapshot_csv.parquet"))


def import_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return _rejects(spark, folder)


def import_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.stored_summary(spark, imported(spark, folder))


def reject_sample(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.reject_sample(_rejects(spark, folder))


def rejects_by_field(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.rejects_by_field(_rejects(spark, folder))


def city_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return audits.city_name_variants(_kept(spark, folder))


def city_status_match(spark: SparkSession, folder: str) -> DataFrame:
    return audits.city_status_match(_kept(spark, folder), tables.read_city_status(spark, folder))


def location_master(spark: SparkSession, folder: str) -> DataFrame:
    return places.location_master(_kept(spark, folder))


def area_review(spark: SparkSession, folder: str) -> DataFrame:
    return areas.review_areas(spark, _kept(spark, folder), fresh_root(spark, folder, "area_review"))


def misspelt_towns(spark: SparkSession, folder: str) -> DataFrame:
    return places.misspelt_towns(_kept(spark, folder), star(spark, folder)["dim_location"])


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    rows = tables.read_offer_rows(spark, folder)
    return duplicate_files(rows, "source_file", "record_number", list(LISTING_FIELDS), "received_at")


def manifest_import(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse_plans.import_manifest(
        spark,
        tables.read_snapshot_files(spark, folder),
        tables.read_offer_rows(spark, folder),
        fresh_root(spark, folder, "manifest"),
    )


def incremental_import(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse_plans.import_incremental(
        spark, tables.read_offer_rows(spark, folder), fresh_root(spark, folder, "incremental"), INCREMENTAL_SINCE
    )


def warehouse_job(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse_plans.run_job(
        spark,
        tables.read_offer_rows(spark, folder),
        tables.read_city_status(spark, folder),
        fresh_root(spark, folder, "warehouse"),
        step="All",
    )


def withdraw_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Load the warehouse from all records, then take one file out of it."""
    root = fresh_root(spark, folder, "delivered")
    warehouse_plans.run_job(spark, tables.read_offer_rows(spark, folder), tables.read_city_status(spark, folder), root)
    return withdrawal.withdraw_delivery(spark, root, WITHDRAWN_FILE, fresh_root(spark, folder, "withdrawn"))


def quarterly_refresh(spark: SparkSession, folder: str) -> DataFrame:
    manifest = tables.read_snapshot_files(spark, folder)
    latest = manifest.select(
        F.max_by("snapshot_quarter", F.concat(F.substring("snapshot_quarter", 4, 4), F.substring("snapshot_quarter", 2, 1)))
    ).first()[0]
    return warehouse_plans.refresh_quarter(
        spark,
        manifest,
        tables.read_offer_rows(spark, folder),
        tables.read_city_status(spark, folder),
        fresh_root(spark, folder, "refresh"),
        latest,
    )


# Staging audits


def unknown_months(spark: SparkSession, folder: str) -> DataFrame:
    return audits.unknown_months(_staging(spark, folder))


def staging_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return audits.staging_duplicates(_staging(spark, folder))


def area_repair_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.area_repair_audit(_staging(spark, folder))


def approx_distinct_cities(spark: SparkSession, folder: str) -> DataFrame:
    return audits.approx_distinct_cities(_staging(spark, folder))


# Star schema


def dim_market(spark: SparkSession, folder: str) -> DataFrame:
    return star_plans.build_dim_market(_staging(spark, folder))


def dim_offer(spark: SparkSession, folder: str) -> DataFrame:
    return star_plans.build_dim_offer(_staging(spark, folder))


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return star_plans.build_dim_date(_staging(spark, folder))


def dim_property(spark: SparkSession, folder: str) -> DataFrame:
    return star_plans.build_dim_property(_staging(spark, folder))


def dim_location(spark: SparkSession, folder: str) -> DataFrame:
    return star_plans.build_dim_location(_staging(spark, folder), tables.read_city_status(spark, folder))


def fact_offer_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return star(spark, folder).fact


def fact_offer_snapshot_compat(spark: SparkSession, folder: str) -> DataFrame:
    return star_plans.build_fact(_staging(spark, folder), star(spark, folder).dimensions(), compat=True)


def star_load(spark: SparkSession, folder: str) -> DataFrame:
    report = load_star(
        spark,
        _staging(spark, folder),
        tables.read_city_status(spark, folder),
        fresh_root(spark, folder, "star_load"),
    )
    return report.select("table_name", "rows")


def star_export(spark: SparkSession, folder: str) -> DataFrame:
    star(spark, folder)
    return warehouse_plans.export_star(
        spark, star_root(spark, folder), fresh_root(spark, folder, "export")
    )


def offer_star_view(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.offer_star_view(star(spark, folder))


# Integrity checks


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    return checks.unique_keys(star(spark, folder), tables.read_city_status(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    s = star(spark, folder)
    compat = star_plans.build_fact(_staging(spark, folder), s.dimensions(), compat=True)
    return checks.foreign_keys(s, {"fact_offer_snapshot": s.fact, "fact_offer_snapshot_compat": compat})


def check_columns(spark: SparkSession, folder: str) -> DataFrame:
    return checks.columns(star(spark, folder), _staging(spark, folder))


def check_hierarchies(spark: SparkSession, folder: str) -> DataFrame:
    return checks.hierarchies(star(spark, folder))


def check_fact_not_empty(spark: SparkSession, folder: str) -> DataFrame:
    return checks.fact_not_empty(star(spark, folder))


def check_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return checks.row_counts(star(spark, folder))


def validate_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    return validation.validate(spark, _staging(spark, folder), star(spark, folder), tables.read_city_status(spark, folder))


# Cube


def cube_measures(spark: SparkSession, folder: str) -> DataFrame:
    return cube_plans.measures(star(spark, folder))


def cube_by_attribute(spark: SparkSession, folder: str) -> DataFrame:
    return cube_plans.by_attribute(star(spark, folder))


def rollup_time(spark: SparkSession, folder: str) -> DataFrame:
    return cube_plans.rollup_time(star(spark, folder))


def rollup_geography(spark: SparkSession, folder: str) -> DataFrame:
    return cube_plans.rollup_geography(star(spark, folder))


def cube_cells(spark: SparkSession, folder: str) -> DataFrame:
    return cube_plans.process_cells(star(spark, folder), fresh_root(spark, folder, "cube"))


def cube_append_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Store the cube of the star from offer_staging, append a quarter and bring the cube up to date."""
    root = fresh_root(spark, folder, "cube_append")
    load_star(spark, _staging(spark, folder), tables.read_city_status(spark, folder), root)
    cube_store.process_cube(spark, root, root)
    _append_newest_quarter(spark, folder, root)
    return cube_store.update_cube(spark, root, root)


def cube_distinct_flats(spark: SparkSession, folder: str) -> DataFrame:
    return cube_store.distinct_flats(star(spark, folder), fresh_root(spark, folder, "flats"))


def sort_members(spark: SparkSession, folder: str) -> DataFrame:
    return cube_plans.sorted_members(star(spark, folder))


def cube_members(spark: SparkSession, folder: str) -> DataFrame:
    return cube_plans.geography_members(star(spark, folder))


# Reports


def report_price_m2_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return reports.price_m2_by_city(star(spark, folder), DEFAULT_REGION)


def report_offers_overview(spark: SparkSession, folder: str) -> DataFrame:
    return reports.offers_overview(star(spark, folder))


def report_offers_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return reports.offers_by_city(star(spark, folder), DEFAULT_REGIONS)


def report_region_picker(spark: SparkSession, folder: str) -> DataFrame:
    return reports.region_picker(star(spark, folder))


def report_offers_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return reports.offers_by_region(star(spark, folder))


def report_price_m2_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.price_m2_by_month(star(spark, folder))


def report_price_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.price_by_month(star(spark, folder))


def report_offers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.offers_by_month(star(spark, folder))


def report_regions(spark: SparkSession, folder: str) -> DataFrame:
    return reports.regions(star(spark, folder))


def report_price_m2_by_floor(spark: SparkSession, folder: str) -> DataFrame:
    return reports.price_m2_by_floor(star(spark, folder))


def report_price_m2_by_area(spark: SparkSession, folder: str) -> DataFrame:
    return reports.price_m2_by_area(star(spark, folder))


def report_price_m2_by_rooms(spark: SparkSession, folder: str) -> DataFrame:
    return reports.price_m2_by_rooms(star(spark, folder))


def offers_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return reports.offers_pivot(star(spark, folder))


def offers_by_month_name(spark: SparkSession, folder: str) -> DataFrame:
    return reports.offers_by_month_name(star(spark, folder))


def offers_overview_formatted(spark: SparkSession, folder: str) -> DataFrame:
    return reports.offers_overview_formatted(star(spark, folder), CURRENCY_LOCALE)


def top_offers_by_price(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_offers_by_price(star(spark, folder))


def report_batch(spark: SparkSession, folder: str) -> DataFrame:
    return batch.answer_requests(star(spark, folder), tables.read_report_requests(spark, folder))


# Price analytics


def price_m2_by_region_month(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.price_m2_by_region_month(star(spark, folder))


def city_price_trend(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.city_price_trend(star(spark, folder))


def city_price_top3(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.city_price_top3(star(spark, folder))


def approx_price_m2_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.price_m2_quantiles(star(spark, folder))


def offer_valuation(spark: SparkSession, folder: str) -> DataFrame:
    return valuation.offer_valuation(star(spark, folder))


def price_index(spark: SparkSession, folder: str) -> DataFrame:
    return valuation.price_index(star(spark, folder))


def price_m2_outlier_trim(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.price_m2_outlier_trim(star(spark, folder))


def price_by_capital_distance(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.price_by_capital_distance(star(spark, folder), tables.read_city_status(spark, folder))


def price_model(spark: SparkSession, folder: str) -> DataFrame:
    return price_models.predict_recent_prices(_kept(spark, folder))


# Streaming: offer_rows read as a stream of delivered files


def _deliveries(spark: SparkSession, folder: str) -> DataFrame:
    # As a pattern, the path may name a single file or a folder of part files.
    return streams.read_deliveries(spark, f"{folder.rstrip('/')}/offer_rows.parque[t]", files_per_batch=FILES_PER_BATCH)


def stream_import(spark: SparkSession, folder: str) -> DataFrame:
    root = fresh_root(spark, folder, "stream_import")
    streams.start_import(_deliveries(spark, folder), root, f"{root}/_progress").awaitTermination()
    return ingest.stored_staging(spark, root)


def _stream_aggregate(spark: SparkSession, folder: str, name: str, build) -> DataFrame:
    root = fresh_root(spark, folder, name)
    streams.start_aggregate(build(_deliveries(spark, folder)), root, name, f"{root}/_progress").awaitTermination()
    return streams.read_result(spark, root, name)


def stream_offers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return _stream_aggregate(spark, folder, "offers_by_month", streams.offers_by_month)


def stream_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _stream_aggregate(spark, folder, "late_rows", streams.late_rows)


def stream_reject_monitor(spark: SparkSession, folder: str) -> DataFrame:
    return _stream_aggregate(spark, folder, "reject_monitor", streams.reject_monitor)


def star_append_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Load the star from offer_staging, then merge in the newest listing quarter of the import."""
    root = fresh_root(spark, folder, "append")
    load_star(spark, _staging(spark, folder), tables.read_city_status(spark, folder), root)
    return _append_newest_quarter(spark, folder, root)


def _append_newest_quarter(spark: SparkSession, folder: str, root: str) -> DataFrame:
    kept = _kept(spark, folder)
    quarter_index = F.col("year").cast("int") * 4 + F.floor((month_number(F.col("month")) - 1) / 3)
    indexed = kept.withColumn("_quarter", quarter_index)
    newest = indexed.agg(F.max("_quarter")).first()[0]
    new_rows = indexed.where(F.col("_quarter") == newest).select(*LISTING_FIELDS)
    return warehouse_plans.append_quarter(spark, new_rows, tables.read_city_status(spark, folder), root)
