"""Reading the input tables of a snapshot delivery folder.

Each table is one Parquet dataset named ``<table>.parquet`` inside the folder.
Readers select columns by name, so extra columns are ignored and Catalyst prunes
what a query does not use.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.schemas import CITY_STATUS_SCHEMA, LISTING_FIELDS, STAGING_SCHEMA


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def fingerprint(spark: SparkSession, folder: str, *names: str) -> str:
    """A short text that changes when one of these tables is written again or gets other files.

    It follows from each table's time of change, bytes and number of files. These come from
    the file system itself: as a Spark query, the listing would take longer than many a report.
    """
    context = spark.sparkContext
    marks = []
    for name in names:
        path = context._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
        files = path.getFileSystem(context._jsc.hadoopConfiguration())
        held = files.getContentSummary(path)
        marks += [files.getFileStatus(path).getModificationTime(), held.getLength(), held.getFileCount()]
    return hashlib.sha1(repr(marks).encode()).hexdigest()[:16]


def read_offer_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw snapshot records: file name, record number, delivery time and 15 text fields."""
    raw = read_table(spark, folder, "offer_rows")
    present = set(raw.columns)
    fields = [F.col(n) if n in present else F.lit(None).cast("string").alias(n) for n in LISTING_FIELDS]
    return raw.select("source_file", "record_number", "received_at", *fields)


def read_staging(spark: SparkSession, folder: str, name: str = "offer_staging") -> DataFrame:
    """Typed staging rows, conformed to the staging schema by column name."""
    return conform_staging(read_table(spark, folder, name))


def conform_staging(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in STAGING_SCHEMA.fields])


def read_city_status(spark: SparkSession, folder: str) -> DataFrame:
    df = read_table(spark, folder, "city_status")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CITY_STATUS_SCHEMA.fields])


def read_snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "snapshot_files").select("file_name", "snapshot_quarter", "delivered_at")


def read_report_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "report_requests").select("request_id", "report", "regions", "requested_at")
