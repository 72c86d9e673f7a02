"""Warehouse table storage: Parquet folders, written whole, or loaded only if empty."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_location(root: str, name: str) -> str:
    return os.path.join(root, name) if "://" not in root else f"{root.rstrip('/')}/{name}"


def read_stored(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The stored table, or None when it was never created."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(table_location(root, name))
    except AnalysisException as failure:
        if failure.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def stored_rows(spark: SparkSession, root: str, name: str) -> int | None:
    """Row count of a stored table (from Parquet footers), or None when missing."""
    df = read_stored(spark, root, name)
    return None if df is None else df.count()


def write_table(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> int:
    """Replace the table with the rows of ``df``; returns the rows written (counted during the write)."""
    observation = Observation(f"rows_{name}")
    writer = df.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(table_location(root, name))
    return int(observation.get["rows"])


@contextmanager
def open_writers(spark: SparkSession, count: int) -> Iterator[None]:
    """Let tasks keep ``count`` partitions of a table open while they write.

    Otherwise a task first sorts all its rows by partition, which takes as much memory
    as the rows themselves.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    # A task that reaches the limit sorts the rest of its rows.
    with _changed(spark, setting, max(count + 1, int(spark.conf.get(setting)))):
        yield


@contextmanager
def short_reads(spark: SparkSession, most_bytes: int) -> Iterator[None]:
    """Let tasks read at most ``most_bytes`` of files each, or one row group.

    Otherwise a task reads more the larger the table is, up to a limit meant for light
    work. It counts when a query runs, so the query has to be written or collected within.
    """
    setting = "spark.sql.files.maxPartitionBytes"
    sizes = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils
    with _changed(spark, setting, min(most_bytes, sizes.byteStringAsBytes(spark.conf.get(setting)))):
        yield


@contextmanager
def _changed(spark: SparkSession, setting: str, value: int) -> Iterator[None]:
    before = spark.conf.get(setting)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def create_if_missing(spark: SparkSession, root: str, name: str, schema: T.StructType) -> bool:
    """Create an empty table with ``schema`` unless it exists; True when created."""
    if read_stored(spark, root, name) is not None:
        return False
    write_table(spark.createDataFrame([], schema), root, name)
    return True


def warehouse_root(spark: SparkSession, label: str, *parts: str) -> str:
    """A folder for tables this application writes, under the cluster's checkpoint folder.

    ``spark.checkpoint.dir`` names storage every executor can reach; where it is
    unset, the warehouse folder is used, which is shared as well. Tables go to
    ``<base>/starmart/<application id>/<label>/...`` so runs never see each
    other's output.
    """
    base = _checkpoint_dir(spark) or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints"
    app = spark.conf.get("spark.app.id", None) or "application"
    return "/".join([base.rstrip("/"), "starmart", app, label, *parts])


def _checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        found = spark.sparkContext.getCheckpointDir()
    except Exception:
        # Sessions without a local SparkContext only expose the setting.
        found = None
    return found or spark.conf.get("spark.checkpoint.dir", None)
