"""Cutting lineage: intermediate tables in the cluster's shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from starmart.sources.warehouse import warehouse_root


def pinned(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed once, written to shared storage and read back from there.

    A lost executor re-reads the files instead of computing (or re-sampling) the
    plan, and the planner knows their size.
    """
    path = warehouse_root(df.sparkSession, "pinned", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
