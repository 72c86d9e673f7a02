"""Duplicate detection: repeated rows and files delivered more than once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.lineage import pinned


def _null_safe_equal(left: str, right: str, columns: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def duplicate_files(
    records: DataFrame,
    file_col: str,
    key_col: str,
    value_cols: Sequence[str],
    time_col: str,
    fingerprint_buckets: int | None = None,
) -> DataFrame:
    """Files whose records repeat an earlier file record for record.

    Two files match when they hold the same number of records and, for every
    ``key_col``, the values are equal (NULL equal to NULL). A file is earlier
    when its ``time_col`` is earlier, ties broken by name. Returns
    ``(file_col, duplicate_of)`` naming the earliest matching file.

    Files are first grouped by a fingerprint (record count and two sums of
    64-bit record hashes), computed with one partial aggregation; every file of
    a group is then compared exactly with the group's earliest file by a join on
    ``key_col``. Files that differ from it form a new group, so hash collisions
    cost another round but never a wrong answer. No pairs of files are formed
    beyond one per file. ``fingerprint_buckets`` coarsens the fingerprint to that
    many values, which makes collisions common (the answer stays the same).
    """
    cols = [file_col, key_col, *value_cols]
    recs = records.select(*cols, time_col)
    h1 = F.xxhash64(F.col(key_col), *[F.col(c) for c in value_cols])
    h2 = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\u0000null")) for c in reversed(value_cols)])
    files = recs.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(h1.cast("decimal(38,0)")).alias("_s1"),
        F.sum(h2.cast("decimal(38,0)")).alias("_s2"),
        F.min(time_col).alias("_t"),
    )
    # One row per file from here on.
    fingerprint = F.xxhash64("_n", "_s1", "_s2")
    if fingerprint_buckets:
        fingerprint = F.pmod(fingerprint, F.lit(fingerprint_buckets))
    groups = pinned(files.select(file_col, "_n", "_t", fingerprint.alias("_group")))
    found: DataFrame | None = None
    while True:
        earliest = Window.partitionBy("_group").orderBy("_t", file_col)
        ranked = groups.withColumn("_first", F.first(file_col).over(earliest)).withColumn(
            "_first_n", F.first("_n").over(earliest)
        )
        candidates = ranked.where(F.col(file_col) != F.col("_first")).select(file_col, "_first", "_n", "_first_n")
        if candidates.isEmpty():
            break
        left = recs.select(*cols).join(candidates, file_col).alias("f")
        # Only the files that others are compared with are read on this side.
        first = candidates.select(F.col("_first").alias(file_col)).distinct()
        right = recs.select(*cols).join(first, file_col, "left_semi").alias("c")
        on = (F.col("f._first") == F.col(f"c.{file_col}")) & (F.col(f"f.{key_col}") == F.col(f"c.{key_col}"))
        joined = left.join(right, on, "left")
        same = _null_safe_equal("f", "c", value_cols) & F.col(f"c.{file_col}").isNotNull()
        verdict = joined.groupBy(
            F.col(f"f.{file_col}").alias(file_col), F.col("f._first").alias("_first"), F.col("f._n"), F.col("f._first_n")
        ).agg(F.min(F.when(same, F.lit(1)).otherwise(F.lit(0))).alias("_equal"))
        verdict = verdict.withColumn("_equal", (F.col("_equal") == 1) & (F.col("_n") == F.col("_first_n")))
        verdict = pinned(verdict.select(file_col, "_first", "_equal"))
        verified = verdict.where("_equal").select(file_col, F.col("_first").alias("duplicate_of"))
        found = verified if found is None else found.unionByName(verified)
        if verdict.where(~F.col("_equal")).isEmpty():
            break
        # Files that differ from their group's earliest file regroup among themselves;
        # verified files leave the search.
        status = verdict.select(file_col, "_equal")
        groups = (
            groups.join(status, file_col, "left")
            .where(F.col("_equal").isNull() | ~F.col("_equal"))
            .withColumn(
                "_group",
                F.when(F.col("_equal").isNull(), F.col("_group")).otherwise(F.xxhash64("_group", F.lit("regroup"))),
            )
            .select(file_col, "_n", "_t", "_group")
        )
        groups = pinned(groups)
    if found is None:
        return records.sparkSession.createDataFrame([], f"{file_col} string, duplicate_of string")
    return found
