"""Reproducible integer keys and positions.

``number_rows`` numbers any number of rows 1..n in a total order without
funnelling them through one task: rows are range-partitioned on the order columns
and sorted inside each partition, and each row's number is its place inside the
partition plus the sizes of all earlier partitions. Only the table of partition
sizes (one row per partition) is ordered globally. The partition sizes and the
numbering must see the very same partitions, whose bounds are sampled at run
time, so the sorted rows are written once and both read them.

``number_members`` numbers in one sorted task. It is for results whose size is
bounded by what they describe, whatever the number of offers: months, floors,
bands, regions, the towns of a country, or the first ten of a ranking.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.lineage import pinned

# monotonically_increasing_id puts the partition index above the lower 33 bits.
_PARTITION_SHIFT = 33


def _sort_columns(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]


def number_members(df: DataFrame, name: str, order: Sequence[Column | str]) -> DataFrame:
    """Like ``number_rows``, for few rows: planned, not run, when it is called."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*_sort_columns(order))).cast("int"))


def number_rows(df: DataFrame, name: str, order: Sequence[Column | str]) -> DataFrame:
    """Add an int column ``name`` numbering rows from 1 in the given order.

    String columns sort in code-point order and NULLs first. The order must be
    total (unique) for the numbers to be reproducible.
    """
    keys = _sort_columns(order)
    ranged = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    tagged = ranged.withColumn("_row_id", F.monotonically_increasing_id()).withColumn(
        "_part", F.shiftright(F.col("_row_id"), _PARTITION_SHIFT)
    )
    tagged = pinned(tagged)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    numbered = tagged.join(offsets, "_part").withColumn(
        name,
        (F.col("_before") + F.col("_row_id") - F.shiftleft(F.col("_part"), _PARTITION_SHIFT) + 1).cast("int"),
    )
    return numbered.drop("_row_id", "_part", "_before")


def with_position(df: DataFrame, order: Sequence[Column | str], name: str = "position") -> DataFrame:
    """Number report rows 1..n in display order; the column comes first."""
    numbered = number_members(df, name, order)
    return numbered.select(name, *[c for c in df.columns])
