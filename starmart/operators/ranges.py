"""Joining values to the ranges that hold them, as an equi-join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_ranges(
    values: DataFrame, ranges: DataFrame, keys: Sequence[str], value: str, low: str, high: str, width: float
) -> DataFrame:
    """Rows of ``values`` with every range of ``ranges`` where ``low <= value < high`` and the keys agree.

    Ranges may overlap and leave gaps. Values fall into buckets of ``width``, and a range
    is sent to each bucket that it touches, so that only neighbours are compared. A width
    near the usual range keeps both few. Empty ranges and NULLs match nothing.
    """
    first, last = (F.floor(F.col(c) / width) for c in (low, high))
    spread = ranges.where(F.col(low) < F.col(high)).withColumn("_bucket", F.explode(F.sequence(first, last)))
    placed = values.withColumn("_bucket", F.floor(F.col(value) / width))
    joined = placed.join(spread, [*keys, "_bucket"])
    return joined.where((F.col(value) >= F.col(low)) & (F.col(value) < F.col(high))).drop("_bucket")
