"""Exact medians of groups of any size.

Equal values of a group are counted first. The counted values are then sorted over
the whole cluster, by group and value, so that a group with many values lies in
several partitions. Each partition adds up its part of a group, and the parts before
it tell how many values are smaller. That is each value's rank, and the two middle
ranks give the median. No task ever holds a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.lineage import pinned


def exact_medians(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """``keys``, ``n`` and ``median`` for every group with a value.

    The median is the middle value, or the mean of the two middle values. Repeated
    values each count, NULLs do not; NULL keys form groups like any other. NaN is
    the highest value.
    """
    names = [f"_k{i}" for i in range(len(keys))]
    renamed = df.where(F.col(value).isNotNull()).select(
        *[F.col(k).alias(n) for k, n in zip(keys, names)], F.col(value).cast("double").alias("_value")
    )
    counted = renamed.groupBy(*names, "_value").agg(F.count(F.lit(1)).alias("_n"))
    ranged = counted.repartitionByRange(*names, "_value")
    # Written, as the bounds of the partitions are sampled anew whenever the plan runs.
    held = pinned(ranged.withColumn("_part", F.spark_partition_id()))
    parts = held.groupBy(*names, "_part").agg(F.sum("_n").alias("_rows"))
    group = Window.partitionBy(*names)
    placed = parts.select(
        "*",
        (F.sum("_rows").over(group.orderBy("_part")) - F.col("_rows")).alias("_before"),
        F.sum("_rows").over(group).alias("n"),
    )
    # Only the parts that hold a middle rank are looked into.
    low, high = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1
    end = F.col("_before") + F.col("_rows")
    middle = placed.where((F.col("_before") < high) & (end >= low))
    middle = middle.drop("_rows").withColumnsRenamed({c: f"{c}_of" for c in (*names, "_part")})
    inside = held.join(middle, [F.col(c).eqNullSafe(F.col(f"{c}_of")) for c in (*names, "_part")])
    last = F.col("_before") + F.sum("_n").over(Window.partitionBy(*names, "_part").orderBy("_value"))
    ranked = inside.withColumn("_last", last).withColumn("_first", F.col("_last") - F.col("_n") + 1)

    def at(rank):
        return F.max(F.when((F.col("_first") <= rank) & (rank <= F.col("_last")), F.col("_value")))

    found = ranked.groupBy(*names, "n").agg(at(low).alias("_low"), at(high).alias("_high"))
    # Halved before they are added, so that large values don't overflow.
    median = F.when(F.col("_low") == F.col("_high"), F.col("_low")).otherwise(F.col("_low") / 2 + F.col("_high") / 2)
    return found.select(*[F.col(n).alias(k) for k, n in zip(keys, names)], "n", median.alias("median"))
