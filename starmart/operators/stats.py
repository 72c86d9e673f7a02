"""Distribution statistics per group: approximate quantiles and iterative outlier trimming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.lineage import pinned


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probabilities: Sequence[float] = (0.25, 0.5, 0.75),
    accuracy: int = 10_000,
) -> DataFrame:
    """Exact count and approximate quantiles of ``value`` per group (NULLs skipped).

    Each quantile is a value of the group whose rank is within ``n / accuracy``
    of the requested rank; the sketches merge map-side, so a hot group never
    gathers its rows in one place.
    """
    q = F.percentile_approx(value, list(probabilities), accuracy)
    out = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    names = [f"p{round(p * 100):02d}" for p in probabilities]
    return out.select(*keys, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def sigma_trim(df: DataFrame, keys: Sequence[str], value: str, k: float = 3.0) -> DataFrame:
    """Trim values beyond ``k`` population standard deviations per group until stable.

    Each round computes a group's mean and deviation over the values kept so far
    and removes every value farther than ``k`` deviations from that mean, until a
    round removes nothing. The kept values always lie between two limits, so one
    row per group is all that passes from round to round. A group whose smallest
    and largest values lie within its limits is settled and leaves the search;
    every other group loses at least one of the two, so the rounds end.

    Returns per group: ``kept`` and ``removed`` counts and ``mean`` of the kept values.
    """
    values = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v"))

    def measured(rows: DataFrame, total: Column) -> DataFrame:
        found = rows.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("kept"),
            total.alias("_total"),
            F.avg("_v").alias("mean"),
            F.stddev_pop("_v").alias("_deviation"),
            F.min("_v").alias("_low"),
            F.max("_v").alias("_high"),
        )
        farthest = F.greatest(F.col("mean") - F.col("_low"), F.col("_high") - F.col("mean"))
        # Equal values have no spread, whatever rounding makes of their mean.
        open_group = (F.col("_low") < F.col("_high")) & (farthest > k * F.col("_deviation"))
        return pinned(found.withColumn("_open", open_group))

    groups = measured(values, F.count(F.lit(1)))
    settled = groups.where(~F.col("_open"))
    while not (groups := groups.where("_open")).isEmpty():
        limits = groups.select(*keys, "_total", "_low", "_high", F.col("mean").alias("_mean"), "_deviation")
        inside = F.col("_v").between(F.col("_low"), F.col("_high")) & (
            F.abs(F.col("_v") - F.col("_mean")) <= k * F.col("_deviation")
        )
        groups = measured(values.join(limits, list(keys)).where(inside), F.first("_total"))
        settled = settled.unionByName(groups.where(~F.col("_open")))
    return settled.select(*keys, "kept", (F.col("_total") - F.col("kept")).alias("removed"), "mean")
