"""Cube operators: measures at any grain, hierarchy roll-ups, processed cells, members.

All of them are one aggregation: Spark's ``rollup``, ``cube`` and grouping sets
expand each row once per grouping inside the map-side partial aggregation, so a
whole cube costs one shuffle of partial sums. ``grouping_id()`` tells a NULL
member apart from the All member.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import indent_caption


def cube_measures() -> list[Column]:
    """Row count, total price and total area (NULL areas skipped)."""
    return [
        F.count(F.lit(1)).alias("offers"),
        F.sum("price").alias("price"),
        F.sum("area").alias("area"),
    ]


def summed_measures() -> list[Column]:
    """The cube measures of rows that hold measures themselves."""
    return [F.sum(c).alias(c) for c in ("offers", "price", "area")]


def grand_totals(df: DataFrame, measures: Sequence[Column] | None = None) -> DataFrame:
    return df.agg(*(measures or cube_measures()))


def rollup_hierarchy(
    df: DataFrame,
    levels: Sequence[str],
    level_names: Sequence[str],
    measures: Sequence[Column] | None = None,
) -> DataFrame:
    """Totals at every level of a hierarchy, top (All) first.

    ``levels`` are the hierarchy's columns from the top down and ``level_names``
    names the All level followed by one name per column. Each output row carries
    ``level``; columns below the row's level are NULL.
    """
    if len(level_names) != len(levels) + 1:
        raise ValueError("level_names needs the All level plus one name per column")
    cells = df.rollup(*levels).agg(*(measures or cube_measures()), F.grouping_id().alias("_gid"))
    n = len(levels)
    # With the first d columns grouped, grouping_id has its lowest n - d bits set.
    level = None
    for depth, name in enumerate(level_names):
        gid = (1 << (n - depth)) - 1
        level = F.when(F.col("_gid") == gid, F.lit(name)) if level is None else level.when(F.col("_gid") == gid, F.lit(name))
    return cells.withColumn("level", level).drop("_gid")


def cube_cells(df: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Measures for every subset of ``levels`` and every combination with rows.

    ``grouping_id`` has one bit per level, the first level the most significant,
    set when that level is its All member.
    """
    # Rows are summed up at the finest level before they are copied to the others.
    finest = df.groupBy(*levels).agg(*cube_measures())
    return finest.cube(*levels).agg(F.grouping_id().cast("int").alias("grouping_id"), *summed_measures())


def members_by_attribute(
    df: DataFrame,
    attributes: Mapping[str, Column],
) -> DataFrame:
    """Measures per member of each attribute, as (attribute, member, measures) rows.

    Rows of ``df`` hold measures already, one row per dimension member.

    ``attributes`` maps an attribute name to its member caption expression. A
    NULL caption is a member of its own. One grouping-sets aggregation covers
    every attribute.
    """
    names = list(attributes)
    cols = [attributes[n].cast("string").alias(f"_a{i}") for i, n in enumerate(names)]
    prepared = df.select(*cols, "offers", "price", "area")
    keys = [f"_a{i}" for i in range(len(names))]
    cells = prepared.groupingSets([[k] for k in keys], *keys).agg(
        *summed_measures(), F.grouping_id().alias("_gid")
    )
    n = len(names)
    attribute = None
    member = None
    for i, name in enumerate(names):
        # Only attribute i is grouped: every bit set except its own.
        gid = ((1 << n) - 1) ^ (1 << (n - 1 - i))
        hit = F.col("_gid") == gid
        attribute = F.when(hit, F.lit(name)) if attribute is None else attribute.when(hit, F.lit(name))
        member = F.when(hit, F.col(keys[i])) if member is None else member.when(hit, F.col(keys[i]))
    return cells.select(attribute.alias("attribute"), member.alias("member"), "offers", "price", "area")


def hierarchy_members(
    dim: DataFrame,
    levels: Sequence[str],
    all_caption: str = "All",
) -> DataFrame:
    """Members of a hierarchy with level number, caption, parent and indented caption.

    Level 0 is the All member; a member of level d is keyed by its own value and
    its ancestors, so the same caption under two parents gives two members.
    """
    spark = dim.sparkSession
    out = spark.createDataFrame([(0, all_caption, None)], "level int, caption string, parent string")
    for depth, name in enumerate(levels, start=1):
        parent = F.lit(all_caption) if depth == 1 else F.col(levels[depth - 2])
        keys = [F.col(c) for c in levels[:depth]]
        level_rows = dim.select(*keys).distinct().select(
            F.lit(depth).alias("level"), F.col(name).alias("caption"), parent.alias("parent")
        )
        out = out.unionByName(level_rows.distinct())
    return out.withColumn("indented", indent_caption(F.col("caption"), F.col("level")))
