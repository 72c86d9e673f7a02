"""Integrity checks that return their violations as DataFrames.

Parquet tables enforce no keys or widths, so each rule of the warehouse is a
query: an empty result means the rule holds.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values that occur more than once: (table_name, key_value as text, copies)."""
    return (
        df.groupBy(F.col(key).cast("string").alias("key_value"))
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(F.lit(table_name).alias("table_name"), "key_value", "copies")
    )


def orphan_keys(fact: DataFrame, dimensions: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Fact key values with no member in their dimension: (dimension, key_value, rows).

    ``dimensions`` maps a name to the dimension and its key column, which the
    fact has too. The fact is read once; its rows are counted by key before the
    members are looked up.
    """
    held = F.explode(F.array(*[F.struct(F.lit(n).alias("dimension"), F.col(k).alias("key_value")) for n, (_, k) in dimensions.items()]))
    counted = fact.select(held.alias("k")).groupBy("k.dimension", "k.key_value").agg(F.count(F.lit(1)).alias("rows"))
    members = reduce(
        DataFrame.unionByName,
        [dim.select(F.lit(n).alias("dimension"), F.col(k).alias("key_value")) for n, (dim, k) in dimensions.items()],
    )
    return counted.join(members, ["dimension", "key_value"], "left_anti")


def column_violations(
    df: DataFrame,
    table_name: str,
    required: Sequence[str],
    widths: Mapping[str, int],
) -> DataFrame:
    """Per checked column: NULLs where the column is required, texts longer than their width.

    A column is checked when it is required or has a width; each checked column
    gets a row, clean or not. One aggregation pass over the table.
    """
    checked = [c for c in df.columns if c in required or c in widths]
    aggs: list[Column] = []
    for c in checked:
        nulls = F.count_if(F.col(c).isNull()) if c in required else F.lit(0).cast("bigint")
        too_long = F.count_if(F.length(F.col(c)) > widths[c]) if c in widths else F.lit(0).cast("bigint")
        aggs += [nulls.alias(f"{c}__nulls"), too_long.alias(f"{c}__too_long")]
    totals = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__nulls").cast("bigint").alias("nulls"),
                F.col(f"{c}__too_long").cast("bigint").alias("too_long"),
            )
            for c in checked
        ]
    )
    return totals.select(F.explode(rows).alias("r")).select(
        F.lit(table_name).alias("table_name"), "r.column_name", "r.nulls", "r.too_long"
    )


def multi_parent_members(
    dim: DataFrame, member: Column, parent: Column, level: str
) -> DataFrame:
    """Members with more than one distinct parent.

    Members are grouped by case-folded ``member``; the smallest spelling names the
    group and ``parents`` lists the distinct parents in code-point order.
    """
    return (
        dim.select(member.alias("_m"), parent.alias("_p"))
        .groupBy(F.lower("_m").alias("_k"))
        .agg(F.min("_m").alias("member"), F.array_sort(F.collect_set("_p")).alias("parents"))
        .where(F.size("parents") > 1)
        .select(F.lit(level).alias("level"), "member", "parents")
    )
