"""Finding known names behind misspelt ones.

Two names within ``n`` edits of each other become equal once at most ``n`` characters
are deleted from each. So every name is indexed under all texts that such deletions
leave, and only names that share one are compared. No name meets all others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deletions(name: Column, edits: int) -> Column:
    """The name and every text that deleting up to ``edits`` of its characters leaves."""

    def shorter(text: Column) -> Column:
        places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))

    levels = [F.array(name)]
    for _ in range(edits):
        levels.append(F.array_distinct(F.flatten(F.transform(levels[-1], shorter))))
    return F.array_distinct(reduce(F.concat, levels))


def nearest_names(names: DataFrame, known: DataFrame, group: str, name: str, label: str, edits: int = 2) -> DataFrame:
    """For each name, the labels of its group at the smallest distance, if that is at most ``edits``.

    ``names`` has ``group`` and ``name``, ``known`` has ``group``, ``name`` and ``label``.
    The distance counts single characters inserted, deleted or replaced. Returns ``group``,
    ``name``, ``edits`` and ``labels`` in code-point order; names without a match have no row.
    """

    def indexed(df: DataFrame, *columns: Column) -> DataFrame:
        return df.select(F.col(group), *columns, F.explode(deletions(F.col(name), edits)).alias("_left"))

    left = indexed(names.select(group, name).distinct(), F.col(name))
    right = indexed(known, F.col(name).alias("_known"), F.col(label).alias("_label"))
    met = left.join(right, [group, "_left"]).select(group, name, "_known", "_label").distinct()
    near = met.withColumn("_edits", F.levenshtein(name, "_known")).where(F.col("_edits") <= edits)
    by_distance = near.groupBy(group, name, "_edits").agg(F.array_sort(F.collect_set("_label")).alias("_labels"))
    return by_distance.groupBy(group, name).agg(
        F.min("_edits").alias("edits"), F.min_by("_labels", "_edits").alias("labels")
    )
