"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows sought for each one wanted, so that chance and an estimated count never leave too few.
SPARE = 3


def fold(doc_id: Column, folds: int) -> Column:
    """The document's fold, 0 to ``folds - 1``: the CRC-32 of its id written as text."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def sample_ids(ids: DataFrame, label: str, per_label: int) -> DataFrame:
    """At most ``per_label`` different rows ``(doc_id, label)`` for each label, the same on every run.

    Those with the lowest hashes of ``doc_id`` are taken. A frequent label's rows
    never gather in one place: from the estimated number of its documents follows
    how low a hash must be to come into question, and only such rows are shuffled.
    """
    known = ids.select("doc_id", label).where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    share = F.lit(float(SPARE * (per_label + 10))) / F.approx_count_distinct("doc_id")
    # One row per label; a classifier holds far more for each of them.
    limits = known.groupBy(label).agg((F.lit(-(2.0**63)) + F.lit(2.0**64) * share).alias("limit"))
    order = F.xxhash64("doc_id")
    low = known.join(F.broadcast(limits), label).where(order.cast("double") <= F.col("limit")).select("doc_id", label).distinct()
    ranked = low.withColumn("rank", F.row_number().over(Window.partitionBy(label).orderBy(order, "doc_id")))
    return ranked.where(F.col("rank") <= per_label).drop("rank")
