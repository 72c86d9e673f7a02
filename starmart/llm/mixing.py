"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target in words: its share of the mix by weight, at most
``MAX_REPEATS`` times what it holds, with the excess shared again by weight.
Within a source, long documents are wanted more often than short ones: how often a
document is expected grows with its size to the power of ``LENGTH_PREFERENCE``, up to
``MAX_REPEATS``, and is set so that the expected words add up to the target. The
whole part of that number is certain: so many copies are taken. The rest is the
document's inclusion probability for one more copy. Documents are ranked by random odds
over inclusion odds, and the first in rank are taken until the source's words reach
the target: the sample's size is fixed in words.

Documents of about the same size (within a factor of two) are treated alike, so that
the expected numbers follow from one row per source and class of sizes.

The random numbers come from the document's id and text, so a repeated run takes
the same documents. A source's ranking is never sorted in one place: ranks fall
into ``BINS`` bins, the words of each bin are added up, and only the bin in which
the target is reached is ordered by document.

A NULL source is a source of its own, last in order. NULL and texts without words
have size 0 and count as the shortest documents; a source without any word gives none. An empty table gives no row.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.texts import read_documents
from starmart.sources.warehouse import warehouse_root

WEIGHTS = (5.0, 2.0, 1.0)
MIX_SHARE = 1.5
MAX_REPEATS = 2.0
LENGTH_PREFERENCE = 0.25
# Documents below 2**SHORTEST words are alike.
SHORTEST = 4
BINS = 16_384
SEED = 2024


def word_count(text: Column) -> Column:
    """Words between ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def _level(amount: Column, limit: str, weight: str, source: list[str]) -> Column:
    """The level at which rows of a source, each getting level times weight, share the amount.

    No row's level passes its limit. With rows ordered by their limits, each is either at
    its limit or shares what those before it leave; the first that is below its limit
    sets the level. NULL if all are at their limits.
    """
    order = Window.partitionBy(*source).orderBy(limit, weight)
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    left = amount - F.coalesce(F.sum(F.col(limit) * F.col(weight)).over(before), F.lit(0.0))
    return F.try_divide(left, F.sum(weight).over(onward))


def _settled(limit: str, level: str, source: list[str]) -> Column:
    found = F.when(F.col(limit) >= F.col(level), F.struct(limit, level))
    return F.min(found).over(Window.partitionBy(*source))[level]


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = MIX_SHARE, repeats: float = MAX_REPEATS
) -> DataFrame:
    """``source, source_size, target`` from one row per source with its size.

    Weights repeat over the sources in code-point order.
    """
    # One row per source from here on.
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    cap = F.col("source_size") * F.lit(repeats)
    limited = sizes.withColumn("weight", weight).withColumn("limit", cap / F.col("weight"))
    amount = F.sum("source_size").over(Window.partitionBy()) * F.lit(share)
    level = limited.withColumn("level", _level(amount, "limit", "weight", [])).withColumn("level", _settled("limit", "level", []))
    return level.select("source", "source_size", F.least(cap, F.coalesce(F.col("level") * F.col("weight"), cap)).alias("target"))


def expected_copies(classes: DataFrame, preference: float = LENGTH_PREFERENCE, repeats: float = MAX_REPEATS) -> DataFrame:
    """Adds ``expected``, how often each document of a class is taken on average.

    ``classes`` has one row per source and ``size_class``, with the words of the class in
    ``class_size`` and the source's ``target``.
    """
    liking = F.pow(F.lit(2.0), F.col("size_class") * F.lit(preference))
    weighed = classes.withColumn("liking", liking).withColumn("limit", F.lit(repeats) / F.col("liking")).withColumn("weight", F.col("liking") * F.col("class_size"))
    level = weighed.withColumn("level", _level(F.col("target"), "limit", "weight", ["source"])).withColumn("level", _settled("limit", "level", ["source"]))
    expected = F.least(F.lit(repeats), F.coalesce(F.col("level") * F.col("liking"), F.lit(repeats)))
    return level.withColumn("expected", F.when(F.col("target") > 0, expected).otherwise(0.0)).drop("liking", "limit", "weight", "level")


def mix_documents(documents: DataFrame, folder: str) -> DataFrame:
    """How often the mix takes each row: ``doc_id, text_hash, size, source, source_size, target, expected, copies``.

    Sizes, targets and edges are written under ``folder``: texts are read once, and
    the planner sees how small the tables of sources are.
    """
    spark = documents.sparkSession
    text = F.col("text").cast("string")
    sized = documents.select("doc_id", F.col("source").cast("string").alias("source"), F.xxhash64(text).alias("text_hash"), word_count(text).alias("size"))
    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    # The number of binary digits of a size.
    sized = sized.withColumn("size_class", F.greatest(F.length(F.bin("size")), F.lit(SHORTEST)))
    sized = stored(sized, "sizes")
    classes = stored(sized.groupBy("source", "size_class").agg(F.sum("size").alias("class_size")), "classes")
    targets = source_targets(classes.groupBy("source").agg(F.sum("class_size").alias("source_size")))
    rates = expected_copies(_with_source(classes, targets))
    # What rounding leaves just below a whole number is whole.
    rates = rates.withColumn("certain", F.floor(F.col("expected") + 1e-9)).withColumn("chance", F.greatest(F.col("expected") - F.col("certain"), F.lit(0.0)))
    wanted = F.sum(F.col("chance") * F.col("class_size")).over(Window.partitionBy("source"))
    rates = stored(rates.withColumn("wanted", wanted).drop("class_size"), "rates")

    # Random numbers in the open interval (0, 1).
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(SEED), "doc_id", "text_hash"), 12) + 0.5) / F.lit(float(1 << 52))
    odds = F.col("chance") / (1 - F.col("chance"))
    joined = _with_source(sized.withColumn("u", u), rates, on=["size_class"]).withColumn("rank", F.try_divide(F.col("u") / (1 - F.col("u")), odds))
    # The rank r of a source grows with r / (1 + r), which lies between 0 and 1.
    ranked = joined.withColumn("bin", F.floor(F.lit(BINS) * F.col("rank") / (1 + F.col("rank"))).cast("int"))

    bins = ranked.where("bin is not null").groupBy("source", "bin").agg(F.sum("size").alias("bin_size"), F.first("wanted").alias("wanted"))
    # At most BINS rows per source.
    earlier = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.withColumn("before", F.coalesce(F.sum("bin_size").over(earlier), F.lit(0)))
    reached = bins.where((F.col("before") < F.col("wanted")) & (F.col("before") + F.col("bin_size") >= F.col("wanted")))
    reached = stored(reached.groupBy("source").agg(F.min(F.struct("bin", "before")).alias("edge")), "edges")
    placed = _with_source(ranked, reached, "left")

    inside = Window.partitionBy("source").orderBy("rank", "doc_id", "text_hash").rowsBetween(Window.unboundedPreceding, 0)
    last = placed.where(F.col("bin") == F.col("edge.bin")).withColumn("running", F.col("edge.before") + F.sum("size").over(inside))
    # A document goes in when more than half of it still fits.
    last = last.withColumn("extra", (F.col("running") - F.col("size") / 2 < F.col("wanted")).cast("int"))
    rest = placed.where(~F.coalesce(F.col("bin") == F.col("edge.bin"), F.lit(False)))
    # Without an edge the source's documents do not reach the target: all are taken.
    extra = F.when(F.col("bin").isNull(), 0).when(F.col("edge").isNull() | (F.col("bin") < F.col("edge.bin")), 1).otherwise(0)
    columns = ["doc_id", "text_hash", "size", "source", "source_size", "target", "expected", (F.col("certain") + F.col("extra")).cast("int").alias("copies")]
    return rest.withColumn("extra", extra).select(*columns).unionByName(last.select(*columns))


def _with_source(rows: DataFrame, sources: DataFrame, how: str = "inner", on: Sequence[str] = ()) -> DataFrame:
    """Join on the source, where NULL equals NULL, and on the columns ``on``."""
    renamed = {"source": "_source", **{c: f"_{c}" for c in on}}
    r, s = rows.alias("r"), sources.withColumnsRenamed(renamed).alias("s")
    same = F.col("r.source").eqNullSafe(F.col("s._source"))
    for c in on:
        same &= F.col(f"r.{c}") == F.col(f"s._{c}")
    return r.join(s, same, how).drop(*renamed.values())


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    mixed = mix_documents(read_documents(spark, folder), warehouse_root(spark, "mixing", uuid.uuid4().hex))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "expected")


def take_mix(documents: DataFrame, folder: str) -> DataFrame:
    """The documents of the mix with all their columns, each as often as it is taken.

    Rows that repeat one document are taken alike.
    """
    names = [f"_key{i}_{uuid.uuid4().hex}" for i in range(3)]
    mixed = mix_documents(documents, folder).groupBy(F.coalesce(F.col("doc_id").cast("string"), F.lit("null")).alias(names[0]), F.col("text_hash").alias(names[1])).agg(F.max("copies").alias(names[2]))
    keyed = documents.withColumn(names[0], F.coalesce(F.col("doc_id").cast("string"), F.lit("null"))).withColumn(names[1], F.xxhash64(F.col("text").cast("string")))
    taken = keyed.join(mixed.where(F.col(names[2]) > 0), names[:2])
    return taken.withColumn(names[0], F.explode(F.sequence(F.lit(1), F.col(names[2])))).drop(*names)
