"""From raw documents to packed training sequences.

Each stage is a function of (spark, documents, folder) that works on all
documents its predecessor kept; ``folder`` holds the input tables. All stages but
the last return the columns of the documents. ``run`` writes each stage's result
and reads it again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from starmart.llm import language, mixing, packing, simhash, toxicity
from starmart.llm.encoding import tokenizer_file
from starmart.llm.texts import read_documents
from starmart.sources.warehouse import warehouse_root


# Fewer than where packing runs alone: the workers' memory also holds what earlier stages left.
CACHED_PIECES = 250_000

# Documents sent to Python at once; each is a whole text, and both sides hold a copy of the batch.
BATCH_DOCUMENTS = 1_000


def _send_small_batches(spark: SparkSession) -> None:
    """A setting of the session, as it is read when a stage's result is written."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_DOCUMENTS)


def drop_toxic(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier, trained on the folder's labels, does not reject."""
    _send_small_batches(spark)
    return toxicity.keep_civil(documents, spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet"))


def drop_unidentified(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is told with a sufficient margin."""
    _send_small_batches(spark)
    return language.keep_identified(documents)


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    _send_small_batches(spark)
    return simhash.keep_one_of_each(documents, warehouse_root(spark, "simhash", uuid.uuid4().hex))


def mix_sources(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mixing.take_mix(documents, warehouse_root(spark, "mixing", uuid.uuid4().hex))


def pack_sequences(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of equal length."""
    _send_small_batches(spark)
    return packing.pack_documents(documents, tokenizer_file(), cached_pieces=CACHED_PIECES)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unidentified),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    documents = read_documents(spark, folder)
    root = warehouse_root(spark, "pipeline", uuid.uuid4().hex)
    for name, stage in STAGES:
        stage(spark, documents, folder).write.parquet(f"{root}/{name}")
        documents = spark.read.parquet(f"{root}/{name}")
    return documents
