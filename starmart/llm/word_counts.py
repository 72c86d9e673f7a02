"""Exact word counts of a whole corpus.

The vocabulary may grow with the corpus: it stays distributed, and every task adds
up its own texts before words are exchanged. Words are told apart by their 64-bit
hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.texts import hash_words, slices

# Words that a task holds before it adds them up.
HELD_WORDS = 1 << 21


def count_words(documents: DataFrame, folder: str) -> DataFrame:
    """``word, total``: every different word of all texts with its count, written under ``folder``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []

        def counted() -> pa.RecordBatch:
            words, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.record_batch([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])

        for batch in batches:
            for part in slices(batch.column(0)):
                held.append(hash_words(part, prefix_bytes=0).hashes)
                if sum(map(len, held)) >= HELD_WORDS:
                    yield counted()
                    held = []
        if held:
            yield counted()

    counts = documents.select("text").mapInArrow(count, "word long, n long")
    counts.groupBy("word").agg(F.sum("n").alias("total")).write.parquet(folder)
    return documents.sparkSession.read.parquet(folder)
