"""Document quality by weak supervision: rules vote, their accuracies are estimated, and the votes are weighed.

Every rule looks at one property of a text and votes good, bad or abstains. Rules
overlap: a text full of symbols has many signs and few plain words too, so bad texts
draw several votes, and a rule that errs stands alone. No label is used: expectation-maximisation over the votes of all documents
estimates how often each rule votes good or bad on good and on bad documents,
and from that the probability that a document is good. Only the number of
documents with each combination of votes is needed, at most three to the power
of the number of rules, however many documents there are.

NULL and empty texts have no word; they fail the base rule. An empty table gives
no row. Repeated rows are judged alike.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.texts import read_documents, slices
from starmart.sources.warehouse import warehouse_root

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
KEEP_PROBABILITY = 0.5

# How rules are taken to vote (bad, abstaining, good) on good and on bad documents before any
# is seen, and how much that counts as a share of all documents.
PRIOR_VOTES = ((0.01, 0.29, 0.70), (0.30, 0.40, 0.30))
PRIOR_STRENGTH = 0.01

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks", "n_capitals", "n_lines", "n_signs", "n_plain_words", "n_upper_words")

_SYMBOLS = re.compile(r"[#*$%&|<>]")
_MARKS = re.compile(r"[!?;:=+/\\~^_\[\]{}@]")
_CAPITALS = re.compile(r"[A-ZÀ-ÖØ-Þ]")
_PUNCTUATION = ".,;:!?()'\"-"
# All bytes but ASCII signs: white space and controls, letters, digits and parts of other characters.
_NO_SIGNS = bytes(b for b in range(256) if b <= 32 or b >= 127 or chr(b).isalnum())


def count_text(text: str | None) -> tuple[int, ...]:
    """The numbers of COUNTS for one text; words end at ASCII white space only."""
    if not text:
        return (0,) * len(COUNTS)
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    shown = text.split()
    spaces = len(data) - sum(map(len, words))
    lines = [x for x in data.split(b"\n") if x and not x.isspace()]
    seen: dict[tuple, int] = {}
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        for w in windows:
            seen[w] = seen.get(w, 0) + 1
        # A word counts once, however many repeated windows cover it.
        covered = -1
        for i, w in enumerate(windows):
            if seen[w] > 1:
                repeated += i + 2 - max(covered, i - 1)
                covered = i + 2
    return (
        len(words),
        len(text) - spaces,
        len(_SYMBOLS.findall(text)),
        len(lines) - len(set(lines)),
        repeated,
        len(_MARKS.findall(text)),
        len(_CAPITALS.findall(text)),
        len(lines),
        len(data.translate(None, _NO_SIGNS)),
        sum(w.strip(_PUNCTUATION).isalnum() for w in shown),
        sum(len(w) > 1 and w.isupper() for w in shown),
    )


def count_documents(documents: DataFrame) -> DataFrame:
    """``doc_id`` with the counts that the rules read."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in slices(batch.column(1)):
                columns = zip(*map(count_text, texts.to_pylist()))
                ids = batch.column(0).slice(at, len(texts))
                at += len(texts)
                yield pa.record_batch([ids, *(pa.array(c, pa.int64()) for c in columns)], names=["doc_id", *COUNTS])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(count, ", ".join(f"{c} long" for c in ("doc_id", *COUNTS)))


def _vote(share, good: float, bad: float):
    """1 up to ``good``, -1 from ``bad`` on, and 0 between them."""
    return F.when(share <= good, 1).when(share >= bad, -1).otherwise(0).cast("tinyint")


def votes() -> dict:
    """Each rule's vote on a row of counts; a text without words gets only abstentions."""
    words = F.col("n_words")
    chars = F.try_divide("word_chars", "n_words")
    rules = {
        "length": F.when(words >= 80, 1).otherwise(0).cast("tinyint"),
        "word_length": _vote(F.abs(chars - 6.0), 2.5, 5.0),
        "symbols": _vote(F.try_divide("n_symbols", "n_words"), 0.02, 0.1),
        "repeated_lines": _vote(F.try_divide("n_dup_lines", "n_lines"), 0.4, 0.6),
        "repeated_words": _vote(F.try_divide("n_repeat_words", "n_words"), 0.3, 0.35),
        "marks": _vote(F.try_divide("n_marks", "n_words"), 0.05, 0.3),
        "capitals": _vote(F.try_divide("n_capitals", "word_chars"), 0.1, 0.3),
        "signs": _vote(F.try_divide("n_signs", "word_chars"), 0.06, 0.1),
        "plain_words": _vote(1 - F.try_divide("n_plain_words", "n_words"), 0.2, 0.4),
        "upper_words": _vote(F.try_divide("n_upper_words", "n_words"), 0.1, 0.3),
    }
    return {name: F.coalesce(vote, F.lit(0).cast("tinyint")) for name, vote in rules.items()}


def good_probability(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200, prior: float = 0.8) -> np.ndarray:
    """The probability that a document with each pattern of votes is good.

    Begins with documents doubted the more, the more rules vote against them. How
    often each rule votes against good and bad documents is estimated from the votes
    alone; ``PRIOR_VOTES`` only settle which class is the good one, and what a bad
    document looks like where there is none.
    """
    if not len(patterns):
        return np.empty(0)
    cast = np.stack([patterns == v for v in (-1, 0, 1)], axis=2).astype(float)
    good = np.array([0.95, 0.5, 0.05])[np.minimum((patterns < 0).sum(axis=1), 2)]
    imagined = PRIOR_STRENGTH * counts.sum() + 1
    for _ in range(rounds):
        logs = []
        for weight, share, votes_before in zip((good, 1 - good), (prior, 1 - prior), PRIOR_VOTES):
            seen = np.einsum("p,prv->rv", weight * counts, cast) + imagined * np.array(votes_before)
            logs.append(np.log(share) + np.einsum("prv,rv->p", cast, np.log(seen / seen.sum(axis=1, keepdims=True))))
        new = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -500, 500)))
        prior = float(np.clip((new * counts).sum() / counts.sum(), 0.01, 0.99))
        settled, good = np.abs(new - good).max() < 1e-9, new
        if settled:
            break
    return good


def judge_documents(documents: DataFrame, folder: str) -> DataFrame:
    """Counts, votes, the probability of being good and the verdict for every document.

    The counts are written under ``folder`` once and read for both the estimate
    and the verdict.
    """
    spark = documents.sparkSession
    count_documents(documents).write.parquet(folder)
    rules = votes()
    judged = spark.read.parquet(folder).withColumns({f"{name}_vote": vote for name, vote in rules.items()})
    names = [f"{name}_vote" for name in rules]
    # One row per combination of votes: 3**10 at most.
    patterns = judged.groupBy(*names).count().orderBy(*names).toPandas()
    good = good_probability(patterns[names].to_numpy(), patterns["count"].to_numpy(float))
    table = spark.createDataFrame(
        [(*map(int, row), float(p)) for row, p in zip(patterns[names].to_numpy(), good)],
        ", ".join(f"{n} tinyint" for n in names) + ", good_probability double",
    )
    base = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    found = judged.join(F.broadcast(table), names).withColumn("base_failed", base)
    return found.withColumn("kept", ~F.col("base_failed") & (F.col("good_probability") >= KEEP_PROBABILITY))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    judged = judge_documents(read_documents(spark, folder), warehouse_root(spark, "quality", uuid.uuid4().hex))
    return judged.select("doc_id", *COUNTS[:5], "base_failed", "kept", "good_probability")
