"""Masked pseudo-likelihood of documents under a small window network.

The network predicts every word from ``SIDE`` words on each of its sides, as if
the word itself were masked. It compares the hidden state of the neighbours with
a vector of the word; a softmax over words, each weighted by its count, turns
that into the word's probability. A document's score is the sum of the
conditional log-probabilities of its words.

Words are counted exactly over all documents. The network is trained on all
documents too: tasks train copies on their own texts, and the copies are averaged
between rounds. A word's vector is the sum of two rows of a table that its hash
names, so words outside any list have one, and two words hardly ever share both.

The softmax's sum is the word's own part and an estimate of all others': these run over
``CANDIDATES`` words drawn by their counts and weighted by their chance to be drawn,
which makes the estimate unbiased. Up to that many different words the sum is exact.

Texts are scored where they are read. Every task knows the counts of the frequent words,
of which there are at most ``KNOWN``. For any other word it sends on how the neighbours
rate it, and that meets the word's count in a join.

NULL texts and texts without words have no word and the log-likelihood 0.
Repeated rows score alike. An empty table gives no row.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.texts import Words, hash_words, read_documents, slices
from starmart.llm.word_counts import count_words
from starmart.sources.warehouse import warehouse_root

SIDE = 3
WIDTH = 16
CANDIDATES = 128

# Words trained on at once, words drawn to compare them with, and the learning rate.
STEP = 1024
DRAWN = 32
RATE = 0.1

# A small corpus is gone through repeatedly until so many words were trained on, or so many times.
LEAST_TRAINED = 1_000_000
MOST_PASSES = 50
WORDS_PER_TASK = 16_000_000

# A word that makes up at least one in so many words is frequent; no corpus has more such words.
KNOWN = 1 << 20

# Eighths of the documents that each round trains on: short rounds first, while copies would drift apart.
ROUNDS = ((0, 1), (1, 3), (3, 8))

CHUNK = 1024

# What a task learned about one row of the table, as sent: half the size of full precision.
_CHANGE = np.dtype([("table", "<f2", WIDTH), ("seen", "<f4")])

# One row for each document with the sum over its frequent words, and one for each other word.
_PARTS = "document long, word long, doc_id long, n_words long, value float"
_NAMES = ["document", "word", "doc_id", "n_words", "value"]


@dataclass
class Network:
    """All parameters as rows of one table, with the squared gradients that each row has seen.

    First come ``size`` rows for words as neighbours and ``size`` for words as
    outcomes, then a row of zeros for places outside a text, one row for each
    place of the window, and the bias.
    """

    size: int
    table: np.ndarray
    seen: np.ndarray

    @classmethod
    def new(cls, vocabulary: int) -> Network:
        """One row for some sixteen words, within limits that keep the table small enough to send."""
        size = 1 << int(np.clip(np.ceil(np.log2(vocabulary / 16 + 1)), 10, 18))
        table = np.random.default_rng(5).normal(0, 0.1, (2 * size + 2 * SIDE + 2, WIDTH)).astype(np.float32)
        table[2 * size] = 0
        table[2 * size + 1 : -1] = 1
        return cls(size, table, np.full(len(table), 1e-2, np.float32))

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        """Both rows of each word as a neighbour, and last those of a place outside a text."""
        mask = np.uint64(self.size - 1)
        found = np.stack([hashes & mask, (hashes >> np.uint64(32)) & mask], axis=1).astype(np.int64)
        return np.concatenate([found, np.full((1, 2), 2 * self.size)])

    def vectors(self, rows: np.ndarray) -> np.ndarray:
        return self.table[rows[:, 0]] + self.table[rows[:, 1]]

    def hidden(self, near: np.ndarray) -> np.ndarray:
        """The state for every place but the outer ``SIDE`` on both ends of ``near``, the vectors of successive words."""
        n = len(near) - 2 * SIDE
        state = np.repeat(self.table[-1:], n, axis=0)
        for at, place in zip(_OFFSETS, self.table[2 * self.size + 1 : -1]):
            state += near[at : at + n] * place
        return np.tanh(state, out=state)

    def move(self, rows: np.ndarray, gradient: np.ndarray) -> None:
        """Adagrad with one rate for each row."""
        self.seen[rows] += np.einsum("nd,nd->n", gradient, gradient) / WIDTH
        self.table[rows] -= gradient * (RATE / np.sqrt(self.seen[rows]))[:, None]

    def train(self, words: Words, rng: np.random.Generator) -> None:
        """One pass over the words of some texts."""
        distinct, line, _ = _in_line(words)
        if not len(distinct):
            return
        rows, outside = self.rows(distinct), len(distinct)
        marks, rank = np.zeros(outside + 1, bool), np.empty(outside + 1, np.uint16)
        for start in range(0, len(line) - 2 * SIDE, STEP):
            part = line[start : start + STEP + 2 * SIDE]
            used, at = _distinct(part, marks, rank)
            inner = at[SIDE:-SIDE]
            real = (part[SIDE:-SIDE] != outside).astype(np.float32)[:, None]
            near = self.vectors(rows[used])[at]
            state = self.hidden(near)
            own = self.vectors(rows[used] + self._outcomes(used, outside))[inner]
            drawn = line[rng.integers(0, len(line), DRAWN)]
            drawn, times = np.unique(drawn[drawn != outside], return_counts=True)
            others = self.vectors(rows[drawn] + self.size)
            # The word's own score is the zero point, so that it needs no place among the others.
            odds = _product(state, others.T)
            odds -= np.einsum("nd,nd->n", state, own)[:, None]
            odds = np.exp(np.minimum(odds, 60, out=odds), out=odds)
            odds *= times.astype(np.float32)
            chance = 1 / (1 + np.einsum("nk->n", odds))[:, None]
            odds *= chance * real
            missed = (chance - 1) * real
            back = (missed * own + _product(odds, others)) * (1 - state * state)
            towards = np.zeros_like(near)
            places = np.empty((2 * SIDE, WIDTH), np.float32)
            for i, offset in enumerate(_OFFSETS):
                towards[offset : offset + len(back)] += back * self.table[2 * self.size + 1 + i]
                places[i] = np.einsum("nd,nd->d", back, near[offset : offset + len(back)])
            as_near, as_outcome = _sums(at, towards, len(used)), _sums(inner, missed * state, len(used))
            # The place outside a text has the highest number and keeps its zeros.
            n = len(used) - int(used[-1] == outside)
            against = _product(odds.T, state)
            for side in (0, 1):
                self.move(rows[used[:n], side], as_near[:n])
                self.move(rows[used[:n], side] + self.size, as_outcome[:n])
                self.move(rows[drawn, side] + self.size, against)
            last = len(self.table)
            self.move(np.arange(last - 2 * SIDE - 1, last), np.concatenate([places, back.sum(axis=0, keepdims=True)]) / STEP)

    def _outcomes(self, used: np.ndarray, outside: int) -> np.ndarray:
        return np.where(used != outside, self.size, 0)[:, None]


# Where the neighbours of a place begin in a line of words that starts SIDE places before it.
_OFFSETS = [i for i in range(2 * SIDE + 1) if i != SIDE]


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` in pieces that BLAS gives to one thread; on small matrices, threads mostly wait for each other."""
    out = np.empty((len(a), b.shape[1]), np.float32)
    rows = (1 << 18) // max(1, b.size)
    for i in range(0, len(a), rows):
        np.matmul(a[i : i + rows], b, out=out[i : i + rows])
    return out


def _in_line(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words, all texts as one line of their numbers with gaps between texts, and each word's place in it."""
    distinct, numbers = np.unique(words.hashes, return_inverse=True)
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    places = np.arange(len(numbers)) + SIDE * (text + 1)
    line = np.full(len(numbers) + SIDE * len(words.bounds), len(distinct))
    line[places] = numbers
    return distinct, line, places


def _distinct(numbers: np.ndarray, marks: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct numbers in order and the place of each number among them, found without sorting.

    ``marks`` and ``rank`` have a place for every possible number. No mark is set, before and after.
    """
    marks[numbers] = True
    used = np.flatnonzero(marks)
    marks[used] = False
    rank[used] = np.arange(len(used))
    return used, rank[numbers]


def _sums(at: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """The sum of the rows of ``values`` for each number below n in ``at``, 16-bit numbers, which sort fastest."""
    order = np.argsort(at, kind="stable")
    ordered = at[order]
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    out = np.zeros((n, values.shape[1]), np.float32)
    out[ordered[starts]] = np.add.reduceat(values[order], starts, axis=0)
    return out


def log_rivals(state: np.ndarray, own: np.ndarray, others: np.ndarray, weights: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Logarithm of what all other words weigh in each ``state``, against a word with the vector ``own`` and weight 1.

    ``others`` and ``weights`` are the drawn words; ``place`` is a word's own place among
    them or -1. There it is left out, as its own part is known.
    """
    scores, fit = _product(state, others.T), np.einsum("nd,nd->n", state, own)
    top = scores.max(axis=1, initial=-np.inf)
    top[np.isinf(top)] = 0
    scores -= top[:, None]
    np.exp(scores, out=scores)
    drawn = np.flatnonzero(place >= 0)
    scores[drawn, place[drawn]] = 0
    with np.errstate(divide="ignore"):
        return np.log(scores @ weights) + top - fit


def log_chances(
    state: np.ndarray, own: np.ndarray, alone: np.ndarray, others: np.ndarray, weights: np.ndarray, place: np.ndarray
) -> np.ndarray:
    """Log-probabilities of words with vectors ``own`` and log-shares ``alone``, each in its ``state``."""
    return -np.logaddexp(0, log_rivals(state, own, others, weights, place) - alone)


def train_network(documents: DataFrame, n_words: int, vocabulary: int) -> Network:
    """A network trained on the texts of all documents.

    After each round, a row becomes the average of the tasks' copies, weighted by
    how much each task had to say about it.
    """
    context = documents.sparkSession.sparkContext
    network = Network.new(vocabulary)
    passes = min(MOST_PASSES, max(1, LEAST_TRAINED // max(1, n_words)))
    eighth = F.pmod(F.xxhash64("doc_id", "text"), F.lit(8))

    def merge(rows: pa.Table) -> pa.Table:
        total = weights = 0
        for values in rows.column("changes"):
            change = np.frombuffer(values.as_buffer(), _CHANGE)
            weight = change["seen"].astype(np.float64)[:, None]
            full = np.column_stack([change["table"].astype(np.float64), weight])
            total, weights = total + full * weight, weights + weight
        mean = total / np.maximum(weights, 1e-30)
        return pa.table({"chunk": rows.column("chunk")[:1], "changes": pa.array([packed(mean).tobytes()], pa.binary())})

    def packed(changes: np.ndarray) -> np.ndarray:
        out = np.empty(len(changes), _CHANGE)
        out["table"], out["seen"] = changes[:, :-1], changes[:, -1]
        return out

    for number, (low, high) in enumerate(ROUNDS):
        sent = context.broadcast(network)

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            start, rng = sent.value, np.random.default_rng(number)
            own = Network(start.size, start.table.copy(), start.seen.copy())
            held = []
            for batch in batches:
                for part in slices(batch.column(0)):
                    words = hash_words(part, prefix_bytes=0)
                    own.train(words, rng)
                    if passes > 1:
                        held.append(words)
            for _ in range(passes - 1):
                for words in held:
                    own.train(words, rng)
            changes = np.column_stack([own.table - start.table, own.seen - start.seen])
            for i in range(0, len(changes), CHUNK):
                if changes[i : i + CHUNK, -1].any():
                    columns = [pa.array([i]), pa.array([packed(changes[i : i + CHUNK]).tobytes()], pa.binary())]
                    yield pa.record_batch(columns, names=["chunk", "changes"])

        # Every task sends its copy of the table, so that their number follows from the words of the round.
        n_tasks = max(1, n_words * (high - low) // 8 // WORDS_PER_TASK)
        texts = documents.where((eighth >= low) & (eighth < high)).select("text").coalesce(n_tasks)
        schema = "chunk long, changes binary"
        merged = texts.mapInArrow(train, schema).groupBy("chunk").applyInArrow(merge, schema).toArrow()
        table, seen = network.table.copy(), network.seen.copy()
        for chunk, values in zip(merged.column("chunk").to_pylist(), merged.column("changes").to_pylist()):
            change = np.frombuffer(values, _CHANGE)
            table[chunk : chunk + len(change)] += change["table"]
            seen[chunk : chunk + len(change)] += change["seen"]
        network = Network(network.size, table, seen)
    return network


def draw_candidates(counts: DataFrame, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Words drawn by their counts, and each one's share of all words divided by its chance to be drawn."""
    even = (F.pmod(F.xxhash64("word"), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    drawn = counts.select("word", "total", (-F.log(even) / F.col("total")).alias("key"))
    rows = drawn.orderBy("key", "word").limit(CANDIDATES + 1).toArrow()
    words, totals, keys = (rows.column(c).to_numpy() for c in ("word", "total", "key"))
    chance = 1.0
    if len(words) > CANDIDATES:
        words, totals, chance = words[:-1], totals[:-1], -np.expm1(-totals[:-1] * keys[-1])
    return words.view(np.uint64), (totals / max(1, n_words) / chance).astype(np.float32)


def score_documents(documents: DataFrame, known: int = KNOWN) -> DataFrame:
    """``doc_id, n_words, log_likelihood`` of every document under a model of all of them."""
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    counts = count_words(documents, warehouse_root(spark, "likelihood", uuid.uuid4().hex))
    n_words, vocabulary = counts.agg(F.coalesce(F.sum("total"), F.lit(0)), F.count("*")).first()
    candidates, weights = draw_candidates(counts, n_words)
    frequent = F.col("total") >= n_words / known
    listed = counts.where(frequent).orderBy("word").toArrow()
    words, totals = (listed.column(c).to_numpy() for c in ("word", "total"))
    network = train_network(documents, n_words, vocabulary)
    shared = spark.sparkContext.broadcast((network, words, np.log(totals / max(1, n_words))))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, listed, logs = shared.value
        others = network.vectors(network.rows(candidates)[:-1] + network.size)
        by_hash = np.argsort(candidates)
        first = TaskContext.get().partitionId() << 33
        for batch in batches:
            start = 0
            for part in slices(batch.column(1)):
                texts = hash_words(part, prefix_bytes=0)
                distinct, line, places = _in_line(texts)
                rows = network.rows(distinct)
                near, own = network.vectors(rows), network.vectors(rows[:-1] + network.size)
                at_listed, at_drawn = _find(distinct.view(np.int64), listed), _find(distinct, candidates, by_hash)
                rivals = np.zeros(len(line))
                for i in range(0, len(line) - 2 * SIDE if len(distinct) else 0, STEP):
                    at = line[i : i + STEP + 2 * SIDE]
                    inner = np.minimum(at[SIDE:-SIDE], len(distinct) - 1)
                    found = log_rivals(network.hidden(near[at]), own[inner], others, weights, at_drawn[inner])
                    rivals[i + SIDE : i + SIDE + len(inner)] = found
                rivals, word = rivals[places], line[places]
                n = np.diff(texts.bounds)
                document = first + np.arange(len(n))
                of = np.repeat(np.arange(len(n)), n)
                is_listed = at_listed[word] >= 0
                chances = -np.logaddexp(0, rivals[is_listed] - logs[at_listed[word[is_listed]]])
                sums = np.bincount(of[is_listed], chances, len(n))
                yield pa.record_batch(
                    [document, document, batch.column(0).slice(start, len(n)), n, sums.astype(np.float32)], names=_NAMES
                )
                rare = np.flatnonzero(~is_listed)
                none = pa.nulls(len(rare), pa.int64())
                hashes = distinct.view(np.int64)[word[rare]]
                yield pa.record_batch([document[of[rare]], hashes, none, none, rivals[rare].astype(np.float32)], names=_NAMES)
                start, first = start + len(n), first + len(n)

    # Documents stand in the join under their own numbers, which spreads them evenly.
    parts = documents.mapInArrow(score, _PARTS).join(counts.where(~frequent), "word", "left")
    against = F.col("value").cast("double") - F.log(F.col("total") / F.lit(max(1, n_words)))
    chance = -(F.greatest(against, F.lit(0.0)) + F.log1p(F.exp(-F.abs(against))))
    value = F.when(F.col("n_words").isNotNull(), F.col("value").cast("double")).otherwise(chance)
    scored = parts.groupBy("document").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.sum(value).alias("log_likelihood")
    )
    return scored.drop("document")


def _find(values: np.ndarray, among: np.ndarray, order: np.ndarray | None = None) -> np.ndarray:
    """The place of each value in ``among``, which ``order`` sorts, or -1."""
    if not len(among):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(among, values, sorter=order), len(among) - 1)
    at = at if order is None else order[at]
    return np.where(among[at] == values, at, -1)


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    scored = score_documents(read_documents(spark, folder))
    return scored.withColumn("mean_log_likelihood", F.try_divide("log_likelihood", "n_words"))
