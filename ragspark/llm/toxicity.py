"""Toxic texts scored by a classifier that learns from confirmed examples and unlabelled text.

The model is linear in the words and word beginnings that a text holds. It is
trained by non-negative positive-unlabelled learning (Kiryo et al., 2017): the
toxic share of all texts, known or estimated, corrects the risk of calling
unlabelled texts clean, which is kept from falling below zero.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragspark.llm.tables import written
from ragspark.llm.words import small_batches, text_bytes
from ragspark.session import share_package

SPACE = 1 << 20  # hashed words and beginnings
BEGINNINGS = (4, 5, 6, 7)  # letters
EXAMPLES = 6000  # confirmed toxic texts used at most; twice as many unlabelled ones
CERTAIN = 4.5  # standard errors from which a feature counts
MEMO = 300_000
MARKS = " .,;:!?*#%&$\"'()[]<>-_"


def word_features(word: bytes) -> tuple[int, ...]:
    """Hashes of a word and its beginnings, without case and marks around it."""
    text = word.decode().lower().strip(MARKS)
    parts = {text, *(text[:n] + "-" for n in BEGINNINGS if len(text) >= n)} if text else ()
    return tuple(sorted({zlib.crc32(p.encode()) % SPACE for p in parts}))


@dataclass
class Model:
    """Features in ascending order, their weights, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def __post_init__(self):
        self.weight_of = dict(zip(self.features.tolist(), self.weights.tolist()))
        self.known: dict[bytes, tuple] = {}

    def _kept(self, word: bytes) -> tuple:
        if len(self.known) > MEMO:
            self.known = {}
        kept = self.known[word] = tuple(f for f in word_features(word) if f in self.weight_of)
        return kept

    def score(self, text: bytes) -> float:
        """Chance between 0 and 1 that the text is toxic; an empty text has the bias alone."""
        held: set[int] = set()
        for word in set(text.split()):
            kept = self.known.get(word)
            held.update(self._kept(word) if kept is None else kept)
        return float(1 / (1 + np.exp(-np.clip(self.bias + sum(self.weight_of[f] for f in sorted(held)), -30, 30))))


def fit(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 400, rate: float = 0.05,
        shrink: float = 0.2) -> Model:
    """Minimise the non-negative positive-unlabelled logistic risk with Adam over texts given as sorted features.

    ``shrink`` holds weights near zero as strongly as that many toxic texts would, so it
    matters most where few are known. Steps get smaller, so that the weights settle.
    """
    n, m = len(positive), len(unlabelled)
    in_p, in_u = np.zeros(SPACE), np.zeros(SPACE)
    for counts, sets in ((in_p, positive), (in_u, unlabelled)):
        for x in sets:
            counts[x] += 1
    # How many standard errors a feature's share of toxic texts lies from its share of all texts.
    pooled = (in_p + in_u + 1) / (n + m + 2)
    apart = np.abs(in_p / max(n, 1) - in_u / max(m, 1)) / np.sqrt(pooled * (1 - pooled) * (1 / max(n, 1) + 1 / max(m, 1)))
    features = np.flatnonzero(apart >= CERTAIN)
    place = np.full(SPACE, -1)
    place[features] = np.arange(len(features))
    texts = [at[at >= 0] for at in (place[x] for x in positive + unlabelled)]
    at = np.concatenate([np.zeros(0, np.int64), *texts])
    row = np.repeat(np.arange(n + m), [len(x) for x in texts])
    w = np.zeros(len(features) + 1)
    w[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1 if n and m else 1):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(row, w[at], n + m) + w[-1], -30, 30)))
        # Risk of calling texts clean: that of unlabelled ones less the toxic ones' share of it.
        clean = -np.log1p(-np.minimum(p, 1 - 1e-12))
        rest = clean[n:].mean() - prior * clean[:n].mean()
        slope = np.concatenate([-prior * p[:n] / n, p[n:] / m])
        slope = np.concatenate([-prior * (1 - p[:n]) / n, np.zeros(m)]) + slope if rest >= 0 else -slope
        g = np.append(np.bincount(at, slope[row], len(features)) + shrink / n * w[:-1], slope.sum())
        mean, square = 0.9 * mean + 0.1 * g, 0.999 * square + 0.001 * g * g
        w -= rate * (1 - (step - 1) / steps) * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return Model(features, w[:-1], float(w[-1]))


def train(docs: DataFrame, labels: DataFrame, prior: float | None = None) -> Model:
    """Train from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic); give both without rows held out.

    At most EXAMPLES confirmed toxic texts and twice as many of all texts are used,
    picked by a hash of their doc_id. ``prior`` is the toxic share of all texts; by
    default that of the labelled ones. Without toxic examples every text gets the prior.
    """
    share_package(docs.sparkSession)
    labels = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic")
    toxic, labelled = labels.agg(F.count_if(F.col("toxic") == 1), F.count("*")).first()
    prior = min(0.9, max(0.001, toxic / labelled if labelled else 0.001)) if prior is None else prior
    order = F.xxhash64("doc_id", F.lit("toxicity"))
    ids = docs.select("doc_id").where("doc_id is not null")
    picked = labels.where("toxic = 1").select("doc_id").orderBy(order).limit(EXAMPLES).withColumn("toxic", F.lit(True)).unionAll(
        ids.orderBy(order, "doc_id").limit(2 * EXAMPLES).withColumn("toxic", F.lit(False)))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, size=1 << 20):
            sets = [{f for w in set((t or "").encode().split()) for f in word_features(w)} for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([np.array(sorted(s), "<u4").tobytes() for s in sets], pa.binary())],
                                             names=["toxic", "features"])

    # A fixed number of ids picks the examples, so it is broadcast; only examples reach the driver.
    examples = docs.select("doc_id", "text").join(F.broadcast(written(picked, "toxicity-examples")), "doc_id")
    sets: dict[bool, dict[bytes, np.ndarray]] = {True: {}, False: {}}
    found = written(examples.select("toxic", "text").mapInArrow(features, "toxic boolean, features binary"), "toxicity-features")
    for r in found.toLocalIterator():
        held = bytes(r.features)
        sets[r.toxic][held] = np.frombuffer(held, "<u4")  # copies count once
    return fit(list(sets[True].values()), list(sets[False].values()), prior)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` (doc_id, text) with the score of each whole text: doc_id, score. Null counts as empty; rows stay as they are."""
    share_package(docs.sparkSession)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            data, offsets = text_bytes(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(
                [model.score(data[a:b].tobytes()) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())], pa.float64())], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scores, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: Model, threshold: float) -> DataFrame:
    """The rows of ``docs`` (text) whose score is below ``threshold``, with all their columns."""
    share_package(docs.sparkSession)
    at = docs.columns.index("text")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, at):
            data, offsets = text_bytes(batch.column(at))
            yield batch.filter(pa.array([model.score(data[a:b].tobytes()) < threshold for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())], pa.bool_()))

    return docs.mapInArrow(kept, docs.schema)
