"""A quality classifier on random-indexing word vectors.

1. Random indexing: every word (or run of punctuation) has a fixed sparse index
   vector; a word's vector is the sum of the index vectors of its neighbours
   over the whole corpus. Words share ``BUCKETS`` hashed rows, so the table of
   vectors has the same few megabytes at any size of the corpus.
2. A document is the mean and the spread of its words' vectors, and the mean
   step from each word's vector to the next, which repetition makes short.
3. A two-layer network learns the labels from at most ``MOST_LABELLED``
   labelled documents, and one temperature makes its outputs probabilities.

Null or empty text has zeros for all of these and gets the score of such a
document. Without labels of both kinds every score is the share of good ones
among those there are, or 0.5.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.words import ALPHANUMERIC, NOT_SPACE, hash_words, text_blocks
from postpulse.session import stored

BUCKETS, DIMENSIONS, MARKS, REACH = 1 << 14, 32, 2, 2
SLICES, FAN_IN = 16, 64
HIDDEN = 32
#: Labelled documents that the network learns from at most; with more, those with the least hash of the key.
MOST_LABELLED = 20_000

_random = np.random.default_rng(3)
_PLACES = _random.integers(0, DIMENSIONS, (BUCKETS, MARKS))
_SIGNS = _random.choice([-1.0, 1.0], (BUCKETS, MARKS))


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of words and punctuation runs in order, and where each text's start."""
    words, marks = hash_words(texts, ALPHANUMERIC), hash_words(texts, NOT_SPACE & ~ALPHANUMERIC)
    order = np.argsort(np.concatenate([words.starts, marks.starts]), kind="stable")
    return (np.concatenate([words.hashes, marks.hashes])[order] % np.uint64(BUCKETS)).astype(np.int64), words.firsts + marks.firsts


def _neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """This task's sums of neighbours' index vectors, in slices."""
    sums = np.zeros(BUCKETS * DIMENSIONS)
    for block in text_blocks(batches):
        tokens, firsts = _tokens(block.column("text"))
        text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
        for step in range(1, REACH + 1):
            same = text[step:] == text[:-step]
            left, right = tokens[:-step][same], tokens[step:][same]
            for k in range(MARKS):
                for word, other in ((left, right), (right, left)):
                    sums += np.bincount(word * DIMENSIONS + _PLACES[other, k], _SIGNS[other, k], len(sums))
    part = TaskContext.get().partitionId()
    slices = [s.astype(np.float32).tobytes() for s in np.split(sums, SLICES)]
    yield pa.RecordBatch.from_arrays([pa.array([part] * SLICES, pa.int64()), pa.array(range(SLICES), pa.int32()), pa.array(slices, pa.binary())], ["part", "slice", "sums"])


def word_vectors(documents: DataFrame, text: str = "text") -> np.ndarray:
    """The vector of each bucket over all documents, scaled to length one."""
    schema = "part long, slice int, sums binary"
    sums = stored(documents.select(F.col(f"`{text}`").cast("string").alias("text")).mapInArrow(_neighbours, schema), "vectors")

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, np.float32).astype(np.float64) for x in table.column("sums").to_pylist())
        first = table.slice(0, 1)
        return pa.table([first.column("part"), first.column("slice"), pa.array([total.astype(np.float32).tobytes()], pa.binary())], ["part", "slice", "sums"])

    parts = (sums.agg(F.max("part")).first()[0] or 0) + 1
    while parts > 1:  # FAN_IN tables at a time, so that no task holds more
        sums = sums.withColumn("part", F.floor(F.col("part") / FAN_IN)).groupBy("part", "slice").applyInArrow(add, schema)
        parts = -(-parts // FAN_IN)
    rows = sorted((r["slice"], bytes(r["sums"])) for r in sums.collect())
    vectors = np.frombuffer(b"".join(s for _, s in rows), np.float32).reshape(-1, DIMENSIONS) if rows else np.zeros((BUCKETS, DIMENSIONS), np.float32)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def features(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean, spread and mean step of each text's word vectors."""
    tokens, firsts = _tokens(texts)
    found, full = np.zeros((len(texts), 3 * DIMENSIONS), np.float32), np.flatnonzero(np.diff(firsts))
    if len(full):
        own, n = vectors[tokens], np.diff(firsts)[full, None]
        mean = np.add.reduceat(own, firsts[full]) / n
        found[full, :DIMENSIONS] = mean
        found[full, DIMENSIONS : 2 * DIMENSIONS] = np.sqrt(np.maximum(np.add.reduceat(own * own, firsts[full]) / n - mean**2, 0))
        steps = np.abs(np.diff(own, axis=0, append=own[-1:]))
        steps[firsts[full + 1] - 1] = 0
        found[full, 2 * DIMENSIONS :] = np.add.reduceat(steps, firsts[full]) / n
    return found


class Network(NamedTuple):
    """Two layers on scaled features; ``temperature`` divides the output before it becomes a probability."""

    mean: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, ...]
    temperature: float
    prior: float | None = None

    def logits(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.maximum((x - self.mean) / self.scale @ a + b, 0) @ c + d

    def scores(self, x: np.ndarray) -> np.ndarray:
        if self.prior is not None:
            return np.full(len(x), self.prior)
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 40, batch: int = 64, rate: float = 3e-3, decay: float = 1e-4, seed: int = 5) -> Network:
    """Learn ``y`` (0 or 1) by Adam on four fifths of the rows; the rest sets the temperature."""
    mean, scale = (x.mean(0), x.std(0) + 1e-3) if len(x) else (0.0, 1.0)
    if len(set(y.tolist())) < 2:
        return Network(mean, scale, (), 1.0, float(y.mean()) if len(y) else 0.5)
    random = np.random.default_rng(seed)
    order = random.permutation(len(x))
    held, own = order[: len(x) // 5], order[len(x) // 5 :]
    weights = [random.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), random.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(())]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    scaled = (x - mean) / scale
    for at in range(rounds):
        random.shuffle(own)
        for k in range(0, len(own), batch):
            some = own[k : k + batch]
            a, b, c, d = weights
            hidden = np.maximum(scaled[some] @ a + b, 0)
            error = (1 / (1 + np.exp(-np.clip(hidden @ c + d, -30, 30))) - y[some]) / len(some)
            back = np.outer(error, c) * (hidden > 0)
            slopes = [scaled[some].T @ back + decay * a, back.sum(0), hidden.T @ error + decay * c, error.sum()]
            step += 1
            for i, slope in enumerate(slopes):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope**2
                pace = rate * (1 - at / rounds) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
                weights[i] = weights[i] - pace * first[i] / (np.sqrt(second[i]) + 1e-8)
    network = Network(mean, scale, tuple(weights), 1.0)
    logits, truth = (network.logits(x[held]), y[held]) if len(held) else (np.zeros(1), np.zeros(1))
    loss = lambda t: np.logaddexp(0, np.where(truth > 0, -logits, logits) / t).mean()
    return network._replace(temperature=float(min(np.geomspace(0.25, 16, 49), key=loss)))


class QualityModel(NamedTuple):
    vectors: np.ndarray
    network: Network


def learn_quality(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", learn_from: Column | None = None, most_labelled: int = MOST_LABELLED) -> QualityModel:
    """Word vectors from all documents, and a network from the labelled ones.

    ``learn_from`` is a condition on ``key`` that says whose labels may be
    learned. Null labels teach nothing; repeated ones count repeatedly.
    """
    vectors = word_vectors(documents, text).astype(np.float32)
    known = labels if learn_from is None else labels.where(learn_from)
    known = known.select(F.col(f"`{key}`").alias("key"), F.col(f"`{label}`").cast("double").alias("label")).where("key IS NOT NULL AND label IS NOT NULL")
    known = known.orderBy(F.xxhash64("key"), "key", "label").limit(most_labelled)
    shared = documents.sparkSession.sparkContext.broadcast(vectors)

    def described(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, limit=1 << 19):
            rows = [x.tobytes() for x in features(block.column("text"), shared.value)]
            yield pa.RecordBatch.from_arrays([block.column("label"), pa.array(rows, pa.binary())], ["label", "features"])

    texts = documents.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))
    rows = texts.join(F.broadcast(known), "key").select("label", "text").mapInArrow(described, "label double, features binary").collect()
    rows.sort()
    x = np.frombuffer(b"".join(r["features"] for r in rows), np.float32).reshape(-1, 3 * DIMENSIONS).astype(np.float64)
    return QualityModel(vectors, fit(x, np.array([r["label"] for r in rows])))


def score_quality(documents: DataFrame, model: QualityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` (0 to 1, higher is better) for each row."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, limit=1 << 19):
            scores = shared.value.network.scores(features(block.column("text"), shared.value.vectors))
            yield pa.RecordBatch.from_arrays([block.column("key"), pa.array(scores, pa.float64())], ["key", "score"])

    source = documents.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))
    return source.mapInArrow(scored, f"key {source.schema['key'].dataType.simpleString()}, score double").withColumnRenamed("key", key)
