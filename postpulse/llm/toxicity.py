"""Severity of toxic language by cumulative-link ordinal regression.

A text's features are which words it has, and which word starts recur in it,
hashed into ``BUCKETS`` places. Starts catch compounds and inflected forms, each
of which is rare. Any start turns up by chance in a long text, so it counts only
where it is dense. One set of weights and ordered thresholds give the chance of
each grade or worse:
``P(grade >= k) = logistic(weights . words - threshold k)``. The result is the
expected grade, the sum of these chances.

Labels may be grades, or just yes or no. For the latter, toxic texts are graded
by how often they use the words that set toxic texts apart: once is mild,
``SEVERE`` times or more is severe. Toxic texts without any such word are mild.

The model learns from at most ``MOST_LABELLED`` labelled documents. Null and
empty texts have no words and get the grade of such a text. With labels of one
kind only, all texts get that grade.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.words import ALPHANUMERIC, hash_words, mix, text_blocks

BUCKETS = 1 << 22
MOST_LABELLED = 20_000
SEVERE = 4
#: Labelled texts that a word must occur in to count as a feature.
LEAST_TEXTS = 5
#: Characters of a word start.
START = 5
#: A start recurs if a text has it twice or more, and once in so many words.
DENSE = 200


def word_places(texts: pa.Array) -> list[np.ndarray]:
    """For each word of each text, its place and that of its start; the word's own again if the start doesn't recur."""
    words, starts = hash_words(texts, ALPHANUMERIC), hash_words(texts, ALPHANUMERIC, START)
    # Scrambled again, so that a start is not taken for the word of the same letters.
    pairs = np.stack([words.hashes, mix(starts.hashes + np.uint64(1))], axis=1) % np.uint64(BUCKETS)
    found = [pairs[a:b].astype(np.int32) for a, b in zip(words.firsts, words.firsts[1:])]
    for text in found:
        _, own, counts = np.unique(text[:, 1], return_inverse=True, return_counts=True)
        text[:, 1] = np.where(counts[own] >= max(2, len(text) / DENSE), text[:, 1], text[:, 0])
    return found


class Ordinal(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray

    def chances(self, texts: list[np.ndarray]) -> np.ndarray:
        """For each text, the chance of each grade from 1 up, or worse."""
        sums = np.array([self.weights[np.unique(t)].sum() for t in texts])
        return 1 / (1 + np.exp(np.clip(self.thresholds - sums[:, None], -30, 30)))


def telling_words(texts: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Whether each place speaks for toxicity.

    Most texts with such a place are toxic, and so many more than expected that
    chance would hardly bring up one like it among all places looked at. This holds
    for any share of toxic texts and for small languages, and the plain words of a
    language with more toxic texts than others don't pass.
    """
    counts = np.zeros((2, BUCKETS))
    for text, kind in zip(texts, toxic):
        counts[int(kind), np.unique(text)] += 1
    places = np.flatnonzero(counts[1] >= LEAST_TEXTS)
    found, expected = counts[1, places], counts[:, places].sum(0) * (toxic.mean() if len(toxic) else 0)
    # Chernoff's bound on the chance of so many, as a negative logarithm.
    evidence = found * np.log(found / expected) - (found - expected)
    telling = np.zeros(BUCKETS, bool)
    telling[places] = (found > counts[0, places]) & (evidence >= np.log(20 * max(1, len(places))))
    return telling


def severity(texts: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Grades 0 to 3 from yes-or-no labels."""
    telling = telling_words(texts, toxic)
    uses = np.array([int(telling[t].any(axis=1).sum()) for t in texts])
    return np.where(toxic, 1 + (uses > 1) + (uses >= SEVERE), 0)


def fit(texts: list[np.ndarray], grades: np.ndarray) -> Ordinal:
    """The weights of the words that speak for toxicity, and the thresholds."""
    return descend(texts, grades, telling_words(texts, grades > 0))


def descend(texts: list[np.ndarray], grades: np.ndarray, allowed: np.ndarray, sparsity: float = 3e-5, rounds: int = 600, rate: float = 0.1) -> Ordinal:
    """Proximal gradient steps (Adam's pace) on the ordinal likelihood; ``sparsity`` sends idle weights to zero."""
    top = int(grades.max()) if len(grades) else 0
    if len(set(grades.tolist())) < 2:
        return Ordinal(np.zeros(BUCKETS), np.full(top, -30.0))
    kinds = [np.unique(t) for t in texts]
    flat, rows = np.concatenate(kinds), np.repeat(np.arange(len(kinds)), [len(k) for k in kinds])
    rows, flat = rows[allowed[flat]], flat[allowed[flat]]
    places, flat = np.unique(flat, return_inverse=True)
    worse = grades[:, None] >= np.arange(1, top + 1)
    shares = np.clip(worse.mean(0), 1e-4, 1 - 1e-4)
    first = np.log((1 - shares) / shares)
    # Thresholds as a start and positive gaps, so that they stay in order.
    values = np.concatenate([np.zeros(len(places)), first[:1], np.log(np.maximum(np.diff(first), 1e-2))])
    slope, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, rounds + 1):
        weights, ends = values[: len(places)], values[len(places) :]
        thresholds = ends[0] + np.concatenate([[0], np.cumsum(np.exp(ends[1:]))])
        sums = np.bincount(rows, weights[flat], len(kinds))
        reached = 1 / (1 + np.exp(np.clip(np.concatenate([np.full((len(sums), 1), -30.0), thresholds - sums[:, None], np.full((len(sums), 1), 30.0)], axis=1), -30, 30)))
        own = np.arange(len(sums))
        upper, lower = reached[own, grades], reached[own, grades + 1]
        chance = np.maximum(upper - lower, 1e-9)
        up, low = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        on_sum = (low - up) / len(sums)
        on_thresholds = np.array([up[grades == k].sum() - low[grades == k - 1].sum() for k in range(1, top + 1)]) / len(sums)
        tails = np.cumsum(on_thresholds[::-1])[::-1]
        gradient = np.concatenate([np.bincount(flat, on_sum[rows], len(places)), tails[:1], tails[1:] * np.exp(ends[1:])])
        slope, square = 0.9 * slope + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        pace = rate * (1 - step / (rounds + 1)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-6)
        values = values - pace * slope / (1 - 0.9**step)
        weights = values[: len(places)]
        values[: len(places)] = np.sign(weights) * np.maximum(np.abs(weights) - pace[: len(places)] * sparsity, 0)
    full = np.zeros(BUCKETS)
    full[places] = values[: len(places)]
    return Ordinal(full, values[len(places)] + np.concatenate([[0], np.cumsum(np.exp(values[len(places) + 1 :]))]))


def one_of_each(texts: list[np.ndarray]) -> list[int]:
    """One of each group of near copies, whose shared rare words would look telling.

    Copies have equal minima of two hashes of their word pairs; single words are too often shared by texts that differ.
    """
    seen = {}
    for i, text in enumerate(texts):
        words = text[:, 0].astype(np.uint32)
        words = words[:-1] * np.uint32(0xC2B2AE35) + words[1:] if len(words) > 1 else words
        seen.setdefault(tuple(int((words * np.uint32(odd)).min()) for odd in (0x9E3779B1, 0x85EBCA6B)) if len(text) else i, i)
    return list(seen.values())


def learn_severity(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", learn_from: Column | None = None, most_labelled: int = MOST_LABELLED) -> Ordinal:
    """The model from labelled documents; a label over 1 means that all labels are grades."""
    known = labels if learn_from is None else labels.where(learn_from)
    known = known.select(F.col(f"`{key}`").alias("key"), F.col(f"`{label}`").cast("int").alias("label")).where("key IS NOT NULL AND label >= 0")
    known = known.orderBy(F.xxhash64("key"), "key", "label").limit(most_labelled)

    def described(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            words = [t.tobytes() for t in word_places(block.column("text"))]
            yield pa.RecordBatch.from_arrays([block.column("label"), pa.array(words, pa.binary())], ["label", "words"])

    texts = documents.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))
    rows = sorted(texts.join(F.broadcast(known), "key").select("label", "text").mapInArrow(described, "label int, words binary").collect())
    words = [np.frombuffer(r["words"], np.int32).reshape(-1, 2) for r in rows]
    own = one_of_each(words)
    words, grades = [words[i] for i in own], np.array([rows[i]["label"] for i in own], np.int64)
    grades = grades if len(grades) and grades.max() > 1 else severity(words, grades > 0)
    return fit(words, grades)


def score_severity(documents: DataFrame, model: Ordinal, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row ``key``, the expected ``severity``, the likeliest ``grade`` and the chance ``toxic`` of any grade over 0."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            chances = shared.value.chances(word_places(block.column("text")))
            edges = np.concatenate([np.ones((len(chances), 1)), chances, np.zeros((len(chances), 1))], axis=1)
            grade = np.argmax(edges[:, :-1] - edges[:, 1:], axis=1)
            toxic = edges[:, 1]
            yield pa.RecordBatch.from_arrays([block.column("key"), *map(pa.array, (chances.sum(1), grade.astype(np.int32), toxic))], ["key", "severity", "grade", "toxic"])

    source = documents.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))
    schema = f"key {source.schema['key'].dataType.simpleString()}, severity double, grade int, toxic double"
    return source.mapInArrow(scored, schema).withColumnRenamed("key", key)
