"""Merging, erasing and filling gaps in a versioned store, and learning weights from it."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from postpulse.functions.codec import parse_created_at
from postpulse.functions.text import clean_text
from postpulse.operators import learning
from postpulse.schemas import STORE


def bag(rows):
    return Counter(map(repr, map(tuple, rows.collect())))


def posts(spark, rows):
    """Store rows of (id, author_id, timestamp); the rest is null."""
    table = spark.createDataFrame(rows, "id string, author_id string, timestamp double")
    return table.select(*[F.col(f.name) if f.name in table.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in STORE.fields])


def exact_weights(rows, penalty):
    words = sorted({w for r in rows for w in r[0]})
    x = np.array([[float(w in r[0]) for w in words] + [1.0] for r in rows])
    y = np.array([r[1:] for r in rows], float)
    ridge = np.diag([penalty] * len(words) + [0.0])
    return dict(zip([*words, ""], np.linalg.solve(x.T @ x / len(x) + ridge, x.T @ y / len(x))))


@pytest.mark.parametrize("frequent", [1, 8, 1000])
def test_learned_weights_are_the_best_ones(spark, frequent):
    random = np.random.default_rng(2)
    weights = random.normal(size=(60, 2))
    rows = [([], 0.1, 0.2)] * 3
    for _ in range(300):  # some words are frequent, some always come together
        own = {int(w) for w in random.zipf(1.4, 8) if w < 60}
        own |= {w + 1 for w in own if w in (3, 20)}
        rows.append(([f"w{w}" for w in own], *(sum(weights[w] for w in own) + random.normal(size=2) if own else (0.0, 0.5))))
    table = spark.createDataFrame([(w, float(a), float(b)) for w, a, b in rows], "words array<string>, a double, b double")
    got = {r.word: (r.a_weight, r.b_weight) for r in learning.learn_weights(table, ["a", "b"], frequent=frequent).collect()}
    want = exact_weights(rows, learning.PENALTY)
    assert got.keys() == want.keys()
    assert max(np.abs(np.array(got[w]) - want[w]).max() for w in want) < 0.001


def test_weights_of_no_rows_and_of_no_words(spark):
    none = spark.createDataFrame([], "words array<string>, a double")
    assert learning.learn_weights(none, ["a"]).count() == 0
    assert [tuple(r) for r in learning.learn_weights(spark.createDataFrame([([], 0.5)], none.schema), ["a"]).collect()] == [("", 0.5)]
