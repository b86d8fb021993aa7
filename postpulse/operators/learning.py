"""Learn word weights from scored texts: regularised least squares over tables.

For rows with a set of words and a score ``y``, an intercept ``c`` and a weight
``w`` per word minimise ``mean((c + sum of w - y)^2) + penalty * sum(w^2)``. Taking
means out leaves a system for the weights alone, ``A w = b``, with

    A p = X'X p / n - m (m . p) + penalty * p        (m: share of rows with each word)

It is solved by conjugate gradients, for all scores side by side. The vectors are
columns of a table of words, and ``X'X p`` is two aggregations over the (row, word)
table: add up ``p`` over each row's words, then add up these sums over each word's
rows. The driver only gets sums, and the values of the ``FREQUENT`` most frequent
words: how these occur together is counted exactly and solved directly in every
step (the preconditioner), since they tie most of the system together.

``A`` is at least ``penalty`` in every direction, so the distance to the solution
is at most the residual's length divided by ``penalty``. The steps end when that is
below ``ERROR``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.session import stored

PENALTY = 0.001
ERROR = 1e-4
FREQUENT = 1000


def _together(rows: DataFrame, n_frequent: int) -> np.ndarray:
    """In how many rows each two of the frequent words (numbered in ``frequent``) occur together."""
    pairs = rows.select(F.explode("frequent").alias("i"), "frequent").select("i", F.explode("frequent").alias("j")).where("i <= j")
    found = pairs.groupBy("i", "j").agg(F.count("*").alias("n")).toPandas()
    counts = np.zeros((n_frequent, n_frequent))
    counts[found["i"], found["j"]] = counts[found["j"], found["i"]] = found["n"]
    return counts


def learn_weights(rows: DataFrame, scores: Sequence[str], penalty: float = PENALTY, error: float = ERROR, frequent: int = FREQUENT) -> DataFrame:
    """``word`` and, for each of ``scores``, ``<score>_weight``; the word ``''`` holds the intercepts.

    ``rows`` have ``words`` (an array without repeats or nulls, perhaps empty) and
    finite scores; repeated rows count each time. Every weight is within ``error``
    of the only best one. No rows give no weights.
    """
    targets = range(len(scores))
    rows = stored(rows.select(F.monotonically_increasing_id().alias("row"), "words", *[F.col(s).alias(f"y{k}") for k, s in enumerate(scores)]), "texts")
    n, *means = rows.agg(F.count("*"), *[F.avg(f"y{k}") for k in targets]).first()
    result = f"word string, {', '.join(f'{s}_weight double' for s in scores)}"
    if not n:
        return rows.sparkSession.createDataFrame([], result)

    pairs = stored(rows.select("row", F.explode("words").alias("word"), *[f"y{k}" for k in targets]), "words")
    totals = pairs.groupBy("word").agg(F.count("*").alias("rows"), *[F.sum(f"y{k}").alias(f"y{k}") for k in targets])
    totals = stored(totals, "totals")
    top = totals.orderBy(F.desc("rows"), "word").limit(frequent)
    top = stored(top.select("word", (F.row_number().over(Window.orderBy(F.desc("rows"), "word")) - 1).alias("top")), "frequent")
    start = totals.join(F.broadcast(top), "word", "left").withColumn("m", F.col("rows") / n)
    # Columns of each target k: weights w, residual r, and direction p.
    start = start.select("word", "top", "m", (F.col("m") * (1 - F.col("m")) + penalty).alias("d"), *[c for k in targets for c in (F.lit(0.0).alias(f"w{k}"), (F.col(f"y{k}") / n - F.col("m") * means[k]).alias(f"r{k}"))])
    state = stored(start, "state")

    numbered = pairs.join(F.broadcast(top), "word").groupBy("row").agg(F.collect_list("top").alias("frequent"))
    known = state.where("top IS NOT NULL").orderBy("top").select("m", *[f"r{k}" for k in targets]).toPandas()
    share = known["m"].to_numpy()
    inverse = np.linalg.inv(_together(numbered, len(share)) / n - np.outer(share, share) + penalty * np.eye(len(share)))
    residual = {k: known[f"r{k}"].to_numpy() for k in targets}

    def solved(k: int) -> Column:
        """The preconditioned residual of one word."""
        values = F.expr(f"array({', '.join(f'{float(v)!r}D' for v in inverse @ residual[k])})")
        return F.when(F.col("top").isNull(), F.col(f"r{k}") / F.col("d")).otherwise(F.get(values, F.col("top")))

    def rest(*products: tuple[str, str]) -> list[Column]:
        """Sums over the words that aren't frequent."""
        return [F.coalesce(F.sum(F.when(F.col("top").isNull(), F.expr(f"{a} * {b}"))), F.lit(0.0)) for a, b in products]

    first = state.agg(*[c for k in targets for c in rest((f"r{k}", f"r{k} / d"), (f"r{k}", f"r{k}"))]).first()
    power = [first[2 * k] + residual[k] @ inverse @ residual[k] for k in targets]
    length = [first[2 * k + 1] + residual[k] @ residual[k] for k in targets]
    state = state.select("*", *[solved(k).alias(f"p{k}") for k in targets])
    while max(length) > (error * penalty) ** 2:
        sums = pairs.select("row", "word").join(state.select("word", *[f"p{k}" for k in targets]), "word").groupBy("row").agg(*[F.sum(f"p{k}").alias(f"s{k}") for k in targets])
        back = pairs.select("row", "word").join(sums, "row").groupBy("word").agg(*[(F.sum(f"s{k}") / n).alias(f"s{k}") for k in targets])
        level = state.agg(*[F.sum(F.col("m") * F.col(f"p{k}")) for k in targets]).first()
        applied = [(F.col(f"s{k}") - F.col("m") * level[k] + penalty * F.col(f"p{k}")).alias(f"q{k}") for k in targets]
        state = stored(state.join(back, "word").select(*state.columns, *applied), "state")

        known = state.where("top IS NOT NULL").orderBy("top").select(*[f"q{k}" for k in targets]).toPandas()
        found = state.agg(*[c for k in targets for c in (F.sum(F.col(f"p{k}") * F.col(f"q{k}")), *rest((f"r{k}", f"q{k} / d"), (f"q{k}", f"q{k} / d"), (f"r{k}", f"r{k} / d"), (f"r{k}", f"q{k}"), (f"q{k}", f"q{k}"), (f"r{k}", f"r{k}")))]).first()
        columns = ["word", "top", "m", "d"]
        later = []
        for k in targets:
            along, rq_d, qq_d, rr_d, rq, qq, rr = found[7 * k : 7 * k + 7]
            step = power[k] / along if along else 0.0
            residual[k] = residual[k] - step * known[f"q{k}"].to_numpy()
            now = max(0.0, rr_d - 2 * step * rq_d + step**2 * qq_d) + residual[k] @ inverse @ residual[k]
            length[k] = max(0.0, rr - 2 * step * rq + step**2 * qq) + residual[k] @ residual[k]
            columns += [(F.col(f"w{k}") + step * F.col(f"p{k}")).alias(f"w{k}"), (F.col(f"r{k}") - step * F.col(f"q{k}")).alias(f"r{k}"), f"p{k}"]
            later.append((solved(k) + (now / power[k] if power[k] else 0.0) * F.col(f"p{k}")).alias(f"p{k}"))
            power[k] = now
        state = state.select(*columns)
        state = state.select(*[c for c in state.columns if not c.startswith("p")], *later)

    intercepts = state.agg(*[(F.lit(means[k]) - F.coalesce(F.sum(F.col("m") * F.col(f"w{k}")), F.lit(0.0))).alias(f"w{k}") for k in targets]).select(F.lit("").alias("word"), *[f"w{k}" for k in targets])
    weights = state.select("word", *[f"w{k}" for k in targets]).union(intercepts)
    return weights.select("word", *[F.col(f"w{k}").alias(f"{s}_weight") for k, s in enumerate(scores)])
