"""The highest inner products of query vectors with all others, exactly, by distances to pivots.

Components become whole numbers, ``floor(scale * x)``, so that scores are exact
and ties are real. Each vector is keyed by its nearest pivot and its distance to
it; the distances around a pivot are cut into rings. For a vector ``x`` in a ring
around ``p``, the triangle inequality gives ``|q - x| >= |d(q, p) - d(x, p)|``, and

    q . x = (|q|^2 + |x|^2 - |q - x|^2) / 2

turns that into the highest product the ring can hold. A query first visits its
most promising rings, as many as are needed to find ``k`` vectors, and then only
the others that may still hold a product as high as the least of these.

Pivots and ring borders come from a sample of ``SAMPLE`` vectors; every vector is
indexed. There are at most ``MOST_RINGS`` rings, so their summary is small at any
size. A ring of more than ``BLOCK`` vectors (one vector may be very common) is
kept in several places.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.meetings import meet
from postpulse.session import stored

SCALE = 1024
SAMPLE = 8192
RING_ROWS = 2048
MOST_RINGS = 4096
BLOCK = 65536
#: Places that one ring may have.
PLACES = 1 << 32


def _rows(vectors: list[bytes]) -> np.ndarray:
    """Vectors as rows; shorter ones are followed by zeros."""
    width = max(map(len, vectors), default=0)
    return np.frombuffer(b"".join(v.ljust(width, b"\0") for v in vectors), np.float64).reshape(len(vectors), width // 8)


def _fit(x: np.ndarray, width: int) -> np.ndarray:
    """``x`` with ``width`` columns, without the last ones or followed by zeros."""
    return x[:, :width] if x.shape[1] >= width else np.pad(x, ((0, 0), (0, width - x.shape[1])))


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products of the rows of ``a`` and ``b``, which hold whole numbers, exactly; beyond 64 bits, the nearest such number."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    most = float(np.linalg.norm(a, axis=1).max(initial=0)) * float(np.linalg.norm(b, axis=1).max(initial=0))
    if most < 2**24:  # no sum on the way can lose a digit
        return (a.astype(np.float32) @ b.astype(np.float32).T).astype(np.int64)
    if most < 2**53:
        return (a @ b.T).astype(np.int64)
    whole = lambda x: np.array([[int(v) for v in row] for row in x], object).reshape(x.shape)
    return np.clip(whole(a) @ whole(b).T, -(2**63), 2**63 - 1).astype(np.int64)


def distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    width = max(x.shape[1], pivots.shape[1])
    x, pivots = _fit(x, width), _fit(pivots, width)
    return np.sqrt(np.maximum(0, (x**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * x @ pivots.T))


def whole_numbers(vectors: DataFrame, key: str, vector: str, scale: float) -> DataFrame:
    """``key`` and ``values`` (whole numbers as doubles, end to end) of every vector that is finite throughout."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import BinaryType, StructField, StructType

    source = vectors.select(F.col(f"`{key}`").alias("key"), F.col(f"`{vector}`").cast("array<double>").alias("v")).where("key IS NOT NULL AND v IS NOT NULL")
    schema = StructType([source.schema["key"], StructField("values", BinaryType())])
    arrow = to_arrow_schema(schema)

    def convert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("v")
            with np.errstate(over="ignore", invalid="ignore"):
                numbers = np.floor(lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
            ends = np.cumsum([0, *lists.value_lengths().to_pylist()])
            bad = np.cumsum(np.r_[0, ~np.isfinite(numbers)])
            keep = bad[ends[1:]] == bad[ends[:-1]]
            values = [numbers[a:b].tobytes() for a, b, k in zip(ends, ends[1:], keep) if k]
            yield pa.RecordBatch.from_arrays([batch.column("key").filter(pa.array(keep)), pa.array(values, pa.binary())], schema=arrow)

    return source.mapInArrow(convert, schema)


class Rings:
    """Pivots, and the borders of the rings around each."""

    def __init__(self, sample: np.ndarray, n: int):
        wanted = int(np.clip(n // RING_ROWS, 1, MOST_RINGS))
        pivots = int(np.ceil(wanted**0.5))
        self.pivots = sample[:: max(1, len(sample) // pivots)][:pivots]
        for _ in range(5):
            nearest = distances(sample, self.pivots).argmin(1)
            self.pivots = np.array([sample[nearest == p].mean(0) if (nearest == p).any() else own for p, own in enumerate(self.pivots)])
        near = distances(sample, self.pivots)
        nearest, self.rings = near.argmin(1), max(1, wanted // len(self.pivots))
        shares = np.linspace(0, 1, self.rings + 1)[1:-1]
        self.borders = [np.quantile(own, shares) if len(own := near[nearest == p, p]) else np.zeros(len(shares)) for p in range(len(self.pivots))]

    def place(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ring of each row, and its distance to the pivot."""
        near = distances(x, self.pivots)
        nearest = near.argmin(1)
        distance = near[np.arange(len(x)), nearest]
        ring = np.array([np.searchsorted(self.borders[p], d) for p, d in zip(nearest, distance)], np.int64)
        return nearest * self.rings + ring, distance


def highest_products(vectors: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "embedding", scale: float = SCALE) -> DataFrame:
    """``query``, ``rank`` (from 1), ``key`` and ``score``: for each of ``queries`` the ``k`` vectors with the highest products.

    Rows of ``vectors`` with the query's own key are no candidates. Of equal
    scores the smaller key comes first. Fewer than ``k`` candidates are all
    returned. Vectors that are null or hold a null or a number that isn't finite
    take no part, nor do rows without a key. Vectors of different lengths are
    compared as if the shorter one went on with zeros. A key that repeats in
    ``vectors`` stands for several candidates; one that repeats in ``queries``
    for the first of its vectors in byte order.
    """
    candidates = whole_numbers(vectors, key, vector, scale)
    first_rows = _rows([r["values"] for r in candidates.orderBy(F.xxhash64("key")).limit(SAMPLE).collect()])
    if not len(first_rows):
        first_rows = np.zeros((1, 1))
    rings = Rings(first_rows, candidates.count())
    kind = candidates.schema["key"].dataType.simpleString()

    def placed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _rows(batch.column("values").to_pylist())
            ring, distance = rings.place(x)
            columns = [batch.column("key"), batch.column("values"), pa.array(ring), pa.array(distance), pa.array(np.linalg.norm(x, axis=1))]
            yield pa.RecordBatch.from_arrays(columns, ["key", "values", "ring", "distance", "norm"])

    index = stored(candidates.mapInArrow(placed, f"key {kind}, values binary, ring long, distance double, norm double"), "vectors")
    found = index.groupBy("ring").agg(F.count("*").alias("n"), F.min("distance").alias("near"), F.max("distance").alias("far"), F.max("norm").alias("norm"))
    found = stored(found.withColumn("blocks", F.ceil(F.col("n") / BLOCK)), "rings")
    summary = found.orderBy("ring").toPandas()
    ring, n, near, far, norm, blocks = (summary[c].to_numpy() for c in ("ring", "n", "near", "far", "norm", "blocks"))

    def visits(first: bool):
        """Rows for the places that each query visits first, or afterwards."""

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not len(ring) or not batch.num_rows:
                    continue
                q = _rows(batch.column("values").to_pylist())
                own = np.linalg.norm(q, axis=1)[:, None]
                to_pivot = distances(q, rings.pivots)[:, ring // rings.rings]
                gap = np.maximum(near - to_pivot, to_pivot - far) - 1e-6 * (own + norm + to_pivot)  # less what rounding may add
                highest = (own**2 + norm**2 - np.maximum(0, gap) ** 2) / 2 * (1 + 1e-9) + 1
                order = np.argsort(-highest, axis=1)
                sizes = n[order]
                early = np.empty(highest.shape, bool)
                np.put_along_axis(early, order, np.cumsum(sizes, axis=1) - sizes <= k, axis=1)
                wanted = early if first else ~early & (highest >= batch.column("least").to_numpy()[:, None])
                row, at = np.nonzero(wanted)
                row, at = np.repeat(row, blocks[at]), np.repeat(at, blocks[at])
                block = np.arange(len(at)) - np.searchsorted(at + len(ring) * row, at + len(ring) * row)
                rows = batch.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([pa.array(ring[at] * PLACES + block), rows.column("query"), rows.column("values"), rows.column("least")], ["place", "query", "values", "least"])

        return run

    def load(table: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        table = table.sort_by("key").combine_chunks()
        keys = table.column("key").combine_chunks()
        return keys, keys.to_numpy(zero_copy_only=False), _rows(table.column("values").to_pylist())

    def best(held: tuple[pa.Array, np.ndarray, np.ndarray], batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        names, keys, x = held
        queries, least = batch.column("query").to_numpy(zero_copy_only=False), batch.column("least").to_numpy()
        for low in range(0, len(queries), step := max(1, (1 << 24) // len(keys))):
            scores = products(_rows(batch.column("values").slice(low, step).to_pylist()), x)
            rows, picks, found = [], [], []
            for i, own in enumerate(scores, low):
                others = np.r_[0 : np.searchsorted(keys, queries[i]), np.searchsorted(keys, queries[i], "right") : len(keys)]
                own = own[others]
                kth = np.partition(own, -k)[-k] if len(own) > k else np.iinfo(np.int64).min
                top = np.r_[np.flatnonzero(own > kth), np.flatnonzero(own == kth)][:k]  # keys ascend, so the smaller of equals stay
                top = top[own[top] >= least[i]]
                rows += [i] * len(top)
                picks.append(others[top])
                found.append(own[top])
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column("query").take(pa.array(rows)), names.take(pa.array(np.concatenate(picks))), pa.array(np.concatenate(found))], ["query", "key", "score"])

    ranked = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    held = index.join(F.broadcast(found.select("ring", "blocks")), "ring").select((F.col("ring") * PLACES + F.pmod(F.xxhash64("key", "values"), "blocks")).alias("place"), "key", "values")
    asking = whole_numbers(queries, key, vector, scale).groupBy(F.col("key").alias("query")).agg(F.min("values").alias("values"))
    places, answers = f"place long, query {kind}, values binary, least long", f"query {kind}, key {kind}, score long"
    lowest = F.lit(-(2**63)).cast("long")
    first = asking.withColumn("least", lowest).mapInArrow(visits(True), places)
    first = stored(meet(held, first, load, best, answers).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).drop("rank"), "first")
    least = first.groupBy("query").agg(F.when(F.count("*") == k, F.min("score")).alias("least"))
    rest = asking.join(least, "query", "left").select("query", "values", F.coalesce("least", lowest).alias("least")).mapInArrow(visits(False), places)
    result = first.union(meet(held, rest, load, best, answers)).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
    return result.select("query", "rank", F.col("key").alias(key), "score")
