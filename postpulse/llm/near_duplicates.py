"""Near-duplicate documents by b-bit MinHash, confirmed on their full shingle sets.

1. Each text becomes the set of its 5-word shingles and ``HASHES`` minima. Texts
   with equal sets are one class; everything below works on classes.
2. Bands of several minima bring candidates together, as many in each as the
   threshold allows (``band_rows``). With a threshold of 0.85 about three of a
   million pairs that just reach it share no band; at 0.5 one in seven shares one,
   so that a passage common to many documents hardly fills a bucket.
3. Only the low ``BITS`` bits of each minimum are kept, packed into a signature.
   Equal signature digits, less those that agree by chance, estimate the
   similarity of a candidate pair; pairs well below the threshold go.
4. The others are confirmed on their full sets, which are built only for
   documents that have such a partner.

A band's bucket may hold a large share of all classes. Each bucket therefore
first links its members to one of them, the hub (another one in each band), so
that pairs grow with the members and not with their square. Members in one
component need no further comparison. The members outside their bucket's largest
component are the queries of a search; only while there are so many of them that
it would take over ``COMPARED`` comparisons per member, and as long as that finds
new links, they are held against further hubs first. In the search, blocks of them are held against blocks of all the bucket's members by
signature, so that no link between components is missed, and only pairs that
look similar enough become rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.components import connected_components
from postpulse.llm.words import NOT_SPACE, hash_words, mix, shingles, text_blocks
from postpulse.session import stored

SHINGLE = 5
HASHES = 320
#: Share of the pairs right at the threshold that may have no band in common.
MISSED = 3e-5
BITS = 4
#: Members of a bucket that are compared at a time.
BLOCK = 512
#: Comparisons per member of a bucket that a search may cost; beyond that, further hubs are tried first.
COMPARED = 1000
#: Standard deviations by which an estimate may fall below the threshold.
MARGIN = 4.5

_MULTIPLIERS = np.random.default_rng(11).integers(0, 1 << 31, HASHES, np.uint32) * np.uint32(2) + np.uint32(1)
SKETCH = "key {key}, n_shingles long, class binary, signature binary, bands array<long>"


def _sets(texts: pa.Array) -> list[np.ndarray]:
    return [np.unique(s) for s in shingles(hash_words(texts, NOT_SPACE), SHINGLE)]


def _minima(sets: list[np.ndarray]) -> np.ndarray:
    """The least of each hash function over each set, as 32-bit numbers."""
    values, firsts = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32), np.cumsum([0, *map(len, sets[:-1])])
    found, hashed = np.empty((HASHES, len(sets)), np.uint32), np.empty_like(values)
    for k, multiplier in enumerate(_MULTIPLIERS):
        np.minimum.reduceat(np.multiply(values, multiplier, out=hashed), firsts, out=found[k])
    return found.T


def band_rows(percent: int) -> int:
    """The most minima per band with which hardly a pair at the threshold is missed."""
    return max([r for r in range(1, 33) if (1 - (percent / 100) ** r) ** (HASHES // r) <= MISSED], default=1)


def _sketch(batches: Iterable[pa.RecordBatch], schema: pa.Schema, rows: int) -> Iterator[pa.RecordBatch]:
    n_bands = HASHES // rows
    for block in text_blocks(batches, limit=1 << 20):
        sets = _sets(block.column("text"))
        full = [i for i, s in enumerate(sets) if len(s)]
        classes, signatures, bands = [None] * len(sets), [None] * len(sets), [None] * len(sets)
        if full:
            minima = _minima([sets[i] for i in full])
            low = (minima & np.uint32(2**BITS - 1)).astype(np.uint8)
            packed = np.packbits(np.unpackbits(low[:, :, None], axis=2)[:, :, -BITS:].reshape(len(full), -1), axis=1)
            keys = np.zeros((len(full), n_bands), np.uint64)
            for r in range(rows):
                keys = mix(keys + minima[:, r : n_bands * rows : rows].astype(np.uint64))
            keys = mix(keys + np.arange(n_bands, dtype=np.uint64)).view(np.int64)
            for row, i in enumerate(full):
                s = sets[i]
                classes[i] = np.array([len(s), s.sum(), mix(s).sum()], np.uint64).tobytes()
                signatures[i], bands[i] = packed[row].tobytes(), keys[row]
        columns = [block.column("key"), [len(s) for s in sets], classes, signatures, bands]
        yield pa.RecordBatch.from_arrays([columns[0], *[pa.array(c, f.type) for c, f in zip(columns[1:], list(schema)[1:])]], schema=schema)


def sketches(documents: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 85) -> DataFrame:
    """One row per document: size and class of its shingle set, signature, bands (null without words)."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    source = documents.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))
    ddl = SKETCH.format(key=source.schema["key"].dataType.simpleString())
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return source.mapInArrow(lambda batches: _sketch(batches, schema, band_rows(percent)), ddl)


def estimate(a: Column, b: Column) -> Column:
    """Similarity by two packed signatures: agreeing digits, corrected for agreement by chance."""

    @F.pandas_udf("double")
    def agreeing(a, b):
        import pandas as pd

        x = np.frombuffer(b"".join(a), np.uint8) ^ np.frombuffer(b"".join(b), np.uint8)
        differ = np.unpackbits(x).reshape(len(a), HASHES, BITS).any(axis=2)
        return pd.Series(1 - differ.mean(axis=1))

    chance = 2.0**-BITS
    return (agreeing(a, b) - chance) / (1 - chance)


def _lowest(percent: int) -> float:
    """The least estimate that a pair at the threshold may have."""
    share = percent / 100
    return share - MARGIN * (share * (1 - share) / HASHES) ** 0.5


def _likely(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Of the pairs of classes (a, b), those whose sizes and signatures allow a link."""
    signed = classes.select("class", "signature", "n_shingles")
    a, b = (signed.select(*[F.col(c).alias(f"{c}_{x}") for c in signed.columns]) for x in "ab")
    likely = pairs.join(a, F.col("a") == F.col("class_a")).join(b, F.col("b") == F.col("class_b"))
    likely = likely.where(F.least("n_shingles_a", "n_shingles_b") * 100 >= F.greatest("n_shingles_a", "n_shingles_b") * percent)
    return likely.where(estimate(F.col("signature_a"), F.col("signature_b")) >= _lowest(percent)).select("a", "b")


def _searched(placed: DataFrame, largest: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of a bucket's members in different components, one of them outside the largest, that may be linked."""
    lowest, chance = _lowest(percent), 2.0**-BITS

    def numbers(column: pa.Array, kind: type = np.uint64) -> np.ndarray:
        return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)

    def read(entries: pa.StructArray) -> tuple[np.ndarray, ...]:
        name, component, signature, bands, size = entries.flatten()
        bits = np.unpackbits(numbers(signature, np.uint8), axis=1).reshape(len(entries), HASHES, BITS)
        digits = np.packbits(bits, axis=2)[:, :, 0]
        return numbers(name), numbers(component), digits, bands.flatten().to_numpy().reshape(len(entries), -1), size.to_numpy()

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for band, queries, block in zip(*(batch.column(c) for c in ("band", "queries", "block"))):
                names, components, digits, bands, sizes = read(block.values)
                found = []
                for name, component, own, own_bands, size in zip(*read(queries.values)):
                    near = (np.minimum(sizes, size) * 100 >= np.maximum(sizes, size) * percent) & (components != component).any(axis=1)
                    near = np.flatnonzero(near)
                    near = near[((digits[near] == own).mean(axis=1) - chance) / (1 - chance) >= lowest]
                    # Of all bands that a pair shares, the first one reports it.
                    near = near[own_bands[(bands[near] == own_bands).argmax(axis=1)] == band.as_py()]
                    found += [(name.tobytes(), names[k].tobytes()) for k in near]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.binary()) for x in zip(*found)], ["x", "y"])

    entry = F.struct("class", "component", "signature", "bands", "n_shingles")
    rows = placed.join(largest, "band").join(classes.select("class", "signature", "bands", "n_shingles"), "class")
    blocks, parts = F.ceil(F.col("size") / BLOCK), F.ceil((F.col("size") - F.col("most")) / BLOCK)
    members = rows.groupBy("band", F.pmod(F.xxhash64("class"), blocks).alias("at")).agg(F.collect_list(entry).alias("block"))
    outside = rows.where(F.col("component") != F.col("main")).groupBy("band", blocks.alias("blocks"), F.pmod(F.xxhash64("class"), parts).alias("part"))
    queries = outside.agg(F.collect_list(entry).alias("queries")).select("band", "queries", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("at"))
    pairs = members.join(queries, ["band", "at"]).select("band", "queries", "block").mapInArrow(search, "x binary, y binary")
    return pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def _confirmed(likely: DataFrame, members: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """Of the pairs of classes (a, b), those whose full sets reach the threshold."""
    likely = stored(likely, "pairs")
    wanted = likely.select(F.col("a").alias("class")).union(likely.select("b")).distinct().join(members, "class")

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            yield pa.RecordBatch.from_arrays([block.column("class"), pa.array([s.tobytes() for s in _sets(block.column("text"))], pa.binary())], ["class", "items"])

    full = documents.join(wanted, "key").select("class", "text").mapInArrow(sets, "class binary, items binary")

    @F.pandas_udf("boolean")
    def reaches(a, b):
        import pandas as pd

        def one(x: bytes, y: bytes) -> bool:
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
            return 100 * both >= percent * (len(x) + len(y) - both)

        return pd.Series([one(x, y) for x, y in zip(a, b)], dtype=bool)

    x, y = (full.select(F.col("class").alias(c), F.col("items").alias(f"items_{c}")) for c in "ab")
    return likely.join(x, "a").join(y, "b").where(reaches("items_a", "items_b")).select("a", "b")


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 85) -> DataFrame:
    """One row per document: ``key``, ``n_shingles``, ``component_id``, ``kept``.

    Documents are linked when their shingle sets overlap by ``percent`` percent
    of their union or more; ``component_id`` is the least key that links lead to.
    A text of fewer than five words is one shingle. Documents without words
    (or text) are linked with nothing and stand for themselves. Rows that repeat
    a key are separate documents of the same name.
    """
    source = documents.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))
    sketched = stored(sketches(documents, key, text, percent), "sketches")
    grouped = sketched.where(F.col("class").isNotNull()).groupBy("class")
    classes = stored(grouped.agg(F.min("key").alias("least"), F.first("signature").alias("signature"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")), "classes")

    buckets = classes.select("class", F.explode("bands").alias("band"))
    # The hub is the member with the least hash, which differs from band to band.
    hubs = buckets.groupBy("band").agg(F.min_by("class", F.xxhash64("class", "band")).alias("hub"), F.count("*").alias("n")).where(F.col("n") > 1)
    shared = stored(buckets.join(hubs, "band").select("band", "class", "hub"), "buckets")
    members = classes.where(F.col("least").isNotNull()).select("class", F.col("least").alias("key"))

    def ordered(a: str, b: str) -> list[Column]:
        return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]

    tried = shared.where(F.col("class") != F.col("hub")).select(*ordered("class", "hub")).distinct()
    links = stored(_confirmed(_likely(tried, classes, percent), members, source, percent), "links")
    component = stored(connected_components(links), "components")
    turn, rows, linked = 0, shared.count(), not links.isEmpty()
    while True:
        placed = shared.join(component, F.col("class") == F.col("node"), "left").select("band", "class", F.coalesce("component", "class").alias("component"))
        parts = placed.groupBy("band", "component").agg(F.count("*").alias("n"), F.min_by("class", F.xxhash64("class", "band", F.lit(turn))).alias("hub"))
        largest = parts.groupBy("band").agg(F.max_by(F.struct("component", "hub"), F.struct("n", "component")).alias("largest"), F.sum("n").alias("size"), F.max("n").alias("most"), F.count("*").alias("parts"))
        largest = stored(largest.where(F.col("parts") > 1).select("band", "largest.*", "size", "most").withColumnRenamed("component", "main"), "open")
        work = largest.agg(F.sum((F.col("size") - F.col("most")) * F.col("size"))).first()[0] or 0
        if not work:
            break
        last = work <= COMPARED * rows or not linked
        if last:
            likely = _searched(placed, largest, classes, percent)
        else:
            outside = placed.join(largest, "band").where(F.col("component") != F.col("main"))
            likely = _likely(outside.select(*ordered("class", "hub")).distinct(), classes, percent)
        found, turn = stored(_confirmed(likely, members, source, percent), "links"), turn + 1
        linked = not found.isEmpty()
        if linked:
            component = stored(connected_components(component.select(F.col("node").alias("a"), F.col("component").alias("b")).union(found)), "components")
        if last:
            break

    named = classes.join(component, F.col("class") == F.col("node"), "left").select("class", "least", F.coalesce("component", "class").alias("component"))
    names = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = named.join(names, "component").select("class", "component_id")
    result = sketched.select("key", "n_shingles", "class").join(named, "class", "left")
    result = result.select("key", "n_shingles", F.coalesce("component_id", "key").alias("component_id"))
    return result.select(F.col("key").alias(key), "n_shingles", "component_id", F.col("key").eqNullSafe(F.col("component_id")).alias("kept"))
