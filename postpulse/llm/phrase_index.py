"""A positional inverted index of a corpus, and phrase and proximity search in it.

The corpus is indexed in segments of about ``SEGMENT_WORDS`` words, one row each:
the sorted word hashes, and for each word its positions in the segment. Words
are numbered through the segment's documents with a gap of one between them, so
that no phrase runs from one document into the next.

A phrase is looked up from its rarest word: that word's positions, shifted to
the start of the phrase, are intersected with the shifted positions of the next
rarer word, and so on until none is left or all words have been met. Phrases are
looked up in blocks of bounded size, each block in all segments at once; no
posting list ever leaves its segment.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.words import ALPHANUMERIC, hash_words, text_blocks
from postpulse.session import scratch_path, stored

SEGMENT_WORDS = 1 << 20
#: Bytes of phrase texts that are looked up at once, and so held by the driver and each task.
BLOCK_BYTES = 4 << 20
WINDOW = 10

MATCHES = "segment long, place int, item string, start int, stop int, exact boolean"


def _segment(number: int, keys: list[pa.Array], hashes: np.ndarray, counts: np.ndarray, schema: pa.Schema) -> pa.RecordBatch:
    keys = pa.concat_arrays(keys)
    positions = np.arange(len(hashes)) + np.repeat(np.arange(len(counts)), counts)
    order = np.argsort(hashes, kind="stable")
    terms, ends = np.unique(hashes[order], return_index=True)
    values = [
        pa.array([number], pa.int64()),
        pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys),
        pa.array([counts], pa.list_(pa.int32())),
        *[pa.array([x.tobytes()], pa.binary()) for x in (terms, np.append(ends, len(hashes)).astype(np.uint32), positions[order].astype(np.uint32))],
    ]
    return pa.RecordBatch.from_arrays([v.cast(f.type) for v, f in zip(values, schema)], schema=schema)


def build_index(documents: DataFrame, key: str = "doc_id", text: str = "text", segment_words: int = SEGMENT_WORDS) -> DataFrame:
    """The index, one row per segment: ``keys`` and ``counts`` (words) of its documents, and the postings.

    Every row of ``documents`` is indexed as a document of its own; null text has no words.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    source = documents.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    ddl = f"segment long, keys array<{kind}>, counts array<int>, terms binary, ends binary, positions binary"
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size = TaskContext.get().partitionId() << 32, [], 0
        for block in text_blocks(batches):
            words = hash_words(block.column("text"), ALPHANUMERIC)
            held.append((block.column("key"), words.hashes, np.diff(words.firsts)))
            size += len(words.hashes) + block.num_rows
            if size >= segment_words:
                yield _segment(number, [h[0] for h in held], *[np.concatenate(x) for x in list(zip(*held))[1:]], schema)
                number, held, size = number + 1, [], 0
        if held:
            yield _segment(number, [h[0] for h in held], *[np.concatenate(x) for x in list(zip(*held))[1:]], schema)

    return source.mapInArrow(segments, ddl)


class Phrases(NamedTuple):
    """Windows of the phrase texts: window i has words ``firsts[i]:firsts[i + 1]`` of ``words``, and belongs to ``items[i]``."""

    items: list[str | None]
    firsts: np.ndarray
    words: np.ndarray


def phrase_windows(rows: list[tuple[Any, str | None]], window: int = WINDOW) -> Phrases:
    """All runs of ``window`` words of each text, or its whole sequence if it has fewer."""
    words = hash_words(pa.array([text for _, text in rows], pa.string()), ALPHANUMERIC)
    items, runs = [], []
    for (item, _), first, last in zip(rows, words.firsts, words.firsts[1:]):
        own = words.hashes[first:last]
        size = min(window, len(own))
        for k in range(len(own) - size + 1 if size else 0):
            items.append(item)
            runs.append(own[k : k + size])
    return Phrases(items, np.cumsum([0, *map(len, runs)]), np.concatenate([np.empty(0, np.uint64), *runs]))


def _search_segment(row: dict, phrases: Phrases, slop: int | None) -> Iterator[tuple]:
    """(place, item, start, stop, exact) of each window's occurrences, in words of the document."""
    terms, ends, positions = (np.frombuffer(row[c], t) for c, t in (("terms", np.uint64), ("ends", np.uint32), ("positions", np.uint32)))
    positions, ends = positions.astype(np.int64), ends.astype(np.int64)
    if not len(terms) or not len(phrases.words):
        return
    counts = np.asarray(row["counts"], np.int64)
    origins = np.concatenate([[0], np.cumsum(counts + 1)])
    at = np.minimum(np.searchsorted(terms, phrases.words), len(terms) - 1)
    found = terms[at] == phrases.words
    sizes = ends[at + 1] - ends[at]
    for w in np.flatnonzero(np.logical_and.reduceat(found, phrases.firsts[:-1])):
        own = slice(phrases.firsts[w], phrases.firsts[w + 1])
        rarest = np.argsort(sizes[own], kind="stable")
        lists = [positions[ends[t] : ends[t + 1]] for t in at[own]]
        starts = lists[rarest[0]] - rarest[0]
        for k in rarest[1:]:
            wanted = starts + k
            where = np.minimum(np.searchsorted(lists[k], wanted), len(lists[k]) - 1)
            starts = starts[lists[k][where] == wanted]
            if not len(starts):
                break
        places = np.searchsorted(origins, starts, "right") - 1
        for place, start in zip(places, starts - origins[places]):
            yield int(place), phrases.items[w], int(start), int(start) + len(lists), True
        if slop is not None:
            middle = lists[rarest[0]]
            places = np.searchsorted(origins, middle, "right") - 1
            low = np.maximum(middle - len(lists) - slop, origins[places])
            high = np.minimum(middle + len(lists) + slop, origins[places + 1] - 2)
            near = np.ones(len(middle), bool)
            for k in rarest[1:]:
                where = np.searchsorted(lists[k], low)
                near &= (where < len(lists[k])) & (lists[k][np.minimum(where, len(lists[k]) - 1)] <= high)
            for place, a, b in zip(places[near], (low - origins[places])[near], (high - origins[places])[near]):
                yield int(place), phrases.items[w], int(a), int(b) + 1, False


def _merged(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Overlapping spans of the same document, item and kind as one."""
    last = None
    for place, item, start, stop, exact in sorted(set(rows), key=lambda r: (r[0], str(r[1]), r[4], r[2])):
        if last and last[0] == place and last[1] == item and last[4] == exact and start <= last[3]:
            last = (place, item, last[2], max(stop, last[3]), exact)
        else:
            if last:
                yield last
            last = (place, item, start, stop, exact)
    if last:
        yield last


def search(index: DataFrame, phrases: DataFrame, item: str = "item_id", text: str = "text", window: int = WINDOW, slop: int | None = None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Where windows of ``phrases`` occur in the index.

    ``exact`` rows are word for word. With ``slop``, further rows name the
    surroundings of a window's rarest word within which all its other words
    occur, in any order, at most window + slop words away. ``start`` and ``stop``
    count words of document ``place`` of ``segment``; overlapping spans of one
    item are one row. ``item`` is given as text.
    """
    spark = index.sparkSession
    phrases = phrases.select(F.col(f"`{item}`").cast("string").alias("item"), F.col(f"`{text}`").cast("string").alias("text")).where(F.col("text").isNotNull())
    size = phrases.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    path = f"{scratch_path(spark, 'matches')}/rows"
    arrow = pa.schema([("segment", pa.int64()), ("place", pa.int32()), ("item", pa.string()), ("start", pa.int32()), ("stop", pa.int32()), ("exact", pa.bool_())])
    for block in range(blocks):
        part = phrases.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        windows = phrase_windows([tuple(r) for r in part.collect()], window)

        def look_up(batches: Iterable[pa.RecordBatch], windows=windows) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for k in range(batch.num_rows):
                    row = batch.slice(k, 1).to_pylist()[0]
                    hits = [(row["segment"], *hit) for hit in _merged(_search_segment(row, windows, slop))]
                    if hits:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*hits), arrow)], schema=arrow)

        index.select("segment", "counts", "terms", "ends", "positions").mapInArrow(look_up, MATCHES).write.mode("append").parquet(path)
    return spark.read.schema(MATCHES).parquet(path)


def contamination(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", window: int = WINDOW, slop: int | None = None) -> DataFrame:
    """One row per document: ``key``, ``n_words``, ``n_hit`` (words inside any exact window), ``items``, ``near_items``.

    ``items`` are the sorted benchmark items found word for word, ``near_items``
    those found only loosely (with ``slop``). Items without a name (null) count
    towards ``n_hit`` but can't be listed.
    """
    index = stored(build_index(documents, key, text), "index")
    hits = search(index, benchmark, item, text, window, slop)
    spans = F.array_sort(F.collect_list(F.when(F.col("exact"), F.struct("start", "stop"))))
    covered = F.aggregate(
        spans,
        F.struct(F.lit(0).alias("stop"), F.lit(0).alias("n")),
        lambda a, s: F.struct(
            F.greatest(a["stop"], s["stop"]).alias("stop"),
            (a["n"] + F.greatest(F.lit(0), s["stop"] - F.greatest(a["stop"], s["start"]))).alias("n"),
        ),
        lambda a: a["n"].cast("long"),
    )
    items = F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("item"))))
    found = hits.groupBy("segment", "place").agg(covered.alias("n_hit"), items.alias("items"), F.collect_set(F.when(~F.col("exact"), F.col("item"))).alias("loose"))
    rows = index.select("segment", F.posexplode(F.arrays_zip("keys", "counts")).alias("place", "document"))
    none = F.array().cast("array<string>")
    return rows.join(found, ["segment", "place"], "left").select(
        F.col("document.keys").alias(key),
        F.col("document.counts").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", none).alias("items"),
        F.coalesce(F.array_sort(F.array_except("loose", "items")), none).alias("near_items"),
    )
