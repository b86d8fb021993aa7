"""Pack tokenised documents into sequences of fixed capacity, with as few sequences as possible.

Best-fit packing by the lengths alone: how many pieces there are of each length
is a table of at most ``capacity`` rows, whatever the size of the corpus. From it
the plan is made in whole groups of equal sequences:

1. Pieces over a third of the capacity fit at most twice into a sequence. From
   the longest down, each is matched with the longest other one that still fits.
2. Smaller pieces, from the longest down, go where they leave the least room.

The plan names places for the first, second, ... piece of each length; pieces
are numbered within their length by a running count in each written part plus
the counts of the parts before it, so no length is ever gathered in one task.
"""

from __future__ import annotations

import bisect
import json
import os
from array import array
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postpulse.llm.words import text_blocks, text_bytes
from postpulse.session import stored

CAPACITY = 2048
#: Distinct words whose ids a task remembers.
REMEMBERED = 600_000
PIECES = "key {key}, piece int, start long, length int, ids binary, part int, nth long"


@lru_cache(maxsize=1)
def _token_ids(definition: str, end: int) -> Callable[[bytes], bytes]:
    """A function from a text's bytes to its ids and ``end``, as little-endian unsigned 32-bit numbers.

    The tokenizer drops white space and never joins what it separates, so a word
    between ASCII white space always has the same ids. The first ``REMEMBERED``
    words are kept for all tasks of a worker. New words of Latin letters, which
    lower-casing and normalising treat letter by letter, go to the merge model
    piece by piece; that is several times faster than the whole tokenizer, which
    takes the others.
    """
    tokenizer = Tokenizer.from_str(definition)
    pieces_of = regex.compile(json.loads(definition)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    letters = {b: b for b in visible} | {b: 256 + i for i, b in enumerate(sorted({*range(256)} - {*visible}))}
    known, last, merge = {}, np.uint32(end).tobytes(), tokenizer.model.tokenize

    def learn(word: bytes) -> bytes:
        text = word.decode()
        if text.isascii() and text.isalpha():
            found = [token.id for token in merge(text.lower())]
        elif max(text) < "\u0250" and "<|" not in text:
            found = [token.id for piece in pieces_of(text.lower()) for token in merge(piece.encode().decode("latin-1").translate(letters))]
        else:
            found = tokenizer.encode(text, add_special_tokens=False).ids
        ids = array("I", found).tobytes()
        if len(known) < REMEMBERED:
            known[word] = ids
        return ids

    def ids(text: bytes) -> bytes:
        return b"".join([known.get(word) or learn(word) for word in text.split()]) + last

    return ids


def tokenize(documents: DataFrame, tokenizer: str | None = None, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY, end: int = 0) -> DataFrame:
    """Pieces of at most ``capacity`` ids: ``key, piece, start, length, ids`` and their number (``part, nth``) by length.

    ``tokenizer`` is the path of a tokenizers file: lower-casing byte-pair merges
    with word ends, split by a pattern that drops white space; by default
    ``word_bpe_49k.json`` in the folder TOKENIZER_DIR. The id ``end``
    follows each text; null or empty text has only that. The rows are stored, so
    the numbers hold for every later reader.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())
    source = documents.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))
    ddl = PIECES.format(key=source.schema["key"].dataType.simpleString())
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, seen, part = _token_ids(definition.value, end), Counter(), TaskContext.get().partitionId()
        for block in text_blocks(batches):
            data, offsets = text_bytes(block.column("text"))
            rows = []
            for i in range(block.num_rows):
                ids = ids_of(data[offsets[i] : offsets[i + 1]].tobytes())
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[start : start + 4 * capacity]
                    rows.append((i, piece, start // 4, len(own) // 4, own, part, seen[len(own)]))
                    seen[len(own)] += 1
            of, *columns = zip(*rows)
            keys = block.column("key").take(pa.array(of, pa.int32()))
            yield pa.RecordBatch.from_arrays([keys, *[pa.array(c, f.type) for c, f in zip(columns, list(schema)[1:])]], schema=schema)

    return stored(source.mapInArrow(pieces, ddl), "pieces")


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length.

    Rows (length, first, each, sequence, offset): from the ``first``-th piece of
    that length on, ``each`` pieces go side by side from ``offset`` into
    ``sequence``, the next ones into the following sequence, and so on to the
    next row of the length.
    """
    left, used, places = dict(counts), Counter(), []
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: (first sequence, how many)
    rooms: list[int] = []
    sequences = 0

    def place(length: int, each: int, sequence: int, offset: int, n: int) -> None:
        places.append((length, used[length], each, sequence, offset))
        used[length] += n

    def leave(room: int, sequence: int, n: int) -> None:
        if room and n:
            if not gaps[room]:
                bisect.insort(rooms, room)
            gaps[room].append((sequence, n))

    large = sorted(length for length in counts if 3 * length > capacity)
    while large:
        length = large[-1]
        at = bisect.bisect_right(large, capacity - length) - 1
        partner = large[at] if at >= 0 else 0
        n = left[length] // 2 if partner == length else min(left[length], left[partner]) if partner else left[length]
        if partner == length and not n:  # the last one of its length: match it with a shorter one
            partner = large[at - 1] if at else 0
            n = 1
        place(length, 1, sequences, 0, n)
        left[length] -= n
        if partner:
            place(partner, 1, sequences, length, n)
            left[partner] -= n
        leave(capacity - length - partner, sequences, n)
        sequences += n
        large = [x for x in large if left[x]]
    for length in sorted((x for x in counts if 3 * x <= capacity), reverse=True):
        while left[length]:
            at = bisect.bisect_left(rooms, length)
            if at == len(rooms):
                n = -(-left[length] // (capacity // length))
                leave(capacity, sequences, n)
                sequences += n
                continue
            room = rooms[at]
            sequence, n = gaps[room].pop()
            if not gaps[room]:
                rooms.pop(at)
            each = min(room // length, left[length])
            full = min(n, left[length] // each)
            place(length, each, sequence, capacity - room, full * each)
            left[length] -= full * each
            leave(room - each * length, sequence, full)
            leave(room, sequence + full, n - full)
    return places


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (as from ``tokenize``, with any further columns) with ``sequence_id`` and ``offset``."""
    counted = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counted = stored(counted.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))), "lengths")
    totals = {r["length"]: r["n"] for r in counted.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = sorted(plan(totals, capacity))
    table = np.array(places, np.int64).reshape(-1, 5)
    lengths, firsts = table[:, 0], table[:, 1]
    starts = {int(length): (int(a), int(b)) for length in np.unique(lengths) for a, b in [np.searchsorted(lengths, [length, length + 1])]}

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length, rank):
        import pandas as pd

        length, rank, row = length.to_numpy(), rank.to_numpy(), np.empty(len(length), np.int64)
        for own in np.unique(length):
            a, b = starts[int(own)]
            mine = length == own
            row[mine] = a + np.searchsorted(firsts[a:b], rank[mine], "right") - 1
        _, first, each, sequence, offset = table[row].T
        return pd.DataFrame({"sequence_id": sequence + (rank - first) // each, "offset": offset + (rank - first) % each * length})

    result = pieces.join(counted.select("part", "length", "before"), ["part", "length"]).withColumn("place", placed("length", F.col("nth") + F.col("before")))
    return result.select(*[c for c in pieces.columns if c not in ("part", "nth")], "place.sequence_id", "place.offset")


def sequences(packed: DataFrame) -> DataFrame:
    """The training sequences: ``sequence_id``, ``ids`` of its pieces end to end, and which ``pieces`` they are."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "key", "piece", "start", "length", "ids")))
    rows = packed.groupBy("sequence_id").agg(ordered.alias("pieces"))
    ids = F.aggregate("pieces", F.lit(b""), lambda a, p: F.concat(a, p["ids"]))
    return rows.select("sequence_id", ids.alias("ids"), F.transform("pieces", lambda p: p.dropFields("ids")).alias("pieces"))
