"""Which tokens of two tokenizers cover the same text.

Both token sequences of a text end at known bytes. Merging the two sorted lists
of ends gives everything: where both end, a group of tokens is complete, and
between two neighbouring ends exactly one token of each side overlaps.

The merge is cut by merge path: the diagonals of the (A ends, B ends) grid split
it into pieces of equal work, wherever texts begin and end, and a binary search
along each diagonal finds how far either list has come there. Each piece is merged
on its own and gives the overlapping pairs of ids; the tokens of a group that a
diagonal cut are carried into the next piece.

How often each pair of ids is linked in the whole corpus is counted in two steps,
in each ``place`` (a run of pieces) and over all of them, and the totals go back
to the places that have the pair.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.meetings import meet
from postpulse.llm.words import text_blocks
from postpulse.session import stored

#: Ends that one piece merges.
WORK = 1 << 17
#: Ends after which a new place begins.
PLACE = 1 << 23
#: How the byte-level tokenizer splits a text before it merges.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
RESULTS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def _byte_letters() -> dict[str, int]:
    """The bytes that a byte-level vocabulary's letters stand for: visible ones for themselves, the others from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*visible}))}


@lru_cache(maxsize=1)
def _tokenizers(a: str, b: bytes) -> tuple[Callable[[str], np.ndarray], Callable[[str], list[int]], list[bytes], list[bytes]]:
    """Functions from a text to its ids, and the bytes of each id, for both sides.

    ``a`` defines byte-level merges whose ids follow their rank; special tokens
    aren't recognised in texts.
    """
    definition, letters = json.loads(a), _byte_letters()
    special = {token["content"] for token in definition["added_tokens"]}
    ranks = {bytes(map(letters.__getitem__, token)): rank for token, rank in definition["model"]["vocab"].items() if token not in special}
    merges = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    bytes_a = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        bytes_a[rank] = token
    pieces = sentencepiece.SentencePieceProcessor(model_proto=b)
    bytes_b = [bytes([int(piece[3:-1], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode() for i in range(pieces.vocab_size()) for piece in [pieces.id_to_piece(i)]]
    return merges.encode_to_numpy, lambda text: pieces.encode(text, num_threads=1), bytes_a, bytes_b


def cuts(a: np.ndarray, b: np.ndarray, work: int) -> np.ndarray:
    """Rows (i, j): how many of the sorted ends ``a`` and ``b`` come before each ``work``-th step of their merge.

    The first row is (0, 0), the last one (len(a), len(b)). Equal ends stay together.
    """
    diagonal = np.arange(0, len(a) + len(b) + work, work).clip(max=len(a) + len(b))
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (low < high).any():
        middle, open_ = (low + high) // 2, low < high
        # Of two equal ends, that of a comes first.
        before = np.zeros(len(diagonal), bool)
        before[open_] = a[middle[open_]] <= b[diagonal[open_] - middle[open_] - 1]
        low, high = np.where(open_ & before, middle + 1, low), np.where(open_ & ~before, middle, high)
    i, j = low, diagonal - low
    split = (i > 0) & (j < len(b))
    split[split] = a[i[split] - 1] == b[j[split]]
    return np.unique(np.stack([i, j + split], axis=1), axis=0)


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All ends, and the positions of the two tokens that overlap just before each; the last position may be that of a token that ends later."""
    ends = np.union1d(ends_a, ends_b)
    return ends, np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One number for two ids; numbers of one b id follow each other."""
    return b.astype(np.int64) << 32 | a.astype(np.int64)


def _packed(ids: np.ndarray, most: int) -> bytes:
    """Ids below ``most`` in as few bytes as they need."""
    return zstandard.compress(ids.astype(np.min_scalar_type(most)).tobytes())


def _unpacked(data: bytes, most: int) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.min_scalar_type(most)).astype(np.uint32)


def _summed(pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs, at = np.unique(pairs, return_inverse=True)
    totals = np.zeros(len(pairs), np.int64)
    np.add.at(totals, at, counts)
    return pairs, totals


class _Place:
    """Merges the pieces of one place in order, with the corpus-wide counts of its pairs."""

    def __init__(self, table: pa.Table, names: list[str], offset: int, lengths: tuple[np.ndarray, np.ndarray]):
        pairs, counts, best = (table.column(c).to_numpy() for c in ("pair", "total", "best"))
        order = np.argsort(pairs)
        self.pairs, self.counts, self.best = pairs[order], counts[order], best[order]
        self.names, self.offset, self.lengths = names, offset, lengths
        self.a, self.b = np.empty(0, np.uint32), np.empty(0, np.uint32)  # tokens of an unfinished group
        self.sums, self.text = np.zeros(len(RESULTS), np.int64), []  # what an unfinished text has so far

    def merge(self, piece: dict) -> tuple[np.ndarray, list[str]]:
        """Counts and groups of the texts that end in this piece."""
        a, b = (_unpacked(piece[c], len(lengths)) for c, lengths in zip("ab", self.lengths))
        ends_a, ends_b = (np.cumsum(lengths[ids]) + start for ids, lengths, start in ((a[:-1], self.lengths[0], piece["start_a"]), (b[:-1], self.lengths[1], piece["start_b"])))
        ends, i, j = overlaps(ends_a, ends_b)
        at = np.searchsorted(self.pairs, _pair(a[i], b[j]))
        groups, stops = np.intersect1d(ends_a, ends_b, assume_unique=True), np.array(piece["ends"], np.int64)
        n = len(stops)

        # Tokens of complete groups in the order of the groups, those of a first; the others wait for the next piece.
        group_a, group_b = (np.r_[np.zeros(len(kept), np.int64), np.searchsorted(groups, own)] for kept, own in ((self.a, ends_a), (self.b, ends_b)))
        all_a, all_b = np.r_[self.a, a[:-1]], np.r_[self.b, b[:-1]]
        done_a, done_b = group_a < len(groups), group_b < len(groups)
        self.a, self.b = all_a[~done_a], all_b[~done_b]
        group_a, group_b = group_a[done_a], group_b[done_b]
        last_a, last_b = (np.r_[own[1:] != own[:-1], np.ones(min(1, len(own)), bool)] for own in (group_a, group_b))
        name = np.r_[2 * all_a[done_a] + last_a, self.offset + 2 * all_b[done_b] + last_b]
        order = np.argsort(np.r_[2 * group_a, 2 * group_b + 1], kind="stable")
        written = list(map(self.names.__getitem__, name[order].tolist()))

        text_of = np.searchsorted(stops, groups)
        link, sums = np.searchsorted(stops, ends), np.zeros((len(RESULTS), n + 1), np.int64)
        sums[0] = np.bincount(text_of[group_a], minlength=n + 1)
        sums[1] = np.bincount(text_of[group_b], minlength=n + 1)
        sums[2] = np.bincount(text_of, minlength=n + 1)
        sums[3] = np.bincount(link, minlength=n + 1)
        sums[4] = np.bincount(link[self.counts[at] == self.best[at]], minlength=n + 1)
        np.add.at(sums[5], link, self.counts[at])
        sums[:, 0] += self.sums
        borders = np.cumsum(np.r_[0, (sums[0] + sums[1])])
        borders[1:] -= self.sums[0] + self.sums[1]
        texts = [written[low:high] for low, high in zip(borders, borders[1:])]
        texts[0] = self.text + texts[0]
        self.sums, self.text = sums[:, n], texts[n]
        return sums[:, :n], ["".join(t)[:-1] for t in texts[:n]]


def align(documents: DataFrame, tokenizer_a: str | None = None, tokenizer_b: str | None = None, key: str = "doc_id", text: str = "text", work: int = WORK, place: int = PLACE) -> DataFrame:
    """One row per document: ``key``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``, ``count_sum``, ``groups``.

    ``tokenizer_a`` (byte-level merges, a tokenizers file) reads a space and the
    text, ``tokenizer_b`` (a sentencepiece model) the text, before which it puts
    the space itself; by default they are ``byte_bpe_50k.json`` and
    ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR. ``groups`` are the
    smallest runs of tokens that cover the same bytes, as in ``12,7|3;5|44,6``.
    Links are overlapping tokens; a link's count is how often its two ids are
    linked in all documents, and it is a best one if no other id is linked with
    its b id more often. ``count_sum`` adds up the counts of the links.

    A null or empty text, or one whose tokens don't give back its bytes, has no
    tokens: zeros and empty groups. Rows that repeat a key are texts of their own.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    context = documents.sparkSession.sparkContext
    with open(tokenizer_a or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    with open(tokenizer_b or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        models = context.broadcast((definition, file.read()))
    source = documents.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    # Rows are pieces (with the texts that end there), counts of a pair in a place, or texts without tokens (no place).
    ddl = f"place long, piece long, a binary, b binary, start_a long, start_b long, keys array<{kind}>, ends array<long>, pair long, n long"
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_a, encode_b, bytes_a, bytes_b = _tokenizers(*models.value)
        lengths_a, lengths_b = (np.array([len(t) for t in table]) for table in (bytes_a, bytes_b))
        here, number, merged = TaskContext.get().partitionId() << 32, 0, 0
        pairs = counts = np.empty(0, np.int64)

        def rows(**columns) -> pa.RecordBatch:
            n = len(next(iter(columns.values())))
            return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in schema], schema=schema)

        for block in text_blocks(batches):
            keys, ids_a, ids_b, without = [], [], [], []
            for own, value in zip(block.column("key"), block.column("text").to_pylist()):
                if value:
                    a, b = encode_a(f" {value}"), encode_b(value)
                    whole = f" {value}".encode()
                    if b"".join(map(bytes_b.__getitem__, b)) == whole and b"".join(map(bytes_a.__getitem__, a.tolist())) == whole:
                        keys.append(own.as_py())
                        ids_a.append(a)
                        ids_b.append(np.array(b, np.uint32))
                        continue
                without.append([own.as_py()])
            if without:
                yield rows(keys=without)
            if not keys:
                continue
            a, b = np.concatenate([*ids_a, [0]]).astype(np.uint32), np.concatenate([*ids_b, [0]]).astype(np.uint32)
            ends_a, ends_b = np.cumsum(lengths_a[a[:-1]]), np.cumsum(lengths_b[b[:-1]])
            stops = ends_a[np.cumsum([len(x) for x in ids_a]) - 1]
            steps, ends = cuts(ends_a, ends_b, work), []
            for (i, j), (to_i, to_j) in zip(steps, steps[1:]):
                end, at_a, at_b = overlaps(ends_a[i:to_i], ends_b[j:to_j])
                pairs, counts = _summed(*map(np.concatenate, zip((pairs, counts), np.unique(_pair(a[i + at_a], b[j + at_b]), return_counts=True))))
                ends.append(end[-1])
                # A piece also brings the two tokens after it, which may begin in it.
                first, last = np.searchsorted(stops, [ends[-2] if len(ends) > 1 else 0, end[-1]], "right")
                start_a, start_b = (int(e[k - 1]) if k else 0 for e, k in ((ends_a, i), (ends_b, j)))
                yield rows(
                    place=[here], piece=[number], a=[_packed(a[i : to_i + 1], len(bytes_a))], b=[_packed(b[j : to_j + 1], len(bytes_b))], start_a=[start_a], start_b=[start_b], keys=[keys[first:last]], ends=[stops[first:last]]
                )
                number += 1
            merged += len(a) + len(b)
            if merged >= place:
                yield rows(place=np.full(len(pairs), here), pair=pairs, n=counts)
                here, merged, pairs, counts = here + 1, 0, pairs[:0], counts[:0]
        if len(pairs):
            yield rows(place=np.full(len(pairs), here), pair=pairs, n=counts)

    def load(table: pa.Table) -> _Place:
        _, _, bytes_a, bytes_b = _tokenizers(*models.value)
        names = [f"{i}{end}" for table, last in ((bytes_a, "|"), (bytes_b, ";")) for i in range(len(table)) for end in (",", last)]
        return _Place(table, names, 2 * len(bytes_a), tuple(np.array([len(t) for t in table]) for table in (bytes_a, bytes_b)))

    results = f"key {kind}, " + ", ".join(f"{c} long" for c in RESULTS) + ", groups string"
    out = to_arrow_schema(StructType.fromDDL(results))

    def merge(at: _Place, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for piece in range(batch.num_rows):
            row = batch.slice(piece, 1)
            sums, groups = at.merge(row.select(["a", "b", "start_a", "start_b", "ends"]).to_pylist()[0])
            if groups:
                yield pa.RecordBatch.from_arrays([row.column("keys").flatten(), *map(pa.array, sums), pa.array(groups, pa.string())], schema=out)

    table = stored(source.mapInArrow(pieces, ddl), "pieces")
    counted = table.where("pair IS NOT NULL").select("place", "pair", "n")
    totals = counted.groupBy("pair").agg(F.sum("n").alias("total")).withColumn("best", F.max("total").over(Window.partitionBy(F.shiftright("pair", 32))))
    cut = table.where("piece IS NOT NULL").select("place", "piece", "a", "b", "start_a", "start_b", "keys", "ends")
    aligned = meet(counted.join(totals, "pair").select("place", "pair", "total", "best"), cut, load, merge, results, order=("piece",))
    without = table.where("place IS NULL").select(F.explode("keys").alias("key"), *[F.lit(0).cast("long").alias(c) for c in RESULTS], F.lit("").alias("groups"))
    return aligned.union(without).withColumnRenamed("key", key)
