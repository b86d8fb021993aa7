"""Spelling variants: words that differ from a much more frequent one by a single letter.

Words are vectors of letter counts. A replaced letter moves such a vector by one
up and one down, an inserted or deleted one by one up or down, so near words lie
within an L1 distance of two. Words of each length are kept in a k-d tree over
these vectors; for each pair of lengths (the same, one more, one less) a word
looks only into the boxes it can reach with that one step, and the order of the
letters is compared last.

The upper part of the trees is fitted on a sample of ``SAMPLE`` words and cuts the
vocabulary into places of about ``PLACE`` words, each searched by one task with a
tree of its own. Where letters can't tell words apart, one box has several places.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.meetings import meet
from postpulse.llm.words import text_blocks
from postpulse.session import stored

LETTERS = "A-Za-zÀ-ÿ"
SHORTEST, LEAST_FOUND, TIMES = 7, 2, 10
SAMPLE = 50_000
PLACE = 65_536
#: Words in a box that is searched without further cuts.
BOX = 64
#: Distinct words that a task counts before it hands them on.
COUNTED = 500_000
#: Letters a-z have a dimension each, the others share six.
DIMENSIONS = 32
_DIMENSION = np.array([c - 97 if 97 <= c < 123 else 26 + c % 6 for c in range(256)])


def count_words(documents: DataFrame, text: str = "text", shortest: int = SHORTEST) -> DataFrame:
    """``word`` and ``n``: runs of Latin letters of at least ``shortest``, with A-Z in lower case, over all texts."""
    runs = re.compile(f"[{LETTERS}]{{{shortest},}}")

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for block in text_blocks(batches):
            for value in filter(None, block.column("text").cast(pa.large_binary()).to_pylist()):
                counts.update(runs.findall(value.lower().decode()))  # bytes.lower leaves letters beyond ASCII alone
            if len(counts) > COUNTED:
                yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
                counts.clear()
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    return documents.select(F.col(f"`{text}`").cast("string").alias("text")).mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def letter_counts(words: list[bytes]) -> np.ndarray:
    """How often each word has the letters of each dimension."""
    letters = np.frombuffer(b"".join(words), np.uint8)
    word = np.repeat(np.arange(len(words)), [len(w) for w in words])
    return np.bincount(word * DIMENSIONS + _DIMENSION[letters], minlength=len(words) * DIMENSIONS).reshape(-1, DIMENSIONS)


class Cut(NamedTuple):
    """Words with at most ``most`` letters of ``dimension`` lie in ``low``, the others in ``high``; a leaf is anything else."""

    dimension: int
    most: int
    low: object
    high: object


def grow(counts: np.ndarray, rows: np.ndarray, size: float, leaf) -> object:
    """A k-d tree whose boxes hold about ``size`` of ``rows``; ``leaf(rows)`` makes its ends."""
    if len(rows) > size:
        own = counts[rows]
        most = np.median(own, axis=0).astype(int)
        low = np.stack([(own <= most - 1).sum(0), (own <= most).sum(0)])
        even = np.minimum(low, len(rows) - low)
        side, dimension = np.unravel_index(even.argmax(), even.shape)
        if even[side, dimension]:
            limit = int(most[dimension]) - 1 + int(side)
            below = own[:, dimension] <= limit
            return Cut(int(dimension), limit, grow(counts, rows[below], size, leaf), grow(counts, rows[~below], size, leaf))
    return leaf(rows)


def reach(tree: object, counts: np.ndarray, rows: np.ndarray, more: np.ndarray, fewer: np.ndarray) -> Iterator[tuple[object, np.ndarray]]:
    """The leaves that each of ``rows`` gets to with at most one letter ``more`` and one ``fewer``, as far as each is allowed."""
    if not len(rows):
        return
    if not isinstance(tree, Cut):
        yield tree, rows
        return
    own = counts[rows, tree.dimension]
    inside = own <= tree.most
    low = inside | ((own == tree.most + 1) & fewer)
    yield from reach(tree.low, counts, rows[low], more[low], (fewer & inside)[low])
    high = ~inside | ((own == tree.most) & more)
    yield from reach(tree.high, counts, rows[high], (more & ~inside)[high], fewer[high])


def one_letter_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each row of ``a`` turns into that of ``b`` by one replaced letter or, if ``b`` is longer, one inserted letter."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    same, after = a == b[:, :-1], a == b[:, 1:]
    first = np.where(same.all(1), a.shape[1], same.argmin(1))
    last = np.where(after.all(1), a.shape[1], after[:, ::-1].argmin(1))
    return first + last >= a.shape[1]


def _signatures(counts: np.ndarray) -> np.ndarray:
    """Two bits for each dimension, so that words within reach differ in as few bits as letter counts."""
    bits = np.concatenate([counts > 0, counts > 1], axis=1)
    return np.packbits(bits, axis=1).view(np.uint64)[:, 0]


def _letters(words: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(words), np.uint8).reshape(len(words), -1)


class Vocabulary:
    """The words of one place, all of one length, most frequent first; each box of their tree is a run of ``order``."""

    def __init__(self, table: pa.Table):
        table = table.sort_by([("n", "descending"), ("word", "ascending")]).combine_chunks()
        self.words, self.n = table.column("word").combine_chunks(), table.column("n").combine_chunks()
        words = [w.encode("latin-1") for w in self.words.to_pylist()]
        self.letters, counts = _letters(words), letter_counts(words)
        self.signatures = _signatures(counts)
        self.tree = grow(counts, np.arange(len(words)), BOX, lambda rows: rows)

    def near(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (row of ``words``, row of this vocabulary) of near words; ``words`` have one length."""
        counts, letters = letter_counts(words), _letters(words)
        signatures, longer = _signatures(counts), self.letters.shape[1] - letters.shape[1]
        every = np.arange(len(words))
        pairs: list[tuple[np.ndarray, np.ndarray]] = []
        for box, rows in reach(self.tree, counts, every, np.full(len(words), longer >= 0), np.full(len(words), longer <= 0)):
            at, of = np.nonzero(np.bitwise_count(signatures[rows][:, None] ^ self.signatures[box]) <= 2 - abs(longer))
            rows, box = rows[at], box[of]
            for low in range(0, len(rows), step := max(1, (1 << 24) // letters.shape[1])):
                a, b = rows[low : low + step], box[low : low + step]
                near = one_letter_apart(letters[a], self.letters[b]) if longer >= 0 else one_letter_apart(self.letters[b], letters[a])
                pairs.append((a[near], b[near]))
        return tuple(np.concatenate([p[k] for p in pairs] or [np.empty(0, np.int64)]) for k in range(2))


def _search(vocabulary: Vocabulary, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    words = [w.encode("latin-1") for w in batch.column("word").to_pylist()]
    lengths = np.array([len(w) for w in words])
    for length in np.unique(lengths):
        own = np.flatnonzero(lengths == length)
        row, near = vocabulary.near([words[i] for i in own])
        found = np.bincount(row, minlength=len(own))
        best = np.full(len(own), len(vocabulary.words))
        np.minimum.at(best, row, near)
        some = np.flatnonzero(found)
        if len(some):
            names = [batch.column("word").take(pa.array(own[some])), pa.array(found[some], pa.int64())]
            yield pa.RecordBatch.from_arrays([*names, vocabulary.n.take(pa.array(best[some])), vocabulary.words.take(pa.array(best[some]))], ["word", "n_near", "near_n", "near"])


def near_words(words: DataFrame) -> DataFrame:
    """For each of ``words`` (``word, n``) that has near ones: how many (``n_near``), and the most frequent (``near``, ``near_n``)."""
    sample = [w.encode("latin-1") for w, in words.orderBy(F.xxhash64("word")).select("word").limit(SAMPLE).collect()]
    share, lengths = words.count() / max(1, len(sample)), np.array([len(w) for w in sample], int)
    counts, trees, places = letter_counts(sample), {}, [0]

    def leaf(rows: np.ndarray) -> range:
        """Numbers of the places of one box."""
        places.append(places[-1] + max(1, round(len(rows) * share / PLACE)))
        return range(places[-2], places[-1])

    for length in np.unique(lengths):
        trees[int(length)] = grow(counts, np.flatnonzero(lengths == length), PLACE / share, leaf)

    def placed(batches: Iterable[pa.RecordBatch], passing: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [w.encode("latin-1") for w in batch.column("word").to_pylist()]
            own_counts, own_lengths, hashes = letter_counts(own), np.array([len(w) for w in own], int), batch.column("hash").to_numpy()
            at, rows = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for length in np.unique(own_lengths):
                every = np.flatnonzero(own_lengths == length)
                for other in (length - 1, length, length + 1) if passing else (length,):
                    # Lengths that the sample lacks are rare: each has one place, numbered downwards.
                    tree = trees.get(int(other), range(-int(other), 1 - int(other)))
                    more, fewer = (np.full(len(every), passing and allowed) for allowed in (other >= length, other <= length))
                    for box, found in reach(tree, own_counts, every, more, fewer):
                        for place in box if passing else [None]:
                            at.append(np.full(len(found), place) if passing else box.start + hashes[found] % len(box))
                            rows.append(found)
            taken = pa.array(np.concatenate(rows))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(at).astype(np.int64)), batch.column("word").take(taken), batch.column("n").take(taken)], ["place", "word", "n"])

    hashed = words.select("word", "n", F.xxhash64("word").alias("hash"))
    held, passing = (hashed.mapInArrow(lambda batches, p=p: placed(batches, p), "place long, word string, n long") for p in (False, True))
    found = meet(held, passing, Vocabulary, _search, "word string, n_near long, near_n long, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", F.col("best.word").alias("near"), (-F.col("best.n")).alias("near_n"))


def spelling_variants(documents: DataFrame, text: str = "text", shortest: int = SHORTEST, least_found: int = LEAST_FOUND, times: int = TIMES) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every word found at least ``least_found`` times.

    A word's ``form`` is its most frequent near word (of equals the first in
    code-point order) if that is found at least ``times`` (two or more) as often;
    ``root`` is where the forms lead in the end, or the word itself. Null and
    empty texts have no words; repeated rows count each time; other columns don't
    matter.
    """
    words = stored(count_words(documents, text, shortest).where(F.col("n") >= least_found), "words")
    near = words.join(near_words(words), "word", "left")
    is_form = F.col("near_n") >= times * F.col("n")
    named = stored(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n")), "forms")
    roots = named.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:  # each step doubles how far a root has been followed; counts grow at every form, so chains end
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return named.join(roots.select("word", "root"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
