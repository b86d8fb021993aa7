"""Words of Arrow text columns as 64-bit hashes, without a Python object per word.

A word is a maximal run of bytes that ``is_word`` marks; by default A-Z count as a-z. Bytes
from 0x80 up belong to words in both tables here, so words of any script stay
whole. Equal words have equal hashes; distinct words collide about as often as
random 64-bit numbers do. Nulls count as empty texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPAN = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 5
_POWERS = np.cumprod(np.full(_SPAN, _BASE, np.uint64))
_INVERSES = np.cumprod(np.full(_SPAN, pow(_BASE, -1, 1 << 64), np.uint64))
_LETTERS = np.random.default_rng(7).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _LETTERS.copy()
_FOLDED[65:91] = _FOLDED[97:123]

#: Everything but ASCII white space belongs to a word.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
#: ASCII letters, digits and everything beyond ASCII belong to a word.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[np.r_[48:58, 65:91, 97:123, 128:256]] = True


class Words(NamedTuple):
    """Words of several texts in order; text i has words ``firsts[i]:firsts[i + 1]``."""

    hashes: np.ndarray
    firsts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end, and where each text starts (one more at the end)."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    first, last = int(offsets[0]), int(offsets[-1])
    return (np.frombuffer(data, np.uint8)[first:last] if last > first else np.empty(0, np.uint8)), offsets - first


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of at most ``limit`` bytes of text, or of one row."""
    for batch in batches:
        offsets = text_bytes(batch.column(column))[1]
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def mix(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def word_bounds(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where words start and end; a text's end always ends a word."""
    inside = is_word[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    begins[cuts] = inside[cuts]
    stops[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(begins), np.flatnonzero(stops) + 1


def hash_words(texts: pa.Array, is_word: np.ndarray = NOT_SPACE, letters: int | None = None, fold: bool = True) -> Words:
    """Every word of every text, or just the first ``letters`` characters of each; without ``fold`` A-Z stay apart from a-z."""
    data, offsets = text_bytes(texts)
    starts, ends = word_bounds(data, offsets, is_word)
    if letters is not None:
        characters = np.append(np.flatnonzero((data & 0xC0) != 0x80), np.full(letters, len(data)))
        ends = np.minimum(ends, characters[np.searchsorted(characters, starts) + letters])
    hashes, values = np.empty(len(starts), np.uint64), _FOLDED if fold else _LETTERS
    at = 0
    while at < len(starts):
        low = starts[at]
        to = int(np.searchsorted(ends, low + _SPAN, "right"))
        if to > at:
            sums = np.zeros(ends[to - 1] - low + 1, np.uint64)
            np.cumsum(values[data[low : ends[to - 1]]] * _POWERS[: len(sums) - 1], out=sums[1:])
            hashes[at:to] = (sums[ends[at:to] - low] - sums[starts[at:to] - low]) * _INVERSES[starts[at:to] - low]
        else:  # one word longer than a span: its pieces' sums, chained
            to, total = at + 1, np.zeros(1, np.uint64)
            for piece in range(low, ends[at], _SPAN):
                part = values[data[piece : min(piece + _SPAN, ends[at])]]
                total = mix(total + np.sum(part * _POWERS[: len(part)], keepdims=True))
            hashes[at] = total[0]
        at = to
    return Words(mix(hashes), np.searchsorted(starts, offsets), starts, ends)


def shingles(words: Words, size: int) -> list[np.ndarray]:
    """For each text, a hash of every run of ``size`` words; of fewer words, one of the whole sequence; none without words."""
    total, short = np.zeros(max(0, len(words.hashes) - size + 1), np.uint64), {}
    for k in range(size):
        total = mix(total + words.hashes[k : k + len(total)])
    counts = np.diff(words.firsts)
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        own = np.zeros(1, np.uint64)
        for word in words.hashes[words.firsts[i] : words.firsts[i + 1]]:
            own = mix(own + word)
        short[i] = own
    return [short[i] if i in short else total[first : first + max(0, n - size + 1)] for i, (first, n) in enumerate(zip(words.firsts, counts))]
