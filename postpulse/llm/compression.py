"""Reject texts that compress far too well (repetition) or not at all (noise).

zstandard ratios (bytes before / after) of the whole text and of its fixed
chunks are held against limits that depend on the length: short texts hardly
compress, long ones do so a little better each time the length doubles. A text
fails if its own ratio leaves its band, or if more than ``CHUNK_SHARE`` of its
chunks leave the band of a chunk's length.

``learn_bands`` takes the limits from all texts that are labelled good, in steps of
half a doubling of the length. ``BANDS`` are wide limits for lengths (or whole
tables) with too few such texts; long texts are then still judged by their chunks.

Null text counts as empty; an empty text is in band. One row comes out for each
row that goes in, with its key, in any order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.words import NOT_SPACE, hash_words, mix, text_blocks, text_bytes

#: (bytes from, lowest ratio, highest ratio) of acceptable texts.
BANDS = ((0, 0.0, 4.0), (128, 0.6, 3.0), (512, 1.1, 3.2), (4096, 1.25, 3.5), (65536, 1.25, 4.5))
CHUNK = 4096
CHUNK_SHARE = 0.5
#: The first length of each step for which limits are learned.
STEPS = np.array([0, *[int(np.ceil(2 ** (i / 2))) for i in range(2, 64)]])
#: Good texts or chunks that a step needs for limits of its own.
LEAST_GOOD = 20
#: Spreads (median to the 16th or 84th percentile) between the median and a limit.
SPREADS = 4.0
SYMBOLS = b"[#*$%&|<>]"[1:-1]

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "ratio double, out_of_band boolean, n_chunks long, chunks_out_of_band long"
)


def repeated_words(words: np.ndarray, size: int = 3) -> int:
    """Words that lie in a window of ``size`` words found twice or more, the first one included."""
    if len(words) <= size:
        return 0
    windows = sum((mix(words[k : len(words) - size + 1 + k] + np.uint64(k)) for k in range(size)), np.uint64(0))
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    again = np.zeros(len(windows), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    covered = np.zeros(len(words), bool)
    for k in range(size):
        covered[k : k + len(again)] |= again
    return int(covered.sum())


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def in_band(size: int, ratio: float, bands=BANDS) -> bool:
    _, low, high = [b for b in bands if b[0] <= size][-1]
    return low <= ratio <= high


def _ratios(text: bytes, press: zstandard.ZstdCompressor, chunk: int) -> tuple[float, list[tuple[int, float]]]:
    """The ratio of the whole text, and length and ratio of each chunk if it has several."""
    parts = [text[k : k + chunk] for k in range(0, len(text), chunk)] if len(text) > chunk else []
    return len(text) / len(press.compress(text)) if text else 1.0, [(len(p), len(p) / len(press.compress(p))) for p in parts]


def _measure(batches: Iterable[pa.RecordBatch], schema: pa.Schema, bands, chunk: int) -> Iterator[pa.RecordBatch]:
    press = zstandard.ZstdCompressor(level=3)
    symbol = np.isin(np.arange(256), list(SYMBOLS))
    for block in text_blocks(batches):
        texts = block.column("text")
        data, offsets = text_bytes(texts)
        words = hash_words(texts, NOT_SPACE, fold=False)
        # Code points: bytes that don't continue a character.
        letters = np.concatenate([[0], np.cumsum(NOT_SPACE[data] & ((data & 0xC0) != 0x80))])
        symbols = np.concatenate([[0], np.cumsum(symbol[data])])
        rows = []
        for i in range(len(texts)):
            text = data[offsets[i] : offsets[i + 1]].tobytes()
            ratio, parts = _ratios(text, press, chunk)
            bad = sum(not in_band(*part, bands) for part in parts)
            own = words.hashes[words.firsts[i] : words.firsts[i + 1]]
            rows.append((len(own), repeated_lines(text), repeated_words(own), ratio, bool(text) and not in_band(len(text), ratio, bands), len(parts), bad))
        n, dup, again, ratios, out, parts, bad = zip(*rows)
        results = [n, np.diff(letters[offsets]), np.diff(symbols[offsets]), dup, again, ratios, out, parts, bad]
        yield pa.RecordBatch.from_arrays([block.column("key"), *[pa.array(x, f.type) for x, f in zip(results, list(schema)[1:])]], schema=schema)


def measure_texts(documents: DataFrame, key: str = "doc_id", text: str = "text", bands=BANDS, chunk: int = CHUNK) -> DataFrame:
    """Counts of words, symbols and repetition, and the compression ratios, of each text."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    source = documents.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))
    schema = StructType(source.schema.fields[:1] + StructType.fromDDL(MEASURES).fields)
    arrow = to_arrow_schema(schema)
    measured = source.mapInArrow(lambda batches: _measure(batches, arrow, bands, chunk), schema)
    return measured.withColumnRenamed("key", key)


def learn_bands(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", chunk: int = CHUNK) -> tuple[tuple[int, float, float], ...]:
    """Bands around the ratios of all texts whose ``label`` is 1, and of their chunks.

    Only ratios meet the labels, so that no text has to move. They are counted to
    four decimals, which bounds what the percentiles of a step are taken from.
    """
    good = labels.where(F.col(f"`{label}`") == 1).select(F.col(f"`{key}`").alias("key")).where("key IS NOT NULL").distinct()
    texts = documents.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text")).where("key IS NOT NULL")

    def measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=3)
        for block in text_blocks(batches):
            found = []
            for i, text in enumerate(block.column("text").cast(pa.large_binary()).to_pylist()):
                if text:
                    ratio, parts = _ratios(text, press, chunk)
                    found += [(i, len(text), ratio), *[(i, *part) for part in parts]]
            if found:
                rows, sizes, ratios = map(np.array, zip(*found))
                steps = pa.array(np.searchsorted(STEPS, sizes, "right") - 1, pa.int32())
                yield pa.RecordBatch.from_arrays([block.column("key").take(pa.array(rows)), steps, pa.array(ratios)], ["key", "step", "ratio"])

    ratios = texts.mapInArrow(measured, f"key {texts.schema['key'].dataType.simpleString()}, step int, ratio double").join(good, "key")
    counted = ratios.groupBy("step", F.round("ratio", 4)).agg(F.min("ratio").alias("ratio"), F.count("*").alias("n"))
    step = Window.partitionBy("step")
    ranked = counted.select("step", "ratio", F.sum("n").over(step.orderBy("ratio")).alias("rank"), F.sum("n").over(step).alias("n"))
    steps = ranked.groupBy("step", "n").agg(F.array(*[F.min(F.when(F.col("rank") >= F.col("n") * share, F.col("ratio"))) for share in (0.16, 0.5, 0.84)]).alias("at"))
    learned = {r["step"]: r["at"] for r in steps.where(F.col("n") >= LEAST_GOOD).collect()}
    bands = []
    for step, first in enumerate(STEPS.tolist()):
        _, least, most = [b for b in BANDS if b[0] <= first][-1]
        if step in learned:
            low, middle, high = learned[step]
            least, most = middle - SPREADS * (middle - low), middle + SPREADS * (high - middle)
        bands.append((first, least, most))
    return tuple(bands)


def compression_verdicts(documents: DataFrame, key: str = "doc_id", text: str = "text", bands=BANDS, chunk: int = CHUNK, chunk_share: float = CHUNK_SHARE) -> DataFrame:
    """``measure_texts`` and ``kept``: whether the whole text and enough of its chunks are in their bands."""
    measured = measure_texts(documents, key, text, bands, chunk)
    kept = ~F.col("out_of_band") & (F.col("chunks_out_of_band") <= F.col("n_chunks") * chunk_share)
    return measured.withColumn("kept", kept)
