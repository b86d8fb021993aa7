"""Drop lines that many documents share (menus, footers, licence lines).

Each line has a key: the line without white space at its ends, A-Z lower-cased.
Keys are hashed and counted once per document; lines whose key occurs in
``min_documents`` documents or more go everywhere, the others are put together
again in their order.

Every row of the input is one document, also when rows repeat (unless copies are
not to be counted). Null text counts
as empty, and an empty text has one empty line. Blank lines have an empty key,
which is shorter than ``min_chars`` and so always stays. A document that loses
all its lines keeps an empty text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.frames import as_row, with_results
from postpulse.session import stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lines_of(text: str | Column) -> Column:
    """The text's lines; null text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_hash(line: Column, min_chars: int = 1) -> Column:
    """A hash of the line's key, or null for keys that are too short to count."""
    key = F.translate(F.btrim(line, F.lit(WHITE_SPACE)), UPPER, LOWER)
    return F.when(F.length(key) >= min_chars, F.xxhash64(key))


def drop_common_lines(documents: DataFrame, text: str = "text", min_documents: int = 10, min_chars: int = 1, count_copies: bool = True) -> DataFrame:
    """``documents`` with common lines gone from ``text``, and the columns ``n_lines`` (before) and ``n_dropped``.

    The lines' hashes are worked out once and stored, as they are both counted and
    looked up. Texts are looked up by digest, so copies are worked out once. A key that a
    third of all documents share is pre-aggregated before it is counted, and the
    table of common keys has it once, so that the join can split its lines.

    Without ``count_copies``, documents with the same text count as one, so that a
    text with many copies doesn't lose lines that no other text has.
    """
    source = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    hashes = F.transform(lines_of(source), lambda line: line_hash(line, min_chars))
    hashed = stored(documents.select(F.md5(source.cast("binary")).alias("digest"), hashes.alias("lines")), "lines")
    common = (
        (hashed if count_copies else hashed.dropDuplicates(["digest"])).select(F.explode(F.array_distinct("lines")).alias("line"))
        .where(F.col("line").isNotNull())
        .groupBy("line")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= min_documents)
        .select("line")
    )
    dropped = (
        hashed.select("digest", F.posexplode("lines").alias("place", "line"))
        .where(F.col("line").isNotNull())
        .join(common, "line")
        .groupBy("digest")
        .agg(F.collect_set("place").alias("places"))
    )
    # The lines travel as a list: after the join they are plain data, not split again for each line that stays.
    rows = documents.select(as_row(documents.drop(text)), lines_of(source).alias("lines"), F.md5(source.cast("binary")).alias("digest"))
    places = F.coalesce("places", F.array().cast("array<int>"))
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), places)
    kept = F.when(F.size(places) == 0, F.col("lines")).when(F.size(places) < F.size("lines"), F.transform(stay, lambda i: F.get("lines", i)))
    results = {
        text: F.coalesce(F.array_join(kept, "\n"), F.lit("")),
        "n_lines": F.size("lines").cast("long"),
        "n_dropped": F.size(places).cast("long"),
    }
    return rows.join(dropped, "digest", "left").select(*with_results(documents, results))
