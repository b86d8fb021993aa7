"""Per-row operators on messages and posts: decode, flatten, shape, score.

Every operator here is a narrow projection or filter: one row out per row in
(or fewer, for filters), no shuffle, and the same code runs on a table or a
stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.codec import (
    decode_utf8,
    format_created_at,
    ingest_timestamp,
    parse_minimal_post,
    parse_post,
)
from postpulse.functions.scoring import Lexicon, score_text
from postpulse.functions.selection import DEFAULT_KEYWORDS, DEFAULT_LANGUAGE, keyword_match, language_match
from postpulse.schemas import MINIMAL_POST, POST


def decode_messages(messages: DataFrame, keep=("topic", "partition", "offset")) -> DataFrame:
    """Decode each message ``value`` into the six post fields.

    ``keep`` names message columns to carry in front of the post fields (for
    example the offsets that identify a message). Undecodable values give null
    fields; no row is dropped.
    """
    post = parse_post(decode_utf8(F.col("value"))).alias("post")
    return messages.select(*[F.col(c) for c in keep], post).select(
        *keep, *[F.col(f"post.{f}").alias(f) for f in POST.fieldNames()]
    )


def flatten_post(messages: DataFrame) -> DataFrame:
    """The six post fields of each message as flat columns; transport fields dropped."""
    return decode_messages(messages, keep=())


def decode_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Decode each JSON line into ``text`` and ``created_at``; bad lines give nulls."""
    post = parse_minimal_post(F.col(value)).alias("post")
    return lines.select(post).select(*[F.col(f"post.{f}").alias(f) for f in MINIMAL_POST.fieldNames()])


def score_posts(posts: DataFrame, lexicon: Lexicon, keep_cleaned: bool = True, **thresholds) -> DataFrame:
    """Add ``cleaned_text``, ``polarity``, ``subjectivity`` and ``sentiment`` to every post.

    Null text gives null cleaned text, 0.0, 0.0 and ``Neutral``.
    """
    return score_text(posts, lexicon, "text", keep_cleaned=keep_cleaned, **thresholds)


def score_minimal_posts(posts: DataFrame, lexicon: Lexicon, **thresholds) -> DataFrame:
    """Score two-field posts: ``polarity``, ``subjectivity``, ``sentiment``, no cleaned text."""
    return score_text(posts, lexicon, "text", keep_cleaned=False, **thresholds)


def monitor_view(scored: DataFrame) -> DataFrame:
    """The four columns the row monitor shows."""
    return scored.select("text", "polarity", "subjectivity", "sentiment")


def pad_minimal_posts(posts: DataFrame, clock: Column | None = None) -> DataFrame:
    """Pad two-field posts to the six-field schema and stamp them with the ingest clock.

    ``id``, ``author_id`` and ``lang`` are null; ``timestamp`` is the clock (the
    current time by default) in epoch seconds.
    """
    return posts.select(
        F.lit(None).cast("string").alias("id"),
        F.col("text"),
        F.col("created_at"),
        F.lit(None).cast("string").alias("author_id"),
        F.lit(None).cast("string").alias("lang"),
        ingest_timestamp(clock).alias("timestamp"),
    )


def post_envelope(records: DataFrame, clock: Column | str | None = None) -> DataFrame:
    """Shape polled records into six-field posts.

    ``id`` and ``author_id`` become their decimal digits, ``created_at`` the UTC
    text form, and ``timestamp`` the producer clock in epoch seconds (``clock``,
    by default the current time).
    """
    return records.select(
        F.col("id").cast("string").alias("id"),
        F.col("text").cast("string").alias("text"),
        format_created_at(F.col("created_at")).alias("created_at"),
        F.col("author_id").cast("string").alias("author_id"),
        F.col("lang").cast("string").alias("lang"),
        ingest_timestamp(clock).alias("timestamp"),
    )


def minimal_envelope(records: DataFrame) -> DataFrame:
    """Shape polled records into two-field posts: ``text`` and ``created_at`` text."""
    return records.select(
        F.col("text").cast("string").alias("text"),
        format_created_at(F.col("created_at")).alias("created_at"),
    )


def select_posts(
    records: DataFrame,
    keywords=DEFAULT_KEYWORDS,
    language: str | None = DEFAULT_LANGUAGE,
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """Records that match any keyword and the language (an empty language accepts all)."""
    return records.where(keyword_match(text, keywords) & language_match(lang, language))
