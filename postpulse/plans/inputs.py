"""Shared inputs of the jobs: the message log, the lexicon, the store, polled records.

Every job reads its tables from one folder of Parquet files (``<folder>/<table>.parquet``).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from postpulse.functions.scoring import Lexicon, load_lexicon
from postpulse.operators.posts import decode_messages, score_posts
from postpulse.sources.messages import DEFAULT_TOPIC, subscribe
from postpulse.sources.store import committed_rows, empty_store
from postpulse.sources.tables import ensure_parallelism, read_table

MESSAGES = "post_messages"
LINES = "post_lines"
RECORDS = "api_records"
ARCHIVE = "sentiment_archive"
COMMITS = "archive_commits"
LEXICON = "lexicon"
RULES = "track_rules"


def messages(spark: SparkSession, folder: str, topic: str | None = DEFAULT_TOPIC) -> DataFrame:
    """The message log, restricted to ``topic`` (all topics when None)."""
    log = read_table(spark, folder, MESSAGES)
    return log if topic is None else subscribe(log, topic)


def decoded(
    spark: SparkSession,
    folder: str,
    topic: str | None = DEFAULT_TOPIC,
    keep=("partition", "offset"),
) -> DataFrame:
    """Decoded posts of the message log with the message columns ``keep`` in front.

    ``broker_time`` may be kept: it is the message's broker timestamp.
    """
    log = messages(spark, folder, topic).withColumnRenamed("timestamp", "broker_time")
    return decode_messages(ensure_parallelism(log), keep=keep)


def lexicon(spark: SparkSession, folder: str) -> Lexicon:
    """The scoring lexicon table, size-checked."""
    return load_lexicon(read_table(spark, folder, LEXICON))


def scored(
    spark: SparkSession,
    folder: str,
    topic: str | None = DEFAULT_TOPIC,
    keep=(),
    keep_cleaned: bool = True,
) -> DataFrame:
    """Scored posts of the message log (the store rows), with ``keep`` columns in front."""
    return score_posts(decoded(spark, folder, topic, keep), lexicon(spark, folder), keep_cleaned=keep_cleaned)


def store(spark: SparkSession, folder: str) -> DataFrame:
    """The committed rows of the archived store; a missing store has none, one without its commit log is an error."""
    try:
        archive = read_table(spark, folder, ARCHIVE)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return empty_store(spark)
        raise
    return committed_rows(archive, read_table(spark, folder, COMMITS))


def records(spark: SparkSession, folder: str) -> DataFrame:
    """Posts as returned by each poll of the search service."""
    return read_table(spark, folder, RECORDS)


def lines(spark: SparkSession, folder: str) -> DataFrame:
    """The line stream's lines as a table (``value string``)."""
    return ensure_parallelism(read_table(spark, folder, LINES))


def rules(spark: SparkSession, folder: str) -> DataFrame:
    """The tracked-keyword rules."""
    return read_table(spark, folder, RULES)
