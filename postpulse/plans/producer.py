"""Producer-side jobs over polled records: selection, shaping and encoding.

The producer polls a search service, keeps posts that mention a tracked keyword
in the wanted language, shapes each into a post and publishes it as one JSON
message (or one JSON line on the relay path).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.codec import encode_minimal_post, encode_post as encode_post_col, parse_minimal_post
from postpulse.session import scratch_path
from postpulse.streaming.sinks import publish_kafka, write_lines
from postpulse.functions.codec import format_created_at as format_created_at_col
from postpulse.functions.codec import ingest_timestamp as ingest_timestamp_col
from postpulse.functions.selection import DEFAULT_KEYWORDS, DEFAULT_LANGUAGE, keyword_match, language_match
from postpulse.operators import posts as P
from postpulse.operators import trends as R
from postpulse.operators.rules import rule_matches, rule_sentiment, rule_trend
from postpulse.plans import inputs as I
from postpulse.sources.messages import DEFAULT_TOPIC
from postpulse.sources.tables import ensure_parallelism


def keyword_filter(spark: SparkSession, folder: str, keywords=DEFAULT_KEYWORDS) -> DataFrame:
    """Polled records that mention any keyword, all columns unchanged."""
    return I.records(spark, folder).where(keyword_match("text", keywords))


def language_filter(spark: SparkSession, folder: str, language: str | None = DEFAULT_LANGUAGE) -> DataFrame:
    """Polled records of one language code, exactly as given."""
    return I.records(spark, folder).where(language_match("lang", language))


def post_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Each polled record as a six-field post; the poll time is the producer clock."""
    return P.post_envelope(I.records(spark, folder), clock=F.col("poll_time"))


def minimal_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Each polled record as a two-field post."""
    return P.minimal_envelope(I.records(spark, folder))


def format_created_at(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's authoring time in the producer's text form."""
    return I.records(spark, folder).select(
        "poll_id", "id", format_created_at_col(F.col("created_at")).alias("created_at_text")
    )


def ingest_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Each record stamped with the producer clock (its poll time) in epoch seconds."""
    return I.records(spark, folder).select("poll_id", "id", ingest_timestamp_col(F.col("poll_time")).alias("timestamp"))


def encode_post(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's six-field post as one JSON object, nulls written explicitly."""
    recs = I.records(spark, folder)
    envelope = recs.select(
        "poll_id",
        F.col("id").alias("record_id"),
        F.col("id").cast("string").alias("id"),
        F.col("text"),
        format_created_at_col(F.col("created_at")).alias("created_at"),
        F.col("author_id").cast("string").alias("author_id"),
        F.col("lang"),
        ingest_timestamp_col(F.col("poll_time")).alias("timestamp"),
    )
    return envelope.select("poll_id", F.col("record_id").alias("id"), encode_post_col().alias("json"))


def kafka_publish(
    spark: SparkSession,
    folder: str,
    keywords=DEFAULT_KEYWORDS,
    language: str | None = DEFAULT_LANGUAGE,
    topic: str = DEFAULT_TOPIC,
    bootstrap_servers: str | None = None,
) -> DataFrame:
    """Selected records as unkeyed messages: the post columns plus ``key``, ``value``, ``topic``.

    ``value`` is the UTF-8 JSON of the post. With ``bootstrap_servers`` the
    messages are published there; without, they are only returned.
    """
    selected = P.select_posts(ensure_parallelism(I.records(spark, folder)), keywords, language)
    posts = P.post_envelope(selected, clock=F.col("poll_time"))
    published = posts.select(
        *posts.columns,
        F.lit(None).cast("binary").alias("key"),
        F.encode(encode_post_col(), "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
    )
    if bootstrap_servers:
        publish_kafka(published, bootstrap_servers)
    return published


def json_lines_publish(
    spark: SparkSession,
    folder: str,
    keywords=DEFAULT_KEYWORDS,
    language: str = DEFAULT_LANGUAGE,
) -> DataFrame:
    """Selected records written as newline-delimited JSON holding ``text`` and ``created_at``.

    On the relay path the language always applies. The lines are written as
    text files under the session's checkpoint folder; the result is read back
    from them, each line with the two fields it decodes to.
    """
    selected = P.select_posts(ensure_parallelism(I.records(spark, folder)), keywords, language or DEFAULT_LANGUAGE)
    lines = P.minimal_envelope(selected).select(encode_minimal_post().alias("line"))
    path = scratch_path(spark, "json-lines")
    write_lines(lines, path)
    written = spark.read.text(path).select(F.col("value").alias("line"))
    decoded = written.select(parse_minimal_post(F.col("line")).alias("p"), "line")
    return decoded.select("p.text", "p.created_at", "line")


def keyword_rule_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of polled records and the tracked-keyword rules they match."""
    recs = ensure_parallelism(I.records(spark, folder).select("poll_id", "id", "text", "lang"))
    return rule_matches(recs, I.rules(spark, folder)).select("rule_id", "poll_id", "id")


def keyword_rule_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Per tracked-keyword rule: matching messages, mean scores and label counts."""
    return rule_sentiment(I.scored(spark, folder, keep_cleaned=False), I.rules(spark, folder))


def sentiment_by_rule_trend(spark: SparkSession, folder: str, bucket: str = "1 hour") -> DataFrame:
    """Per tracked-keyword rule and hour of authoring time: matching messages and their sentiment."""
    return rule_trend(I.scored(spark, folder, keep_cleaned=False), I.rules(spark, folder), bucket)


def engagement_by_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Mean reposts, replies, likes and quotes per label, from the newest poll of each post."""
    newest = R.newest_records(I.records(spark, folder))
    return R.engagement_by_sentiment(P.score_posts(newest, I.lexicon(spark, folder), keep_cleaned=False))


def poll_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Polls that returned only new posts and as many as a request can: some may be missing."""
    return R.poll_coverage(I.records(spark, folder))
