"""Jobs over the message log: decoding, cleaning, scoring and per-group metrics.

Each job takes a session and the folder holding the tables and returns a
DataFrame; nothing is collected. Message-level outputs carry ``partition`` and
``offset``, which identify a message of one topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions import text as T
from postpulse.functions.codec import decode_utf8 as decode_utf8_col
from postpulse.functions.codec import parse_created_at as parse_created_at_col
from postpulse.functions.scoring import classify_sentiment as classify_col
from postpulse.functions.scoring import score_text
from postpulse.operators import metrics as M
from postpulse.operators import posts as P
from postpulse.operators import trends as R
from postpulse.operators.quarantine import malformed_messages as malformed_op
from postpulse.plans import inputs as I
from postpulse.sources.messages import DEFAULT_TOPIC
from postpulse.session import scratch_path
from postpulse.schemas import POST_FIELDS, STORE_COLUMNS
from postpulse.sources.tables import ensure_parallelism


def decode_utf8(spark: SparkSession, folder: str) -> DataFrame:
    """Every message's bytes as text, all topics; invalid bytes become U+FFFD."""
    log = I.messages(spark, folder, topic=None)
    return log.select("topic", "partition", "offset", decode_utf8_col(F.col("value")).alias("value_text"))


def parse_post(spark: SparkSession, folder: str) -> DataFrame:
    """Every message decoded into the six post fields, all topics."""
    return I.decoded(spark, folder, topic=None, keep=("topic", "partition", "offset"))


def flatten_post(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The six post fields of each message of ``topic``; transport fields dropped."""
    return I.decoded(spark, folder, topic, keep=())


def _text_step(spark: SparkSession, folder: str, fn) -> DataFrame:
    posts = I.decoded(spark, folder, keep=("partition", "offset"))
    return posts.select("partition", "offset", fn(F.col("text")).alias("result"))


def strip_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Post text with links deleted."""
    return _text_step(spark, folder, T.strip_urls)


def strip_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Post text with @-mentions deleted."""
    return _text_step(spark, folder, T.strip_mentions)


def strip_hash_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Post text with hash marks deleted."""
    return _text_step(spark, folder, T.strip_hash_marks)


def strip_repost_marker(spark: SparkSession, folder: str) -> DataFrame:
    """Post text with the repost marker deleted."""
    return _text_step(spark, folder, T.strip_repost_marker)


def strip_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Post text with everything but word characters and whitespace deleted."""
    return _text_step(spark, folder, T.strip_symbols)


def trim_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    """Post text trimmed of Unicode whitespace at both ends."""
    return _text_step(spark, folder, T.trim_whitespace)


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned text of each message."""
    posts = I.decoded(spark, folder, keep=("partition", "offset"))
    return posts.select("partition", "offset", T.clean_text(F.col("text")).alias("cleaned_text"))


def _scores(spark: SparkSession, folder: str) -> DataFrame:
    posts = I.decoded(spark, folder, keep=("partition", "offset"))
    scored = score_text(posts, I.lexicon(spark, folder), keep_cleaned=False)
    return scored.select("partition", "offset", F.struct("polarity", "subjectivity").alias("s"))


def polarity(spark: SparkSession, folder: str) -> DataFrame:
    """Lexicon polarity of each message's cleaned text."""
    return _scores(spark, folder).select("partition", "offset", F.col("s.polarity").alias("polarity"))


def subjectivity(spark: SparkSession, folder: str) -> DataFrame:
    """Lexicon subjectivity of each message's cleaned text."""
    return _scores(spark, folder).select("partition", "offset", F.col("s.subjectivity").alias("subjectivity"))


def classify_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Each message's polarity and its three-way label."""
    pol = polarity(spark, folder)
    return pol.select("partition", "offset", "polarity", classify_col("polarity").alias("sentiment"))


def score_posts(spark: SparkSession, folder: str) -> DataFrame:
    """The store rows: six post fields, cleaned text, scores and label, one per message."""
    return I.scored(spark, folder)


def monitor_view(spark: SparkSession, folder: str) -> DataFrame:
    """Text, scores and label of each scored message."""
    return P.monitor_view(I.scored(spark, folder))


def metrics_by_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """How many posts are positive, neutral and negative, and their mean scores."""
    return M.metrics_by_sentiment(I.scored(spark, folder, keep_cleaned=False))


def sentiment_by_author(spark: SparkSession, folder: str) -> DataFrame:
    """Volume, mean scores and label counts per author."""
    return M.sentiment_by_author(I.scored(spark, folder, keep_cleaned=False))


def sentiment_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Count and mean scores per language and label."""
    return M.sentiment_by_language(I.scored(spark, folder, keep_cleaned=False))


def parse_created_at(spark: SparkSession, folder: str) -> DataFrame:
    """Each message's authoring time text and the instant it names."""
    posts = I.decoded(spark, folder, keep=("partition", "offset"))
    return posts.select("partition", "offset", "created_at", parse_created_at_col(F.col("created_at")).alias("event_time"))


def sentiment_trend(spark: SparkSession, folder: str, bucket: str = "1 hour") -> DataFrame:
    """Post count and mean scores per hour of authoring time."""
    return M.sentiment_trend(I.scored(spark, folder, keep_cleaned=False), bucket)


def sentiment_trend_by_label(spark: SparkSession, folder: str, bucket: str = "1 hour") -> DataFrame:
    """Per hour of authoring time: posts, label counts and mean scores."""
    return M.sentiment_trend_by_label(I.scored(spark, folder, keep_cleaned=False), bucket)


def late_posts(spark: SparkSession, folder: str, max_lag_seconds: float = 86_400.0) -> DataFrame:
    """Messages sent more than a day after their authoring time, with the lag."""
    posts = I.decoded(spark, folder, keep=("partition", "offset"))
    return M.late_posts(posts, max_lag_seconds).select("partition", "offset", "id", "event_time", "lag_seconds")


def dedup_posts(spark: SparkSession, folder: str) -> DataFrame:
    """The store rows counting each post id once: its first message by broker order."""
    posts = M.first_per_post(I.decoded(spark, folder, keep=("broker_time", "partition", "offset")), columns=POST_FIELDS)
    return P.score_posts(posts, I.lexicon(spark, folder)).select(*STORE_COLUMNS)


def trending_hashtags(spark: SparkSession, folder: str, most: int = 10) -> DataFrame:
    """The most used hashtags of each day, every post counted once."""
    return R.trending_hashtags(dedup_posts(spark, folder), most)


def link_waves(spark: SparkSession, folder: str, gap_hours: int = 24) -> DataFrame:
    """Waves of posts that share a link, every post counted once."""
    return R.link_waves(dedup_posts(spark, folder), gap_hours)


def negative_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Hours in which negative posts are unusually frequent."""
    return R.negative_spikes(I.scored(spark, folder, keep_cleaned=False))


def distinct_posts_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Per label: messages and approximate distinct post ids."""
    return M.distinct_posts_approx(I.scored(spark, folder, keep_cleaned=False))


def polarity_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate polarity quantiles over all scored messages."""
    return M.polarity_quantiles_approx(I.scored(spark, folder, keep_cleaned=False))


def malformed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that do not decode into a post, with the reason, kept as their own table.

    The quarantined messages are appended to a Parquet table under the
    session's checkpoint folder and read back from it; scoring of all messages
    is unaffected (undecodable ones score as Neutral null posts).
    """
    log = ensure_parallelism(I.messages(spark, folder))
    path = scratch_path(spark, "quarantine")
    bad = malformed_op(log)
    bad.write.mode("append").parquet(path)
    return spark.read.schema(bad.schema).parquet(path)
