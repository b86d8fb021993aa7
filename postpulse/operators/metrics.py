"""Aggregates over scored posts: per label, author, language, rule and time bucket.

All are hash aggregates with partial (map-side) aggregation, so a hot key such
as a bot author with a third of all posts is reduced to one partial row per
map task before the shuffle; no group is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.codec import parse_created_at
from postpulse.schemas import STORE_COLUMNS


def _label_counts():
    return [
        F.count_if(F.col("sentiment") == F.lit("Positive")).cast("bigint").alias("positive"),
        F.count_if(F.col("sentiment") == F.lit("Neutral")).cast("bigint").alias("neutral"),
        F.count_if(F.col("sentiment") == F.lit("Negative")).cast("bigint").alias("negative"),
    ]


def metrics_by_sentiment(scored: DataFrame) -> DataFrame:
    """Count, mean polarity and mean subjectivity per label; absent labels have no row."""
    return scored.groupBy("sentiment").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("polarity").alias("avg_polarity"),
        F.avg("subjectivity").alias("avg_subjectivity"),
    )


def sentiment_by_author(scored: DataFrame) -> DataFrame:
    """Posts, mean scores and label counts per decoded author id (null is a group)."""
    return scored.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg("polarity").alias("avg_polarity"),
        F.avg("subjectivity").alias("avg_subjectivity"),
        *_label_counts(),
    )


def sentiment_by_language(scored: DataFrame) -> DataFrame:
    """Count and mean scores per (language as decoded, label)."""
    return scored.groupBy("lang", "sentiment").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("polarity").alias("avg_polarity"),
        F.avg("subjectivity").alias("avg_subjectivity"),
    )


def with_event_time(posts: DataFrame, created_at: str = "created_at") -> DataFrame:
    """Add ``event_time``: the authoring time text read as a timestamp."""
    return posts.withColumn("event_time", parse_created_at(F.col(created_at)))


def bucket_start(time: str, bucket: str) -> Column:
    """Start of the ``bucket`` (such as ``1 hour``) that holds ``time``, aligned to 1970 in UTC; null without a time.

    Unlike ``window`` it filters nothing. Rows without a time are best dropped
    after the aggregation, by a count: a filter before it would reach the scan
    and decode every message a second time.
    """
    micros = F.unix_micros(F.col(time))
    length = F.expr(f"unix_micros(timestamp_micros(0) + INTERVAL {bucket})")
    return F.timestamp_micros(micros - F.pmod(micros, length))


def sentiment_trend(scored: DataFrame, bucket: str = "1 hour") -> DataFrame:
    """Count and mean scores per ``bucket`` of authoring time, aligned to UTC.

    Rows without an authoring time are left out; every other row counts however
    old it is.
    """
    timed = scored if "event_time" in scored.columns else with_event_time(scored)
    return (
        timed.groupBy(bucket_start("event_time", bucket).alias("bucket_start"))
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.avg("polarity").alias("avg_polarity"),
            F.avg("subjectivity").alias("avg_subjectivity"),
            F.count("event_time").alias("_timed"),
        )
        .where(F.col("_timed") > 0)
        .drop("_timed")
    )


def sentiment_trend_by_label(scored: DataFrame, bucket: str = "1 hour") -> DataFrame:
    """Per ``bucket`` of authoring time: count, label counts (zero-filled) and mean scores."""
    timed = scored if "event_time" in scored.columns else with_event_time(scored)
    return (
        timed.groupBy(bucket_start("event_time", bucket).alias("bucket_start"))
        .agg(
            F.count(F.lit(1)).alias("count"),
            *_label_counts(),
            F.avg("polarity").alias("avg_polarity"),
            F.avg("subjectivity").alias("avg_subjectivity"),
            F.count("event_time").alias("_timed"),
        )
        .where(F.col("_timed") > 0)
        .drop("_timed")
    )


def first_per_post(scored: DataFrame, order=("broker_time", "partition", "offset"), columns=STORE_COLUMNS) -> DataFrame:
    """Keep the first message of every non-null post id; rows with a null id all stay.

    "First" is the smallest ``order`` tuple. One aggregation does both: rows are
    grouped by the post id, or, without an id, by a key unique to the message
    (its ``order`` values), so those groups hold one row each. ``min_by`` is a
    mergeable aggregate, so a post resent many times is reduced on the map side
    instead of being gathered into one task.
    """
    cols = list(columns)
    payload = F.struct(*[F.col(c) for c in cols])
    rank = F.struct(*[F.col(c) for c in order])
    key = F.when(F.col("id").isNotNull(), F.struct(F.lit(True).alias("has_id"), F.col("id").alias("id"), F.lit(None).alias("rank"))).otherwise(
        F.struct(F.lit(False).alias("has_id"), F.lit(None).cast("string").alias("id"), rank.alias("rank"))
    )
    return (
        scored.groupBy(key.alias("_post"))
        .agg(F.min_by(payload, rank).alias("_row"))
        .select(*[F.col(f"_row.{c}").alias(c) for c in cols])
    )


def distinct_posts_approx(scored: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per label: exact message count and approximate distinct non-null post ids.

    A DataSketches HLL sketch per label (``2**lg_config_k`` buckets; at 14 the
    relative standard error is about 0.8%), merged across tasks, so the ids
    themselves are never shuffled; the sketches can also be kept and unioned
    across days.
    """
    return scored.groupBy("sentiment").agg(
        F.count(F.lit(1)).alias("messages"),
        F.hll_sketch_estimate(F.hll_sketch_agg("id", lg_config_k)).alias("distinct_ids"),
    )


#: Quantiles reported by default.
DEFAULT_QUANTILES = (0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def polarity_quantiles_approx(scored: DataFrame, quantiles=DEFAULT_QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate polarity quantiles; the rank error is at most ``1 / accuracy`` of the rows.

    One mergeable quantile sketch per task, combined after a tiny shuffle.
    """
    qs = [float(q) for q in quantiles]
    values = scored.agg(F.percentile_approx("polarity", qs, accuracy).alias("v"))
    return values.select(
        F.posexplode(F.col("v")).alias("i", "polarity")
    ).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("quantile"),
        F.col("polarity"),
    )


def late_posts(posts: DataFrame, max_lag_seconds: float = 86_400.0) -> DataFrame:
    """Posts whose producer timestamp is more than ``max_lag_seconds`` after the authoring time."""
    timed = with_event_time(posts)
    lag = F.col("timestamp") - F.unix_micros(F.col("event_time")) / F.lit(1_000_000.0)
    return timed.withColumn("lag_seconds", lag).where(F.col("lag_seconds") > F.lit(float(max_lag_seconds)))
