"""What people talk about, when they sound worse than usual, and what the polls return."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.selection import post_tokens
from postpulse.functions.text import URL_PATTERN
from postpulse.operators.metrics import bucket_start, with_event_time

HOUR = 3600


def trending_hashtags(scored: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` used hashtags of each UTC day of authoring, with posts, authors and mean polarity.

    A post counts once for each of its hashtags, whatever their case. Days and
    hashtags are counted in parts before any shuffle, and each task hands on only
    its own leaders of a day, so a busy day or tag never lands whole in one task.
    """
    hashtags = F.array_distinct(F.filter(post_tokens("text"), lambda t: t.startswith("#")))
    tagged = with_event_time(scored).select(F.to_date(F.date_trunc("day", "event_time")).alias("day"), "author_id", "polarity", F.explode(hashtags).alias("hashtag"))
    authors = tagged.where(F.col("day").isNotNull()).groupBy("day", "hashtag", "author_id").agg(F.count("*").alias("posts"), F.sum("polarity").alias("polarity"))
    used = authors.groupBy("day", "hashtag").agg(F.sum("posts").alias("posts"), F.count("author_id").alias("authors"), (F.sum("polarity") / F.sum("posts")).alias("avg_polarity"))
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("posts"), "hashtag")).cast("bigint")
    return used.withColumn("rank", rank).where(F.col("rank") <= most).select("day", "rank", "hashtag", "posts", "authors", "avg_polarity")


def negative_spikes(scored: DataFrame, hours: int = 24, least: int = 10, times: float = 2.0) -> DataFrame:
    """One row per hour of authoring time: its posts, the share of negative ones, and whether that is a spike.

    ``baseline_share`` is the share over all posts of the ``hours`` before; an
    hour of at least ``least`` posts is a spike when its own share is more than
    ``times`` that. Posts are reduced to hours first. Each hour then adds its two
    counts to the hours after it, so gaps need no filling and nothing is sorted.
    """
    timed = with_event_time(scored).groupBy(bucket_start("event_time", "1 hour").alias("bucket_start"))
    counted = timed.agg(F.count("*").alias("count"), F.count_if(F.col("sentiment") == "Negative").alias("negative"), F.count("event_time").alias("timed"))
    by_hour = counted.where(F.col("timed") > 0).drop("timed")
    start = F.unix_seconds("bucket_start")
    after = by_hour.select(F.explode(F.sequence(start + HOUR, start + hours * HOUR, F.lit(HOUR).cast("long"))).alias("at"), F.col("count").alias("n"), F.col("negative").alias("bad"))
    before = after.groupBy("at").agg((F.sum("bad") / F.sum("n")).alias("baseline_share"))
    share = F.col("negative") / F.col("count")
    spike = (F.col("count") >= least) & (share > times * F.col("baseline_share"))
    return by_hour.join(before, F.unix_seconds("bucket_start") == F.col("at"), "left").select("bucket_start", "count", share.alias("negative_share"), "baseline_share", F.coalesce(spike, F.lit(False)).alias("spike"))


def link_waves(scored: DataFrame, gap_hours: int = 24) -> DataFrame:
    """How each link spread: its posts in waves that ``gap_hours`` without a post end.

    One row per link and wave: when and by whom it was started, its end, posts,
    distinct authors and mean polarity. Posts in one stretch of ``gap_hours``
    always share a wave, so each link is reduced to such stretches first; even a
    link in a third of all posts then has few rows to put in order.
    """
    length = gap_hours * HOUR * 1_000_000
    links = F.array_distinct(F.regexp_extract_all("text", F.lit(URL_PATTERN), 0))
    posts = with_event_time(scored).select("event_time", "author_id", "polarity", F.explode(links).alias("link")).where(F.col("event_time").isNotNull())
    stretch = F.floor(F.unix_micros("event_time") / length).alias("stretch")
    start = F.struct("event_time", F.col("author_id").isNull().alias("unknown"), "author_id")
    parts = posts.groupBy("link", stretch, "author_id").agg(F.count("*").alias("posts"), F.sum("polarity").alias("polarity"), F.min(start).alias("start"), F.max("event_time").alias("end"))
    stretches = parts.groupBy("link", "stretch").agg(F.min("start.event_time").alias("first"), F.max("end").alias("last"))
    order = Window.partitionBy("link").orderBy("stretch")
    new = F.coalesce(F.unix_micros("first") - F.unix_micros(F.lag("last").over(order)) > length, F.lit(True))
    waves = stretches.select("link", "stretch", new.cast("int").alias("new")).select("link", "stretch", F.sum("new").over(order).alias("wave"))
    authors = parts.join(waves, ["link", "stretch"]).groupBy("link", "wave", "author_id").agg(*[f(c).alias(c) for f, c in ((F.sum, "posts"), (F.sum, "polarity"), (F.min, "start"), (F.max, "end"))])
    whole = authors.groupBy("link", "wave").agg(F.min("start").alias("start"), F.max("end").alias("ended_at"), F.sum("posts").alias("posts"), F.count("author_id").alias("authors"), (F.sum("polarity") / F.sum("posts")).alias("avg_polarity"))
    return whole.select("link", F.col("start.event_time").alias("started_at"), "ended_at", "posts", "authors", F.col("start.author_id").alias("started_by"), "avg_polarity")


def newest_records(records: DataFrame) -> DataFrame:
    """Each polled post once, as the newest poll returned it."""
    newest = F.max_by(F.struct("text", "public_metrics"), F.struct("poll_time", "poll_id"))
    return records.groupBy("id").agg(newest.alias("newest")).select("id", "newest.*")


def engagement_by_sentiment(scored: DataFrame) -> DataFrame:
    """Posts and mean reposts, replies, likes and quotes per label; missing counters are skipped."""
    counters = {"reposts": "retweet_count", "replies": "reply_count", "likes": "like_count", "quotes": "quote_count"}
    return scored.groupBy("sentiment").agg(F.count("*").alias("posts"), *[F.avg(f"public_metrics.{field}").alias(f"avg_{name}") for name, field in counters.items()])


def poll_coverage(records: DataFrame, full: int = 10) -> DataFrame:
    """How many posts each poll returned, how many of them no earlier poll had, and whether it may have missed some.

    A poll of at least ``full`` posts, all of them new, may have been cut short
    before it reached a known one.
    """
    returned = records.groupBy("poll_id", "id").agg(F.min("poll_time").alias("poll_time"))
    polls = returned.groupBy("poll_id").agg(F.min("poll_time").alias("poll_time"), F.count("*").alias("posts"))
    timed = returned.select("poll_id", "id").join(polls.select("poll_id", "poll_time"), "poll_id")
    first = timed.groupBy("id").agg(F.min(F.struct("poll_time", "poll_id")).alias("first"))
    new = first.groupBy(F.col("first.poll_id").alias("poll_id")).agg(F.count("*").alias("new_posts"))
    missed = (F.col("posts") >= full) & (F.col("posts") == F.col("new_posts"))
    return polls.join(new, "poll_id", "left").withColumn("new_posts", F.coalesce("new_posts", F.lit(0))).select("poll_id", "poll_time", "posts", "new_posts", missed.alias("may_have_missed"))
