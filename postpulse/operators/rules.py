"""Tracked-keyword rules: which posts each rule matches, and how those posts score.

Each rule is filed under one of its words. A post's tokens are joined to that
index, and only the rules found there are tested in full, so work grows with the
rules a post could match and not with their number. The join is left to adaptive
execution: a rule table that is small enough is broadcast, and a large one meets
the tokens by word. The per-rule aggregates pre-aggregate on the map side, so a
rule that matches a third of all posts costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.selection import post_tokens, rule_index
from postpulse.operators.metrics import bucket_start, with_event_time


def rule_matches(rows: DataFrame, track_rules: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """One row per input row and rule of ``track_rules`` it matches, with ``rule_id`` in front.

    Repeated input rows give repeated pairs; null text matches nothing.
    """
    tokens = rows.select(F.struct(*[F.col(c) for c in rows.columns]).alias("row"), F.array_distinct(post_tokens(text)).alias("tokens"))
    # explode_outer infers no filter that would read the text a second time below it.
    filed = tokens.select("row", "tokens", F.explode_outer("tokens").alias("word")).join(rule_index(track_rules), "word")
    complete = F.size(F.array_except("words", "tokens")) == 0
    spoken = F.col("rule_lang").isNull() | F.coalesce(F.col(f"row.{lang}") == F.col("rule_lang"), F.lit(False))
    return filed.where(complete & spoken).select("rule_id", "row.*")


def rule_sentiment(scored: DataFrame, track_rules: DataFrame) -> DataFrame:
    """Per rule: matching rows, mean scores (null with no match) and label counts.

    Every rule appears, with zero counts when nothing matches.
    """
    pairs = rule_matches(scored.select("text", "lang", "polarity", "subjectivity", "sentiment"), track_rules)
    per_rule = pairs.groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg("polarity").alias("avg_polarity"),
        F.avg("subjectivity").alias("avg_subjectivity"),
        F.count_if(F.col("sentiment") == F.lit("Positive")).alias("positive"),
        F.count_if(F.col("sentiment") == F.lit("Neutral")).alias("neutral"),
        F.count_if(F.col("sentiment") == F.lit("Negative")).alias("negative"),
    )
    # One row per rule on each side; adaptive execution broadcasts the smaller
    # when its measured size allows.
    joined = track_rules.select(F.col("rule_id").cast("bigint")).join(per_rule, on="rule_id", how="left")
    return joined.select(
        "rule_id",
        F.coalesce(F.col("matches"), F.lit(0)).cast("bigint").alias("matches"),
        "avg_polarity",
        "avg_subjectivity",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("positive", "neutral", "negative")],
    )


def rule_trend(scored: DataFrame, track_rules: DataFrame, bucket: str = "1 hour") -> DataFrame:
    """Per rule and ``bucket`` of authoring time: matching rows and their mean scores.

    Rows without a readable authoring time are left out.
    """
    timed = with_event_time(scored.select("text", "lang", "created_at", "polarity", "subjectivity", "sentiment"))
    per_bucket = rule_matches(timed, track_rules).groupBy("rule_id", bucket_start("event_time", bucket).alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("polarity").alias("avg_polarity"),
        F.avg("subjectivity").alias("avg_subjectivity"),
        F.count_if(F.col("sentiment") == F.lit("Positive")).cast("bigint").alias("positive"),
        F.count_if(F.col("sentiment") == F.lit("Neutral")).cast("bigint").alias("neutral"),
        F.count_if(F.col("sentiment") == F.lit("Negative")).cast("bigint").alias("negative"),
        F.count("event_time").alias("_timed"),
    )
    return per_bucket.where(F.col("_timed") > 0).drop("_timed")
