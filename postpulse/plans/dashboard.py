"""Dashboard jobs over the committed store: order, snapshot, summary, feed, audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators import archive as A
from postpulse.operators import dashboard as D
from postpulse.plans import inputs as I
from postpulse.sources.tables import read_table


def store_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The committed rows of the store; files absent from the commit log are skipped."""
    return I.store(spark, folder)


def newest_first(spark: SparkSession, folder: str) -> DataFrame:
    """All store rows numbered newest first by ingest time, then id."""
    return D.newest_first(I.store(spark, folder))


def latest_posts(spark: SparkSession, folder: str, n: int = D.LATEST_DEFAULT) -> DataFrame:
    """The newest ``n`` store rows with their positions."""
    return D.latest_posts(I.store(spark, folder), n)


def summary(spark: SparkSession, folder: str, limit: int = D.SUMMARY_LIMIT) -> DataFrame:
    """Count, mean scores, label counts and dominant label of the newest posts."""
    return D.summary(D.snapshot(I.store(spark, folder), limit))


def summary_all(spark: SparkSession, folder: str) -> DataFrame:
    """The summary over every committed row."""
    return D.summary(D.snapshot(I.store(spark, folder), None))


def recent_count(spark: SparkSession, folder: str, limit: int = D.SUMMARY_LIMIT) -> DataFrame:
    """Rows in the dashboard snapshot."""
    return D.recent_count(D.snapshot(I.store(spark, folder), limit))


def recent_means(spark: SparkSession, folder: str, limit: int = D.SUMMARY_LIMIT) -> DataFrame:
    """Mean scores of the dashboard snapshot."""
    return D.recent_means(D.snapshot(I.store(spark, folder), limit))


def sentiment_distribution(spark: SparkSession, folder: str, limit: int = D.SUMMARY_LIMIT) -> DataFrame:
    """Label counts of the dashboard snapshot, zero-filled."""
    return D.sentiment_distribution(D.snapshot(I.store(spark, folder), limit))


def dominant_sentiment(spark: SparkSession, folder: str, limit: int = D.SUMMARY_LIMIT) -> DataFrame:
    """Most frequent label of the dashboard snapshot."""
    return D.dominant_sentiment(D.snapshot(I.store(spark, folder), limit))


def sentiment_share(spark: SparkSession, folder: str, limit: int = D.SUMMARY_LIMIT) -> DataFrame:
    """Each label's percentage of the dashboard snapshot."""
    return D.sentiment_share(D.snapshot(I.store(spark, folder), limit))


def recent_feed(spark: SparkSession, folder: str, limit: int = D.FEED_LIMIT) -> DataFrame:
    """The newest posts with scores and authoring time text."""
    return D.recent_feed(I.store(spark, folder), limit)


def round_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Feed polarities to two decimals and summary means to three, as text."""
    return D.round_scores(I.store(spark, folder))


def archive_orphan_files(spark: SparkSession, folder: str) -> DataFrame:
    """Data files outside the commit log, and logged files without rows."""
    return A.orphan_files(read_table(spark, folder, I.ARCHIVE), read_table(spark, folder, I.COMMITS))


def rescore_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Stored posts scored again with the current lexicon; label changes flagged."""
    return A.rescore(I.store(spark, folder), I.lexicon(spark, folder))


def union_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The committed archive and newly scored messages as one table, by column name."""
    return A.union_batches(I.store(spark, folder), I.scored(spark, folder))



def rescore_label_changes(spark: SparkSession, folder: str) -> DataFrame:
    """How many stored posts move from each stored label to each rescored label."""
    return A.label_changes(A.rescore(I.store(spark, folder), I.lexicon(spark, folder)))
