"""Restart check of the main streaming job.

The posts-live messages of ``post_messages`` arrive in three waves: in each
partition the first third of offsets, then the second third, then the rest.
Each wave is appended as new files to a staging folder; between waves the job
is stopped and restarted on the same checkpoints, and one extra restart
happens with no new data. The job itself is the library's
``start_sentiment_job``; only the staging of arrivals lives here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.plans import inputs as I
from postpulse.plans.streams import METRICS_SCHEMA, read_recorded
from postpulse.session import scratch_path
from postpulse.sources.messages import DEFAULT_TOPIC, message_log_stream
from postpulse.sources.store import read_store
from postpulse.sources.tables import read_table
from postpulse.streaming import jobs as J


def waves(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC, parts: int = 3) -> DataFrame:
    """The topic's messages with ``wave`` 0..parts-1 by offset thirds within each partition."""
    log = read_table(spark, folder, I.MESSAGES).where(F.col("topic") == F.lit(topic))
    w = Window.partitionBy("partition")
    lo = F.min("offset").over(w)
    n = F.max("offset").over(w) - lo + F.lit(1)
    wave = F.least(F.floor((F.col("offset") - lo) * F.lit(parts) / n), F.lit(parts - 1)).cast("int")
    return log.withColumn("wave", wave)


def run_with_restarts(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC):
    """Run the job over three waves with restarts; returns (job paths, staging folder)."""
    base = scratch_path(spark, "recovery")
    staging = f"{base}/arrivals"
    job = J.SentimentJob(
        store=f"{base}/store",
        checkpoints=f"{base}/checkpoints",
        metrics=f"{base}/metrics",
        monitor=f"{base}/monitor",
        available_now=True,
        echo=False,
    )
    lexicon = I.lexicon(spark, folder)
    staged = waves(spark, folder, topic)
    cols = [c for c in staged.columns if c != "wave"]
    schedule = [0, 1, None, 2]  # None: restart with no new data
    for wave in schedule:
        if wave is not None:
            staged.where(F.col("wave") == F.lit(wave)).select(*cols).write.mode("append").parquet(staging)
        queries = J.start_sentiment_job(message_log_stream(spark, staging, topic), lexicon, job)
        J.await_all(spark, queries)
    return job, staging


def stream_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Running metrics after the last wave of a stopped-and-restarted main job."""
    job, _ = run_with_restarts(spark, folder)
    return read_recorded(spark, job.metrics, METRICS_SCHEMA)


def stored_after_restarts(spark: SparkSession, folder: str) -> DataFrame:
    """The store after the last wave (for comparing with one uninterrupted pass)."""
    job, _ = run_with_restarts(spark, folder)
    return read_store(spark, job.store)
