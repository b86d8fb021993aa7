"""The service's streaming jobs.

Main path (``mode="kafka"``): one topic of the message stream is decoded and
scored statelessly, then fanned out to

* the Parquet store (append, checkpointed, every 60 seconds in service),
* the row monitor (console, append, untruncated),
* the running per-label metrics (complete mode, checkpointed),
* optionally a quarantine table of undecodable messages.

Line path (``mode="lines"``): newline-delimited JSON posts are decoded into
two-field posts, scored without cleaned text and shown; optionally padded to
the full schema and appended to the store too.

Every query has its own checkpoint folder, so a stopped job resumes where it
was: no message is lost or stored twice and the running metrics continue.
Scoring is a narrow projection, so the only state is the running aggregate
(three keys), the optional deduplication keys, and trend buckets.
"""

from __future__ import annotations

from contextlib import contextmanager, suppress
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse.functions.scoring import Lexicon
from postpulse.operators import metrics as M
from postpulse.operators import posts as P
from postpulse.operators.quarantine import malformed_messages
from postpulse.schemas import STORE, STORE_COLUMNS
from postpulse.streaming import sinks as S


def score_stream(messages: DataFrame, lexicon: Lexicon, keep=()) -> DataFrame:
    """Decode each message ``value`` and score it: the ten store columns (plus ``keep``)."""
    decoded = P.decode_messages(messages, keep=keep)
    return P.score_posts(decoded, lexicon).select(*keep, *STORE_COLUMNS)


def score_line_stream(lines: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Decode each JSON line into a two-field post and score it, without cleaned text."""
    return P.score_minimal_posts(P.decode_lines(lines), lexicon)


def store_line_stream(lines: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Line-stream posts padded to the full schema, stamped at processing time, scored."""
    padded = P.pad_minimal_posts(P.decode_lines(lines))
    return P.score_posts(padded, lexicon).select(*STORE_COLUMNS)


def running_metrics(scored: DataFrame) -> DataFrame:
    """Count and mean scores per label, as running state (use complete mode)."""
    return M.metrics_by_sentiment(scored)


def dedup_key() -> F.Column:
    """Post id, or a per-message key for messages without an id (which are never merged)."""
    return F.coalesce(
        F.col("id"),
        F.concat(F.lit("\u0000message:"), F.col("partition").cast("string"), F.lit(":"), F.col("offset").cast("string")),
    )


def drop_resent(scored: DataFrame, delay: str | None = "10 minutes", time_column: str = "broker_time") -> DataFrame:
    """Drop later copies of a post id.

    With ``delay`` the ids are remembered for that long after the watermark on
    ``time_column`` (bounded state); without it they are remembered forever.
    Messages without an id each count.
    """
    keyed = scored.withColumn("_dedup_key", dedup_key())
    if delay:
        deduped = keyed.withWatermark(time_column, delay).dropDuplicatesWithinWatermark(["_dedup_key"])
    else:
        deduped = keyed.dropDuplicates(["_dedup_key"])
    return deduped.drop("_dedup_key")


def trend_stream(scored: DataFrame, bucket: str = "1 hour", watermark: str | None = None) -> DataFrame:
    """Per-bucket count and mean scores of authoring time.

    Without ``watermark`` the state is kept forever and every late post counts
    (use complete mode); with it a bucket is emitted once the watermark passes
    its end (append mode) and later posts for it are dropped.
    """
    timed = M.with_event_time(scored).where(F.col("event_time").isNotNull())
    if watermark:
        timed = timed.withWatermark("event_time", watermark)
    return timed.groupBy(F.window("event_time", bucket).alias("bucket")).agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("polarity").alias("avg_polarity"),
        F.avg("subjectivity").alias("avg_subjectivity"),
    ).select(F.col("bucket.start").alias("bucket_start"), "count", "avg_polarity", "avg_subjectivity")


#: State partitions for queries whose state is tiny (three labels, hourly buckets).
SMALL_STATE_PARTITIONS = 4


@contextmanager
def state_partitions(spark: SparkSession, n: int | None):
    """Start streaming queries inside this block with ``n`` shuffle (state) partitions.

    A stateful query fixes its number of state partitions in its checkpoint on
    its first run; a query with a handful of keys needs only a few. The session
    setting is restored on exit (a started query keeps its own copy).
    """
    if not n:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, before)


@dataclass
class SentimentJob:
    """Where the main job writes and how often.

    ``checkpoints`` is a folder holding one checkpoint per query. ``metrics``,
    ``monitor`` and ``quarantine`` are optional folders: when set, the
    corresponding query also keeps what it shows as Parquet.
    """

    store: str
    checkpoints: str
    metrics: str | None = None
    monitor: str | None = None
    quarantine: str | None = None
    trigger: str | None = S.STORE_TRIGGER
    available_now: bool = False
    echo: bool = True
    with_monitor: bool = True
    with_metrics: bool = True
    dedup_delay: str | None = None
    dedup: bool = False
    score_once: bool = True
    metrics_partitions: int | None = SMALL_STATE_PARTITIONS


def start_sentiment_job(messages: DataFrame, lexicon: Lexicon, job: SentimentJob) -> list[StreamingQuery]:
    """Start the main job's queries over ``messages`` (Kafka source columns).

    With ``score_once`` (the default) only the store query decodes and scores;
    the monitor and the running metrics read the store's committed files as a
    stream, so each message is scored once instead of once per query, at the
    cost of showing rows when the store commits them. Otherwise every query
    reads and scores the source itself.
    """
    keep = ("broker_time", "partition", "offset") if job.dedup else ()
    source = messages.withColumnRenamed("timestamp", "broker_time") if job.dedup else messages
    scored = score_stream(source, lexicon, keep=keep)
    if job.dedup:
        scored = drop_resent(scored, job.dedup_delay).select(*STORE_COLUMNS)
    ck = job.checkpoints.rstrip("/")
    store_query = S.store_sink(scored, job.store, f"{ck}/store", job.trigger, job.available_now)
    queries = [store_query]
    if job.score_once and (job.with_monitor or job.with_metrics):
        if job.available_now:
            store_query.awaitTermination()
        scored = messages.sparkSession.readStream.schema(STORE).parquet(job.store)
    if job.with_monitor:
        view = P.monitor_view(scored)
        if job.monitor:
            queries.append(
                S.recorded_sink(view, job.monitor, f"{ck}/monitor", echo=job.echo, available_now=job.available_now)
            )
        elif job.echo:
            queries.append(S.console_sink(view, f"{ck}/monitor", available_now=job.available_now))
    if job.with_metrics:
        table = running_metrics(scored)
        with state_partitions(messages.sparkSession, job.metrics_partitions):
            if job.metrics:
                queries.append(
                    S.recorded_sink(
                        table,
                        job.metrics,
                        f"{ck}/metrics",
                        output_mode="complete",
                        echo=job.echo,
                        keep_history=False,
                        available_now=job.available_now,
                    )
                )
            elif job.echo:
                queries.append(S.console_sink(table, f"{ck}/metrics", "complete", available_now=job.available_now))
    if job.quarantine:
        bad = malformed_messages(messages, keep=("topic", "partition", "offset"))
        queries.append(S.store_sink(bad, job.quarantine, f"{ck}/quarantine", None, job.available_now))
    return queries


@dataclass
class LineJob:
    """Where the line job writes. With ``store`` set, padded posts are appended there too."""

    checkpoints: str
    shown: str | None = None
    store: str | None = None
    echo: bool = True
    available_now: bool = False
    trigger: str | None = None


def start_line_job(lines: DataFrame, lexicon: Lexicon, job: LineJob) -> list[StreamingQuery]:
    """Start the line path: score and show every line; optionally store it."""
    ck = job.checkpoints.rstrip("/")
    scored = score_line_stream(lines, lexicon)
    queries = []
    if job.shown:
        queries.append(
            S.recorded_sink(scored, job.shown, f"{ck}/shown", echo=job.echo, available_now=job.available_now)
        )
    else:
        queries.append(S.console_sink(scored, f"{ck}/shown", available_now=job.available_now))
    if job.store:
        queries.append(
            S.store_sink(store_line_stream(lines, lexicon), job.store, f"{ck}/store", job.trigger, job.available_now)
        )
    return queries


def await_all(spark: SparkSession, queries: list[StreamingQuery]) -> None:
    """Wait until every query has stopped; if one fails, stop the others and raise."""
    pending = list(queries)
    while pending:
        with suppress(StreamingQueryException):  # raised below, once the others have been stopped
            spark.streams.awaitAnyTermination()
        spark.streams.resetTerminated()
        still = []
        for q in pending:
            if q.isActive:
                still.append(q)
                continue
            error = q.exception()
            if error is not None:
                for other in pending:
                    if other.isActive:
                        other.stop()
                raise error
        pending = still


def run_service(
    spark: SparkSession,
    mode: str,
    lexicon: Lexicon,
    store: str,
    checkpoints: str,
    bootstrap_servers: str = "localhost:9092",
    topic: str = "posts-live",
    lines_path: str | None = None,
    host: str = "localhost",
    port: int = 9999,
) -> None:
    """Run the service until a query stops: ``mode`` ``kafka`` (default) or ``lines``.

    Every scored row that the monitor shows is also kept beside the store, in
    ``<store>-monitor``. The lines path reads newline-delimited files from ``lines_path`` when given
    (the scalable form), or a TCP socket otherwise.
    """
    from postpulse.sources.messages import kafka_stream, line_stream, socket_stream

    if mode == "kafka":
        queries = start_sentiment_job(
            kafka_stream(spark, bootstrap_servers, topic),
            lexicon,
            SentimentJob(store=store, checkpoints=checkpoints, monitor=f"{store.rstrip('/')}-monitor"),
        )
    elif mode == "lines":
        lines = line_stream(spark, lines_path) if lines_path else socket_stream(spark, host, port)
        queries = start_line_job(lines, lexicon, LineJob(checkpoints=checkpoints, store=store, shown=f"{store.rstrip('/')}-monitor"))
    else:
        raise ValueError(f"unknown mode {mode!r}; use 'kafka' or 'lines'")
    await_all(spark, queries)
