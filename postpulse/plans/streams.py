"""Streaming jobs run over the stored message and line logs.

Each job replays a log stored as Parquet as a stream (every message counts as
new), runs the service's streaming queries with an ``availableNow`` trigger so
that they stop by themselves once everything is processed, and returns what the
queries wrote, read back from the shared checkpoint folder of the session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.functions.scoring import Lexicon
from postpulse.operators import posts as P
from postpulse.plans import inputs as I
from postpulse.schemas import STORE, STORE_COLUMNS
from postpulse.session import scratch_path
from postpulse.sources.messages import DEFAULT_TOPIC, kafka_values, message_log_stream
from postpulse.sources.store import read_store
from postpulse.streaming import jobs as J
from postpulse.streaming import sinks as S

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("sentiment", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("avg_polarity", T.DoubleType()),
        T.StructField("avg_subjectivity", T.DoubleType()),
    ]
)

TREND_SCHEMA = T.StructType(
    [
        T.StructField("bucket_start", T.TimestampType()),
        T.StructField("count", T.LongType()),
        T.StructField("avg_polarity", T.DoubleType()),
        T.StructField("avg_subjectivity", T.DoubleType()),
    ]
)


#: Files of a stored log that one micro-batch replays at most.
FILES_PER_BATCH = 1_000


def message_stream(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The stored message log replayed as a stream of one topic."""
    return message_log_stream(spark, folder, topic, max_files_per_trigger=FILES_PER_BATCH, glob=f"{I.MESSAGES}.parquet")


def line_log_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The stored line log replayed as a stream of lines (``value string``)."""
    lines = spark.readStream.schema("value string").option("maxFilesPerTrigger", str(FILES_PER_BATCH)).option("pathGlobFilter", f"{I.LINES}.parquet").parquet(folder)
    return lines


def read_recorded(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows kept by a recorded sink (all batches, or the latest table)."""
    rows = read_store(spark, path, schema)
    if "version" in rows.columns:  # a running table: its newest complete version
        rows = rows.where(F.col("version") == F.lit(rows.agg(F.max("version")).first()[0]))
    return rows.select(*schema.fieldNames())


def _finish(spark: SparkSession, queries) -> None:
    J.await_all(spark, queries)


def _store_schema_with(extra: list[T.StructField]) -> T.StructType:
    return T.StructType(list(STORE.fields) + extra)


def kafka_source(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The subscribed topic's message values, as the stream delivers them."""
    path = scratch_path(spark, "kafka-source")
    q = S.store_sink(
        kafka_values(message_stream(spark, folder, topic)), f"{path}/out", f"{path}/checkpoint", available_now=True
    )
    _finish(spark, [q])
    return read_store(spark, f"{path}/out", T.StructType([T.StructField("value", T.BinaryType())]))


def line_source(spark: SparkSession, folder: str) -> DataFrame:
    """The line log read as a stream: one row per line, values unchanged."""
    path = scratch_path(spark, "line-source")
    q = S.store_sink(line_log_stream(spark, folder), f"{path}/out", f"{path}/checkpoint", available_now=True)
    _finish(spark, [q])
    return read_store(spark, f"{path}/out", T.StructType([T.StructField("value", T.StringType())]))


def _scored_stream(spark: SparkSession, folder: str, lexicon: Lexicon | None = None, keep=()) -> DataFrame:
    lex = lexicon or I.lexicon(spark, folder)
    source = message_stream(spark, folder)
    if "broker_time" in keep:
        source = source.withColumnRenamed("timestamp", "broker_time")
    return J.score_stream(source, lex, keep=keep)


def stream_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Every message scored once by the stateless streaming projection."""
    path = scratch_path(spark, "stream-scoring")
    q = S.store_sink(_scored_stream(spark, folder), f"{path}/store", f"{path}/checkpoint", available_now=True)
    _finish(spark, [q])
    return read_store(spark, f"{path}/store")


def store_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Scored messages appended to a Parquet store, read back through its commit log."""
    return stream_scoring(spark, folder)


def stream_trigger(spark: SparkSession, folder: str) -> DataFrame:
    """The store query in backfill mode: processes what is available, then stops."""
    path = scratch_path(spark, "stream-trigger")
    q = S.store_sink(
        _scored_stream(spark, folder), f"{path}/store", f"{path}/checkpoint", trigger=S.STORE_TRIGGER, available_now=True
    )
    _finish(spark, [q])
    return read_store(spark, f"{path}/store")


def _metrics_of(spark: SparkSession, scored: DataFrame, name: str, echo: bool, small_state: bool = True) -> DataFrame:
    path = scratch_path(spark, name)
    with J.state_partitions(spark, J.SMALL_STATE_PARTITIONS if small_state else None):
        q = S.recorded_sink(
            J.running_metrics(scored),
            f"{path}/metrics",
            f"{path}/checkpoint",
            output_mode="complete",
            echo=echo,
            keep_history=False,
            available_now=True,
        )
    _finish(spark, [q])
    return read_recorded(spark, f"{path}/metrics", METRICS_SCHEMA)


def stream_running_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Running count and mean scores per label over the message stream."""
    return _metrics_of(spark, _scored_stream(spark, folder), "running-metrics", echo=False)


def metrics_sink(spark: SparkSession, folder: str) -> DataFrame:
    """The running metrics shown in full after every micro-batch."""
    return _metrics_of(spark, _scored_stream(spark, folder), "metrics-sink", echo=True)


def stream_running_metrics_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Running per-label metrics counting each post id once (ids remembered forever)."""
    scored = J.drop_resent(_scored_stream(spark, folder, keep=("broker_time", "partition", "offset")), delay=None)
    return _metrics_of(spark, scored, "running-metrics-dedup", echo=False, small_state=False)


def stream_dedup_scoring(spark: SparkSession, folder: str, delay: str = "10 minutes") -> DataFrame:
    """Scored messages without resent copies seen within ``delay`` of broker time."""
    path = scratch_path(spark, "dedup-scoring")
    scored = J.drop_resent(_scored_stream(spark, folder, keep=("broker_time", "partition", "offset")), delay=delay)
    q = S.store_sink(scored.select(*STORE_COLUMNS), f"{path}/store", f"{path}/checkpoint", available_now=True)
    _finish(spark, [q])
    return read_store(spark, f"{path}/store")


def row_monitor_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Text, scores and label of every message, shown as it arrives."""
    path = scratch_path(spark, "row-monitor")
    view = P.monitor_view(_scored_stream(spark, folder))
    q = S.recorded_sink(view, f"{path}/shown", f"{path}/checkpoint", echo=True, available_now=True)
    _finish(spark, [q])
    schema = T.StructType([f for f in STORE.fields if f.name in ("text", "polarity", "subjectivity", "sentiment")])
    return read_recorded(spark, f"{path}/shown", schema)


def _trend(spark: SparkSession, folder: str, name: str, watermark: str | None) -> DataFrame:
    path = scratch_path(spark, name)
    trend = J.trend_stream(_scored_stream(spark, folder), watermark=watermark)
    mode = "append" if watermark else "complete"
    with J.state_partitions(spark, J.SMALL_STATE_PARTITIONS):
        q = S.recorded_sink(
            trend, f"{path}/trend", f"{path}/checkpoint", output_mode=mode, echo=False,
            keep_history=bool(watermark), available_now=True,
        )
    _finish(spark, [q])
    return read_recorded(spark, f"{path}/trend", TREND_SCHEMA)


def stream_sentiment_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly counts and mean scores kept as running state; late posts always count."""
    return _trend(spark, folder, "trend", None)


def stream_sentiment_trend_watermarked(spark: SparkSession, folder: str, watermark: str = "2 hours") -> DataFrame:
    """Hourly buckets emitted once the watermark passes them; later posts are dropped."""
    return _trend(spark, folder, "trend-watermarked", watermark)


def sentiment_stream_job(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The main job (store, monitor, running metrics) over the whole log; returns the store."""
    path = scratch_path(spark, "sentiment-job")
    job = J.SentimentJob(
        store=f"{path}/store",
        checkpoints=f"{path}/checkpoints",
        metrics=f"{path}/metrics",
        monitor=f"{path}/monitor",
        quarantine=f"{path}/quarantine",
        available_now=True,
    )
    queries = J.start_sentiment_job(message_stream(spark, folder, topic), I.lexicon(spark, folder), job)
    _finish(spark, queries)
    return read_store(spark, job.store)


def socket_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """The line path: every line scored without cleaned text and shown."""
    path = scratch_path(spark, "line-job")
    job = J.LineJob(checkpoints=f"{path}/checkpoints", shown=f"{path}/shown", available_now=True)
    queries = J.start_line_job(line_log_stream(spark, folder), I.lexicon(spark, folder), job)
    _finish(spark, queries)
    schema = T.StructType(
        [f for f in STORE.fields if f.name in ("text", "created_at", "polarity", "subjectivity", "sentiment")]
    )
    return read_recorded(spark, f"{path}/shown", schema)


def line_stream_store(spark: SparkSession, folder: str) -> DataFrame:
    """Line-stream posts padded, stamped, scored and appended to a store; returns the store."""
    path = scratch_path(spark, "line-store")
    stored = J.store_line_stream(line_log_stream(spark, folder), I.lexicon(spark, folder))
    q = S.store_sink(stored, f"{path}/store", f"{path}/checkpoint", available_now=True)
    _finish(spark, [q])
    return read_store(spark, f"{path}/store")


def _ingest_date(clock: Column) -> Column:
    """The UTC date of an epoch clock in seconds; null for clocks outside the years 1 to 9999."""
    day = F.floor(clock / F.lit(86_400.0))
    return F.when(day.between(-719_162, 2_932_896), F.date_from_unix_date(day.try_cast("int")))


def partitioned_store_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Scored messages appended to a store partitioned by UTC ingest date; read back."""
    path = scratch_path(spark, "partitioned-store")
    scored = _scored_stream(spark, folder).withColumn(
        "ingest_date", _ingest_date(F.col("timestamp"))
    )
    q = S.store_sink(
        scored, f"{path}/store", f"{path}/checkpoint", available_now=True, partition_by=("ingest_date",)
    )
    _finish(spark, [q])
    schema = _store_schema_with([T.StructField("ingest_date", T.DateType())])
    return read_store(spark, f"{path}/store", schema)


def summary_partitioned_store(spark: SparkSession, folder: str, limit: int = 1_000) -> DataFrame:
    """The dashboard summary over the date-partitioned store, reading only the newest dates.

    The store is written by :func:`partitioned_store_sink`; the snapshot's
    ``limit`` newest rows come from the fewest newest date partitions that hold
    them.
    """
    from postpulse.operators import dashboard as D

    return D.summary(D.snapshot_by_date(partitioned_store_sink(spark, folder), limit))
