"""Message and line sources, as tables and as streams.

In service the posts arrive through Kafka (``kafka_stream``) or as newline
delimited JSON (``line_stream``). A copy of the message log stored as Parquet,
with the Kafka source's columns, can be read as a table or replayed as a stream
(``message_log_stream``), which is how backfills and tests drive the same jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.schemas import KAFKA_MESSAGE

#: Topic the producer publishes to by default.
DEFAULT_TOPIC = "posts-live"


def subscribe(messages: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Messages of one topic; the filter reaches the Parquet scan."""
    return messages.where(F.col("topic") == F.lit(topic))


def kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str = "localhost:9092",
    topic: str = DEFAULT_TOPIC,
    starting_offsets: str = "latest",
    min_partitions: int | None = None,
    **options: str,
) -> DataFrame:
    """Subscribe to one Kafka topic from the given offsets.

    Needs the ``spark-sql-kafka-0-10`` connector on the classpath. The returned
    stream has the Kafka source columns; jobs use only ``value``.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def message_log_stream(
    spark: SparkSession,
    path: str,
    topic: str = DEFAULT_TOPIC,
    max_files_per_trigger: int | None = None,
    glob: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Replay a Parquet copy of the message log as a stream of one topic.

    ``path`` is a folder; ``glob`` picks files inside it. Every message counts as
    new. Returns the Kafka source columns, filtered to ``topic``. A log kept in
    few large files reads as few partitions; ``partitions`` spreads each
    micro-batch over that many tasks (the Kafka source's ``minPartitions`` does
    the same in service).
    """
    reader = spark.readStream.schema(KAFKA_MESSAGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    stream = subscribe(reader.parquet(path), topic)
    return stream.repartition(partitions) if partitions else stream


def kafka_values(messages: DataFrame) -> DataFrame:
    """Keep only each message's ``value``, bytes unchanged."""
    return messages.select("value")


def line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Newline-delimited text files as a stream of lines (``value string``).

    This is the scalable form of the line path: writers drop files into a
    folder and each line becomes one row.
    """
    reader = spark.readStream.option("wholetext", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(path)


def socket_stream(spark: SparkSession, host: str = "localhost", port: int = 9999) -> DataFrame:
    """Lines from one TCP socket (``value string``), for a single local producer."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()
