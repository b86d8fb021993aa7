"""Sinks of the service's streaming queries.

* The store sink appends to Parquet through Spark's file sink, whose commit log
  (``_spark_metadata``) makes each micro-batch visible exactly once.
* The console sinks show new rows (append) or the whole running table
  (complete), untruncated.
* A *recorded* sink shows each micro-batch like the console sink and also keeps
  it as Parquet under ``<path>/batch=<id>``; a replayed batch overwrites its own
  folder, so the record is exactly-once as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

#: Interval at which the store query writes in service.
STORE_TRIGGER = "60 seconds"


def with_trigger(writer: DataStreamWriter, trigger: str | None, available_now: bool) -> DataStreamWriter:
    """Run once over everything available, on a fixed interval, or as fast as possible."""
    if available_now:
        return writer.trigger(availableNow=True)
    if trigger:
        return writer.trigger(processingTime=trigger)
    return writer


def store_sink(
    scored: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str | None = STORE_TRIGGER,
    available_now: bool = False,
    partition_by: tuple[str, ...] = (),
    query_name: str | None = None,
) -> StreamingQuery:
    """Append scored rows to the Parquet store at ``path``."""
    writer = scored.writeStream.format("parquet").outputMode("append").option("path", path).option(
        "checkpointLocation", checkpoint
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    return with_trigger(writer, trigger, available_now).start()


def console_sink(
    stream: DataFrame,
    checkpoint: str,
    output_mode: str = "append",
    num_rows: int = 20,
    trigger: str | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Print each micro-batch (append) or the whole table (complete) without truncation."""
    writer = (
        stream.writeStream.format("console")
        .outputMode(output_mode)
        .option("truncate", "false")
        .option("numRows", str(num_rows))
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, trigger, available_now).start()


def recorded_sink(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    output_mode: str = "append",
    echo: bool = True,
    num_rows: int = 20,
    keep_history: bool = True,
    trigger: str | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Keep every row of each micro-batch as Parquet and print its first ``num_rows``.

    Each batch goes to a folder of its own. With ``keep_history`` all of them are
    the result (append semantics); without it each is a whole new version of the
    table (complete mode), in one file, so that readers find the newest version
    complete or not at all.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        target = f"{path}/{'batch' if keep_history else 'version'}={batch_id}"
        (batch if keep_history else batch.coalesce(1)).write.mode("overwrite").parquet(target)
        if echo:
            print(f"Batch: {batch_id}, all rows in {target}")
            batch.sparkSession.read.schema(batch.schema).parquet(target).show(num_rows, truncate=False)

    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return with_trigger(writer, trigger, available_now).start()


def publish_kafka(messages: DataFrame, bootstrap_servers: str, topic: str | None = None) -> None:
    """Publish rows with ``key``, ``value`` (and optionally ``topic``) columns to Kafka.

    Needs the ``spark-sql-kafka-0-10`` connector on the classpath.
    """
    cols = [c for c in ("key", "value", "topic") if c in messages.columns]
    writer = messages.select(*cols).write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    if topic is not None:
        writer = writer.option("topic", topic)
    writer.save()


def write_lines(lines: DataFrame, path: str, column: str = "line") -> None:
    """Write one text line per row (newline-delimited)."""
    lines.select(F.col(column).alias("value")).write.mode("append").text(path)
