"""Streaming jobs: stream equals batch, restarts from checkpoints, bad input, deduplication."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from postpulse.functions.scoring import lexicon_from_rows
from postpulse.operators.metrics import metrics_by_sentiment
from postpulse.operators.posts import decode_messages, score_posts
from postpulse.plans.streams import METRICS_SCHEMA, read_recorded
from postpulse.schemas import KAFKA_MESSAGE, STORE_COLUMNS
from postpulse.sources.messages import line_stream, message_log_stream
from postpulse.sources.store import read_store
from postpulse.streaming import jobs as J

# Invented weights for the test.
LEX = lexicon_from_rows([("good", 60, 60, None), ("bad", -60, 70, None), ("very", None, None, 150)])

BASE = dt.datetime(2026, 3, 4, 10, 0, 0)


def _message(offset, post, raw=None):
    value = raw if raw is not None else json.dumps(post).encode()
    return (None, value, "posts-live", 0, offset, BASE + dt.timedelta(seconds=offset), 0)


def _posts(start, n):
    # Made-up posts for the test.
    texts = ["very good", "bad", "not bad", "meh", "good good"]
    return [
        _message(
            start + i,
            {"id": 1000 + start + i, "text": texts[(start + i) % len(texts)], "created_at": "2026-03-04 09:00:00+00:00",
             "author_id": 7, "lang": "en", "timestamp": 1772618400.0 + start + i},
        )
        for i in range(n)
    ]


def _write(spark, folder, rows):
    spark.createDataFrame(rows, KAFKA_MESSAGE).coalesce(1).write.mode("append").parquet(folder)


def _batch(spark, rows):
    return score_posts(decode_messages(spark.createDataFrame(rows, KAFKA_MESSAGE), keep=()), LEX).select(*STORE_COLUMNS)


def _job(base, **kw):
    return J.SentimentJob(
        store=f"{base}/store", checkpoints=f"{base}/ck", metrics=f"{base}/metrics", monitor=f"{base}/monitor",
        available_now=True, echo=False, **kw,
    )


def _run(spark, src, job):
    J.await_all(spark, J.start_sentiment_job(message_log_stream(spark, src, max_files_per_trigger=1), LEX, job))


def _same_bag(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_equals_batch_and_survives_restarts(spark, scratch):
    src = os.path.join(scratch, "log")
    first, second = _posts(0, 7), _posts(7, 5)
    for chunk in (first[:3], first[3:]):
        _write(spark, src, chunk)
    job = _job(scratch)
    _run(spark, src, job)
    assert _same_bag(read_store(spark, job.store), _batch(spark, first))
    # A restart with no new file changes nothing.
    _run(spark, src, job)
    assert read_store(spark, job.store).count() == len(first)
    # A restart with one more file adds only its rows; the metrics continue.
    _write(spark, src, second)
    _run(spark, src, job)
    everything = _batch(spark, first + second)
    assert _same_bag(read_store(spark, job.store), everything)
    metrics = read_recorded(spark, job.metrics, METRICS_SCHEMA)
    assert _same_bag(metrics, metrics_by_sentiment(everything))
    shown = spark.read.parquet(job.monitor).select("text", "polarity", "subjectivity", "sentiment")
    assert _same_bag(shown, everything.select("text", "polarity", "subjectivity", "sentiment"))


def test_every_query_has_its_own_checkpoint(spark, scratch):
    src = os.path.join(scratch, "log")
    _write(spark, src, _posts(0, 3))
    job = _job(scratch)
    _run(spark, src, job)
    assert sorted(os.listdir(job.checkpoints)) == ["metrics", "monitor", "store"]


def test_malformed_message_gives_a_neutral_row(spark, scratch):
    src = os.path.join(scratch, "log")
    rows = _posts(0, 2) + [_message(2, None, raw=b"oops"), _message(3, None, raw=b"\xff{")]
    _write(spark, src, rows)
    job = _job(scratch, quarantine=f"{scratch}/quarantine")
    _run(spark, src, job)
    stored = read_store(spark, job.store)
    assert stored.count() == 4
    junk = stored.where(F.col("text").isNull()).collect()
    assert [(r["polarity"], r["subjectivity"], r["sentiment"]) for r in junk] == [(0.0, 0.0, "Neutral")] * 2
    reasons = sorted(r["reason"] for r in read_store(spark, job.quarantine, _quarantine_schema()).collect())
    assert reasons == ["invalid_utf8", "not_an_object"]


def _quarantine_schema():
    from pyspark.sql import types as T

    return T.StructType(
        [T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
         T.StructField("offset", T.LongType()), T.StructField("value", T.BinaryType()), T.StructField("reason", T.StringType())]
    )


def test_repeated_id_counts_twice_unless_deduplicated(spark, scratch):
    post = {"id": 1, "text": "good", "created_at": "2026-03-04 09:00:00+00:00", "author_id": 7, "lang": "en", "timestamp": 1.0}
    rows = [_message(0, post), _message(1, dict(post, timestamp=2.0)), _message(2, {"text": "bad"}), _message(3, {"text": "bad"})]
    src = os.path.join(scratch, "log")
    _write(spark, src, rows)
    plain = _job(f"{scratch}/plain")
    _run(spark, src, plain)
    assert read_store(spark, plain.store).count() == 4
    dedup = _job(f"{scratch}/dedup", dedup=True, dedup_delay="1 hour")
    _run(spark, src, dedup)
    stored = read_store(spark, dedup.store)
    assert stored.count() == 3  # messages without an id each count
    assert stored.where(F.col("id") == "1").count() == 1


def test_uncommitted_file_in_the_store_is_ignored(spark, scratch):
    src = os.path.join(scratch, "log")
    _write(spark, src, _posts(0, 4))
    job = _job(scratch)
    _run(spark, src, job)
    # A file left behind by a failed attempt: present in the folder, absent from the commit log.
    read_store(spark, job.store).limit(2).coalesce(1).write.mode("append").parquet(job.store)
    assert read_store(spark, job.store).count() == 4


def test_missing_store_reads_as_no_rows(spark, scratch):
    assert read_store(spark, os.path.join(scratch, "nothing-here")).count() == 0


def test_line_path_from_text_files(spark, scratch):
    folder = os.path.join(scratch, "lines")
    os.makedirs(folder)
    # Made-up lines for the test: a post, a blank line, junk, a full post, a repeat.
    lines = ['{"text": "very good", "created_at": "2026-03-04 10:11:12+00:00"}', "", "junk",
             '{"id": 5, "text": "bad", "created_at": "x", "lang": "en"}', '{"text": "very good", "created_at": "2026-03-04 10:11:12+00:00"}']
    with open(os.path.join(folder, "part-0.txt"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    job = J.LineJob(checkpoints=f"{scratch}/ck", shown=f"{scratch}/shown", store=f"{scratch}/store", echo=False, available_now=True)
    J.await_all(spark, J.start_line_job(line_stream(spark, folder), LEX, job))
    shown = spark.read.parquet(job.shown).select("text", "created_at", "polarity", "subjectivity", "sentiment").collect()
    assert len(shown) == len(lines)
    assert sorted((r["text"] or "", r["sentiment"]) for r in shown) == sorted(
        [("", "Neutral"), ("", "Neutral"), ("bad", "Negative"), ("very good", "Positive"), ("very good", "Positive")]
    )
    stored = read_store(spark, job.store)
    assert stored.count() == len(lines) and stored.where(F.col("timestamp").isNull()).count() == 0
    assert stored.where(F.col("id").isNotNull() | F.col("lang").isNotNull()).count() == 0


def test_watermarked_trend_drops_posts_that_arrive_too_late(spark, scratch):
    src = os.path.join(scratch, "log")

    def msg(offset, created):
        return _message(offset, {"id": offset, "text": "good", "created_at": created})

    _write(spark, src, [msg(0, "2026-03-04 10:10:00+00:00"), msg(1, "2026-03-04 14:10:00+00:00")])
    _write(spark, src, [msg(3, "2026-03-04 18:10:00+00:00")])
    _write(spark, src, [msg(2, "2026-03-04 10:20:00+00:00")])
    scored = J.score_stream(message_log_stream(spark, src, max_files_per_trigger=1), LEX)
    out = f"{scratch}/trend"
    from postpulse.streaming import sinks as S

    q = S.recorded_sink(J.trend_stream(scored, watermark="1 hour"), out, f"{scratch}/ck", output_mode="append",
                        echo=False, available_now=True)
    J.await_all(spark, [q])
    rows = [(r["bucket_start"], r["count"]) for r in spark.read.parquet(out).collect()]
    # The 10:00 bucket is emitted once the watermark passes it; the post for it
    # that arrives afterwards is dropped, and no bucket is emitted twice.
    assert sorted(rows) == [(dt.datetime(2026, 3, 4, 10, 0), 1), (dt.datetime(2026, 3, 4, 14, 0), 1)]


def test_service_mode_runs_on_processing_time_triggers(spark, scratch):
    import time

    src = os.path.join(scratch, "log")
    rows = _posts(0, 6)
    _write(spark, src, rows)
    job = J.SentimentJob(
        store=f"{scratch}/store", checkpoints=f"{scratch}/ck", metrics=f"{scratch}/metrics",
        monitor=f"{scratch}/monitor", trigger="1 second", echo=False,
    )
    queries = J.start_sentiment_job(message_log_stream(spark, src), LEX, job)
    try:
        deadline = time.time() + 90
        total = 0
        while time.time() < deadline and total < len(rows):
            time.sleep(1)
            if os.path.isdir(job.metrics):
                total = sum(r["count"] for r in read_recorded(spark, job.metrics, METRICS_SCHEMA).collect())
        assert all(q.isActive and q.exception() is None for q in queries)
    finally:
        for q in queries:
            q.stop()
    assert total == len(rows)
    assert _same_bag(read_store(spark, job.store), _batch(spark, rows))
