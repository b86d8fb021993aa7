"""Edge cases of decoding, times, missing stores and failing streams."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from postpulse.functions import codec
from postpulse.plans import dashboard, streams
from postpulse.streaming import jobs, sinks


def test_bad_fields_are_null_alone(spark):
    texts = ['{"id":9007199254740993,"text":"a","timestamp":"zz"} \n', '{"text":"a","timestamp":"NaN"}', '{"text":"a","timestamp":"Infinity"}', '{"text":"a","timestamp":1.5}']
    rows = [r["p"] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(codec.parse_post("t").alias("p")).collect()]
    assert [r["text"] for r in rows] == ["a"] * 4 and rows[0]["id"] == "9007199254740993"
    assert [r["timestamp"] for r in rows] == [None, None, None, 1.5]


def test_authoring_times_around_clock_changes(spark):
    instants = ["2025-11-02 05:30:00", "2025-11-02 06:30:00", "2026-03-08 06:59:59", "2026-03-08 07:10:00", "1969-12-31 23:59:59"]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        rows = spark.createDataFrame([(t + "Z",) for t in instants], "t string").select(codec.format_created_at(F.col("t").cast("timestamp")).alias("c")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [r["c"] for r in rows] == [f"{t}+00:00" for t in instants]
    assert spark.range(1).select(codec.parse_created_at(F.lit("2026-03-04 10:11:12Z\n"))).first()[0] is None


def test_a_missing_store_has_no_rows(spark, scratch):
    assert dashboard.store_scan(spark, scratch).count() == 0 and dashboard.recent_feed(spark, scratch).count() == 0


def test_absurd_clocks_have_no_ingest_date(spark):
    rows = spark.createDataFrame([(1.77e9,), (1.77e15,), (-1e300,), (None,)], "t double").select(streams._ingest_date(F.col("t")).cast("string").alias("d")).collect()
    assert [r["d"] for r in rows] == ["2026-02-02", None, None, None]


def test_monitor_keeps_every_row_and_a_failure_stops_the_others(spark, scratch):
    spark.range(50).write.parquet(f"{scratch}/in")
    source = lambda: spark.readStream.schema("id long").parquet(f"{scratch}/in")
    query = sinks.recorded_sink(source(), f"{scratch}/shown", f"{scratch}/c1", available_now=True)
    jobs.await_all(spark, [query])
    assert spark.read.parquet(f"{scratch}/shown").count() == 50
    healthy = sinks.recorded_sink(source(), f"{scratch}/other", f"{scratch}/c2", echo=False)
    failing = sinks.recorded_sink(source().select(F.raise_error(F.lit("made up")).cast("long").alias("id")), f"{scratch}/none", f"{scratch}/c3", echo=False)
    with pytest.raises(Exception, match="made up"):
        jobs.await_all(spark, [healthy, failing])
    assert not healthy.isActive
