"""Decoding and encoding of posts: hand-worked cases, Python's decoders, round trips."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from postpulse.functions.codec import (
    decode_utf8,
    encode_minimal_post,
    encode_post,
    format_created_at,
    ingest_timestamp,
    parse_created_at,
    parse_minimal_post,
    parse_post,
)
from postpulse.operators.posts import decode_lines, decode_messages
from postpulse.plans import inputs as I
from postpulse.plans import producer as PP
from tests import brute


def _decode(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value binary")
    return [tuple(r)[1:] for r in decode_messages(df, keep=("i",)).orderBy("i").collect()]


def test_post_decoding_cases(spark):
    # Made-up messages for the test.
    values = [
        b'{"id": 1890000000000005669, "text": "x", "author_id": 7, "timestamp": 1704110401.25}',
        b'{"id": "123", "timestamp": "zz", "text": "k", "public_metrics": {"like_count": 1}}',
        b"{'id': 5, 'text': 'single'}",
        b"oops",
        b"[1]",
        b"",
        b"null",
        None,
        b'{"text": "trunc',
        b"{}",
        b'  {"text": "ws"}\r',
    ]
    got = _decode(spark, values)
    assert got[0] == ("1890000000000005669", "x", None, "7", None, 1704110401.25)
    assert got[1] == ("123", "k", None, None, None, None)
    assert got[2][:2] == ("5", "single")
    for row in got[3:10]:
        assert row == (None,) * 6
    assert got[10][1] == "ws"


def test_utf8_repair_matches_python(spark):
    samples = [b"a\xffb\xe2\x82c\xf0\x9f\x98d\xed\xa0\x80e", b"\xef\xbb\xbfbom", b"", None, "é😀".encode()]
    df = spark.createDataFrame([(v,) for v in samples], "v binary")
    got = [r[0] for r in df.select(decode_utf8("v")).collect()]
    want = [None if v is None else v.decode("utf-8", "replace") for v in samples]
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_parse_post_matches_python_json(spark, request, which):
    folder = request.getfixturevalue(which)
    log = I.messages(spark, folder, topic=None)
    rows = decode_messages(log.select("partition", "offset", "topic", "value"), keep=("value",)).collect()
    bad = []
    for r in rows:
        raw = r["value"]
        if raw is not None and (bytes(raw)[:3] == b"\xef\xbb\xbf" or bytes(raw)[:2] == b"{'"):
            continue  # may decode or give nulls
        want = brute.decode_value(raw)
        got = tuple(r[c] for c in ("id", "text", "created_at", "author_id", "lang", "timestamp"))
        if got != want:
            bad.append((raw, got, want))
    assert not bad, bad[:3]


def test_minimal_post_decoding(spark):
    lines = ['{"text": "a", "created_at": "2026-03-04 10:11:12+00:00"}\r', " ", "junk", '{"text": null}', '[1]',
             '{"id": 1, "text": "full", "created_at": "x", "lang": "en"}']
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = [tuple(r) for r in decode_lines(df).collect()]
    assert got == [("a", "2026-03-04 10:11:12+00:00"), (None, None), (None, None), (None, None), (None, None), ("full", "x")]


def test_created_at_parsing(spark):
    texts = [
        "2026-03-04 10:11:12+00:00",
        "2026-03-04T10:11:12.123456Z",
        "2026-03-04T10:11:12+00:00",
        "2026-03-04 10:11:12+05:30",
        "2026-02-30 10:11:12+00:00",
        "None",
        "",
        "2026-03-04 10:11:12",
        "2026-03-04T10:11:12.1234567Z",
        None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_created_at("t")).collect()]
    assert got[0] == dt.datetime(2026, 3, 4, 10, 11, 12)
    assert got[1] == dt.datetime(2026, 3, 4, 10, 11, 12, 123456)
    assert got[2] == dt.datetime(2026, 3, 4, 10, 11, 12)
    assert got[3] == dt.datetime(2026, 3, 4, 4, 41, 12)
    assert got[4:] == [None] * 6


def test_format_then_parse_round_trip(spark, sf001):
    recs = I.records(spark, sf001)
    back = recs.select("created_at", parse_created_at(format_created_at("created_at")).alias("back"))
    assert back.where(~F.equal_null("created_at", "back")).count() == 0
    texts = recs.where(F.col("created_at").isNotNull()).select(format_created_at("created_at")).limit(50).collect()
    assert all(len(t[0]) == 25 and t[0].endswith("+00:00") and t[0][10] == " " for t in texts)


def test_format_is_utc_in_any_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 4, 10, 11, 12),)], "ts timestamp")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        text = df.select(format_created_at("ts")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    utc = df.select(format_created_at("ts")).first()[0]
    assert text == utc


def test_ingest_timestamp_is_epoch_seconds(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 4, 10, 11, 12, 250000),)], "ts timestamp")
    assert df.select(ingest_timestamp("ts")).first()[0] == 1772619072.25


def test_encode_then_decode_round_trip(spark, sf001):
    envelope = PP.post_envelope(spark, sf001)
    encoded = envelope.withColumn("json", encode_post()).withColumn("back", parse_post("json"))
    diff = encoded.where(
        ~(
            F.equal_null("id", "back.id")
            & F.equal_null("text", "back.text")
            & F.equal_null("created_at", "back.created_at")
            & F.equal_null("author_id", "back.author_id")
            & F.equal_null("lang", "back.lang")
            & F.equal_null("timestamp", "back.timestamp")
        )
    )
    assert diff.count() == 0
    first = json.loads(encoded.where(F.col("created_at").isNull()).select("json").first()[0])
    assert set(first) == {"id", "text", "created_at", "author_id", "lang", "timestamp"}
    assert first["created_at"] is None


def test_json_lines_hold_one_line(spark, sf001):
    lines = PP.json_lines_publish(spark, sf001)
    rows = lines.collect()
    assert rows
    for r in rows:
        assert "\n" not in r["line"] and "\r" not in r["line"]
        obj = json.loads(r["line"])
        assert set(obj) == {"text", "created_at"} and obj["text"] == r["text"] and obj["created_at"] == r["created_at"]
    again = lines.select(parse_minimal_post("line").alias("p")).select("p.*")
    assert again.exceptAll(lines.select("text", "created_at")).count() == 0
    assert encode_minimal_post is not None
