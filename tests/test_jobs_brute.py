"""Jobs without a SQL statement, checked over whole tables against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict

import pytest
import regex
from pyspark.sql import functions as F

from postpulse.plans import dashboard as PD
from postpulse.plans import inputs as I
from postpulse.plans import messages as PM
from postpulse.plans import producer as PP
from postpulse.plans import streams as PS
from postpulse.sources.tables import read_table
from tests import brute

LAYOUT = re.compile(r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$")


def _parse_time(text):
    if text is None or not LAYOUT.match(text):
        return None
    try:
        t = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_parse_created_at_matches_python(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = PM.parse_created_at(spark, folder).collect()
    bad = [(r["created_at"], r["event_time"]) for r in rows if r["event_time"] != _parse_time(r["created_at"])]
    assert not bad, bad[:3]


def test_cleaning_steps_match_python(spark, sf001):
    steps = {
        "strip_urls": lambda t: regex.sub(rf"https?://[^{brute.S}]+|www\.[^{brute.S}]+", "", t),
        "strip_mentions": lambda t: regex.sub(rf"@[{brute.W}]+", "", t),
        "strip_hash_marks": lambda t: t.replace("#", ""),
        "strip_repost_marker": lambda t: regex.sub(rf"RT[{brute.S}]+", "", t),
        "strip_symbols": lambda t: regex.sub(rf"[^{brute.W}{brute.S}]", "", t),
        "trim_whitespace": lambda t: regex.sub(rf"^[{brute.S}]+|[{brute.S}]+\Z", "", t),
    }
    texts = {(r["partition"], r["offset"]): r["text"] for r in I.decoded(spark, sf001).collect()}
    for name, fn in steps.items():
        got = {(r["partition"], r["offset"]): r["result"] for r in getattr(PM, name)(spark, sf001).collect()}
        bad = [k for k, t in texts.items() if got[k] != (None if t is None else fn(t))]
        assert not bad, (name, [texts[k] for k in bad[:3]])


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_quarantine_matches_python(spark, request, which):
    folder = request.getfixturevalue(which)
    want = {}
    for r in I.messages(spark, folder).collect():
        v = r["value"]
        if v is None:
            want[(r["partition"], r["offset"])] = "null_value"
            continue
        try:
            text = bytes(v).decode("utf-8")
        except UnicodeDecodeError:
            want[(r["partition"], r["offset"])] = "invalid_utf8"
            continue
        if text.startswith("\ufeff") or text.lstrip().startswith("{'"):
            continue  # may be listed or not; single-quoted objects decode
        try:
            ok = isinstance(json.loads(text), dict)
        except ValueError:
            ok = False
        if not ok:
            want[(r["partition"], r["offset"])] = "not_an_object"
    got = {(r["partition"], r["offset"]): r["reason"] for r in PM.malformed_messages(spark, folder).collect()}
    assert {k: v for k, v in got.items() if k in want or v != "not_an_object"} == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_dedup_keeps_the_first_message_of_each_post(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = I.scored(spark, folder, keep=("broker_time", "partition", "offset")).collect()
    first = {}
    nulls = []
    for r in rows:
        if r["id"] is None:
            nulls.append(r)
            continue
        key = (r["broker_time"], r["partition"], r["offset"])
        if r["id"] not in first or key < first[r["id"]][0]:
            first[r["id"]] = (key, r)
    cols = ["id", "text", "timestamp", "polarity", "sentiment"]
    want = Counter(tuple(r[c] for c in cols) for _, r in first.values()) + Counter(tuple(r[c] for c in cols) for r in nulls)
    got = Counter(tuple(r[c] for c in cols) for r in PM.dedup_posts(spark, folder).collect())
    assert got == want


def test_distinct_ids_are_within_five_percent(spark, sf001):
    rows = I.scored(spark, sf001).select("id", "sentiment").collect()
    exact = defaultdict(set)
    counts = Counter()
    for r in rows:
        counts[r["sentiment"]] += 1
        if r["id"] is not None:
            exact[r["sentiment"]].add(r["id"])
    for r in PM.distinct_posts_approx(spark, sf001).collect():
        assert r["messages"] == counts[r["sentiment"]]
        assert abs(r["distinct_ids"] - len(exact[r["sentiment"]])) <= 0.05 * len(exact[r["sentiment"]])


def test_quantiles_are_within_one_percent_in_rank(spark, sf001):
    values = sorted(r[0] for r in I.scored(spark, sf001).select("polarity").collect())
    n = len(values)
    out = PM.polarity_quantiles_approx(spark, sf001).orderBy("quantile").collect()
    assert [r["quantile"] for r in out] == [0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99]
    for r in out:
        q, v = r["quantile"], r["polarity"]
        below = sum(1 for x in values if x < v)
        at_most = sum(1 for x in values if x <= v)
        assert below <= (q + 0.01) * n and at_most >= (q - 0.01) * n
    assert [r["polarity"] for r in out] == sorted(r["polarity"] for r in out)


def test_published_messages_decode_to_their_posts(spark, sf001):
    msgs = PP.kafka_publish(spark, sf001)
    back = msgs.select("*", F.from_json(F.decode("value", "UTF-8"), "id string, text string, created_at string, author_id string, lang string, timestamp double").alias("b"))
    diff = back.where(
        ~(F.equal_null("id", "b.id") & F.equal_null("text", "b.text") & F.equal_null("created_at", "b.created_at")
          & F.equal_null("author_id", "b.author_id") & F.equal_null("lang", "b.lang") & F.equal_null("timestamp", "b.timestamp"))
    )
    assert diff.count() == 0
    assert msgs.where(F.col("key").isNotNull() | (F.col("topic") != "posts-live")).count() == 0
    assert msgs.count() == PP.keyword_filter(spark, sf001).where(F.col("lang") == "en").count()


def test_partitioned_store_partitions_hold_their_dates(spark, sf001):
    stored = PS.partitioned_store_sink(spark, sf001)
    assert stored.count() == I.messages(spark, sf001).count()
    paths = stored.select(F.input_file_name().alias("f"), "ingest_date").distinct().collect()
    for r in paths:
        folder = "ingest_date=__HIVE_DEFAULT_PARTITION__" if r["ingest_date"] is None else f"ingest_date={r['ingest_date']}"
        assert f"/{folder}/" in r["f"]
    day = next(r["ingest_date"] for r in paths if r["ingest_date"] is not None)
    root = paths[0]["f"].split("/ingest_date=")[0]
    alone = spark.read.parquet(f"{root}/ingest_date={day}")
    assert alone.count() == stored.where(F.col("ingest_date") == F.lit(day)).count()


def test_rescore_matches_python(spark, sf001):
    lex_map = {w.lower(): (p, s, i) for w, p, s, i in (tuple(r) for r in read_table(spark, sf001, "lexicon").collect())}
    store_rows = I.store(spark, sf001).collect()
    out = Counter((r["id"], r["stored_sentiment"], r["polarity"], r["sentiment"], r["changed"]) for r in PD.rescore_archive(spark, sf001).collect())
    want = Counter()
    for r in store_rows:
        p, _ = brute.score(r["text"], lex_map)
        label = brute.label(p)
        want[(r["id"], r["sentiment"], p, label, label != r["sentiment"])] += 1
    assert out == want
