"""Hashtags, spikes, engagement and poll coverage over whole tables, against plain Python."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from postpulse.functions.selection import post_tokens
from postpulse.operators import trends
from postpulse.operators.metrics import with_event_time
from postpulse.plans import inputs, messages, producer


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def mean(values):
    values = [v for v in values if v is not None]
    return pytest.approx(sum(values) / len(values), abs=1e-9) if values else None


def test_hashtags_of_each_day(spark, folder):
    posts = with_event_time(messages.dedup_posts(spark, folder)).withColumn("day", F.to_date("event_time")).collect()
    used = defaultdict(list)
    for post in posts:
        if post.event_time and post.text:
            for tag in {t.lower() for t in re.findall(r"#?\w+", post.text) if t[0] == "#"}:
                used[post.day, tag].append(post)
    days = defaultdict(list)
    for (day, tag), own in used.items():
        days[day].append((-len(own), tag.encode(), own))
    want = {
        (day, rank): (tag.decode(), -n, len({p.author_id for p in own} - {None}), mean([p.polarity for p in own]))
        for day, tags in days.items()
        for rank, (n, tag, own) in enumerate(sorted(tags, key=lambda t: t[:2])[:10], 1)
    }
    assert {(r.day, r.rank): tuple(r)[2:] for r in messages.trending_hashtags(spark, folder).collect()} == want


def test_waves_of_shared_links(spark, folder):
    links = defaultdict(list)
    for post in with_event_time(messages.dedup_posts(spark, folder)).where("event_time IS NOT NULL").collect():
        for link in {*re.findall(r"https?://\S+|www\.\S+", post.text or "")}:
            links[link].append(post)
    want = {}
    for link, posts in links.items():
        waves = []
        for post in sorted(posts, key=lambda p: p.event_time):
            if not waves or post.event_time - waves[-1][-1].event_time > timedelta(hours=24):
                waves.append([])
            waves[-1].append(post)
        for own in waves:
            first = own[0].event_time
            by = min({p.author_id for p in own if p.event_time == first} - {None}, default=None)
            want[link, first] = (own[-1].event_time, len(own), len({p.author_id for p in own} - {None}), by, mean([p.polarity for p in own]))
    assert {(r.link, r.started_at): tuple(r)[2:] for r in messages.link_waves(spark, folder).collect()} == want and want


def test_tokens_are_found_before_they_are_lower_cased(spark):
    # The lower case of U+0130 is two characters, of which the second is no word character.
    row = spark.createDataFrame([("#Aİ #AI",)], "text string").select(post_tokens("text").alias("t")).first()
    assert row.t == ["#ai̇", "#ai"]


def test_spikes_against_the_day_before(spark, folder):
    hours = defaultdict(list)
    for post in with_event_time(inputs.scored(spark, folder)).where("event_time IS NOT NULL").collect():
        hours[post.event_time.replace(minute=0, second=0, microsecond=0)].append(post.sentiment == "Negative")
    want = {}
    for hour, own in hours.items():
        before = [x for k in range(1, 25) for x in hours.get(hour - timedelta(hours=k), [])]
        share, base = sum(own) / len(own), sum(before) / len(before) if before else None
        want[hour] = (len(own), pytest.approx(share), base if base is None else pytest.approx(base), len(own) >= 10 and base is not None and share > 2 * base)
    assert {r.bucket_start: tuple(r)[1:] for r in messages.negative_spikes(spark, folder).collect()} == want


def test_spike_after_empty_hours(spark):
    rows = [(f"2026-03-0{day}T{hour:02}:30:00Z", label) for day, hour, label, n in [(1, 0, "Positive", 19), (1, 0, "Negative", 1), (2, 0, "Negative", 10), (2, 1, "Negative", 10), (4, 0, "Negative", 12)] for _ in range(n)]
    got = trends.negative_spikes(spark.createDataFrame([*rows, ("None", "Negative"), (None, "Negative")], "created_at string, sentiment string"))
    assert [tuple(r)[1:] for r in got.orderBy("bucket_start").collect()] == [(20, 0.05, None, False), (10, 1.0, 0.05, True), (10, 1.0, 1.0, False), (12, 1.0, None, False)]


def test_engagement_counts_each_post_once(spark, folder):
    newest = {}
    for r in sorted(inputs.records(spark, folder).collect(), key=lambda r: (r.poll_time, r.poll_id)):
        newest[r.id] = r
    scored = spark.createDataFrame([(r.id, r.text) for r in newest.values()], "id long, text string")
    labels = {r.id: r.sentiment for r in producer.P.score_posts(scored, inputs.lexicon(spark, folder)).collect()}
    groups = defaultdict(list)
    for key, r in newest.items():
        groups[labels[key]].append(r.public_metrics or (None,) * 4)
    want = {label: (len(own), *[mean(values) for values in zip(*own)]) for label, own in groups.items()}
    assert {r.sentiment: tuple(r)[1:] for r in producer.engagement_by_sentiment(spark, folder).collect()} == want


def test_polls_that_may_have_missed_posts(spark, folder):
    polls = defaultdict(set)
    times = {}
    for r in inputs.records(spark, folder).collect():
        polls[r.poll_id].add(r.id)
        times[r.poll_id] = min(r.poll_time, times.get(r.poll_id, r.poll_time))
    seen, want = set(), set()
    for poll in sorted(polls, key=lambda p: (times[p], p)):
        new = polls[poll] - seen
        seen |= new
        want.add((poll, times[poll], len(polls[poll]), len(new), len(polls[poll]) >= 10 and new == polls[poll]))
    assert {tuple(r) for r in producer.poll_coverage(spark, folder).collect()} == want
