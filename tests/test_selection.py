"""Keyword and language selection, and tracked-keyword rules."""

from __future__ import annotations

from collections import Counter

import pytest


from postpulse.functions.selection import Rule, keyword_match, keyword_words, language_match, matching_rules
from postpulse.operators.posts import select_posts
from postpulse.operators.rules import rule_matches
from postpulse.plans import inputs as I
from postpulse.plans import producer as PP
from postpulse.sources.tables import read_table
from tests import brute


def test_selection_cases(spark):
    rows = [
        ("new #ai tools", "en", True),
        ("Artificial general intelligence", "en", True),
        ("AI tools", "en", False),
        ("#AIR quality", "en", False),
        ("#AI outils", "fr", False),
        (None, "en", False),
        ("#ai", "EN", False),
        ("#ai", "en-GB", False),
        ("intelligence, artificial!", "en", True),
    ]
    df = spark.createDataFrame([(i, t, l) for i, (t, l, _) in enumerate(rows)], "i int, text string, lang string")
    kept = {r["i"] for r in select_posts(df).collect()}
    assert kept == {i for i, (_, _, k) in enumerate(rows) if k}


def test_empty_language_turns_the_filter_off(spark):
    df = spark.createDataFrame([("en",), ("fr",), (None,)], "lang string")
    assert df.where(language_match("lang", "")).count() == 3
    assert df.where(language_match("lang", "en")).count() == 1


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_keyword_filter_matches_python(spark, request, which):
    folder = request.getfixturevalue(which)
    recs = I.records(spark, folder)
    got = Counter((r["poll_id"], r["id"]) for r in PP.keyword_filter(spark, folder).collect())
    words = [keyword_words(k) for k in ("#AI", "artificial intelligence")]
    want = Counter(
        (r["poll_id"], r["id"]) for r in recs.collect() if any(brute.matches(r["text"], w) for w in words)
    )
    assert got == want and sum(got.values()) > 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_rule_matches_match_python(spark, request, which):
    folder = request.getfixturevalue(which)
    rules_rows = read_table(spark, folder, "track_rules").collect()
    recs = I.records(spark, folder).collect()
    want = Counter()
    for rec in recs:
        for rule in rules_rows:
            words = keyword_words(rule["keyword"])
            lang_ok = not rule["lang"] or rec["lang"] == rule["lang"]
            if lang_ok and brute.matches(rec["text"], words):
                want[(rule["rule_id"], rec["poll_id"], rec["id"])] += 1
    got = Counter(tuple(r) for r in PP.keyword_rule_matches(spark, folder).collect())
    assert got == want


def test_rule_sentiment_lists_every_rule(spark, sf001):
    out = PP.keyword_rule_sentiment(spark, sf001).collect()
    rules = read_table(spark, sf001, "track_rules").count()
    assert len(out) == rules
    for r in out:
        assert r["positive"] + r["neutral"] + r["negative"] == r["matches"]
        assert (r["avg_polarity"] is None) == (r["matches"] == 0)


def test_matching_rules_order_and_language(spark):
    rules = [Rule(1, ("#ai",), "en"), Rule(2, ("deep", "learning")), Rule(3, ())]
    df = spark.createDataFrame([("Deep #AI learning", "en"), ("deep learning", "fr"), (None, "en")], "text string, lang string")
    got = [r[0] for r in df.select(matching_rules("text", rules, "lang")).collect()]
    assert got == [[1, 2], [2], []]
    assert df.where(keyword_match("text", ["#ai"])).count() == 1


def test_rule_trend_matches_python(spark, sf001):
    import datetime as dt

    from postpulse.functions.codec import parse_created_at

    scored = I.scored(spark, sf001).withColumn("event_time", parse_created_at("created_at")).collect()
    rules_rows = read_table(spark, sf001, "track_rules").collect()
    want = Counter()
    for r in scored:
        if r["event_time"] is None:
            continue
        hour = r["event_time"].replace(minute=0, second=0, microsecond=0)
        for rule in rules_rows:
            words = keyword_words(rule["keyword"])
            if (not rule["lang"] or r["lang"] == rule["lang"]) and brute.matches(r["text"], words):
                want[(rule["rule_id"], hour)] += 1
    got = {(r["rule_id"], r["bucket_start"]): r["count"] for r in PP.sentiment_by_rule_trend(spark, sf001).collect()}
    assert got == dict(want) and isinstance(next(iter(got))[1], dt.datetime)


def test_many_rules_are_matched_like_few(spark):
    words = [f"w{i}" for i in range(60)]
    rules = [(i, f" {words[i % 60].upper()}  {words[i * 7 % 60]}", [None, "", "en", "fr"][i % 4]) for i in range(5000)] + [(5000, " ", None), (5001, None, None)]
    posts = [(i, " ".join(words[i % 50 : i % 50 + 8]), ["en", "fr", None][i % 3]) for i in range(40)] + [(40, None, "en"), (41, "", "en"), (41, "w1 w1 w7", "en"), (41, "w1 w1 w7", "en")]
    table = spark.createDataFrame(rules, "rule_id int, keyword string, lang string")
    got = rule_matches(spark.createDataFrame(posts, "id int, text string, lang string"), table)
    want = Counter((r, p) for p, text, own in posts for r, keyword, lang in rules if keyword_words(keyword) and {*keyword_words(keyword)} <= {*(text or "").split()} and (not lang or lang == own))
    assert Counter((r.rule_id, r.id) for r in got.collect()) == want and len(want) > 1000
