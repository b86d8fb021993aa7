"""Cleaning: hand-worked cases, and the whole message log against a plain-Python cleaner."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from postpulse.functions import text as T
from postpulse.plans import inputs as I
from tests import brute

CASES = [
    ("RT @bob: nice day", "nice day"),
    ("RT: hi", "RT hi"),
    ("rt this", "rt this"),
    ("SMART move", "SMAmove"),
    ("R#T x", "x"),
    ("see https://x.io/a?b=1, ok", "see  ok"),
    ("HTTPS://X.IO", "HTTPSXIO"),
    ("awww.so cute", "a cute"),
    ("mail a@b.com now", "mail acom now"),
    ("@zoé salut", "salut"),
    ("#Great day", "Great day"),
    ("don't", "dont"),
    ("good,bad", "goodbad"),
    ("up — down", "up  down"),
    ("café_1 très", "café_1 très"),
    ("\n hi\t ", "hi"),
    ("\U0001F600 :)", ""),
    ("", ""),
    (None, None),
    ("a\xa0b\u3000c", "a\xa0b\u3000c"),
    ("\u3000edge\xa0", "edge"),
    ("x y", "x y"),
]


def test_clean_text_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "i int, t string")
    got = dict(df.select("i", T.clean_text("t").alias("c")).collect())
    for i, (_, want) in enumerate(CASES):
        assert got[i] == want, CASES[i]


def test_single_steps(spark):
    df = spark.createDataFrame(
        [("mail a@b.com now @zoé salut",), ("RT: hi RT\xa0x SMART move",), ("a https://x.io/a, b www.y z",), (" \t x \n",)],
        "t string",
    )
    rows = df.select(
        T.strip_mentions("t").alias("m"),
        T.strip_repost_marker("t").alias("r"),
        T.strip_urls("t").alias("u"),
        T.trim_whitespace("t").alias("w"),
        T.strip_hash_marks(F.lit("#a#b")).alias("h"),
    ).collect()
    assert rows[0]["m"] == "mail a.com now  salut"
    assert rows[1]["r"] == "RT: hi x SMAmove"
    assert rows[2]["u"] == "a  b  z"
    assert rows[3]["w"] == "x"
    assert rows[0]["h"] == "ab"


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_clean_matches_python_on_all_messages(spark, request, which):
    folder = request.getfixturevalue(which)
    posts = I.decoded(spark, folder, keep=("partition", "offset"))
    rows = posts.select("text", T.clean_text("text").alias("c")).collect()
    assert rows
    bad = [(r["text"], r["c"], brute.clean(r["text"])) for r in rows if r["c"] != brute.clean(r["text"])]
    assert not bad, bad[:3]


def test_clean_laws(spark, sf001):
    posts = I.decoded(spark, sf001)
    cleaned = posts.select(T.clean_text("text").alias("c")).where(F.col("c").isNotNull())
    pattern = rf"^[{T.WORD_CLASS}{T.SPACE_CLASS}]*$"
    assert cleaned.where(~F.col("c").rlike(pattern)).count() == 0
    assert cleaned.where(F.col("c").rlike(rf"^[{T.SPACE_CLASS}]|[{T.SPACE_CLASS}]\z")).count() == 0


def test_whitespace_set_equals_the_class_over_all_code_points(spark):
    code_points = spark.range(0, 0x110000).where((F.col("id") < 0xD800) | (F.col("id") > 0xDFFF))
    char = F.expr("decode(unhex(lpad(hex(id), 8, '0')), 'utf-32')")
    matched = code_points.select("id", char.alias("c")).where(F.col("c").rlike(f"^[{T.SPACE_CLASS}]$"))
    assert sorted(r["id"] for r in matched.collect()) == sorted(ord(c) for c in T.WHITESPACE_CHARS)
