"""Scoring: hand-worked cases, the whole message log against a plain-Python scorer, properties."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postpulse.functions.scoring import (
    LexiconTooLarge,
    classify_sentiment,
    lexicon_from_rows,
    load_lexicon,
    score_text,
)
from postpulse.operators.metrics import metrics_by_sentiment
from postpulse.plans import inputs as I
from postpulse.sources.tables import read_table
from tests import brute

# A small lexicon with invented weights, in hundredths.
TEST_LEXICON = [
    ("good", 60, 60, None),
    ("bad", -60, 70, None),
    ("terrible", -90, 100, None),
    ("slow", -30, 40, None),
    ("okay", 10, 20, None),
    ("meh", -10, 20, None),
    ("very", None, None, 150),
]

CASES = [
    ("Good!", 0.6, 0.6, "Positive"),
    ("very good", 0.9, 0.9, "Positive"),
    ("not good", -0.3, 0.6, "Negative"),
    ("not bad", 0.3, 0.7, "Positive"),
    ("not very good", -0.45, 0.9, "Negative"),
    ("very terrible", -1.0, 1.0, "Negative"),
    ("terrible, and slow", -0.6, 0.7, "Negative"),
    ("good but bad", 0.0, 0.65, "Neutral"),
    ("okay", 0.1, 0.2, "Neutral"),
    ("meh", -0.1, 0.2, "Neutral"),
    ("very", 0.0, 0.0, "Neutral"),
    ("@good https://good.io", 0.0, 0.0, "Neutral"),
    (None, 0.0, 0.0, "Neutral"),
]


def _score(spark, texts, lexicon):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    rows = score_text(df, lexicon).orderBy("i").collect()
    return [(r["polarity"], r["subjectivity"], r["sentiment"]) for r in rows]


def test_hand_worked_cases(spark):
    lex = lexicon_from_rows(TEST_LEXICON)
    got = _score(spark, [c[0] for c in CASES], lex)
    for (text, p, s, label), (gp, gs, gl) in zip(CASES, got):
        assert gp == pytest.approx(p, abs=1e-12), text
        assert gs == pytest.approx(s, abs=1e-12), text
        assert gl == label, text


def test_intensifier_examples(spark):
    lex = lexicon_from_rows([("good", 60, 60, None), ("bad", -70, 67, None), ("very", None, None, 130)])
    got = _score(spark, ["very good", "not good", "not very good", "good but bad"], lex)
    assert [g[0] for g in got] == pytest.approx([0.78, -0.3, -0.39, -0.05])
    assert [g[1] for g in got] == pytest.approx([0.78, 0.6, 0.78, 0.635])


def test_thresholds_are_parameters_and_bounds_are_neutral(spark):
    df = spark.createDataFrame([(0.1,), (-0.1,), (0.1000001,), (0.25,)], "p double")
    default = [r[0] for r in df.select(classify_sentiment("p")).collect()]
    assert default == ["Neutral", "Neutral", "Positive", "Positive"]
    strict = [r[0] for r in df.select(classify_sentiment("p", 0.3, -0.3)).collect()]
    assert strict == ["Neutral"] * 4


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_scores_match_python_on_all_messages(spark, request, which):
    folder = request.getfixturevalue(which)
    lex_rows = [tuple(r) for r in read_table(spark, folder, "lexicon").collect()]
    lex_map = {w.lower(): (p, s, i) for w, p, s, i in lex_rows}
    scored = I.scored(spark, folder).select("text", "polarity", "subjectivity", "sentiment").collect()
    assert len(scored) == I.messages(spark, folder).count()
    bad = []
    for r in scored:
        p, s = brute.score(r["text"], lex_map)
        if r["polarity"] != p or r["subjectivity"] != s or r["sentiment"] != brute.label(p):
            bad.append((r["text"], r["polarity"], p, r["subjectivity"], s))
    assert not bad, bad[:3]


def test_metrics_laws(spark, sf001):
    m = metrics_by_sentiment(I.scored(spark, sf001)).collect()
    assert sum(r["count"] for r in m) == I.messages(spark, sf001).count()
    for r in m:
        if r["sentiment"] == "Positive":
            assert r["avg_polarity"] > 0.1
        elif r["sentiment"] == "Negative":
            assert r["avg_polarity"] < -0.1
        else:
            assert -0.1 <= r["avg_polarity"] <= 0.1


def test_lexicon_size_is_checked(spark):
    df = spark.createDataFrame([(f"w{i}", 1, 1, None) for i in range(30)], "word string, polarity int, subjectivity int, intensity int")
    assert len(load_lexicon(df, max_entries=30).entries) == 30
    with pytest.raises(LexiconTooLarge):
        load_lexicon(df, max_entries=29, allow_join=False)
    assert not load_lexicon(df, max_entries=29).inline


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_joined_lexicon_scores_like_the_inline_one(spark, request, which):
    folder = request.getfixturevalue(which)
    table = read_table(spark, folder, "lexicon")
    inline = load_lexicon(table)
    joined = load_lexicon(table, max_entries=5)
    assert inline.inline and not joined.inline
    posts = I.decoded(spark, folder, keep=("partition", "offset"))
    a = score_text(posts, inline).select("partition", "offset", "cleaned_text", "polarity", "subjectivity", "sentiment")
    b = score_text(posts, joined).select("partition", "offset", "cleaned_text", "polarity", "subjectivity", "sentiment")
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_scores_do_not_depend_on_partitioning(spark, sf001):
    lex = I.lexicon(spark, sf001)
    posts = I.decoded(spark, sf001, keep=("partition", "offset"))
    a = score_text(posts.repartition(3), lex).select("partition", "offset", "polarity", "subjectivity")
    b = score_text(posts.repartition(11, "offset"), lex).select("partition", "offset", "polarity", "subjectivity")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


words = st.sampled_from(["good", "bad", "terrible", "slow", "okay", "meh", "very", "not", "no", "never", "x", "Good", "#bad", "RT", "@a"])
sentences = st.lists(words, max_size=12).map(" ".join)


@settings(max_examples=25, deadline=None)
@given(st.lists(sentences, min_size=1, max_size=20))
def test_property_range_rows_and_python_agreement(spark, texts):
    lex_rows = TEST_LEXICON
    lex = lexicon_from_rows(lex_rows)
    lex_map = {w: (p, s, i) for w, p, s, i in lex_rows}
    got = _score(spark, texts, lex)
    assert len(got) == len(texts)
    for t, (p, s, label) in zip(texts, got):
        assert -1.0 <= p <= 1.0 and 0.0 <= s <= 1.0
        bp, bs = brute.score(t, lex_map)
        assert (p, s, label) == (bp, bs, brute.label(bp))


def test_scoring_plan_stays_in_the_jvm(spark, sf001):
    plan = I.scored(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Exchange hashpartitioning" not in plan


def test_null_and_junk_rows_are_neutral(spark):
    lex = lexicon_from_rows(TEST_LEXICON)
    df = spark.createDataFrame([(None,), ("",), ("\U0001F600",)], "text string")
    rows = score_text(df, lex).collect()
    assert [(r["polarity"], r["subjectivity"], r["sentiment"]) for r in rows] == [(0.0, 0.0, "Neutral")] * 3
    assert rows[0]["cleaned_text"] is None and rows[1]["cleaned_text"] == ""
