"""Dashboard reads: order, snapshot, summary, feed, display rounding."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from postpulse.operators import dashboard as D
from postpulse.plans import dashboard as PD
from postpulse.plans import inputs as I
from postpulse.sources.store import empty_store

SCHEMA = "id string, text string, created_at string, author_id string, lang string, timestamp double, polarity double, subjectivity double, sentiment string"


def _store(spark):
    rows = [
        ("a", 10.0, 0.5, 0.5, "Positive"),
        ("b", 20.0, 0.0, 0.0, "Neutral"),
        ("c", 30.0, -0.5, 1.0, "Negative"),
        ("d", 30.0, 0.75, 0.5, "Positive"),
        ("e", None, 0.25, 0.5, "Positive"),
    ]
    return spark.createDataFrame(
        [(i, f"t{i}", f"c{i}", None, None, ts, p, s, l) for i, ts, p, s, l in rows], SCHEMA
    )


def test_newest_first_order_and_ties(spark):
    got = [(r["position"], r["id"]) for r in D.newest_first(_store(spark), num_ranges=3).orderBy("position").collect()]
    assert got == [(1, "d"), (2, "c"), (3, "b"), (4, "a"), (5, "e")]
    assert [r["id"] for r in D.latest_posts(_store(spark), 2).orderBy("position").collect()] == ["d", "c"]


def test_summary_cases(spark):
    full = D.summary(D.snapshot(_store(spark), 1000)).first()
    assert full["total_tweets"] == 5
    assert full["avg_polarity"] == pytest.approx(0.2) and full["avg_subjectivity"] == pytest.approx(0.5)
    assert tuple(full["sentiment_distribution"]) == (3, 1, 1) and full["dominant_sentiment"] == "Positive"
    two = D.summary(D.snapshot(_store(spark), 2)).first()
    assert two["total_tweets"] == 2 and two["avg_polarity"] == pytest.approx(0.125)
    assert tuple(two["sentiment_distribution"]) == (1, 0, 1) and two["dominant_sentiment"] == "Negative"


def test_empty_store(spark):
    empty = empty_store(spark)
    s = D.summary(D.snapshot(empty, 1000)).first()
    assert (s["total_tweets"], s["avg_polarity"], s["avg_subjectivity"], tuple(s["sentiment_distribution"]), s["dominant_sentiment"]) == (
        0, 0.0, 0.0, (0, 0, 0), "N/A")
    assert D.recent_feed(empty).count() == 0
    assert [tuple(r) for r in D.sentiment_share(D.snapshot(empty)).collect()] == [("Positive", 0.0), ("Neutral", 0.0), ("Negative", 0.0)]
    assert D.round_scores(empty).count() == 0
    assert D.newest_first(empty).count() == 0


def test_all_null_values_give_null_means(spark):
    df = spark.createDataFrame([("x", "t", None, None, None, 1.0, None, None, None)], SCHEMA)
    s = D.summary(D.snapshot(df)).first()
    assert s["total_tweets"] == 1 and s["avg_polarity"] is None and s["dominant_sentiment"] == "N/A"


def test_newest_first_matches_a_full_sort(spark, sf001):
    store = I.store(spark, sf001)
    got = [(r["position"], r["id"], r["timestamp"]) for r in D.newest_first(store, num_ranges=5).orderBy("position").collect()]
    rows = store.collect()
    rows.sort(key=lambda r: ((r["timestamp"] is None), -(r["timestamp"] or 0.0), (r["id"] is None)), reverse=False)
    # id descending within equal timestamps: sort stably twice.
    rows.sort(key=lambda r: (r["id"] is None, r["id"] or ""), reverse=True)
    rows.sort(key=lambda r: (r["id"] is None))
    rows.sort(key=lambda r: (r["timestamp"] is None, -(r["timestamp"] or 0.0)))
    want = [(i + 1, r["id"], r["timestamp"]) for i, r in enumerate(rows)]
    assert got == want


def test_feed_is_newest_first_with_created_at(spark, sf001):
    feed = PD.recent_feed(spark, sf001).collect()
    top = D.latest_posts(I.store(spark, sf001), 20).orderBy("position").collect()
    assert [r["timestamp"] for r in feed] == [r["created_at"] for r in top]
    assert [r["text"] for r in feed] == [r["text"] for r in top]


def test_top_n_is_planned_without_a_full_sort(spark, sf001):
    plan = D.snapshot(I.store(spark, sf001), 1000)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    "value,digits,text",
    [
        (1.005, 2, "1.00"),
        (0.125, 2, "0.13"),
        (-0.125, 2, "-0.13"),
        (0.375, 2, "0.38"),
        (-0.001, 2, "-0.00"),
        (0.0, 2, "0.00"),
        (0.0625, 3, "0.063"),
        (0.0005, 3, "0.001"),
        (0.1234, 3, "0.123"),
        (-0.9999, 3, "-1.000"),
        (1.0, 3, "1.000"),
        (0.115, 2, "0.12"),
    ],
)
def test_to_fixed(spark, value, digits, text):
    df = spark.createDataFrame([(value,)], "x double")
    assert df.select(D.to_fixed(F.col("x"), digits)).first()[0] == text


def test_round_scores_rows(spark, sf001):
    rows = PD.round_scores(spark, sf001).collect()
    summary = PD.summary(spark, sf001).first()
    assert len(rows) == 20
    assert len({r["avg_polarity_text"] for r in rows}) == 1
    assert float(rows[0]["avg_polarity_text"]) == pytest.approx(summary["avg_polarity"], abs=0.0005)


def _js_to_fixed(value: float, digits: int) -> str:
    from decimal import ROUND_HALF_UP, Decimal

    q = Decimal(value).quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP)
    text = f"{abs(q):.{digits}f}"
    return ("-" if value < 0 else "") + text


def test_to_fixed_against_exact_decimal(spark):
    import random

    rnd = random.Random(7)
    values = [rnd.uniform(-1, 1) for _ in range(3000)]
    values += [k / 16 for k in range(-16, 17)] + [k / 2000 for k in range(-2000, 2001, 7)] + [k / 200 for k in range(-200, 201)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select("x", D.to_fixed(F.col("x"), 2).alias("t2"), D.to_fixed(F.col("x"), 3).alias("t3")).collect()
    bad = [(r["x"], r["t2"], r["t3"]) for r in got if (r["t2"], r["t3"]) != (_js_to_fixed(r["x"], 2), _js_to_fixed(r["x"], 3))]
    assert not bad, bad[:5]


def test_newest_first_spreads_a_large_group_of_copies(spark):
    one = ("7", "same", "c", None, None, 5.0, 0.1, 0.2, "Neutral")
    rows = [one] * 3000 + [(str(i), "t", "c", None, None, float(i), 0.0, 0.0, "Neutral") for i in range(1000)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    numbered = D.newest_first(df, num_ranges=8)
    got = numbered.select("position").orderBy("position").collect()
    assert [r[0] for r in got] == list(range(1, 4001))
    per_range = numbered.groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in per_range) < 3000


def test_large_top_n_uses_the_range_numbering(spark, sf001, monkeypatch):
    store = I.store(spark, sf001)
    small = [r["id"] for r in D.latest_posts(store, 300).orderBy("position").collect()]
    summary_small = D.summary(D.snapshot(store, 300)).first()
    monkeypatch.setattr(D, "TOP_N_IN_MEMORY", 100)
    big = [r["id"] for r in D.latest_posts(store, 300).orderBy("position").collect()]
    assert small == big
    assert D.summary(D.snapshot(store, 300)).first() == summary_small


def test_recent_dates_give_the_same_snapshot(spark, sf001):
    from postpulse.plans import streams as PS

    store = PS.partitioned_store_sink(spark, sf001)
    for limit in (20, 1000, 10**6):
        full = D.summary(D.snapshot(store, limit)).first()
        pruned = D.summary(D.snapshot_by_date(store, limit)).first()
        assert full["total_tweets"] == pruned["total_tweets"]
        assert full["sentiment_distribution"] == pruned["sentiment_distribution"]
        assert full["dominant_sentiment"] == pruned["dominant_sentiment"]
        assert full["avg_polarity"] == pytest.approx(pruned["avg_polarity"], abs=1e-12)
        assert full["avg_subjectivity"] == pytest.approx(pruned["avg_subjectivity"], abs=1e-12)
    plan = D.snapshot_by_date(store, 20)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ingest_date" in plan
