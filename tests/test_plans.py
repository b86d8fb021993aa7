"""Physical plans: filters and columns reach the scan, hot keys are pre-aggregated."""

from __future__ import annotations

from postpulse.plans import dashboard as PD
from postpulse.plans import messages as PM
from postpulse.plans import producer as PP


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_topic_filter_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(PM.metrics_by_sentiment(spark, sf001))
    assert "EqualTo(topic,posts-live)" in plan
    assert "ReadSchema: struct<value:binary,topic:string>" in plan


def test_language_filter_reaches_the_scan(spark, sf001):
    assert "EqualNullSafe(lang,en)" in _plan(PP.kafka_publish(spark, sf001))
    assert "EqualNullSafe(lang,en)" in _plan(PP.language_filter(spark, sf001))


def test_skewed_groupings_aggregate_on_the_map_side(spark, sf001):
    for df, partial in (
        (PM.sentiment_by_author(spark, sf001), "partial_count"),
        (PM.dedup_posts(spark, sf001), "partial_min_by"),
        (PP.keyword_rule_sentiment(spark, sf001), "partial_count"),
    ):
        plan = _plan(df)
        assert partial in plan, plan[:2000]


def test_store_reads_only_committed_files_and_needed_columns(spark, sf001):
    plan = _plan(PD.summary(spark, sf001))
    assert "LeftSemi" in plan or "left_semi" in plan.lower()
    assert "text:string" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_rule_matching_runs_once(spark, sf001):
    plan = _plan(PP.keyword_rule_sentiment(spark, sf001))
    assert plan.count("regexp_extract_all") == 1


def test_trend_decodes_each_message_once(spark, sf001):
    plan = PM.sentiment_trend(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    decoding = [line for line in plan.splitlines() if "from_json" in line]
    assert len(decoding) == 1 and "Filter" not in decoding[0]


def test_selected_posts_are_published(spark, sf001, monkeypatch):
    sent = []
    monkeypatch.setattr(PP, "publish_kafka", lambda rows, servers: sent.append((rows.columns[-3:], servers)))
    PP.kafka_publish(spark, sf001)
    assert not sent
    PP.kafka_publish(spark, sf001, bootstrap_servers="broker:9092")
    assert sent == [(["key", "value", "topic"], "broker:9092")]
