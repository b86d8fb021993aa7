"""Store maintenance: commit-log audit, committed rows, rescoring, combining stores."""

from __future__ import annotations

from pyspark.sql import functions as F

from postpulse.functions.scoring import lexicon_from_rows
from postpulse.operators.archive import orphan_files, rescore, union_batches
from postpulse.plans import dashboard as PD
from postpulse.plans import inputs as I
from postpulse.schemas import STORE_COLUMNS
from postpulse.sources.store import committed_rows

ARCHIVE = "id string, text string, created_at string, author_id string, lang string, timestamp double, polarity double, subjectivity double, sentiment string, file_name string"


def _archive(spark):
    rows = [
        ("1", "good", None, None, None, 1.0, 0.6, 0.6, "Positive", "a.parquet"),
        ("1", "good", None, None, None, 1.0, 0.6, 0.6, "Positive", "a.parquet"),
        ("2", "bad", None, None, None, 2.0, -0.6, 0.7, "Negative", "orphan.parquet"),
        (None, None, None, None, None, 3.0, 0.0, 0.0, "Neutral", "b.parquet"),
        ("3", "good", None, None, None, 4.0, None, None, None, "b.parquet"),
    ]
    commits = spark.createDataFrame([("a.parquet", 0), ("b.parquet", 1), ("empty.parquet", 1)], "file_name string, batch_id bigint")
    return spark.createDataFrame(rows, ARCHIVE), commits


def test_committed_rows_keep_repeats_and_skip_orphans(spark):
    archive, commits = _archive(spark)
    rows = committed_rows(archive, commits)
    assert rows.count() == 4 and "file_name" not in rows.columns
    assert rows.where(F.col("id") == "1").count() == 2


def test_orphan_files(spark):
    archive, commits = _archive(spark)
    got = sorted(tuple(r) for r in orphan_files(archive, commits).collect())
    assert got == [("empty.parquet", "empty", 0), ("orphan.parquet", "orphan", 1)]


def test_rescore_flags_changes(spark):
    archive, commits = _archive(spark)
    lex = lexicon_from_rows([("good", -60, 60, None)])  # invented weights: "good" now scores negative
    rows = {(r["id"], r["stored_sentiment"]): (r["sentiment"], r["changed"]) for r in rescore(committed_rows(archive, commits), lex).collect()}
    assert rows[("1", "Positive")] == ("Negative", True)
    assert rows[(None, "Neutral")] == ("Neutral", False)
    assert rows[("3", None)] == ("Negative", True)


def test_union_batches_aligns_by_name(spark, sf001):
    archive = I.store(spark, sf001)
    fresh = I.scored(spark, sf001)
    both = union_batches(archive, fresh)
    assert both.columns == list(STORE_COLUMNS)
    assert both.count() == archive.count() + fresh.count()
    assert both.where(F.col("cleaned_text").isNotNull()).count() <= fresh.count()
    assert PD.union_batches(spark, sf001).count() == both.count()


def test_label_changes_sum_to_the_store(spark, sf001):
    changes = PD.rescore_label_changes(spark, sf001).collect()
    assert sum(r["posts"] for r in changes) == I.store(spark, sf001).count()
    rescored = PD.rescore_archive(spark, sf001)
    changed = rescored.where("changed").count()
    assert changed == sum(r["posts"] for r in changes if r["stored_sentiment"] != r["sentiment"])
