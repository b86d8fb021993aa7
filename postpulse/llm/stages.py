"""The steps of the corpus pipeline: each applies one operator to the documents that are left."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.line_dedup import drop_common_lines
from postpulse.llm.near_duplicates import near_duplicates
from postpulse.llm.packing import pack, tokenize
from postpulse.llm.phrase_index import contamination
from postpulse.llm.quality import learn_quality, score_quality
from postpulse.sources.tables import read_table

#: Documents with a lower quality score go.
LEAST_SCORE = 0.3
#: Documents that share this much of their shingles, in percent, are copies.
COPY_PERCENT = 80


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text is in ``rejected`` (``digest``); what a text is judged by is its text alone."""
    digest = F.md5(F.coalesce("text", F.lit("")).cast("binary"))
    return docs.withColumn("__digest", digest).join(rejected.select(F.col("digest").alias("__digest")).distinct(), "__digest", "left_anti").select(*docs.columns)


def _keyed(docs: DataFrame) -> DataFrame:
    """The texts with their digest as key."""
    return docs.select(F.md5(F.coalesce("text", F.lit("")).cast("binary")).alias("digest"), "text")


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    model = learn_quality(docs, read_table(spark, folder, "labels"))
    scores = score_quality(_keyed(docs), model, key="digest")
    return _without(docs, scores.where(F.col("score") < LEAST_SCORE))


def without_common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that many different texts share; those left with no text go."""
    return drop_common_lines(docs, count_copies=False).where(F.btrim("text", F.lit(" \t\n\r")) != "").select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, the one with the least id; the others stay as they are."""
    groups = near_duplicates(docs, percent=COPY_PERCENT)
    return docs.join(groups.where(~F.col("kept")).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    found = contamination(_keyed(docs), read_table(spark, folder, "benchmark"), key="digest")
    return _without(docs, found.where(F.col("n_hit") > 0))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences, with the tokens."""
    return pack(tokenize(docs)).withColumnRenamed("key", "doc_id")
