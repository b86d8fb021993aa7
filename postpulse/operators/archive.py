"""Maintenance of the scored store: commit-log audit, rescoring, combining stores."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.scoring import Lexicon, score_text
from postpulse.schemas import STORE


def orphan_files(archive: DataFrame, commits: DataFrame) -> DataFrame:
    """File names found on one side only of the store and its commit log.

    ``orphan``: data files with rows that the commit log does not list (left by
    failed attempts); ``empty``: logged files without any row. ``rows`` is the
    file's row count. The archive is first reduced to one row per file (a
    partial aggregation), so the full outer join only ever sees file-level rows.
    """
    per_file = archive.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"))
    logged = commits.select("file_name").distinct().withColumn("_logged", F.lit(True))
    joined = per_file.join(logged, on="file_name", how="full_outer")
    return joined.where(F.col("rows").isNull() | F.col("_logged").isNull()).select(
        "file_name",
        F.when(F.col("_logged").isNull(), F.lit("orphan")).otherwise(F.lit("empty")).alias("status"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
    )


def rescore(store: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Score stored text again with ``lexicon`` and flag rows whose label changes.

    A null stored label counts as changed.
    """
    fresh = score_text(
        store.select("id", "text", F.col("sentiment").alias("stored_sentiment")),
        lexicon,
        "text",
        keep_cleaned=False,
    )
    return fresh.select(
        "id",
        "stored_sentiment",
        "polarity",
        "subjectivity",
        "sentiment",
        (~F.equal_null(F.col("sentiment"), F.col("stored_sentiment"))).alias("changed"),
    )


def union_batches(*frames: DataFrame, columns=tuple(STORE.fieldNames())) -> DataFrame:
    """Bag union of stores aligned by column name; missing columns are null.

    Every row of every input is kept. The result has ``columns`` in order, with
    the store's types.
    """
    types = {f.name: f.dataType for f in STORE.fields}
    aligned = []
    for df in frames:
        aligned.append(
            df.select(
                *[
                    (F.col(c) if c in df.columns else F.lit(None)).cast(types.get(c, "string")).alias(c)
                    for c in columns
                ]
            )
        )
    return reduce(lambda a, b: a.unionByName(b), aligned)


def label_changes(rescored: DataFrame) -> DataFrame:
    """Counts of (stored label, rescored label) pairs: how a lexicon change moves posts.

    A null stored label is its own group.
    """
    return rescored.groupBy("stored_sentiment", "sentiment").agg(F.count(F.lit(1)).alias("posts"))
