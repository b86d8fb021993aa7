"""The scored Parquet store: reading it back through its commit log.

The store is written by Spark's streaming file sink, which records every
committed data file in a commit log (``_spark_metadata``). Reading the folder
with ``spark.read`` follows that log, so files left behind by failed attempts
are never read. A copy of a store can also come as two tables: the rows with
the name of the file that holds each (``file_name``) and the commit log as a
table of file names; :func:`committed_rows` joins them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from postpulse.schemas import DASHBOARD_COLUMNS, STORE


def committed_rows(archive: DataFrame, commits: DataFrame) -> DataFrame:
    """Rows of ``archive`` whose ``file_name`` appears in the commit log ``commits``.

    A left-semi join on the file name: each archive row is kept once or dropped,
    never repeated, so repeated rows and repeated post ids stay as they are. The
    commit log has one row per file; adaptive execution broadcasts it when its
    measured size allows and otherwise shuffles both sides by file name.
    Returns every archive column except ``file_name``, values unchanged.
    """
    kept = archive.join(commits.select("file_name"), on="file_name", how="left_semi")
    return kept.select(*[c for c in archive.columns if c != "file_name"])


def empty_store(spark: SparkSession, columns=DASHBOARD_COLUMNS) -> DataFrame:
    """Zero rows with the store's columns."""
    fields = [f for f in STORE.fields if f.name in columns]
    return spark.createDataFrame([], StructType(fields))


def read_store(spark: SparkSession, path: str, schema=STORE) -> DataFrame:
    """Read a store folder written by the streaming file sink.

    Only committed files are read. A missing folder or a folder without any
    committed file reads as zero rows with the store's columns; every other
    failure is raised.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise
