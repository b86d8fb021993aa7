"""Reading the service's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def ensure_parallelism(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan that yields fewer than ``min_partitions`` partitions.

    Without a number the scan stays as it is: inputs of many file splits need no
    shuffle, whatever the size of the cluster.
    """
    if min_partitions is None:
        return df
    try:
        target = min_partitions
        current = df.rdd.getNumPartitions()
    except (AttributeError, NotImplementedError, PySparkNotImplementedError):
        return df  # sessions without RDD access leave the scan as it is
    if current < target:
        return df.repartition(target)
    return df
