"""Small DataFrame helpers of this subpackage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_row(df: DataFrame) -> Column:
    """All columns of ``df`` as one struct ``row``, so that working columns beside it can't clash with them."""
    return F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in df.columns]).alias("row")


def with_results(df: DataFrame, results: dict[str, Column]) -> list[Column]:
    """The columns of ``df``, taken from ``row``; ``results`` replace those of the same name and follow otherwise."""
    new = {name.lower(): column for name, column in results.items()}
    old = [new.pop(c.lower()).alias(c) if c.lower() in new else F.col(f"row.`{c}`").alias(c) for c in df.columns]
    return old + [column.alias(name) for name, column in results.items() if name.lower() in new]
