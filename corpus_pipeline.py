"""From raw documents to packed training sequences.

``STAGES`` names the steps in order; each takes (spark, docs, folder) and returns
a DataFrame. ``run`` writes every step's rows to the shared scratch folder and
reads them back for the next one, so a lost executor never costs more than one
step. All steps but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.llm import stages
from postpulse.session import stored
from postpulse.sources.tables import read_table

STAGES = [
    ("quality", stages.keep_good),
    ("lines", stages.without_common_lines),
    ("near_duplicates", stages.one_of_each_group),
    ("benchmark", stages.without_benchmark_passages),
    ("packing", stages.packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed pieces of the documents that stay."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
