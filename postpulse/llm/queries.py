"""The corpus jobs over a folder of tables, each as (spark, folder) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import chat
from postpulse.llm.alignment import align
from postpulse.llm.compression import compression_verdicts, learn_bands
from postpulse.llm.exact_search import highest_products
from postpulse.llm.line_dedup import drop_common_lines
from postpulse.llm.near_duplicates import near_duplicates
from postpulse.llm.packing import pack, tokenize
from postpulse.llm.phrase_index import contamination
from postpulse.llm.quality import learn_quality, score_quality
from postpulse.llm.toxicity import learn_severity, score_severity
from postpulse.llm.url_rules import judge_pages
from postpulse.sources.tables import read_table

#: Address rules that the page job applies: (action, host/path).
PAGE_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


#: Documents from this quality score on count as good.
GOOD = 0.3


def _share(key: str, parts: int) -> Column:
    """A stable part of the rows, from 0, by the checksum of the key's text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % parts


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items, how many of their words, and which items."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), slop=2)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2048."""
    pieces = tokenize(read_table(spark, folder, "documents"))
    rows = pieces.select(F.col("key").alias("doc_id"), "piece", "start", F.col("length").cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"), "part", "nth")
    return pack(rows)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their five-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Digests of each conversation as read back from its training examples."""
    rows = chat.examples(conversations)
    trained = F.when(F.col("loss_length") > 0, chat.trained_text(F.col("text"), F.col("loss_start"), F.col("loss_length")))
    rows = rows.select("conv_id", "example", "text", trained.alias("trained"))
    whole = rows.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("text"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("example", "trained"))), lambda e: e["trained"]), "").alias("trained"),
        F.sum(F.length("text")).cast("long").alias("formatted_chars"),
    )
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return whole.withColumn("turns", chat.read_turns(F.col("text"))).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )


def compression_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition and noise: surface counts, compression ratios and whether a document stays."""
    documents = read_table(spark, folder, "documents")
    measured = compression_verdicts(documents, bands=learn_bands(documents, read_table(spark, folder, "labels")))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return measured.select("doc_id", *counts, failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"), "ratio", "n_chunks", "chunks_out_of_band")


def common_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that ten or more of them share."""
    rows = drop_common_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return rows.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page is allowed, by its own address or its aliases'."""
    return judge_pages(read_table(spark, folder, "pages"), PAGE_RULES)


def quality_scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of each document; a fifth of the labels is held out."""
    documents, held_out = read_table(spark, folder, "documents"), _share("doc_id", 5) == 0
    model = learn_quality(documents, read_table(spark, folder, "labels"), learn_from=~held_out)
    return score_quality(documents, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How severe each document's language is, and whether it counts as toxic."""
    documents = read_table(spark, folder, "documents")
    scores = score_severity(documents, learn_severity(documents, read_table(spark, folder, "labels")))
    return scores.select("doc_id", "severity", "grade", F.col("toxic").alias("probability"), (F.col("toxic") >= 0.5).alias("toxic"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers cover each document, and how usual their pairs are."""
    rows = align(read_table(spark, folder, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return rows.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))


def closest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors with the highest inner products for every hundredth one."""
    vectors = read_table(spark, folder, "embeddings")
    found = highest_products(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)
    return found.select(F.col("query").alias("query_id"), "rank", "vec_id", "score")
