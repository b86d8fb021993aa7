"""Dashboard reads of the scored store: newest-first order, snapshot, summary, feed.

The dashboard looks at the newest posts by ingest time. "Newest first" is
``timestamp`` descending, then ``id`` descending, nulls last in both; the id
tie-break keeps the order fixed where ingest times tie.

* Top-N reads (the snapshot, the feed) are ``orderBy(...).limit(n)``, which
  Spark plans as a per-partition top-N followed by a merge of at most N rows per
  partition: the store is never fully sorted for them.
* A full numbering of the store (:func:`newest_first`) range-partitions by the
  order, sorts each range, and numbers rows with per-range offsets, so no step
  ever holds more than one range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F




def newest_first_order() -> tuple[Column, Column]:
    """Newest first: ingest time, then post id, both descending with nulls last."""
    return (F.desc_nulls_last("timestamp"), F.desc_nulls_last("id"))

#: Snapshot sizes used by the dashboard.
LATEST_DEFAULT = 100
SUMMARY_LIMIT = 1_000
FEED_LIMIT = 20

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits

#: Largest N served by an in-memory top-N (each task keeps N rows); larger
#: requests number the whole store by range instead.
TOP_N_IN_MEMORY = 100_000

#: Rows per range when numbering the whole store.
ROWS_PER_RANGE = 2_000_000


def _range_count(store: DataFrame) -> int:
    """Ranges for numbering ``store``: enough that each holds about ``ROWS_PER_RANGE`` rows.

    Counting reads no column values (only the file-name join of the commit log
    and row counts), so it is cheap next to the sort it sizes.
    """
    spark = store.sparkSession
    base = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    rows = store.count()
    return max(1, base, -(-rows // ROWS_PER_RANGE))


def newest_first(store: DataFrame, num_ranges: int | None = None) -> DataFrame:
    """Every store row with ``position`` (from 1) in newest-first order.

    Rows are range-partitioned by the order and sorted within each range; each
    row's number inside its range comes from ``monotonically_increasing_id``
    (which counts rows per partition in order), and each range's offset is the
    running total of the row counts of the ranges before it (one small row per
    range). The numbered ranges are checkpointed to the session's checkpoint
    folder so that the counts and the numbers come from the same data.
    """
    # Rows equal in (timestamp, id) are identical, so any order among them is
    # right; their input position breaks the tie so that a large group of
    # copies spreads over several ranges instead of filling one. It is taken
    # before the shuffle, from the scan, so a retried task reproduces it.
    order = (*newest_first_order(), F.col("_seq").asc())
    keyed = store.withColumn("_seq", F.monotonically_increasing_id())
    ranged = keyed.repartitionByRange(num_ranges or _range_count(store), *order)
    numbered = ranged.sortWithinPartitions(*order).withColumn("_rid", F.monotonically_increasing_id())
    numbered = numbered.checkpoint(eager=True)
    local_mask = (1 << _LOCAL_BITS) - 1
    numbered = numbered.withColumns(
        {
            "_range": F.shiftright(F.col("_rid"), _LOCAL_BITS),
            "_local": F.col("_rid").bitwiseAND(F.lit(local_mask)),
        }
    )
    sizes = numbered.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_range",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    # One row per range partition: bounded by the partition count, not the data.
    positioned = numbered.join(F.broadcast(offsets), on="_range", how="inner")
    cols = [c for c in store.columns]
    return positioned.select(
        (F.col("_offset") + F.col("_local") + F.lit(1)).cast("bigint").alias("position"),
        *cols,
    )


def latest_posts(store: DataFrame, n: int = LATEST_DEFAULT) -> DataFrame:
    """The first ``n`` rows of the newest-first order with their ``position``.

    Planned as a top-N (no full sort); the numbering then runs over at most
    ``n`` rows.
    """
    if n > TOP_N_IN_MEMORY:
        return newest_first(store).where(F.col("position") <= F.lit(n))
    top = store.orderBy(*newest_first_order()).limit(n)
    w = Window.orderBy(*newest_first_order())
    return top.select(F.row_number().over(w).cast("bigint").alias("position"), *store.columns)


def snapshot(store: DataFrame, limit: int | None = SUMMARY_LIMIT) -> DataFrame:
    """The newest ``limit`` rows of the store, or the whole store when ``limit`` is None."""
    if limit is None:
        return store
    if limit > TOP_N_IN_MEMORY:
        return newest_first(store).where(F.col("position") <= F.lit(limit)).drop("position")
    return store.orderBy(*newest_first_order()).limit(limit)


def snapshot_by_date(store: DataFrame, limit: int = SUMMARY_LIMIT, date_column: str = "ingest_date") -> DataFrame:
    """The newest ``limit`` rows of a store partitioned by ingest date, reading only recent dates.

    Ingest dates rise with ingest time, so the newest rows lie in the newest
    dates. Row counts per date (one small row per date, answered from file
    metadata) pick the fewest newest dates that hold ``limit`` rows; the top-N
    then reads only those partitions. Rows without a date sort last and are read
    only when the dated rows are too few.
    """
    counts = store.groupBy(date_column).agg(F.count(F.lit(1)).alias("n")).collect()
    dated = sorted(((r[date_column], r["n"]) for r in counts if r[date_column] is not None), reverse=True)
    total, cutoff = 0, None
    for day, n in dated:
        total += n
        cutoff = day
        if total >= limit:
            break
    if total >= limit and cutoff is not None:
        recent = store.where(F.col(date_column) >= F.lit(cutoff))
    else:
        recent = store
    return snapshot(recent, limit)


def _label_count(label: str) -> Column:
    return F.count_if(F.col("sentiment") == F.lit(label)).cast("bigint")


def summary(snap: DataFrame) -> DataFrame:
    """One row: total, mean scores (nulls skipped), label counts and dominant label.

    An empty snapshot gives 0, 0.0, 0.0, zero counts and ``N/A``. The dominant
    label is the most frequent non-null label; a tie goes to the alphabetically
    first (``mode`` with ``deterministic=True`` returns the smallest on a tie).
    """
    agg = snap.agg(
        F.count(F.lit(1)).alias("total_tweets"),
        F.avg("polarity").alias("_avg_p"),
        F.avg("subjectivity").alias("_avg_s"),
        _label_count("Positive").alias("_pos"),
        _label_count("Neutral").alias("_neu"),
        _label_count("Negative").alias("_neg"),
        F.mode("sentiment", deterministic=True).alias("_mode"),
    )
    empty = F.col("total_tweets") == F.lit(0)
    return agg.select(
        F.col("total_tweets").cast("bigint").alias("total_tweets"),
        F.when(empty, F.lit(0.0)).otherwise(F.col("_avg_p")).alias("avg_polarity"),
        F.when(empty, F.lit(0.0)).otherwise(F.col("_avg_s")).alias("avg_subjectivity"),
        F.struct(
            F.col("_pos").alias("Positive"),
            F.col("_neu").alias("Neutral"),
            F.col("_neg").alias("Negative"),
        ).alias("sentiment_distribution"),
        F.coalesce(F.col("_mode"), F.lit("N/A")).alias("dominant_sentiment"),
    )


def recent_count(snap: DataFrame) -> DataFrame:
    return summary(snap).select("total_tweets")


def recent_means(snap: DataFrame) -> DataFrame:
    return summary(snap).select("avg_polarity", "avg_subjectivity")


def sentiment_distribution(snap: DataFrame) -> DataFrame:
    return summary(snap).select("sentiment_distribution.*")


def dominant_sentiment(snap: DataFrame) -> DataFrame:
    return summary(snap).select("dominant_sentiment")


def sentiment_share(snap: DataFrame) -> DataFrame:
    """Three rows (Positive, Neutral, Negative): 100 * label count / total, 0.0 when empty."""
    s = summary(snap)
    order = ("Positive", "Neutral", "Negative")
    shares = F.array(
        *[
            F.struct(
                F.lit(label).alias("sentiment"),
                F.coalesce(
                    F.try_divide(
                        F.lit(100.0) * F.col(f"sentiment_distribution.{label}"),
                        F.col("total_tweets").cast("double"),
                    ),
                    F.lit(0.0),
                ).alias("share"),
            )
            for label in order
        ]
    )
    return s.select(F.inline(shares))


def recent_feed(store: DataFrame, limit: int = FEED_LIMIT) -> DataFrame:
    """The newest ``limit`` posts, newest first, with ``created_at`` shown as ``timestamp``."""
    return store.orderBy(*newest_first_order()).limit(limit).select(
        "text",
        "polarity",
        "subjectivity",
        "sentiment",
        F.col("created_at").alias("timestamp"),
    )


_SPLIT = 134217729.0  # 2**27 + 1, Veltkamp's constant for splitting a double in halves


def _sign_of_product_minus(a: Column, b: float, k: Column) -> Column:
    """Exact sign of ``a * b - k`` for a double ``a >= 0``, a small integer ``b`` and an integer ``k``.

    ``a * b`` is split into ``hi + lo`` without rounding error (Dekker's
    product; ``b`` needs no split since it has few bits), then ``hi - k`` is
    exact and the sign of ``(hi - k) + lo`` is the sign of the exact value.
    """
    hi = a * F.lit(b)
    c = a * F.lit(_SPLIT)
    ah = c - (c - a)
    al = a - ah
    lo = (ah * F.lit(b) - hi) + al * F.lit(b)
    return F.signum((hi - k) + lo)


def to_fixed(x: Column, digits: int) -> Column:
    """``x`` written with exactly ``digits`` decimals, like JavaScript's ``toFixed``.

    Rounds the exact binary value of ``x`` to the nearest, exact halves away
    from zero, so ``1.005`` (stored just below it) gives ``1.00`` and ``0.125``
    gives ``0.13``. A negative value that rounds to zero keeps its sign
    (``-0.00``). A first guess from floating-point arithmetic is corrected by
    testing, exactly, on which side of the two neighbouring half-way points the
    value lies.
    """
    scale = float(10**digits)
    a = F.abs(x)
    guess = F.floor(a * F.lit(scale) + F.lit(0.5)).cast("double")
    below = _sign_of_product_minus(a, 2 * scale, guess * F.lit(2.0) - F.lit(1.0)) < F.lit(0)
    above = _sign_of_product_minus(a, 2 * scale, guess * F.lit(2.0) + F.lit(1.0)) >= F.lit(0)
    units = (
        F.when(below, guess - F.lit(1.0)).when(above, guess + F.lit(1.0)).otherwise(guess).cast("decimal(38,0)")
    )
    whole = (units / F.lit(10**digits).cast("decimal(38,0)")).cast("decimal(38,0)")
    text = F.concat(
        F.when(x < F.lit(0.0), F.lit("-")).otherwise(F.lit("")),
        F.floor(units / F.lit(10**digits)).cast("string"),
        F.lit("."),
        F.lpad(F.pmod(units, F.lit(10**digits).cast("decimal(38,0)")).cast("bigint").cast("string"), digits, "0"),
    ) if digits > 0 else F.concat(F.when(x < F.lit(0.0), F.lit("-")).otherwise(F.lit("")), whole.cast("string"))
    return F.when(x.isNull() | F.isnan(x), F.lit(None).cast("string")).otherwise(text)


def round_scores(store: DataFrame, feed_limit: int = FEED_LIMIT, summary_limit: int = SUMMARY_LIMIT) -> DataFrame:
    """Feed rows with display text: polarity to two decimals, summary means to three.

    One top-N read of ``max(feed_limit, summary_limit)`` rows serves both: the
    means are window averages over the first ``summary_limit`` of them (nulls
    skipped), attached to each of the first ``feed_limit`` rows. Both windows
    run over at most that many rows.
    """
    n = max(feed_limit, summary_limit)
    top = store.orderBy(*newest_first_order()).limit(n)
    pos = F.row_number().over(Window.orderBy(*newest_first_order()))
    ranked = top.select("text", "polarity", "subjectivity", "timestamp", "id", pos.alias("_pos"))
    in_summary = F.col("_pos") <= F.lit(summary_limit)
    everything = Window.partitionBy()
    with_means = ranked.select(
        "text",
        "polarity",
        "_pos",
        F.avg(F.when(in_summary, F.col("polarity"))).over(everything).alias("_avg_p"),
        F.avg(F.when(in_summary, F.col("subjectivity"))).over(everything).alias("_avg_s"),
    )
    return (
        with_means.where(F.col("_pos") <= F.lit(feed_limit))
        .orderBy("_pos")
        .select(
            "text",
            to_fixed(F.col("polarity"), 2).alias("polarity_text"),
            to_fixed(F.col("_avg_p"), 3).alias("avg_polarity_text"),
            to_fixed(F.col("_avg_s"), 3).alias("avg_subjectivity_text"),
        )
    )
