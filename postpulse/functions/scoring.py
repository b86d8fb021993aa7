"""Lexicon scoring of cleaned text: polarity, subjectivity and a three-way label.

The lexicon is a table ``word, polarity, subjectivity, intensity`` with integer
weights in hundredths. A word with a polarity is *scored*; a word with only an
intensity is a *modifier* that scales the next word.

Rules, applied to the lower-cased cleaned text split on whitespace runs:

1. Each token equal to a scored word is a *hit*.
2. ``m`` is the previous token's intensity when that token is a modifier, else 100.
3. A hit is *negated* when the token before it, or before its modifier, is a
   negator (``no``, ``not`` or ``never`` by default).
4. ``p = clamp(polarity * m, -10000, 10000) * (-1 if negated else 2)`` and
   ``s = min(subjectivity * m, 10000)`` (a null subjectivity counts as 0).
5. ``polarity = sum(p) / (20000 * hits)`` and ``subjectivity = sum(s) / (10000 * hits)``,
   with the sums kept exact in 64-bit integers; both are 0.0 with no hit or null text.

Integer sums and one final division make the scores independent of evaluation
order, so every partitioning and every engine gives the same doubles.

Two ways to score, chosen by the lexicon's size (checked when it is loaded):

* **Inline** (up to ``MAX_INLINE_ENTRIES`` words): Spark higher-order
  functions over each row's token array. A ``transform`` looks each token up
  in the lexicon, shipped with the plan as a constant hashed lookup; a
  ``filter`` keeps the positions of hits; an ``aggregate`` sums their weights,
  reading the modifier and negators from the positions before each hit. A
  narrow projection: nothing is shuffled, and it works unchanged on streams.
* **Joined** (larger lexicons, batch only): tokens are exploded with their
  neighbours, joined to the lexicon table (adaptive execution broadcasts it
  when its measured size allows, and splits hot words otherwise), summed per
  row and joined back to the rows, which are first checkpointed with a row id.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.constants import hashed_lookup, in_list, sql_column, sql_int, sql_string
from postpulse.functions.text import SPACE_RUN_PATTERN, clean_text, split_tokens

#: Tokens that negate the next scored word (or the word after a modifier).
DEFAULT_NEGATORS = ("no", "not", "never")

#: Label thresholds: above the first is Positive, below the second is Negative.
POSITIVE_ABOVE = 0.1
NEGATIVE_BELOW = -0.1

#: Largest lexicon that is inlined into the plan; larger ones are joined.
MAX_INLINE_ENTRIES = 10_000

_WEIGHT_TYPE = "struct<polarity:int,subjectivity:int,intensity:int>"


class LexiconTooLarge(ValueError):
    """Raised when an inline lexicon is asked of a table above the inline limit."""


@dataclass(frozen=True)
class Lexicon:
    """A scoring lexicon: inline ``(word, polarity, subjectivity, intensity)`` rows, or a table.

    ``table`` is set (and ``entries`` empty) for a lexicon too large to inline.
    """

    entries: tuple[tuple[str, int | None, int | None, int | None], ...]
    negators: tuple[str, ...] = DEFAULT_NEGATORS
    table: DataFrame | None = field(default=None, compare=False)

    @property
    def inline(self) -> bool:
        return self.table is None

    @property
    def words(self) -> list[str]:
        return [e[0] for e in self.entries]


def lexicon_from_rows(rows, negators=DEFAULT_NEGATORS) -> Lexicon:
    """Build an inline :class:`Lexicon` from ``(word, polarity, subjectivity, intensity)`` tuples.

    Words are lower-cased; rows with a null word are ignored. The first row of a
    repeated word wins.
    """
    seen: dict[str, tuple] = {}
    for word, pol, subj, inten in rows:
        if word is None:
            continue
        w = word.lower()
        if w not in seen:
            seen[w] = (w, pol, subj, inten)
    return Lexicon(tuple(seen[w] for w in sorted(seen)), tuple(n.lower() for n in negators))


def _normalised(lexicon: DataFrame) -> DataFrame:
    return lexicon.select(
        F.lower(F.col("word").cast("string")).alias("word"),
        F.col("polarity").cast("int").alias("polarity"),
        F.col("subjectivity").cast("int").alias("subjectivity"),
        F.col("intensity").cast("int").alias("intensity"),
    ).where(F.col("word").isNotNull())


def load_lexicon(
    lexicon: DataFrame,
    negators=DEFAULT_NEGATORS,
    max_entries: int = MAX_INLINE_ENTRIES,
    allow_join: bool = True,
) -> Lexicon:
    """Read a lexicon table, checking its size before anything reaches the driver.

    At most ``max_entries + 1`` rows are fetched. A larger table is scored by
    joining (``allow_join``) or refused with :class:`LexiconTooLarge`.
    """
    table = _normalised(lexicon)
    rows = table.limit(max_entries + 1).collect()
    if len(rows) <= max_entries:
        return lexicon_from_rows([tuple(r) for r in rows], negators)
    if not allow_join:
        raise LexiconTooLarge(f"lexicon has more than {max_entries} entries")
    return Lexicon((), tuple(n.lower() for n in negators), table.dropDuplicates(["word"]))


def _token_info_sql(cleaned: str, lexicon: Lexicon) -> str:
    """SQL: array of ``struct(w: weights or null, neg: boolean)``, one per token of ``cleaned``."""
    null_weight = f"CAST(NULL AS {_WEIGHT_TYPE})"
    weights = [
        f"named_struct('polarity', {sql_int(p)}, 'subjectivity', {sql_int(s)}, 'intensity', {sql_int(i)})"
        for _, p, s, i in lexicon.entries
    ]
    lookup = hashed_lookup("t", lexicon.words, weights, null_weight)
    negated = f"t IN ({in_list(lexicon.negators)})" if lexicon.negators else "false"
    tokens = f"filter(split(lower({sql_column(cleaned)}), {sql_string(SPACE_RUN_PATTERN)}), x -> x != '')"
    return f"transform({tokens}, t -> named_struct('w', {lookup}, 'neg', {negated}))"


def _score_sql(cleaned: str, lexicon: Lexicon) -> str:
    """SQL: ``struct(polarity, subjectivity)`` of the cleaned text in column ``cleaned``.

    The token infos are computed once (bound to ``info``); a filter keeps the
    positions of hits, and an aggregate sums their weights in 64-bit integers,
    reading the modifier and the negators from the one or two positions before
    each hit. Only hits do arithmetic, so long texts with few sentiment words
    stay cheap.
    """
    info = _token_info_sql(cleaned, lexicon)
    prev = "IF(i >= 1, info[i - 1], NULL)"
    prev2 = "IF(i >= 2, info[i - 2], NULL)"
    is_modifier = (
        f"coalesce({prev}.w.intensity IS NOT NULL AND {prev}.w.polarity IS NULL "
        f"AND {prev}.w.subjectivity IS NULL, false)"
    )
    m = f"IF({is_modifier}, {prev}.w.intensity, 100)"
    negated = f"(coalesce({prev}.neg, false) OR ({is_modifier} AND coalesce({prev2}.neg, false)))"
    p = f"CAST(least(greatest(info[i].w.polarity * {m}, -10000), 10000) AS BIGINT) * IF({negated}, -1, 2)"
    s = f"CAST(least(coalesce(info[i].w.subjectivity, 0) * {m}, 10000) AS BIGINT)"
    hits = (
        "filter(IF(size(info) = 0, CAST(array() AS ARRAY<INT>), sequence(0, size(info) - 1)), "
        "i -> info[i].w.polarity IS NOT NULL)"
    )
    init = "named_struct('sp', CAST(0 AS BIGINT), 'ss', CAST(0 AS BIGINT), 'hits', CAST(0 AS BIGINT))"
    step = f"(acc, i) -> named_struct('sp', acc.sp + {p}, 'ss', acc.ss + {s}, 'hits', acc.hits + 1)"
    finish = (
        "acc -> named_struct("
        "'polarity', IF(acc.hits > 0, CAST(acc.sp AS DOUBLE) / (20000.0 * acc.hits), 0.0), "
        "'subjectivity', IF(acc.hits > 0, CAST(acc.ss AS DOUBLE) / (10000.0 * acc.hits), 0.0))"
    )
    return f"transform(array({info}), info -> aggregate({hits}, {init}, {step}, {finish}))[0]"


def _scores(sp: Column, ss: Column, hits: Column) -> Column:
    h = hits.cast("double")
    return F.struct(
        F.when(hits > 0, sp.cast("double") / (F.lit(20000.0) * h)).otherwise(F.lit(0.0)).alias("polarity"),
        F.when(hits > 0, ss.cast("double") / (F.lit(10000.0) * h)).otherwise(F.lit(0.0)).alias("subjectivity"),
    )


def _zero() -> Column:
    return F.struct(F.lit(0.0).alias("polarity"), F.lit(0.0).alias("subjectivity"))


def score_struct(cleaned: str, lexicon: Lexicon) -> Column:
    """``struct(polarity double, subjectivity double)`` of the cleaned text in column ``cleaned``.

    Inline lexicons only; use :func:`score_text` for any lexicon.
    """
    if not lexicon.inline:
        raise LexiconTooLarge("this lexicon is scored by joining; use score_text")
    # The null test also reads the column, so the optimizer keeps the cleaner in
    # its own compiled projection instead of inlining it into the (interpreted)
    # higher-order functions below.
    return F.when(F.col(cleaned).isNull(), _zero()).otherwise(
        F.coalesce(F.expr(_score_sql(cleaned, lexicon)), _zero())
    )


def _score_by_join(df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``_score`` by exploding tokens and joining them to the lexicon table."""
    from postpulse.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    rid = "_pp_row"
    base = df.withColumn(rid, F.monotonically_increasing_id()).checkpoint(eager=True)
    tokens = split_tokens(F.col("cleaned_text"))
    n = F.size(tokens)
    prev = F.concat(F.array(F.lit(None).cast("string")), F.slice(tokens, 1, F.greatest(n - 1, F.lit(0))))
    prev2 = F.concat(F.array(F.lit(None).cast("string"), F.lit(None).cast("string")), F.slice(tokens, 1, F.greatest(n - 2, F.lit(0))))
    zipped = base.select(rid, F.explode(F.arrays_zip(tokens.alias("t"), prev.alias("p1"), prev2.alias("p2"))).alias("z"))
    toks = zipped.select(rid, F.col("z.t").alias("t"), F.col("z.p1").alias("p1"), F.col("z.p2").alias("p2"))
    lex = lexicon.table
    scored_words = lex.where(F.col("polarity").isNotNull()).select(
        F.col("word").alias("t"), F.col("polarity").alias("pol"), F.col("subjectivity").alias("subj")
    )
    modifiers = lex.where(
        F.col("polarity").isNull() & F.col("subjectivity").isNull() & F.col("intensity").isNotNull()
    ).select(F.col("word").alias("p1"), F.col("intensity").alias("m"))
    hits = toks.join(scored_words, on="t", how="inner").join(modifiers, on="p1", how="left")
    negators = list(lexicon.negators)
    negated = F.coalesce(F.col("p1").isin(negators), F.lit(False)) | (
        F.col("m").isNotNull() & F.coalesce(F.col("p2").isin(negators), F.lit(False))
    )
    m = F.coalesce(F.col("m"), F.lit(100))
    p = F.least(F.greatest(F.col("pol") * m, F.lit(-10000)), F.lit(10000)).cast("long") * F.when(negated, -1).otherwise(2)
    s = F.least(F.coalesce(F.col("subj"), F.lit(0)) * m, F.lit(10000)).cast("long")
    sums = hits.groupBy(rid).agg(F.sum(p).alias("sp"), F.sum(s).alias("ss"), F.count(F.lit(1)).alias("hits"))
    joined = base.join(sums, on=rid, how="left")
    return joined.withColumn(
        "_score", F.coalesce(_scores(F.col("sp"), F.col("ss"), F.col("hits")), _zero())
    ).drop(rid, "sp", "ss", "hits")


def classify_sentiment(
    polarity: Column | str,
    positive_above: float = POSITIVE_ABOVE,
    negative_below: float = NEGATIVE_BELOW,
) -> Column:
    """``Positive`` above ``positive_above``, ``Negative`` below ``negative_below``, else ``Neutral``.

    Compared in double precision, so the bounds themselves are ``Neutral``.
    """
    p = F.col(polarity) if isinstance(polarity, str) else polarity
    return (
        F.when(p > F.lit(positive_above), F.lit("Positive"))
        .when(p < F.lit(negative_below), F.lit("Negative"))
        .otherwise(F.lit("Neutral"))
    )


def score_text(
    df: DataFrame,
    lexicon: Lexicon,
    text: str = "text",
    keep_cleaned: bool = True,
    positive_above: float = POSITIVE_ABOVE,
    negative_below: float = NEGATIVE_BELOW,
) -> DataFrame:
    """Append ``cleaned_text`` (optional), ``polarity``, ``subjectivity`` and ``sentiment``.

    One row out per row in; the text is cleaned once and scored in one pass.
    """
    cleaned = df.withColumn("cleaned_text", clean_text(F.col(text)))
    if lexicon.inline:
        scored = cleaned.withColumn("_score", score_struct("cleaned_text", lexicon))
    else:
        scored = _score_by_join(cleaned, lexicon)
    scored = scored.withColumns(
        {
            "polarity": F.col("_score.polarity"),
            "subjectivity": F.col("_score.subjectivity"),
        }
    ).withColumn("sentiment", classify_sentiment("polarity", positive_above, negative_below))
    out_cols = [c for c in df.columns if c not in ("cleaned_text", "polarity", "subjectivity", "sentiment")]
    extra = ["cleaned_text"] if keep_cleaned else []
    return scored.select(*out_cols, *extra, "polarity", "subjectivity", "sentiment")
