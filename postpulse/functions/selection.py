"""Selection of posts by tracked keywords and language.

A text's tokens are its maximal matches of an optional ``#`` followed by word
characters (Unicode letters, numbers, underscore), lower-cased once found. A keyword
is lower-cased and split on whitespace; it matches a text when every one of its
words is among the text's tokens, in any order or place. The ``#`` belongs to
its token, so ``#AI`` matches ``#ai`` but neither ``AI`` nor ``#AIR``.

A few keywords given as parameters are matched in one expression per row: each
token is looked up in the constant vocabulary of their words (a hashed lookup, so
tokens outside it cost one hash-set test), and each keyword checks that its words
were all found. A table of rules, of any size, becomes an index instead: each rule
is filed under one of its words (:func:`rule_index`), so a text is held only
against the rules filed under its own tokens.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.constants import hashed_lookup, sql_column, sql_string
from postpulse.functions.text import SPACE_RUN_PATTERN, WORD_CLASS

#: Keywords the producer tracks by default.
DEFAULT_KEYWORDS = ("#AI", "artificial intelligence")
#: Language the producer keeps by default.
DEFAULT_LANGUAGE = "en"

TOKEN_PATTERN = rf"#?[{WORD_CLASS}]+"

@dataclass(frozen=True)
class Rule:
    """One tracked keyword: its id, its lower-cased words and an optional language."""

    rule_id: int
    words: tuple[str, ...]
    lang: str | None = None


def keyword_words(keyword: str | None) -> tuple[str, ...]:
    """A keyword's words: trimmed, lower-cased and split on whitespace runs."""
    if keyword is None:
        return ()
    return tuple(keyword.lower().split())


def rules_from_keywords(keywords) -> list[Rule]:
    """Rules for plain keywords, numbered from 0, with no language condition."""
    return [Rule(i, keyword_words(k)) for i, k in enumerate(keywords)]


def rule_index(track_rules: DataFrame) -> DataFrame:
    """The rules of a ``rule_id, keyword, lang`` table, each filed under the longest of its words.

    Columns ``word, rule_id, words, rule_lang``. A rule whose ``lang`` is null or
    empty accepts any language (null here); one without words matches nothing and
    has no row.
    """
    words = F.array_distinct(F.filter(F.split(F.lower("keyword"), SPACE_RUN_PATTERN), lambda w: w != F.lit("")))
    longest = F.array_max(F.transform("words", lambda w: F.struct(F.length(w).alias("n"), w.alias("word"))))
    rules = track_rules.select(F.col("rule_id").cast("bigint").alias("rule_id"), words.alias("words"), F.nullif("lang", F.lit("")).alias("rule_lang"))
    return rules.where(F.size("words") > 0).select(longest["word"].alias("word"), "rule_id", "words", "rule_lang")


def post_tokens(text: Column | str) -> Column:
    """Lower-cased tokens of ``text``: ``#?`` followed by word characters."""
    c = F.col(text) if isinstance(text, str) else text
    return F.transform(F.regexp_extract_all(c, F.lit(TOKEN_PATTERN), 0), F.lower)


def matching_rules(text: str, rules, lang: str | None = None) -> Column:
    """Array of the ids of ``rules`` that column ``text`` (and column ``lang``) satisfy, in rule order.

    Null text matches nothing; a rule without words never matches.
    """
    rules = [r for r in rules if r.words]
    vocab = sorted({w for r in rules for w in r.words})
    if not rules:
        return F.array().cast("array<bigint>")
    text_sql = _column_sql(text)
    lang_sql = None if lang is None else _column_sql(lang)
    index = {w: i for i, w in enumerate(vocab)}
    position = hashed_lookup("t", vocab, [str(i) for i in range(len(vocab))], "-1")
    tokens = f"transform(regexp_extract_all({text_sql}, {sql_string(TOKEN_PATTERN)}, 0), t -> lower(t))"
    matched = f"array_distinct(filter(transform({tokens}, t -> {position}), p -> p >= 0))"
    picks = []
    for r in rules:
        cond = " AND ".join(f"array_contains(m, {index[w]})" for w in r.words)
        if r.lang is not None:
            lang_ok = "false" if lang_sql is None else f"coalesce({lang_sql} = {sql_string(r.lang)}, false)"
            cond = f"({cond}) AND {lang_ok}"
        picks.append(f"IF({cond}, CAST({int(r.rule_id)} AS BIGINT), NULL)")
    chosen = f"filter(array({', '.join(picks)}), x -> x IS NOT NULL)"
    sql = f"coalesce(transform(array({matched}), m -> {chosen})[0], CAST(array() AS ARRAY<BIGINT>))"
    return F.expr(sql)


def _column_sql(c: str) -> str:
    if isinstance(c, str):
        return sql_column(c)
    raise TypeError("pass a column name; give a computed column a name first")


def keyword_match(text: str, keywords=DEFAULT_KEYWORDS) -> Column:
    """True when column ``text`` matches any of ``keywords``; null text gives false."""
    return F.size(matching_rules(text, rules_from_keywords(keywords))) > 0


def language_match(lang: Column | str, language: str | None = DEFAULT_LANGUAGE) -> Column:
    """True when ``lang`` equals ``language`` exactly; an empty language accepts all."""
    if not language:
        return F.lit(True)
    c = F.col(lang) if isinstance(lang, str) else lang
    # Null-safe equality is never null and, unlike coalesce(...), reaches the scan.
    return c.eqNullSafe(F.lit(language))
