"""Text cleaning as native Spark column expressions.

The cleaner removes links, mentions, hash marks, the repost marker and every
symbol, then trims. Each step is one ``regexp_replace`` (or ``translate``), so the
whole cleaner runs inside the JVM with no Python round trip.

Java's ``\\w`` and ``\\s`` are ASCII-only, which would delete accented letters, so
the character classes are spelled out with Unicode properties:

* word characters: Unicode letters, Unicode numbers and underscore;
* whitespace: tab through carriage return, U+001C..U+001F, U+0085 and every
  Unicode space, line or paragraph separator (no-break and ideographic spaces
  included).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Body of a character class matching one word character.
WORD_CLASS = r"\p{L}\p{N}_"
#: Body of a character class matching one whitespace character.
SPACE_CLASS = r"\t-\r\x1c-\x1f\x85\p{Z}"

URL_PATTERN = rf"https?://[^{SPACE_CLASS}]+|www\.[^{SPACE_CLASS}]+"
MENTION_PATTERN = rf"@[{WORD_CLASS}]+"
REPOST_MARKER_PATTERN = rf"RT[{SPACE_CLASS}]+"
SYMBOL_PATTERN = rf"[^{WORD_CLASS}{SPACE_CLASS}]"
EDGE_SPACE_PATTERN = rf"^[{SPACE_CLASS}]+|[{SPACE_CLASS}]+\z"
SPACE_RUN_PATTERN = rf"[{SPACE_CLASS}]+"

#: The characters of the whitespace class, one by one: tab through carriage
#: return, U+001C..U+001F, space, U+0085, no-break space, U+1680, U+2000..U+200A,
#: the line and paragraph separators, U+202F, U+205F and the ideographic space.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r"
    "\x1c\x1d\x1e\x1f"
    " \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _guarded(c: Column, needles: tuple[str, ...], pattern: str) -> Column:
    """``regexp_replace`` only on rows holding one of ``needles``, which every match contains.

    A substring test is much cheaper than a regex scan, and most posts hold no
    link, mention or repost marker; the result is the same either way.
    """
    hit = None
    for n in needles:
        test = c.contains(n)
        hit = test if hit is None else (hit | test)
    return F.when(hit, F.regexp_replace(c, pattern, "")).otherwise(c)


def strip_urls(text: Column | str) -> Column:
    """Delete ``http://``, ``https://`` or ``www.`` and the rest of that non-space run.

    Case-sensitive and not anchored: ``awww.so cute`` becomes ``a cute``.
    """
    return _guarded(_col(text), ("http", "www."), URL_PATTERN)


def strip_mentions(text: Column | str) -> Column:
    """Delete each ``@`` followed by word characters, with that whole run."""
    return _guarded(_col(text), ("@",), MENTION_PATTERN)


def strip_hash_marks(text: Column | str) -> Column:
    """Delete every ``#`` and keep the tag's word."""
    return F.translate(_col(text), "#", "")


def strip_repost_marker(text: Column | str) -> Column:
    """Delete upper-case ``RT`` followed by whitespace, with the whitespace run.

    Not anchored, so ``SMART move`` becomes ``SMAmove``; ``RT:`` stays.
    """
    return _guarded(_col(text), ("RT",), REPOST_MARKER_PATTERN)


def strip_symbols(text: Column | str) -> Column:
    """Delete every code point that is neither a word character nor whitespace."""
    return F.regexp_replace(_col(text), SYMBOL_PATTERN, "")


def trim_whitespace(text: Column | str) -> Column:
    """Trim all Unicode whitespace from both ends; inner whitespace stays.

    Spark's ``trim`` with an explicit character set (the characters of the
    whitespace class), which is several times faster than a regex.
    """
    return F.trim(_col(text), F.lit(WHITESPACE_CHARS))


def clean_text(text: Column | str) -> Column:
    """Clean post text for scoring.

    Applies :func:`strip_urls`, :func:`strip_mentions`, :func:`strip_hash_marks`,
    :func:`strip_repost_marker`, :func:`strip_symbols` and :func:`trim_whitespace`
    in this order. Case and inner whitespace are kept; null stays null.
    """
    c = _col(text)
    for step in (
        strip_urls,
        strip_mentions,
        strip_hash_marks,
        strip_repost_marker,
        strip_symbols,
        trim_whitespace,
    ):
        c = step(c)
    return c


def split_tokens(text: Column | str) -> Column:
    """Lower-case ``text`` and split it on whitespace runs, dropping empty tokens."""
    parts = F.split(F.lower(_col(text)), SPACE_RUN_PATTERN)
    return F.filter(parts, lambda t: t != F.lit(""))
