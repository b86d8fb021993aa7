"""Block or allow pages by address rules, carried over to the pages' aliases.

A rule is an action and a prefix ``host/path``. It fits its host and all
subdomains when the page's path starts with the rule's path; the longest fitting
prefix wins (``allow`` if the same prefix has both actions).

A page without a rule of its own takes the verdict of its aliases. Two addresses
are aliases when one redirects to the other (a meta refresh), names it as its
canonical link, or differs from it only in scheme, fragment, a trailing slash or
tracking parameters; and so are aliases of aliases. An allow rule on any alias
wins over blocks; without any rule the page is allowed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.llm.components import connected_components
from postpulse.llm.line_dedup import LOWER, UPPER
from postpulse.session import stored

TRACKING = r"(?i)(^|&)(utm_[^=&]*|gclid|fbclid|ref)(=[^&]*)?(?=&|$)"
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\bcontent\s*=\s*["']?[^"'>]*?\burl\s*=\s*([^"'\s>]+)"""


def _after_scheme(url: Column) -> Column:
    """What follows the first ``://``; empty without one."""
    return F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)


def host_of(url: Column) -> Column:
    """The host, A-Z lower-cased; empty for null or an address without a scheme."""
    return F.translate(F.regexp_extract(_after_scheme(F.coalesce(url, F.lit(""))), r"^[^/?#]*", 0), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """The path with its leading slash, without query and fragment; may be empty."""
    return F.regexp_extract(_after_scheme(F.coalesce(url, F.lit(""))), r"^[^/?#]*([^?#]*)", 1)


def address(url: Column) -> Column:
    """One form for addresses that differ only in scheme, fragment, trailing slash or tracking parameters."""
    query = F.regexp_replace(F.regexp_extract(_after_scheme(url), r"^[^?#]*\?([^#]*)", 1), TRACKING, "")
    query = F.btrim(query, F.lit("&"))
    return F.concat(host_of(url), F.regexp_replace(path_of(url), "/+$", ""), F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _links(pages: DataFrame) -> DataFrame:
    """(a, b): addresses and the canonical address or redirect target that their page names."""
    targets = F.array(F.regexp_extract("html", CANONICAL, 1), F.regexp_extract("html", REFRESH, 1))
    found = pages.where(F.col("html").rlike("(?i)canonical|refresh")).select("url", F.explode(targets).alias("target")).where(F.col("target") != "")
    scheme = F.regexp_extract("url", r"^[^/?#]*:", 0)
    folder = F.regexp_extract("url", r"^[^?#]*://[^/?#]*[^?#]*/|^[^?#]*://[^/?#]*", 0)
    whole = (
        F.when(F.col("target").rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), F.col("target"))
        .when(F.col("target").startswith("//"), F.concat(scheme, "target"))
        .when(F.col("target").startswith("/"), F.concat(scheme, F.lit("//"), host_of(F.col("url")), "target"))
        .otherwise(F.concat(F.regexp_replace(folder, r"(://[^/]*)$", "$1/"), "target"))
    )
    return found.select(address(F.col("url")).alias("a"), address(whole).alias("b"))


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str]] | DataFrame, url: str = "url", html: str = "html", key: str = "page_id") -> DataFrame:
    """One row per page: ``key, host, path, rule`` (null without one) and ``verdict``.

    ``rules`` are (action, prefix) pairs or a table with these columns. Pages
    without a readable address fit no rule, have no aliases and are allowed.
    """
    spark = pages.sparkSession
    if not isinstance(rules, DataFrame):
        rules = spark.createDataFrame(list(rules), T.StructType.fromDDL("action string, prefix string"))
    rules = rules.select(
        "action",
        "prefix",
        F.translate(F.regexp_extract("prefix", "^[^/]*", 0), UPPER, LOWER).alias("suffix"),
        F.regexp_extract("prefix", "/.*$", 0).alias("start"),
    )
    pages = pages.select(F.col(f"`{key}`").alias("key"), F.col(f"`{url}`").alias("url"), F.col(f"`{html}`").alias("html"))

    places = pages.select("url").distinct().select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")).where("host != ''")
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    best = F.max_by(F.struct("prefix", "action"), F.struct(F.length("prefix"), F.col("action") == "allow", "prefix"))
    own = (
        places.select("url", "path", F.explode(suffixes).alias("suffix"))
        .join(rules, "suffix")
        .where(F.expr("startswith(path, start)"))
        .groupBy("url")
        .agg(best.alias("best"))
        .select("url", "best.prefix", "best.action")
    )
    ruled = stored(places.join(own, "url", "left").select("url", "host", "path", "prefix", "action", address(F.col("url")).alias("address")), "addresses")

    groups = connected_components(_links(pages).where("a != '' and b != ''"))
    placed = ruled.join(groups, F.col("address") == F.col("node"), "left").withColumn("alias", F.coalesce("component", "address"))
    verdicts = placed.groupBy("alias").agg(F.bool_or(F.col("action") == "allow").alias("allowed"), F.bool_or(F.col("action") == "block").alias("blocked"))
    judged = placed.join(verdicts, "alias").select(
        "url",
        "host",
        "path",
        F.col("prefix").alias("rule"),
        F.coalesce("action", F.when(F.col("blocked") & ~F.coalesce("allowed", F.lit(False)), "block").otherwise("allow")).alias("verdict"),
    )
    return pages.select("key", "url").join(judged, "url", "left").select(
        F.col("key").alias(key),
        F.coalesce("host", F.lit("")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "rule",
        F.coalesce("verdict", F.lit("allow")).alias("verdict"),
    )
