"""Turn conversations into training examples, one for each assistant turn.

An example holds all preceding turns as context and then the reply, and only the
reply's text is trained. Each turn reads ``<|im_start|>role``, a new line, the
text and ``<|im_end|>`` with a new line. Control strings inside texts can't end
a turn: a backslash goes between ``<`` and ``|``, one more where there are some
already, and ``unescape`` takes it out again.

Turns are ordered by their number, then role and text; null numbers come first,
null roles and texts count as empty. Rows with the same number are turns of
their own. Turns after the last reply, or of a conversation without one, are
kept in a last example that trains nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
REPLY = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _role(role: Column) -> Column:
    """The role on one line."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _plain_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def examples(conversations: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``key, example`` (from 1), ``text``, ``loss_start`` and ``loss_length``: the code points to train, from 0."""
    turns = F.array_sort(
        F.collect_list(
            F.struct(
                F.coalesce(F.col(f"`{turn}`").cast("double"), F.lit(float("-inf"))).alias("turn"),
                F.coalesce(F.col(f"`{role}`"), F.lit("")).alias("role"),
                F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"),
            )
        )
    )
    written = F.transform(
        "turns",
        lambda t: F.struct(
            (t["role"] == REPLY).alias("reply"),
            F.concat(F.lit(START), _role(t["role"]), F.lit("\n")).alias("head"),
            escape(t["text"]).alias("body"),
        ),
    )
    last = F.size("turns")
    ends = F.filter(F.sequence(F.lit(1), last), lambda i: F.element_at("turns", i)["reply"] | (i == last))
    whole = lambda t: F.concat(t["head"], t["body"], F.lit(END))
    # Each example is put together in a row of its own, so a long conversation never has all of them in memory.
    rows = (
        conversations.groupBy(F.col(f"`{key}`").alias("key"))
        .agg(turns.alias("turns"))
        .select("key", written.alias("turns"))
        .select("key", "turns", F.posexplode(ends).alias("example", "end"))
        .select("key", (F.col("example") + 1).alias("example"), F.element_at("turns", F.col("end")).alias("reply"), F.array_join(F.transform(F.slice("turns", F.lit(1), F.col("end") - 1), whole), "").alias("context"))
    )
    trained = F.col("reply.reply")
    return rows.select(
        F.col("key").alias(key),
        "example",
        F.concat("context", whole(F.col("reply"))).alias("text"),
        (F.length("context") + F.length("reply.head")).cast("long").alias("loss_start"),
        F.when(trained, F.length("reply.body")).otherwise(0).cast("long").alias("loss_length"),
    )


def read_turns(text: Column) -> Column:
    """The turns (role, text) of an example, as they were before formatting."""
    parts = F.split(text, r"<\|im_end\|>\n", -1)
    turns = F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), lambda t: F.substring(t, F.lit(len(START) + 1), F.length(t)))
    return F.transform(
        turns,
        lambda t: F.struct(
            _plain_role(F.substring_index(t, "\n", 1)).alias("role"),
            unescape(F.regexp_replace(t, r"^[^\n]*\n", "")).alias("text"),
        ),
    )


def trained_text(text: Column, start: Column, length: Column) -> Column:
    """The text under the loss mask, as it was before formatting."""
    return unescape(F.substring(text, (start + 1).cast("int"), length.cast("int")))
