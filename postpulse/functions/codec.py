"""Decoding and encoding of posts on the wire, as native column expressions.

Messages carry one UTF-8 JSON object each. Decoding never drops a row: bytes
that are not valid UTF-8 are repaired with U+FFFD, text that is not a JSON
object decodes to a row of nulls, and a field of the wrong type is null on its
own while the other fields are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.schemas import MINIMAL_POST, POST

#: Layout of an authoring time the producers write: date, space or ``T``, time
#: with an optional fraction of up to six digits, then ``Z`` or an offset.
CREATED_AT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})\z"
)

#: JSON options shared by every decoder: single-quoted strings are accepted, NaN and infinities are not numbers.
JSON_OPTIONS = {"allowSingleQuotes": "true", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(value: Column | str) -> Column:
    """Message bytes as text.

    Each maximal invalid byte subsequence becomes one U+FFFD (the Unicode
    recommended practice); a byte-order mark is kept as a character; null stays
    null and empty bytes give an empty string.
    """
    return F.make_valid_utf8(_col(value).cast("string"))


def _one_object(text: Column | str, schema: T.StructType) -> Column:
    """The text's only JSON object, or null.

    The JSON reader stops at the end of a value and ignores what follows. Read as
    the first item of a list that ends with an empty object, the text must end
    there too: anything after it breaks the list or changes its length.
    """
    items = F.from_json(F.concat(F.lit("["), _col(text), F.lit(",{}]")), T.ArrayType(schema), JSON_OPTIONS)
    return F.when(F.size(items) == 2, F.get(items, F.lit(0)))


def parse_post(text: Column | str) -> Column:
    """JSON text to the six-field post struct.

    Strings keep their content; numbers in ``id``, ``text``, ``created_at``,
    ``author_id`` and ``lang`` keep their exact digits as written. ``timestamp``
    is the double of a JSON number, and null when it is anything else. Input
    that is not a JSON object gives nulls in every field.
    """
    return _one_object(text, POST)


def parse_minimal_post(text: Column | str) -> Column:
    """JSON line to the two-field post struct (``text``, ``created_at``)."""
    return _one_object(text, MINIMAL_POST)


def is_json_object(text: Column | str) -> Column:
    """True when ``text`` holds one JSON object, false for junk, arrays and scalars."""
    c = _col(text)
    return F.when(c.isNull(), F.lit(None)).otherwise(parse_minimal_post(c).isNotNull())


def encode_post(*fields: Column | str) -> Column:
    """Encode the six post fields as one JSON object, null fields written as null.

    With no arguments the columns named like the post fields are used.
    """
    cols = [_col(c) for c in fields] if fields else [F.col(n) for n in POST.fieldNames()]
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def encode_minimal_post(text: Column | str = "text", created_at: Column | str = "created_at") -> Column:
    """Encode ``text`` and ``created_at`` as one JSON object on a single line.

    Newlines inside the text are escaped by the JSON writer, so the result never
    spans lines.
    """
    return F.to_json(
        F.struct(_col(text).alias("text"), _col(created_at).alias("created_at")),
        {"ignoreNullFields": "false"},
    )


def format_created_at(ts: Column | str) -> Column:
    """An instant as the producer's text form, e.g. ``2026-03-04 10:11:12+00:00``.

    Always UTC with the offset ``+00:00`` and whole seconds, whatever the session
    time zone. Null stays null.
    """
    seconds = F.floor(F.unix_micros(_col(ts)) / F.lit(1_000_000))
    day, clock = F.date_from_unix_date(F.floor(seconds / 86_400).cast("int")), F.pmod(seconds, F.lit(86_400))
    parts = [F.lpad(F.floor(clock / n) % m, 2, "0") for n, m in ((3600, 24), (60, 60), (1, 60))]
    return F.concat(day.cast("string"), F.lit(" "), F.concat_ws(":", *parts), F.lit("+00:00"))


def ingest_timestamp(clock: Column | str | None = None) -> Column:
    """The producer clock as epoch seconds: microseconds since 1970 over one million.

    ``clock`` defaults to the current time.
    """
    c = F.current_timestamp() if clock is None else _col(clock)
    return F.unix_micros(c) / F.lit(1_000_000.0)


def parse_created_at(text: Column | str) -> Column:
    """Authoring time text as a timestamp (an instant), in either wire format.

    Accepts ``yyyy-MM-dd``, a space or ``T``, ``HH:mm:ss`` with up to six
    fraction digits, then ``Z`` or an offset. Anything else, including ``None``,
    empty text and impossible dates, gives null.
    """
    c = _col(text)
    return F.when(c.rlike(CREATED_AT_PATTERN), F.try_to_timestamp(c)).cast("timestamp")
