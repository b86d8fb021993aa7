"""Schemas of the posts, scored rows and results that flow through the service.

Every field is nullable: messages arrive from outside and may lack any field.
Scores are doubles (not 32-bit floats) so that a polarity of exactly 0.1 stays
0.1 and is labelled by the documented rule.
"""

from __future__ import annotations

from pyspark.sql import types as T

#: The six fields of a post as the message stream carries it, in wire order.
POST_FIELDS = ("id", "text", "created_at", "author_id", "lang", "timestamp")

#: Decoded six-field post.
POST = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("author_id", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("timestamp", T.DoubleType()),
    ]
)

#: Decoded two-field post of the line stream.
MINIMAL_POST = T.StructType(
    [
        T.StructField("text", T.StringType()),
        T.StructField("created_at", T.StringType()),
    ]
)

#: Columns the scorer adds to a post, in order.
SCORE_FIELDS = ("cleaned_text", "polarity", "subjectivity", "sentiment")

#: The ten columns of the scored Parquet store, in order.
STORE_COLUMNS = POST_FIELDS + SCORE_FIELDS

#: Scored store rows.
STORE = T.StructType(
    list(POST.fields)
    + [
        T.StructField("cleaned_text", T.StringType()),
        T.StructField("polarity", T.DoubleType()),
        T.StructField("subjectivity", T.DoubleType()),
        T.StructField("sentiment", T.StringType()),
    ]
)

#: Store columns that dashboard reads use (the archive never held cleaned text).
DASHBOARD_COLUMNS = (
    "id",
    "text",
    "created_at",
    "author_id",
    "lang",
    "timestamp",
    "polarity",
    "subjectivity",
    "sentiment",
)

#: The message log as a Kafka source returns it.
KAFKA_MESSAGE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

#: The replaceable scoring lexicon: weights in hundredths.
LEXICON = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("polarity", T.IntegerType()),
        T.StructField("subjectivity", T.IntegerType()),
        T.StructField("intensity", T.IntegerType()),
    ]
)

#: The three labels, in the alphabetical order used to break ties.
LABELS = ("Negative", "Neutral", "Positive")
