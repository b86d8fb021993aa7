"""DuckDB SQL stating what some jobs return, used to check the Spark jobs.

Each statement reads the tables as views named like the tables
(``post_messages``, ``lexicon``, ``sentiment_archive``, ...). The SQL is a
set-based restatement of the same rules: tokens are unnested with their
positions and joined to the lexicon, instead of folded in one pass.

DuckDB cannot decode invalid UTF-8, so message bytes are first repaired on
their hex form: the hex is cut into units (one valid UTF-8 character, one
maximal invalid subsequence, or one stray byte) and every invalid unit becomes
U+FFFD, the Unicode recommended practice that Spark's repair follows too.
DuckDB's JSON reader is strict, so a value that is not valid JSON is read
again with single quotes turned into double quotes, as Spark accepts
single-quoted strings.
"""

from __future__ import annotations

#: One valid UTF-8 encoded character, as uppercase hex pairs.
UTF8_CHAR_HEX = (
    "[0-7][0-9A-F]"
    "|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]"
    "|E0[AB][0-9A-F][89AB][0-9A-F]"
    "|(?:E[1-9A-CEF])[89AB][0-9A-F][89AB][0-9A-F]"
    "|ED[89][0-9A-F][89AB][0-9A-F]"
    "|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
    "|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
    "|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
)

#: A prefix of a valid UTF-8 sequence that stops early (one maximal invalid
#: subsequence), longest first, as uppercase hex pairs.
UTF8_TRUNCATED_HEX = (
    "E0[AB][0-9A-F]"
    "|(?:E[1-9A-CEF])[89AB][0-9A-F]"
    "|ED[89][0-9A-F]"
    "|F0(?:9[0-9A-F]|[AB][0-9A-F])(?:[89AB][0-9A-F])?"
    "|F[1-3][89AB][0-9A-F](?:[89AB][0-9A-F])?"
    "|F48[0-9A-F](?:[89AB][0-9A-F])?"
)


def repaired_text_sql(blob: str) -> str:
    """SQL: the bytes ``blob`` as text, each maximal invalid subsequence replaced by U+FFFD.

    Valid units come out as ``<hex>:;`` and invalid ones as ``:<hex>;``, so the
    second pass can tell them apart.
    """
    units = (
        f"regexp_replace(hex({blob}), '({UTF8_CHAR_HEX})|({UTF8_TRUNCATED_HEX}|[0-9A-F][0-9A-F])', "
        r"'\1:\2;', 'g')"
    )
    marked = f"regexp_replace({units}, ':[0-9A-F]+;', 'EFBFBD', 'g')"
    return f"decode(unhex(replace({marked}, ':;', '')))"


def json_object_sql(text: str) -> str:
    """SQL: ``text`` as a JSON object (single-quoted strings accepted), or NULL when it is not one."""
    swapped = f"replace({text}, chr(39), chr(34))"
    return (
        f"CASE WHEN json_valid({text}) AND try(json_type({text})) = 'OBJECT' THEN {text}::JSON "
        f"WHEN NOT json_valid({text}) AND json_valid({swapped}) AND try(json_type({swapped})) = 'OBJECT' "
        f"THEN {swapped}::JSON END"
    )


#: Character classes of the cleaner (RE2 syntax, the same classes as in Spark).
W = r"\p{L}\p{N}_"
S = r"\t-\r\x1c-\x1f\x85\p{Z}"

def post_fields_sql(obj: str, keys: str) -> str:
    """CTEs ``fields``, ``last_fields`` and ``post``: the six post fields of JSON column ``j`` of ``obj``.

    ``keys`` are the key columns of ``obj``, quoted and comma-separated. When a
    field name repeats, the last value is taken, as Spark's reader does.
    """
    on = " AND ".join(f"o.{k} = f.{k}" for k in keys.split(", "))
    okeys = ", ".join(f"o.{k}" for k in keys.split(", "))

    def text(name: str) -> str:
        return f"max(CASE WHEN f.key = '{name}' THEN f.value ->> '$' END) AS {name}"

    return f"""
fields AS (
  SELECT {okeys}, e.key, e.value, e.id FROM {obj} o, json_each(o.j) e
),
last_fields AS (
  SELECT {keys}, key, arg_max(value, id) AS value FROM fields GROUP BY {keys}, key
),
post AS (
  SELECT {okeys},
    {text('id')}, {text('text')}, {text('created_at')}, {text('author_id')}, {text('lang')},
    max(CASE WHEN f.key = 'timestamp' AND json_type(f.value) IN ('DOUBLE', 'UBIGINT', 'BIGINT')
             THEN CAST(f.value AS DOUBLE) END) AS "timestamp"
  FROM {obj} o LEFT JOIN last_fields f ON {on}
  GROUP BY {okeys}
)"""


#: Decoded posts-live messages (``post``), keyed by partition and offset.
MESSAGE_POSTS_CTE = f"""
obj AS (
  SELECT "partition", "offset", {json_object_sql(repaired_text_sql("value"))} AS j
  FROM post_messages WHERE topic = 'posts-live'
),{post_fields_sql("obj", '"partition", "offset"')}
"""

#: Cleaned, scored and labelled posts of a ``post`` relation keyed by partition and offset.
SCORING_CTE = rf"""
cleaned AS (
  SELECT *,
    regexp_replace(
      regexp_replace(
        regexp_replace(
          replace(
            regexp_replace(
              regexp_replace(text, 'https?://[^{S}]+|www\.[^{S}]+', '', 'g'),
              '@[{W}]+', '', 'g'),
            '#', ''),
          'RT[{S}]+', '', 'g'),
        '[^{W}{S}]', '', 'g'),
      '^[{S}]+|[{S}]+$', '', 'g') AS cleaned_text
  FROM post
),
toks AS (
  SELECT "partition", "offset",
    list_filter(string_split_regex(lower(cleaned_text), '[{S}]+'), lambda x: x <> '') AS tokens
  FROM cleaned
),
tok AS (
  SELECT "partition", "offset", tokens, unnest(tokens) AS t, generate_subscripts(tokens, 1) AS i
  FROM toks
),
hit AS (
  SELECT tok."partition", tok."offset",
    l.polarity AS pol, COALESCE(l.subjectivity, 0) AS subj,
    CASE WHEN tok.i > 1 THEN tok.tokens[tok.i - 1] END AS prev,
    CASE WHEN tok.i > 2 THEN tok.tokens[tok.i - 2] END AS prev2
  FROM tok JOIN lexicon l ON l.word = tok.t
  WHERE l.polarity IS NOT NULL
),
weighted AS (
  SELECT h."partition", h."offset", h.pol, h.subj,
    CASE WHEN pm.word IS NOT NULL THEN pm.intensity ELSE 100 END AS m,
    (h.prev IN ('no', 'not', 'never'))
      OR (pm.word IS NOT NULL AND h.prev2 IN ('no', 'not', 'never')) AS negated
  FROM hit h
  LEFT JOIN (SELECT word, intensity FROM lexicon
             WHERE polarity IS NULL AND subjectivity IS NULL AND intensity IS NOT NULL) pm
    ON pm.word = h.prev
),
sums AS (
  SELECT "partition", "offset",
    CAST(SUM(CAST(greatest(least(pol * m, 10000), -10000) AS BIGINT) * CASE WHEN COALESCE(negated, false) THEN -1 ELSE 2 END) AS BIGINT) AS sp,
    CAST(SUM(CAST(least(subj * m, 10000) AS BIGINT)) AS BIGINT) AS ss,
    COUNT(*) AS hits
  FROM weighted GROUP BY "partition", "offset"
),
scored AS (
  SELECT c.*,
    CASE WHEN s.hits > 0 THEN CAST(s.sp AS DOUBLE) / (20000.0 * s.hits) ELSE 0.0 END AS polarity,
    CASE WHEN s.hits > 0 THEN CAST(s.ss AS DOUBLE) / (10000.0 * s.hits) ELSE 0.0 END AS subjectivity
  FROM cleaned c LEFT JOIN sums s USING ("partition", "offset")
),
labelled AS (
  SELECT *,
    CASE WHEN polarity > 0.1 THEN 'Positive' WHEN polarity < -0.1 THEN 'Negative' ELSE 'Neutral' END AS sentiment
  FROM scored
)
"""

#: Decoded, cleaned and scored posts-live messages, keyed by partition and offset.
SCORED_MESSAGES_CTE = MESSAGE_POSTS_CTE + ",\n" + SCORING_CTE

#: The line log decoded into two-field posts, numbered to key them.
LINE_POSTS_CTE = """
numbered AS (SELECT CAST(0 AS INTEGER) AS "partition", row_number() OVER () AS "offset", value FROM post_lines),
post AS (
  SELECT "partition", "offset",
    CASE WHEN json_valid(value) AND try(json_type(value)) = 'OBJECT' THEN json_extract_string(value, '$.text') END AS text,
    CASE WHEN json_valid(value) AND try(json_type(value)) = 'OBJECT' THEN json_extract_string(value, '$.created_at') END AS created_at
  FROM numbered
)
"""

SCORED_LINES_CTE = LINE_POSTS_CTE + ",\n" + SCORING_CTE

METRICS_BY_SENTIMENT_SQL = f"""
WITH {SCORED_MESSAGES_CTE}
SELECT sentiment, CAST(COUNT(*) AS BIGINT) AS count,
       AVG(polarity) AS avg_polarity, AVG(subjectivity) AS avg_subjectivity
FROM labelled GROUP BY sentiment
"""

SENTIMENT_BY_AUTHOR_SQL = f"""
WITH {SCORED_MESSAGES_CTE}
SELECT author_id, CAST(COUNT(*) AS BIGINT) AS posts,
       AVG(polarity) AS avg_polarity, AVG(subjectivity) AS avg_subjectivity,
       CAST(COUNT_IF(sentiment = 'Positive') AS BIGINT) AS positive,
       CAST(COUNT_IF(sentiment = 'Neutral') AS BIGINT) AS neutral,
       CAST(COUNT_IF(sentiment = 'Negative') AS BIGINT) AS negative
FROM labelled GROUP BY author_id
"""

SENTIMENT_BY_LANGUAGE_SQL = f"""
WITH {SCORED_MESSAGES_CTE}
SELECT lang, sentiment, CAST(COUNT(*) AS BIGINT) AS count,
       AVG(polarity) AS avg_polarity, AVG(subjectivity) AS avg_subjectivity
FROM labelled GROUP BY lang, sentiment
"""

POLARITY_SQL = f"""
WITH {SCORED_MESSAGES_CTE}
SELECT "partition", "offset", polarity FROM labelled
"""

SUBJECTIVITY_SQL = f"""
WITH {SCORED_MESSAGES_CTE}
SELECT "partition", "offset", subjectivity FROM labelled
"""

CLASSIFY_SENTIMENT_SQL = f"""
WITH {SCORED_MESSAGES_CTE}
SELECT "partition", "offset", polarity, sentiment FROM labelled
"""

#: Authoring time text as an instant: the two wire layouts only.
EVENT_TIME_EXPR = (
    "CASE WHEN regexp_full_match(created_at, "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})') "
    "THEN TRY_CAST(created_at AS TIMESTAMPTZ) END"
)

SENTIMENT_TREND_SQL = f"""
WITH {SCORED_MESSAGES_CTE},
timed AS (SELECT *, {EVENT_TIME_EXPR} AS event_time FROM labelled)
SELECT CAST(time_bucket(INTERVAL 1 HOUR, event_time, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS TIMESTAMP) AS bucket_start,
       CAST(COUNT(*) AS BIGINT) AS count,
       AVG(polarity) AS avg_polarity, AVG(subjectivity) AS avg_subjectivity
FROM timed WHERE event_time IS NOT NULL
GROUP BY 1
"""

SENTIMENT_TREND_BY_LABEL_SQL = f"""
WITH {SCORED_MESSAGES_CTE},
timed AS (SELECT *, {EVENT_TIME_EXPR} AS event_time FROM labelled)
SELECT CAST(time_bucket(INTERVAL 1 HOUR, event_time, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS TIMESTAMP) AS bucket_start,
       CAST(COUNT(*) AS BIGINT) AS count,
       CAST(COUNT_IF(sentiment = 'Positive') AS BIGINT) AS positive,
       CAST(COUNT_IF(sentiment = 'Neutral') AS BIGINT) AS neutral,
       CAST(COUNT_IF(sentiment = 'Negative') AS BIGINT) AS negative,
       AVG(polarity) AS avg_polarity, AVG(subjectivity) AS avg_subjectivity
FROM timed WHERE event_time IS NOT NULL
GROUP BY 1
"""

#: Committed store rows: archive rows whose file the commit log lists.
STORE_SCAN_SQL = """
SELECT id, text, created_at, author_id, lang, "timestamp", polarity, subjectivity, sentiment
FROM sentiment_archive
WHERE file_name IN (SELECT file_name FROM archive_commits)
"""

NEWEST_FIRST_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY "timestamp" DESC NULLS LAST, id DESC NULLS LAST) AS BIGINT) AS position, *
FROM ({STORE_SCAN_SQL}) st
"""


def _snapshot(limit: int | None) -> str:
    if limit is None:
        return f"({STORE_SCAN_SQL})"
    return f"""(SELECT * FROM ({STORE_SCAN_SQL}) st
               ORDER BY "timestamp" DESC NULLS LAST, id DESC NULLS LAST LIMIT {limit})"""


def _summary(limit: int | None) -> str:
    return f"""
WITH snap AS {_snapshot(limit)},
agg AS (
  SELECT CAST(COUNT(*) AS BIGINT) AS total_tweets,
         AVG(polarity) AS ap, AVG(subjectivity) AS asj,
         CAST(COUNT_IF(sentiment = 'Positive') AS BIGINT) AS pos,
         CAST(COUNT_IF(sentiment = 'Neutral') AS BIGINT) AS neu,
         CAST(COUNT_IF(sentiment = 'Negative') AS BIGINT) AS neg
  FROM snap
),
dom AS (
  SELECT sentiment FROM snap WHERE sentiment IS NOT NULL
  GROUP BY sentiment ORDER BY COUNT(*) DESC, sentiment ASC LIMIT 1
)
SELECT total_tweets,
       CASE WHEN total_tweets = 0 THEN 0.0 ELSE ap END AS avg_polarity,
       CASE WHEN total_tweets = 0 THEN 0.0 ELSE asj END AS avg_subjectivity,
       struct_pack(Positive := pos, Neutral := neu, Negative := neg) AS sentiment_distribution,
       COALESCE((SELECT sentiment FROM dom), 'N/A') AS dominant_sentiment
FROM agg
"""


SUMMARY_SQL = _summary(1000)
SUMMARY_ALL_SQL = _summary(None)
RECENT_COUNT_SQL = f"SELECT total_tweets FROM ({SUMMARY_SQL}) x"
RECENT_MEANS_SQL = f"SELECT avg_polarity, avg_subjectivity FROM ({SUMMARY_SQL}) x"
SENTIMENT_DISTRIBUTION_SQL = (
    "SELECT sentiment_distribution.Positive AS Positive, sentiment_distribution.Neutral AS Neutral, "
    f"sentiment_distribution.Negative AS Negative FROM ({SUMMARY_SQL}) x"
)
DOMINANT_SENTIMENT_SQL = f"SELECT dominant_sentiment FROM ({SUMMARY_SQL}) x"
SENTIMENT_SHARE_SQL = f"""
SELECT l.sentiment,
       CASE WHEN x.total_tweets = 0 THEN 0.0
            ELSE 100.0 * (CASE l.sentiment WHEN 'Positive' THEN x.sentiment_distribution.Positive
                                           WHEN 'Neutral' THEN x.sentiment_distribution.Neutral
                                           ELSE x.sentiment_distribution.Negative END) / x.total_tweets END AS share
FROM ({SUMMARY_SQL}) x, (VALUES ('Positive'), ('Neutral'), ('Negative')) l(sentiment)
"""

LATEST_POSTS_SQL = f"SELECT * FROM ({NEWEST_FIRST_SQL}) n WHERE position <= 100"

RECENT_FEED_SQL = f"""
SELECT text, polarity, subjectivity, sentiment, created_at AS "timestamp"
FROM {_snapshot(20)} f
"""

ARCHIVE_ORPHAN_FILES_SQL = """
WITH per_file AS (SELECT file_name, COUNT(*) AS n FROM sentiment_archive GROUP BY file_name)
SELECT file_name, 'orphan' AS status, CAST(n AS BIGINT) AS rows
FROM per_file WHERE file_name NOT IN (SELECT file_name FROM archive_commits)
UNION ALL
SELECT file_name, 'empty' AS status, CAST(0 AS BIGINT) AS rows
FROM archive_commits WHERE file_name NOT IN (SELECT file_name FROM sentiment_archive)
"""

#: Tokens of a polled record's text, and the keyword rule of the producer.
RECORD_TOKENS = f"regexp_extract_all(lower(text), '#?[{W}]+')"

KEYWORD_FILTER_SQL = f"""
SELECT * FROM api_records
WHERE list_contains({RECORD_TOKENS}, '#ai')
   OR (list_contains({RECORD_TOKENS}, 'artificial') AND list_contains({RECORD_TOKENS}, 'intelligence'))
"""

LANGUAGE_FILTER_SQL = "SELECT * FROM api_records WHERE lang = 'en'"

KEYWORD_RULE_MATCHES_SQL = f"""
WITH rules AS (
  SELECT rule_id, lang AS rule_lang,
         list_filter(string_split_regex(lower(trim(keyword)), '\\s+'), lambda x: x <> '') AS words
  FROM track_rules
),
recs AS (SELECT poll_id, id, lang, {RECORD_TOKENS} AS tokens FROM api_records WHERE text IS NOT NULL)
SELECT r.rule_id, x.poll_id, x.id
FROM recs x JOIN rules r
  ON len(r.words) > 0
 AND len(list_filter(r.words, lambda w: NOT list_contains(x.tokens, w))) = 0
 AND (r.rule_lang IS NULL OR r.rule_lang = '' OR x.lang = r.rule_lang)
"""

CREATED_AT_TEXT = "strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || '+00:00'"
EPOCH_SECONDS = "CAST(epoch_us(poll_time) AS DOUBLE) / 1000000.0"

POST_ENVELOPE_SQL = f"""
SELECT CAST(id AS VARCHAR) AS id, text, {CREATED_AT_TEXT} AS created_at,
       CAST(author_id AS VARCHAR) AS author_id, lang, {EPOCH_SECONDS} AS "timestamp"
FROM api_records
"""

MINIMAL_ENVELOPE_SQL = f"SELECT text, {CREATED_AT_TEXT} AS created_at FROM api_records"
FORMAT_CREATED_AT_SQL = f"SELECT poll_id, id, {CREATED_AT_TEXT} AS created_at_text FROM api_records"
INGEST_TIMESTAMP_SQL = f'SELECT poll_id, id, {EPOCH_SECONDS} AS "timestamp" FROM api_records'


PARSE_MINIMAL_POST_SQL = f"WITH {LINE_POSTS_CTE} SELECT text, created_at FROM post"

SCORE_MINIMAL_POSTS_SQL = f"""
WITH {SCORED_LINES_CTE}
SELECT text, created_at, polarity, subjectivity, sentiment FROM labelled
"""

LINE_SOURCE_SQL = "SELECT value FROM post_lines"
KAFKA_SOURCE_SQL = "SELECT value FROM post_messages WHERE topic = 'posts-live'"

LATE_POSTS_SQL = f"""
WITH {MESSAGE_POSTS_CTE},
timed AS (SELECT *, {EVENT_TIME_EXPR} AS event_time FROM post)
SELECT "partition", "offset", id, CAST(event_time AS TIMESTAMP) AS event_time,
       "timestamp" - CAST(epoch_us(event_time) AS DOUBLE) / 1000000.0 AS lag_seconds
FROM timed
WHERE "timestamp" IS NOT NULL AND event_time IS NOT NULL
  AND "timestamp" - CAST(epoch_us(event_time) AS DOUBLE) / 1000000.0 > 86400.0
"""

#: Rule words and the rule each scored message matches.
RULE_PAIRS_CTE = f"""
rules AS (
  SELECT rule_id, NULLIF(lang, '') AS rule_lang,
         list_distinct(list_filter(string_split_regex(lower(keyword), '[{S}]+'), lambda x: x <> '')) AS words
  FROM track_rules
),
pairs AS (
  SELECT r.rule_id, l.*
  FROM labelled l JOIN rules r
    ON l.text IS NOT NULL AND len(r.words) > 0
   AND len(list_filter(r.words, lambda w: NOT list_contains({RECORD_TOKENS}, w))) = 0
   AND (r.rule_lang IS NULL OR l.lang = r.rule_lang)
)
"""

KEYWORD_RULE_SENTIMENT_SQL = f"""
WITH {SCORED_MESSAGES_CTE}, {RULE_PAIRS_CTE},
per_rule AS (
  SELECT rule_id, COUNT(*) AS matches, AVG(polarity) AS ap, AVG(subjectivity) AS asj,
         COUNT_IF(sentiment = 'Positive') AS pos, COUNT_IF(sentiment = 'Neutral') AS neu,
         COUNT_IF(sentiment = 'Negative') AS neg
  FROM pairs GROUP BY rule_id
)
SELECT t.rule_id, CAST(COALESCE(p.matches, 0) AS BIGINT) AS matches, p.ap AS avg_polarity, p.asj AS avg_subjectivity,
       CAST(COALESCE(p.pos, 0) AS BIGINT) AS positive, CAST(COALESCE(p.neu, 0) AS BIGINT) AS neutral,
       CAST(COALESCE(p.neg, 0) AS BIGINT) AS negative
FROM track_rules t LEFT JOIN per_rule p USING (rule_id)
"""

SENTIMENT_BY_RULE_TREND_SQL = f"""
WITH {SCORED_MESSAGES_CTE}, {RULE_PAIRS_CTE},
timed AS (SELECT *, {EVENT_TIME_EXPR} AS event_time FROM pairs)
SELECT rule_id,
       CAST(time_bucket(INTERVAL 1 HOUR, event_time, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS TIMESTAMP) AS bucket_start,
       CAST(COUNT(*) AS BIGINT) AS count, AVG(polarity) AS avg_polarity, AVG(subjectivity) AS avg_subjectivity,
       CAST(COUNT_IF(sentiment = 'Positive') AS BIGINT) AS positive,
       CAST(COUNT_IF(sentiment = 'Neutral') AS BIGINT) AS neutral,
       CAST(COUNT_IF(sentiment = 'Negative') AS BIGINT) AS negative
FROM timed WHERE event_time IS NOT NULL
GROUP BY 1, 2
"""


#: Decoded messages of every topic, keyed by topic, partition and offset.
ALL_MESSAGE_POSTS_SQL = f"""
WITH obj AS (
  SELECT topic, "partition", "offset", {json_object_sql(repaired_text_sql("value"))} AS j FROM post_messages
),{post_fields_sql("obj", 'topic, "partition", "offset"')}
SELECT * FROM post
"""

DECODE_UTF8_SQL = f'SELECT topic, "partition", "offset", {repaired_text_sql("value")} AS value_text FROM post_messages'
PARSE_POST_SQL = ALL_MESSAGE_POSTS_SQL
FLATTEN_POST_SQL = f"WITH {MESSAGE_POSTS_CTE} SELECT id, text, created_at, author_id, lang, \"timestamp\" FROM post"

#: The cleaning steps, one expression each over ``text``.
CLEANING_STEPS_SQL = {
    "strip_urls": f"regexp_replace(text, 'https?://[^{S}]+|www\\.[^{S}]+', '', 'g')",
    "strip_mentions": f"regexp_replace(text, '@[{W}]+', '', 'g')",
    "strip_hash_marks": "replace(text, '#', '')",
    "strip_repost_marker": f"regexp_replace(text, 'RT[{S}]+', '', 'g')",
    "strip_symbols": f"regexp_replace(text, '[^{W}{S}]', '', 'g')",
    "trim_whitespace": f"regexp_replace(text, '^[{S}]+|[{S}]+$', '', 'g')",
}


def cleaning_step_sql(step: str) -> str:
    return f'WITH {MESSAGE_POSTS_CTE} SELECT "partition", "offset", {CLEANING_STEPS_SQL[step]} AS result FROM post'


CLEAN_TEXT_SQL = f'WITH {SCORED_MESSAGES_CTE} SELECT "partition", "offset", cleaned_text FROM labelled'

STORE_COLUMNS_SQL = 'id, text, created_at, author_id, lang, "timestamp", cleaned_text, polarity, subjectivity, sentiment'
SCORE_POSTS_SQL = f"WITH {SCORED_MESSAGES_CTE} SELECT {STORE_COLUMNS_SQL} FROM labelled"
MONITOR_VIEW_SQL = f"WITH {SCORED_MESSAGES_CTE} SELECT text, polarity, subjectivity, sentiment FROM labelled"

PARTITIONED_STORE_SINK_SQL = f"""
WITH {SCORED_MESSAGES_CTE}
SELECT {STORE_COLUMNS_SQL},
       CAST(DATE '1970-01-01' + CAST(floor("timestamp" / 86400.0) AS INTEGER) AS DATE) AS ingest_date
FROM labelled
"""

DEDUP_POSTS_SQL = f"""
WITH {SCORED_MESSAGES_CTE},
ranked AS (
  SELECT l.*, row_number() OVER (PARTITION BY l.id ORDER BY m."timestamp", l."partition", l."offset") AS rn
  FROM labelled l JOIN post_messages m
    ON m.topic = 'posts-live' AND m."partition" = l."partition" AND m."offset" = l."offset"
)
SELECT {STORE_COLUMNS_SQL} FROM ranked WHERE id IS NULL OR rn = 1
"""

UNION_BATCHES_SQL = f"""
WITH {SCORED_MESSAGES_CTE}
SELECT id, text, created_at, author_id, lang, "timestamp", CAST(NULL AS VARCHAR) AS cleaned_text,
       polarity, subjectivity, sentiment
FROM ({STORE_SCAN_SQL}) st
UNION ALL
SELECT {STORE_COLUMNS_SQL} FROM labelled
"""

#: Committed store rows as posts keyed by a row number, for rescoring.
STORE_POSTS_CTE = f"""
post AS (
  SELECT CAST(0 AS INTEGER) AS "partition", row_number() OVER () AS "offset",
         id, text, sentiment AS stored_sentiment
  FROM ({STORE_SCAN_SQL}) st
)
"""

RESCORE_ARCHIVE_SQL = f"""
WITH {STORE_POSTS_CTE}, {SCORING_CTE}
SELECT id, stored_sentiment, polarity, subjectivity, sentiment,
       sentiment IS DISTINCT FROM stored_sentiment AS changed
FROM labelled
"""

RESCORE_LABEL_CHANGES_SQL = f"""
WITH {STORE_POSTS_CTE}, {SCORING_CTE}
SELECT stored_sentiment, sentiment, CAST(COUNT(*) AS BIGINT) AS posts FROM labelled GROUP BY 1, 2
"""

MALFORMED_MESSAGES_SQL = f"""
SELECT "partition", "offset", value, reason FROM (
  SELECT "partition", "offset", value,
    CASE WHEN value IS NULL THEN 'null_value'
         WHEN try(decode(value)) IS NULL THEN 'invalid_utf8'
         WHEN {json_object_sql("decode(value)")} IS NULL THEN 'not_an_object' END AS reason
  FROM post_messages WHERE topic = 'posts-live'
) x WHERE reason IS NOT NULL
"""


SUMMARY_PARTITIONED_STORE_SQL = f"""
WITH {SCORED_MESSAGES_CTE},
snap AS (
  SELECT * FROM labelled ORDER BY "timestamp" DESC NULLS LAST, id DESC NULLS LAST LIMIT 1000
),
agg AS (
  SELECT CAST(COUNT(*) AS BIGINT) AS total_tweets, AVG(polarity) AS ap, AVG(subjectivity) AS asj,
         CAST(COUNT_IF(sentiment = 'Positive') AS BIGINT) AS pos,
         CAST(COUNT_IF(sentiment = 'Neutral') AS BIGINT) AS neu,
         CAST(COUNT_IF(sentiment = 'Negative') AS BIGINT) AS neg
  FROM snap
),
dom AS (
  SELECT sentiment FROM snap WHERE sentiment IS NOT NULL
  GROUP BY sentiment ORDER BY COUNT(*) DESC, sentiment ASC LIMIT 1
)
SELECT total_tweets,
       CASE WHEN total_tweets = 0 THEN 0.0 ELSE ap END AS avg_polarity,
       CASE WHEN total_tweets = 0 THEN 0.0 ELSE asj END AS avg_subjectivity,
       struct_pack(Positive := pos, Neutral := neu, Negative := neg) AS sentiment_distribution,
       COALESCE((SELECT sentiment FROM dom), 'N/A') AS dominant_sentiment
FROM agg
"""


def oracle_queries() -> dict[str, str]:
    """Job name -> DuckDB SQL returning the same rows."""
    return {
        "metrics_by_sentiment": METRICS_BY_SENTIMENT_SQL,
        "stream_running_metrics": METRICS_BY_SENTIMENT_SQL,
        "metrics_sink": METRICS_BY_SENTIMENT_SQL,
        "stream_recovery": METRICS_BY_SENTIMENT_SQL,
        "sentiment_by_author": SENTIMENT_BY_AUTHOR_SQL,
        "sentiment_by_language": SENTIMENT_BY_LANGUAGE_SQL,
        "polarity": POLARITY_SQL,
        "subjectivity": SUBJECTIVITY_SQL,
        "classify_sentiment": CLASSIFY_SENTIMENT_SQL,
        "sentiment_trend": SENTIMENT_TREND_SQL,
        "stream_sentiment_trend": SENTIMENT_TREND_SQL,
        "sentiment_trend_by_label": SENTIMENT_TREND_BY_LABEL_SQL,
        "store_scan": STORE_SCAN_SQL,
        "newest_first": NEWEST_FIRST_SQL,
        "latest_posts": LATEST_POSTS_SQL,
        "summary": SUMMARY_SQL,
        "summary_all": SUMMARY_ALL_SQL,
        "recent_count": RECENT_COUNT_SQL,
        "recent_means": RECENT_MEANS_SQL,
        "sentiment_distribution": SENTIMENT_DISTRIBUTION_SQL,
        "dominant_sentiment": DOMINANT_SENTIMENT_SQL,
        "sentiment_share": SENTIMENT_SHARE_SQL,
        "recent_feed": RECENT_FEED_SQL,
        "archive_orphan_files": ARCHIVE_ORPHAN_FILES_SQL,
        "keyword_filter": KEYWORD_FILTER_SQL,
        "language_filter": LANGUAGE_FILTER_SQL,
        "keyword_rule_matches": KEYWORD_RULE_MATCHES_SQL,
        "post_envelope": POST_ENVELOPE_SQL,
        "minimal_envelope": MINIMAL_ENVELOPE_SQL,
        "format_created_at": FORMAT_CREATED_AT_SQL,
        "ingest_timestamp": INGEST_TIMESTAMP_SQL,
        "socket_stream_job": SCORE_MINIMAL_POSTS_SQL,
        "line_source": LINE_SOURCE_SQL,
        "kafka_source": KAFKA_SOURCE_SQL,
        "late_posts": LATE_POSTS_SQL,
        "keyword_rule_sentiment": KEYWORD_RULE_SENTIMENT_SQL,
        "sentiment_by_rule_trend": SENTIMENT_BY_RULE_TREND_SQL,
        "decode_utf8": DECODE_UTF8_SQL,
        "parse_post": PARSE_POST_SQL,
        "flatten_post": FLATTEN_POST_SQL,
        "clean_text": CLEAN_TEXT_SQL,
        **{step: cleaning_step_sql(step) for step in CLEANING_STEPS_SQL},
        "score_posts": SCORE_POSTS_SQL,
        "store_sink": SCORE_POSTS_SQL,
        "stream_scoring": SCORE_POSTS_SQL,
        "stream_trigger": SCORE_POSTS_SQL,
        "sentiment_stream_job": SCORE_POSTS_SQL,
        "monitor_view": MONITOR_VIEW_SQL,
        "row_monitor_sink": MONITOR_VIEW_SQL,
        "partitioned_store_sink": PARTITIONED_STORE_SINK_SQL,
        "dedup_posts": DEDUP_POSTS_SQL,
        "union_batches": UNION_BATCHES_SQL,
        "rescore_archive": RESCORE_ARCHIVE_SQL,
        "rescore_label_changes": RESCORE_LABEL_CHANGES_SQL,
        "malformed_messages": MALFORMED_MESSAGES_SQL,
        "summary_partitioned_store": SUMMARY_PARTITIONED_STORE_SQL,
    }
