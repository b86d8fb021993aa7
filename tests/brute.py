"""Plain-Python versions of the rules, written for clarity, to check the Spark jobs."""

from __future__ import annotations

import json

import regex

W = r"\p{L}\p{N}_"
S = r"\t-\r\x1c-\x1f\x85\p{Z}"


def clean(text):
    if text is None:
        return None
    t = regex.sub(rf"https?://[^{S}]+|www\.[^{S}]+", "", text)
    t = regex.sub(rf"@[{W}]+", "", t)
    t = t.replace("#", "")
    t = regex.sub(rf"RT[{S}]+", "", t)
    t = regex.sub(rf"[^{W}{S}]", "", t)
    t = regex.sub(rf"^[{S}]+|[{S}]+\Z", "", t)
    return t


def tokens(cleaned):
    return [x for x in regex.split(rf"[{S}]+", cleaned.lower()) if x != ""]


def score(text, lexicon, negators=("no", "not", "never")):
    """(polarity, subjectivity) by the lexicon rules, one token at a time."""
    cleaned = clean(text)
    if cleaned is None:
        return 0.0, 0.0
    toks = tokens(cleaned)

    def modifier(tok):
        e = lexicon.get(tok)
        return e is not None and e[0] is None and e[1] is None and e[2] is not None

    sp = ss = hits = 0
    for i, tok in enumerate(toks):
        e = lexicon.get(tok)
        if e is None or e[0] is None:
            continue
        prev = toks[i - 1] if i >= 1 else None
        prev2 = toks[i - 2] if i >= 2 else None
        m = lexicon[prev][2] if prev is not None and modifier(prev) else 100
        negated = prev in negators or (prev is not None and modifier(prev) and prev2 in negators)
        p = max(-10000, min(10000, e[0] * m)) * (-1 if negated else 2)
        s = min((e[1] or 0) * m, 10000)
        sp += p
        ss += s
        hits += 1
    if hits == 0:
        return 0.0, 0.0
    return sp / (20000 * hits), ss / (10000 * hits)


def label(polarity, above=0.1, below=-0.1):
    if polarity > above:
        return "Positive"
    if polarity < below:
        return "Negative"
    return "Neutral"


def post_tokens(text):
    return set(regex.findall(rf"#?[{W}]+", text.lower()))


def matches(text, keyword_words):
    if text is None or not keyword_words:
        return False
    toks = post_tokens(text)
    return all(w in toks for w in keyword_words)


def decode_value(value):
    """The six post fields of a message value, or six nulls."""
    if value is None:
        return (None,) * 6
    text = bytes(value).decode("utf-8", "replace")
    try:
        obj = json.loads(text)
    except ValueError:
        return (None,) * 6
    if not isinstance(obj, dict):
        return (None,) * 6

    def s(v):
        if v is None:
            return None
        if isinstance(v, str):
            return v
        if isinstance(v, bool):
            return "true" if v else "false"
        if isinstance(v, (int, float)):
            return json.dumps(v)
        return None

    ts = obj.get("timestamp")
    ts = float(ts) if isinstance(ts, (int, float)) and not isinstance(ts, bool) else None
    return (s(obj.get("id")), s(obj.get("text")), s(obj.get("created_at")), s(obj.get("author_id")), s(obj.get("lang")), ts)
