"""Token alignment, spelling variants and exact vector search on small made-up rows, against plain Python versions."""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postpulse.llm import alignment, exact_search, spelling

#: Made up: white space of all kinds, letters that one side normalises, control strings, one endless word, repeated rows.
TEXTS = [(1, None), (2, ""), (3, " "), (4, "a▁b"), (5, "ﬁ é"), (6, "<s> x </s><|endoftext|>"), (7, "\n\n\t a" * 50), (8, "x" * 5000), (8, "x" * 5000), (9, "日本語テキスト" * 30), (10, "Hello wörld"), (None, "no id")]


def plain_alignment(rows):
    """Tokens of both sides walked side by side."""
    folder = os.environ["TOKENIZER_DIR"]
    a_side = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = alignment._byte_letters()
    linked, documents = Counter(), []
    for key, text in rows:
        a = [(i, bytes(letters[c] for c in a_side.id_to_token(i))) for i in a_side.encode(f" {text}", add_special_tokens=False).ids] if text else []
        b = [(i, bytes([int(p[3:-1], 16)]) if b_side.is_byte(i) else p.replace("▁", " ").encode()) for i in b_side.encode(text or "") for p in [b_side.id_to_piece(i)]]
        links, groups = [], []
        if text and b"".join(t for _, t in a) == b"".join(t for _, t in b) == f" {text}".encode():
            ends = [dict(zip(np.cumsum([len(t) for _, t in side]).tolist(), [i for i, _ in side])) for side in (a, b)]
            start, group = 0, ([], [])
            for end in sorted({*ends[0], *ends[1]}):
                links.append(tuple(next(i for e, i in side.items() if e >= end) for side in ends))
                for side, own in zip(ends, group):
                    own += [side[end]] if end in side else []
                if end in ends[0] and end in ends[1]:
                    groups.append("|".join(",".join(map(str, own)) for own in group))
                    group = ([], [])
        linked.update(links)
        documents.append((key, len(a) if groups else 0, len(b) if groups else 0, links, groups))
    best = defaultdict(int)
    for (_, b), n in linked.items():
        best[b] = max(best[b], n)
    return [(key, a, b, len(groups), len(links), sum(linked[x] == best[x[1]] for x in links), sum(linked[x] for x in links), ";".join(groups)) for key, a, b, links, groups in documents]


def ordered(rows):
    return sorted(map(tuple, rows), key=repr)


@pytest.mark.parametrize("work, place", [(alignment.WORK, alignment.PLACE), (16, 3000)])
def test_tokens_align_however_the_merge_is_cut(spark, work, place):
    rows = TEXTS + [(20 + i, "The quick (brown) fox, naïve café №5! " * i) for i in range(8)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"key": F.lit(1), "place": F.lit("mine"), "n_a": F.lit(2)})
    assert ordered(alignment.align(documents, work=work, place=place).collect()) == ordered(plain_alignment(rows))


def test_merge_pieces_are_equal_and_keep_common_ends():
    random = np.random.default_rng(3)
    a, b = (np.cumsum(random.integers(1, 5, n)) for n in (400, 700))
    steps = alignment.cuts(a, b, 50)
    assert steps[0].tolist() == [0, 0] and steps[-1].tolist() == [400, 700]
    assert np.abs(np.diff(steps.sum(1))[:-1] - 50).max() <= 1
    a, b = np.append(a, 10**9), np.append(b, 10**9)
    for i, j in steps[1:-1]:
        assert max(a[i - 1], b[j - 1]) < min(a[i], b[j])


def test_nothing_to_align(spark):
    assert alignment.align(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def plain_variants(texts):
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n > 1}
    letters = sorted({*"".join(counts)})
    near = {}
    for word in counts:
        changed = {word[:k] + c + word[k + d :] for k in range(len(word) + 1) for d in (0, 1) for c in ["", *letters]}
        near[word] = {w for w in changed if w in counts and w != word}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        if best and counts[best] >= 10 * counts[word]:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word

    return [(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()]


@pytest.mark.parametrize("size", [3, spelling.PLACE])
def test_words_find_their_usual_spelling(spark, monkeypatch, size):
    monkeypatch.setattr(spelling, "PLACE", size)
    monkeypatch.setattr(spelling, "BOX", 2)
    random = np.random.default_rng(5)
    words = ["".join(random.choice(list("abcdé"), random.integers(7, 10))) for _ in range(60)]
    texts = [" ".join([w] * int(random.integers(2, 400))) for w in words]
    for word in words:
        for k in range(4):  # a letter left out, put in or changed, and one step further from there
            at = int(random.integers(len(word)))
            word = word[:at] + ["", "É", "x" + word[at : at + 1], "b"][k] + word[at + 1 :]
            texts.append(f"{word} {word.upper() if word.isascii() else word}\n{word}")
    texts += [None, "", "short", "abcdefg-hijklmn " * 3, "bcadefg " * 40, "acbdefg " * 30, "y" * 3000, f"{'y' * 3000} {'y' * 2999} {'y' * 2999}", *["the same row again"] * 3]
    documents = spark.createDataFrame([(t,) for t in texts], "text string").withColumns({"word": F.lit("mine"), "n": F.lit(1)})
    assert ordered(spelling.spelling_variants(documents).collect()) == ordered(plain_variants(texts))


def test_no_words_have_no_variants(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("too few",)], "text string")).count() == 0


def plain_products(rows, queries, k):
    rows = [(key, [math.floor(1024 * x) for x in v]) for key, v in rows if key is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for query, own in rows:
        if query in queries:
            scores = sorted((-sum(x * y for x, y in zip(own, v)), key) for key, v in rows if key != query)
            found += [(query, rank, key, -score) for rank, (score, key) in enumerate(scores[:k], 1)]
    return found


@pytest.mark.parametrize("scale_up", [0.1, 1e2, 1e5])
def test_highest_products_are_exact(spark, monkeypatch, scale_up):
    monkeypatch.setattr(exact_search, "RING_ROWS", 20)
    monkeypatch.setattr(exact_search, "BLOCK", 16)
    random = np.random.default_rng(9)
    rows = [(i, (random.normal(size=6) * scale_up * random.choice([0.1, 1, 3])).tolist()) for i in range(300)]
    rows += [(i, rows[0][1]) for i in range(300, 420)]  # one very common vector
    rows += [(500, None), (501, [1.0, None]), (502, [math.nan] * 6), (503, [math.inf] * 6), (504, []), (505, [2.0]), (None, [1.0] * 6)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumns({"score": F.lit("mine"), "ring": F.lit(1)}).repartition(5)
    queries = [0, 100, 200, 300, 500, 504]
    got = exact_search.highest_products(vectors, vectors.where(F.col("vec_id").isin(queries)), k=7)
    assert ordered(got.collect()) == ordered(plain_products(rows, queries, 7))


def test_few_or_no_vectors(spark):
    vectors = spark.createDataFrame([(0, [1.0]), (1, [0.5])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in exact_search.highest_products(vectors, vectors.where("vec_id = 0")).collect()] == [(0, 1, 1, 1024 * 512)]
    assert exact_search.highest_products(vectors.where("false"), vectors).count() == 0
