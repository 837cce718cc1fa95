"""Phrase mining against a plain count of every phrase, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from keepsake.llm import phrases
from keepsake.llm.phrases import collocations, count_pairs

COLUMNS = "text string, lang string, phrase long, number string"


def plain(rows, max_words, least, percent=50, best=None):
    """Every phrase counted by itself, with Python integers."""
    counts, total = defaultdict(Counter), Counter()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, max_words + 1):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, some in counts.items():
        frequent = {p: n for p, n in some.items() if n >= least and len(p) > 1}
        mine = []
        for p, a in frequent.items():
            inside = lambda q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(len(q) > len(p) and 100 * n >= percent * a and inside(q) for q, n in frequent.items()):
                continue
            score, _, l, r = min(
                (10**6 * a * a // (some[p[:k]] * some[p[k:]]), k, some[p[:k]], some[p[k:]]) for k in range(1, len(p))
            )
            mine.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(mine)[:best], start=1):
            found.append((lang, rank, p.decode(), -a, l, r, total[lang], -score))
    return sorted(found)


def texts(seed, n):
    draw = random.Random(seed)
    words = ["New", "york", "city", "the", "the", "of", "École", "a-b", "\x1cx", "zz"]
    marks = [" ", " ", " ", " ", "\t", "  ", ", ", ".", "\n", "\r\n", "\x0b", " ! "]
    rows = []
    for _ in range(n):
        text = "".join(draw.choice(words) + draw.choice(marks) for _ in range(draw.randrange(40)))
        rows.append((text, draw.choice(["en", "en", "en", "de", None, "und"])))
    return rows + [(None, "en"), ("", "en"), (" . ,", None)] + rows[:10]


@pytest.mark.parametrize("known, max_words, least, best", [(10**5, 3, 10, None), (6, 2, 1, 7), (12, 4, 3, None)])
def test_phrases_equal_a_plain_count(spark, monkeypatch, known, max_words, least, best):
    monkeypatch.setattr(phrases, "CHUNK_WORDS", 300)
    monkeypatch.setattr(phrases, "KNOWN", known)
    rows = texts(max_words, 150)
    docs = spark.createDataFrame([(t, lang, 5, "x") for t, lang in rows], COLUMNS)
    got = sorted(tuple(r) for r in collocations(docs, max_words, least, best=best).collect())
    assert got == plain(rows, max_words, least, best=best)
    assert got


def test_a_very_long_text_and_hot_words(spark):
    rows = [("x y " * 60_000, "en"), ("y z " * 20, "en")] + [("x y", "de")] * 9
    docs = spark.createDataFrame([(t, lang, 5, "x") for t, lang in rows], COLUMNS)
    got = sorted(tuple(r) for r in collocations(docs).collect())
    assert got == plain(rows, 3, 10)


def test_tables_without_a_frequent_phrase(spark):
    none = spark.createDataFrame([], COLUMNS)
    assert collocations(none).collect() == []
    assert collocations(spark.createDataFrame([(None, None, 1, None), ("once only", "en", 1, None)], COLUMNS)).collect() == []


def test_crowded_and_sparse_tiles_count_alike():
    draw = np.random.default_rng(1)
    crowded = draw.integers(0, 400, (2, 60_000))
    sparse = draw.integers(0, 5_000, (2, 20_000))
    x, y = np.concatenate([crowded, sparse], axis=1)
    left, right, count = count_pairs(x, y, 5_000)
    want = Counter(zip(x.tolist(), y.tolist()))
    assert len(left) == len(want)
    assert dict(zip(zip(left.tolist(), right.tolist()), count.tolist())) == want
