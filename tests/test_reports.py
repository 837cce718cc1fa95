"""Reports without reference SQL, checked against brute force on built rows."""

from __future__ import annotations

import math
import re
from datetime import datetime, timezone

import numpy as np
import pytest

from keepsake.functions.text import fingerprint
from keepsake.operators.word_sets import longest_short_set, similar_sets, similar_short_sets
from keepsake.plans.governance import unused_objects

T0 = datetime(2026, 11, 1, tzinfo=timezone.utc)


def write_table(spark, folder, name, schema, dicts):
    names = [f.name for f in schema.fields]
    rows = [tuple(d.get(n) for n in names) for d in dicts]
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")


def py_fingerprint(text):
    t = re.sub(r"--[^\n\r]*", "", text)
    t = re.sub(r"'[^']*'", "?", t)
    t = re.sub(r"(?<![^\W\d_])(?<![0-9_])[0-9]+(?:\.[0-9]+)?(?![0-9A-Za-z_])", "?", t)
    t = t.lower()
    return re.sub(r"\s+", " ", t).strip()


def test_fingerprint_normalises_literals_case_space_and_comments(spark):
    texts = [
        "SELECT a FROM t1 WHERE id = 42 -- note",
        "select  a\nfrom T1 where ID = 7",
        "SELECT a FROM t1 WHERE name = 'x''y' AND v = 3.5",
        "select col2 from tab_9 where x=10",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(fingerprint("t")).collect()]
    assert got[0] == got[1] == "select a from t1 where id = ?"
    assert got[2] == "select a from t1 where name = ?? and v = ?"
    assert got[3] == "select col2 from tab_9 where x=?"


@pytest.mark.parametrize("part_members", [4, 1000])
def test_all_word_sets_of_a_bucket_are_compared(spark, part_members):
    rng = np.random.default_rng(3)
    sets = [sorted({int(w) for w in rng.integers(0, 20, 26)}) for _ in range(60)]
    table = spark.createDataFrame(list(enumerate(sets)), "node long, words array<long>")
    buckets = spark.createDataFrame([(i, 0, i % 2) for i in range(60)], "node long, band int, bucket long")
    links = [tuple(r) for r in similar_sets(table, buckets, 0.8, part_members).collect()]
    near = lambda a, b: len({*sets[a]} & {*sets[b]}) / len({*sets[a]} | {*sets[b]}) >= 0.8
    pairs = [(a, b) for a in range(60) for b in range(a) if a % 2 == b % 2 and near(a, b)]

    def groups(edges):
        least = list(range(60))
        for _ in range(60):
            for a, b in edges:
                least[a] = least[b] = min(least[a], least[b])
        return least

    assert groups(links) == groups(pairs) and len(pairs) > 10


@pytest.mark.parametrize("least", [0.6, 0.8, 1.0])
def test_short_word_sets_meet_at_the_words_they_share(spark, least):
    rng = np.random.default_rng(5)
    longest = longest_short_set(least)
    sets = [set(rng.choice(16, rng.integers(1, min(longest, 14) + 1), replace=False).tolist()) for _ in range(150)]
    rows = [(i, [w * 7_777_777_777_777 + 3**w for w in words]) for i, words in enumerate(sets)]
    links = [tuple(r) for r in similar_short_sets(spark.createDataFrame(rows, "node long, words array<long>"), least).collect()]
    near = lambda a, b: len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= least
    assert all(near(a, b) for a, b in links)
    group = list(range(150))
    for a, b in links:
        group = [group[a] if g == group[b] else g for g in group]
    pairs = [(a, b) for a in range(150) for b in range(a) if near(a, b)]
    assert pairs and all(group[a] == group[b] for a, b in pairs)
