"""Hard negatives against a plain search with Python integers, on vectors made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from keepsake.llm import hard_negatives as module
from keepsake.llm.hard_negatives import hard_negatives, highest_first, packed_products

COLUMNS = "vec_id long, embedding array<double>, label int, row long, levels string"


def plain(rows, anchor, positives, negatives, percent, scale):
    """``rows`` are (id, vector, label)."""
    good = [
        (i, [math.floor(scale * x) for x in v], label)
        for i, v, label in rows
        if label is not None and v and all(x is not None and math.isfinite(x) for x in v)
    ]
    found = []
    last = lambda i: (i is None, i or 0)
    for k, (a, u, mine) in enumerate(good):
        if a is None or not anchor(a):
            continue
        scored = [(sum(x * y for x, y in zip(u, v)), i, label) for j, (i, v, label) in enumerate(good) if j != k and len(v) == len(u)]
        scored.sort(key=lambda s: (-s[0], last(s[1])))
        for p, i, _ in [s for s in scored if s[2] == mine][:positives]:
            inside = [s for s in scored if s[2] != mine and percent[0] * p <= 100 * s[0] <= percent[1] * p]
            found += [(a, i, rank, n, p, s) for rank, (s, n, _) in enumerate(inside[:negatives], start=1)]
    return sorted(found, key=str)


@pytest.mark.parametrize("tile, size, scale", [(8192, 1.0, 256), (40, 1.0, 8), (60, 300.0, 256 * 1024)])
def test_negatives_equal_a_plain_search(spark, monkeypatch, tile, size, scale):
    monkeypatch.setattr(module, "TILE", tile)
    monkeypatch.setattr(module, "BLOCK", 7)
    draw = random.Random(tile)
    centres = [[draw.gauss(0.2, 0.5) for _ in range(6)] for _ in range(4)]
    rows = []
    for i in range(150):
        c = draw.randrange(4)
        rows.append((i, [size * (x + draw.gauss(0, 0.3)) for x in centres[c]], draw.choice([c, c, (c + 1) % 4])))
    rows += rows[:12]  # repeated rows, ids and scores
    rows += [(None, rows[3][1], 1), (200, None, 1), (210, [1.0, None], 1), (220, [math.nan] * 6, 1), (230, rows[5][1], None)]
    rows += [(240, [], 1), (250, [0.0] * 6, 2), (260, [1.0, 2.0], 1), (270, [1.0, 2.0], 2), (280, [2.0, 4.5], 1)]
    table = spark.createDataFrame([(*r, 5, "x") for r in rows], COLUMNS)
    args = dict(positives=3, negatives=4, percent=(30, 90), scale=scale)
    got = sorted((tuple(r) for r in hard_negatives(table, F.col("vec_id") % 10 == 0, **args).collect()), key=str)
    assert got == plain(rows, lambda i: i % 10 == 0, **args)
    assert len(got) > 50


def test_an_empty_table_and_one_without_anchors(spark):
    none = spark.createDataFrame([], COLUMNS)
    assert hard_negatives(none, F.lit(True)).collect() == []
    assert hard_negatives(spark.createDataFrame([(1, [1.0], 1, 1, "")], COLUMNS), F.lit(None).cast("boolean")).collect() == []


@pytest.mark.parametrize("low, high, d", [(-256, 257, 64), (0, 2, 3), (-(2**28), 2**28, 9), (5, 6, 1), (-9, -3, 4)])
def test_packed_products_are_exact(low, high, d):
    draw = np.random.default_rng(d)
    a, b = draw.integers(low, high, (7, d)), draw.integers(low, high, (33, d))
    assert packed_products(a, b).tolist() == (a.astype(object) @ b.T.astype(object)).tolist()


@pytest.mark.parametrize("size", [5, 2**61])
def test_ties_keep_their_order(size):
    scores = np.random.default_rng(1).integers(-size, size, (20, 50)) // (size // 3) * (size // 3)
    want = [sorted(range(50), key=lambda i: (-line[i], i)) for line in scores.tolist()]
    assert highest_first(scores).tolist() == want
