"""Influence against a solved system of equations, level shifts against every possible cut."""

from __future__ import annotations

import math
import random
from itertools import combinations

import numpy as np
import pytest

from keepsake.plans.influence import influence, object_influence
from keepsake.plans.levels import cuts, warehouse_credit_levels


def solved(flows):
    ids = sorted({i for f in flows for i in f[:2]})
    n, at = len(ids), {v: i for i, v in enumerate(ids)}
    into = np.zeros(n)
    for _, t, w in flows:
        into[at[t]] += w
    handed = np.zeros((n, n))
    for s, t, w in flows:
        handed[at[s], at[t]] += w / into[at[t]]
    handed += (into == 0)[None, :] / n
    found = np.linalg.solve(np.eye(n) - 0.85 * handed, np.full(n, 0.15 / n))
    return dict(zip(ids, found))


@pytest.mark.parametrize("cyclic", [False, True])
def test_influence_solves_its_equations(spark, cyclic):
    draw = random.Random(5)
    pairs = {tuple(draw.sample(range(40), 2)) for _ in range(90)}
    flows = [(a, b, draw.randrange(1, 9)) for a, b in pairs if cyclic or a < b]
    found = {r.object_id: r.influence for r in influence(spark, spark.createDataFrame(flows, "source_id long, target_id long, weight long")).collect()}
    want = solved(flows)
    assert found.keys() == want.keys()
    assert all(abs(found[i] / want[i] - 1) < 1e-3 for i in want)
    assert abs(sum(found.values()) - 1) < 1e-9


def test_influence_of_the_given_objects(spark, sf_small):
    rows = object_influence(spark, sf_small).collect()
    assert abs(sum(r.influence for r in rows) - 1) < 1e-9
    assert sum(r.feeds for r in rows) == sum(r.fed_by for r in rows) > 0
    assert len({r.object_id for r in rows}) == len(rows)


def every_cut(values):
    n = len(values)
    noise = sum((a - b) ** 2 for a, b in zip(values, values[1:])) / (n - 1) / 2
    best = []
    for k in range(n):
        for some in combinations(range(1, n), k):
            edges = [0, *some, n]
            parts = [values[a:b] for a, b in zip(edges, edges[1:])]
            cost = sum(sum((v - sum(p) / len(p)) ** 2 for v in p) for p in parts) + 3 * noise * math.log(n) * k
            best.append((round(cost / noise, 9), k, some))
    return list(min(best)[2])


def test_cuts_cost_least():
    draw = random.Random(2)
    hits = 0
    for _ in range(60):
        levels = [draw.choice([0, 0, 5, 40]) for _ in range(draw.randrange(2, 12))]
        values = [v + draw.choice([0, 0, 1]) for v in levels] + [100]
        found = cuts(np.array(values, float))
        assert found == every_cut(values)
        assert cuts(np.array(values) * 1e-4) == found
        hits += bool(found)
    assert hits > 5
    assert cuts(np.array([3.0])) == cuts(np.array([2.0, 2.0, 2.0])) == []


def test_levels_cover_every_date_of_a_warehouse(spark, sf_small):
    rows = sorted(warehouse_credit_levels(spark, sf_small).collect(), key=lambda r: (r.warehouse_id, r.level_from))
    assert rows
    for a, b in zip([None, *rows], rows):
        if a is None or a.warehouse_id != b.warehouse_id:
            assert b.change is None
        else:
            assert (b.level_from - a.level_to).days == 1
            assert abs(b.change - (b.mean_credits - a.mean_credits)) < 1e-9
