"""Common object sets against every possible set, in one piece and in divided groups."""

from __future__ import annotations

import json
import random
from itertools import combinations

import pytest

from keepsake.plans.object_sets import common_sets, objects_used_together


def every_closed_set(baskets, least):
    """All sets of two or more ids in at least ``least`` baskets that no further id could join for free."""
    ids = sorted({i for b in baskets for i in b})
    count = lambda some: sum(some <= b for b in baskets)
    found = {}
    for size in range(2, len(ids) + 1):
        for some in map(frozenset, combinations(ids, size)):
            n = count(some)
            if n >= least and all(count(some | {i}) < n for i in ids if i not in some):
                found[tuple(sorted(some))] = n
    return found


def drawn_baskets(seed):
    draw = random.Random(seed)
    whole = [frozenset(draw.sample(range(1, 10), draw.randrange(1, 8))) for _ in range(25)]
    # objects 8 and 9 always come together, and some baskets repeat
    return [b | {8, 9} if b & {8, 9} else b for b in whole + whole[:9]]


@pytest.mark.parametrize("most_baskets", [1000, 6])
def test_sets_equal_all_closed_ones(spark, most_baskets):
    roles = {"ANALYST": drawn_baskets(1), None: drawn_baskets(2)}
    rows = []
    for role, baskets in roles.items():
        for b in set(baskets):
            rows.append((role, [(i, sum(i in o for o in baskets)) for i in sorted(b)], baskets.count(b)))
    df = spark.createDataFrame(rows, "role_name string, items array<struct<id:bigint,used:bigint>>, n bigint")
    found = common_sets(spark, df, 3, most_baskets).collect()
    for role, baskets in roles.items():
        mine = [r for r in found if r.role_name == role]
        assert {tuple(r.object_ids): r.sessions for r in mine} == every_closed_set(baskets, 3)
        assert len({tuple(r.object_ids) for r in mine}) == len(mine)
        assert all(r.used == max(sum(i in b for b in baskets) for i in r.object_ids) for r in mine)


def written(spark, workdir, sessions):
    """Made-up statements, one per session and object, and what they read."""
    statements, reads = [], []
    for session, role, ids in sessions:
        for i in ids:
            name = f"q{len(statements)}"
            statements.append((name, role, session))
            reads.append((name, json.dumps([{"objectId": i}, {"objectName": "no id"}]) if i else "{broken"))
    spark.createDataFrame(statements, "query_id string, role_name string, session_id long").write.parquet(f"{workdir}/query_history.parquet")
    spark.createDataFrame(reads, "query_id string, direct_objects_accessed string").write.parquet(f"{workdir}/access_history.parquet")


def test_shares_count_sessions_that_read_something(spark, workdir):
    sessions = [(n, "A", [1, 2, 2]) for n in range(5)] + [(n, "A", [1]) for n in range(5, 8)]
    sessions += [(8, "A", [7]), (9, "A", [None]), (10, "B", [1, 2])]
    written(spark, workdir, sessions)
    row, = objects_used_together(spark, workdir).collect()
    assert tuple(row) == ("A", [1, 2], 5, 5 / 9, 5 / 8)


def test_no_statement_gives_no_set(spark, workdir):
    written(spark, workdir, [])
    assert objects_used_together(spark, workdir).count() == 0
