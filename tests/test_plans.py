"""Physical plans: pushed-down marks, equi-join anti joins, no Python in the plan."""

from __future__ import annotations

import pytest

from keepsake.plans import archive_jobs as A
from keepsake.plans import governance as G


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cursor_mark_reaches_the_parquet_scan(spark, sf_small):
    text = plan(A.login_cursor_delta(spark, sf_small))
    assert "PushedFilters: [IsNotNull(event_timestamp), GreaterThan(event_timestamp," in text


@pytest.mark.parametrize("job", [A.tag_anti_join_strict, A.tag_anti_join_null_safe])
def test_anti_joins_are_equi_joins(spark, sf_small, job):
    text = plan(job(spark, sf_small))
    assert "LeftAnti" in text
    assert "NestedLoopJoin" not in text


@pytest.mark.parametrize(
    "job",
    [A.not_null_report, G.object_access_counts,
     G.current_grants
     ],
)
def test_no_python_evaluation_in_plans(spark, sf_small, job):
    text = plan(job(spark, sf_small))
    assert "EvalPython" not in text and "FlatMapGroupsInPandas" not in text
