"""Laws across runs, checked on generated rows with real writes."""

from __future__ import annotations

import tempfile
from collections import Counter
from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from keepsake.functions.timecols import MICROS_PER_DAY, to_micros
from keepsake.plans.staging import load, lookback_load, promote, rows_to_stage
from keepsake.sources.archive import Archive
from keepsake.sources.feeds import CURSOR, Feed

FEED = Feed("events", "id BIGINT, ts TIMESTAMP", CURSOR, cursor="ts", identity=("id",))
T0 = datetime(2026, 12, 1, tzinfo=timezone.utc)

rows_strategy = st.lists(
    st.tuples(st.integers(0, 30), st.one_of(st.none(), st.integers(0, 48))), min_size=0, max_size=25
)


def frame(spark, rows):
    data = [(i, None if h is None else T0 + timedelta(hours=h)) for i, h in rows]
    return spark.createDataFrame(data, "id bigint, ts timestamp")


def micros(v):
    return to_micros(v) if isinstance(v, datetime) else v


def bag(df, cols=("id", "ts")):
    return Counter(tuple(micros(r[c]) for c in cols) for r in df.collect())


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(first=rows_strategy, later=rows_strategy)
def test_cursor_runs_follow_the_rule_and_keep_history(spark, first, later):
    arch = Archive(spark, tempfile.mkdtemp(prefix="keepsake-prop-"))
    load(frame(spark, first), FEED, arch, 1_000)
    before = bag(arch.read("stg_events"), ("id", "ts", "archived_at"))
    everything = first + later
    load(frame(spark, everything), FEED, arch, 2_000)
    after = bag(arch.read("stg_events"), ("id", "ts", "archived_at"))
    # archived rows never change
    assert not (before - after)
    # run 2 added exactly the rows strictly after run 1's latest cursor
    marks = [h for _, h in first if h is not None]
    mark = max(marks) if marks else None
    expected = Counter(
        (i, to_micros(T0 + timedelta(hours=h))) for i, h in everything if h is not None and (mark is None or h > mark)
    )
    added = Counter({(i, ts): n for (i, ts, stamp), n in (after - before).items()})
    assert added == expected
    # a re-run on unchanged input adds nothing
    assert rows_to_stage(frame(spark, everything), FEED, arch).count() == 0
    # after promotion the mart equals staging as a bag
    promote(arch, "stg_events", "events_archive")
    assert bag(arch.read("events_archive"), ("id", "ts", "archived_at")) == after


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(first=rows_strategy, later=rows_strategy)
def test_wide_lookback_loses_no_row_with_a_cursor(spark, first, later):
    arch = Archive(spark, tempfile.mkdtemp(prefix="keepsake-prop-"))
    load(frame(spark, first), FEED, arch, 1_000)
    lookback_load(frame(spark, first + later), FEED, arch, 10 * MICROS_PER_DAY, 2_000)
    stored_ids = {r.id for r in arch.read("stg_events").collect()}
    assert {i for i, h in first + later if h is not None} <= stored_ids
