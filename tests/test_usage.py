"""Usage rollups, peak concurrency and audit samples against plain Python, on rows made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from keepsake.plans.usage import audit_sample, count_batch, count_new_batches, peak_concurrency, usage_figures
from keepsake.sources.archive import Archive

START = datetime(2026, 10, 30, tzinfo=timezone.utc)
COLUMNS = "query_id string, user_name string, warehouse_name string, execution_status string, total_elapsed_time bigint, start_time timestamp"


def statements(seed, n, users):
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        at = None if i % 50 == 0 else START + timedelta(minutes=draw.randrange(4 * 1440))
        status = draw.choice(["SUCCESS", "SUCCESS", "FAIL"])
        rows.append((f"q{i}", f"U{draw.randrange(users)}", draw.choice(["WH", "BI", None]), status, int(draw.expovariate(0.001)), at))
    return rows


def rank_error(values, found, percent):
    """Distance in places between a value and the wanted rank."""
    values, want = sorted(values), (len(values) - 1) * percent / 100
    places = [i for i, v in enumerate(values) if v == found]
    assert places, found
    return 0 if places[0] <= want <= places[-1] else min(abs(p - want) for p in places)


def test_many_small_updates_equal_one_count(spark, workdir):
    rows = statements(1, 6000, users=90)
    table = spark.createDataFrame(rows, COLUMNS)
    archive, whole, cut = (Archive(spark, f"{workdir}/{name}") for name in ("archive", "whole", "cut"))
    for part in range(5):
        archive.append("statements", table.where(F.pmod(F.xxhash64("query_id"), F.lit(5)) == part), part + 1)
        if part % 2:
            assert count_new_batches(cut, archive, "statements") == 2
    assert count_new_batches(cut, archive, "statements") == 1
    assert count_new_batches(cut, archive, "statements") == 0
    assert count_batch(whole, table, 1) and not count_batch(whole, table, 1)

    want = defaultdict(list)
    for r in rows:
        if r[5] is not None:
            for key in (("day", r[5].date()), ("month", r[5].date().replace(day=1))):
                want[(*key, r[2])].append(r)
    for rollups in (whole, cut):
        found = usage_figures(rollups).collect()
        assert {(r.period, r.period_start, r.warehouse_name) for r in found} == set(want)
        assert len(found) == len(want)
        for r in found:
            some = want[r.period, r.period_start, r.warehouse_name]
            times = [s[4] for s in some]
            assert (r.statements, r.elapsed_ms) == (len(some), sum(times))
            assert r.failed == sum(s[3] != "SUCCESS" for s in some)
            assert r.users == len({s[1] for s in some})
            assert rank_error(times, r.p50_ms, 50) <= max(1, len(some) / 100)
            assert rank_error(times, r.p95_ms, 95) <= max(1, len(some) / 100)


def test_peaks_of_statements_that_touch_midnight_and_one_another(spark):
    at = lambda *a: datetime(2026, 12, *a, tzinfo=timezone.utc)
    rows = [
        (1, at(1, 23, 0), at(3, 1, 0)),  # two midnights
        (1, at(1, 23, 30), at(2, 0, 0)),  # ends at midnight
        (1, at(3, 1, 0), at(3, 2, 0)),  # starts as the first one ends
        (1, at(3, 5, 0), at(3, 5, 0)),  # takes no time
        (2, at(1, 0, 0, 0, 5), at(1, 0, 0, 0, 9)),
        (None, at(1, 0, 0), at(1, 1, 0)),
        (2, None, at(1, 1, 0)),
        (2, at(4, 1, 0), at(4, 3, 0)),
        (2, at(4, 2, 0), at(4, 4, 0)),
        (2, at(4, 6, 0), at(4, 6, 1)),
    ]
    table = spark.createDataFrame(rows, "warehouse_id bigint, start_time timestamp, end_time timestamp")
    found = peak_concurrency(table).withColumn("peak_at", F.unix_micros("peak_at")).collect()
    micros = lambda t: int(t.timestamp()) * 10**6 + t.microsecond
    assert {(r.warehouse_id, r.usage_date.day): tuple(r[2:]) for r in found} == {
        (1, 1): (2, 2, micros(at(1, 23, 30)), 3600.0),
        (1, 2): (1, 1, micros(at(2, 0, 0)), 86400.0),
        (1, 3): (2, 1, micros(at(3, 0, 0)), 7200.0),
        (2, 1): (1, 1, micros(at(1, 0, 0, 0, 5)), 4e-6),
        (2, 4): (3, 2, micros(at(4, 2, 0)), 3 * 3600 + 60.0),
    }


def test_audit_samples_are_repeatable_and_follow_the_weights(spark, workdir):
    rows = statements(3, 8000, users=400)
    table = spark.createDataFrame(rows, COLUMNS)
    table.write.parquet(f"{workdir}/one/query_history.parquet")
    table.repartition(7).where("user_name < 'U3'").write.parquet(f"{workdir}/two/query_history.parquet")
    groups = defaultdict(dict)
    for r in rows:
        if r[5] is not None:
            groups[r[1], r[5].date()][r[0]] = r[4] + 1
    found = audit_sample(spark, f"{workdir}/one").collect()
    drawn = Counter((r.user_name, r.audit_date) for r in found)
    assert drawn == {g: min(5, len(some)) for g, some in groups.items()}
    for r in found:
        some = groups[r.user_name, r.audit_date]
        assert (some[r.query_id], len(some)) == (r.weight, r.candidates)
    again = audit_sample(spark, f"{workdir}/two").collect()
    assert sorted(again) == sorted(r for r in found if r.user_name < "U3")
    # how often the heaviest statement comes first
    first = {(r.user_name, r.audit_date): r.query_id for r in found if r.draw == 1}
    hits = sum(first[g] == min(some, key=lambda q: (-some[q], q)) for g, some in groups.items())
    chances = [max(some.values()) / sum(some.values()) for some in groups.values()]
    assert abs(hits - sum(chances)) <= 4 * sum(p * (1 - p) for p in chances) ** 0.5
