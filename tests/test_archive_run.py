"""A whole archive run over built feeds, including one whose load fails."""

from __future__ import annotations

from datetime import datetime, timezone

from keepsake.functions.timecols import to_micros
from keepsake.plans.archive_run import promotion_parity, run_archive
from keepsake.sources.archive import Archive
from keepsake.sources.feeds import CURSOR, NULL_SAFE_KEY, Feed

EVENTS = Feed("events", "id STRING, ts TIMESTAMP", CURSOR, cursor="ts")
TAGS = Feed("tags", "k STRING, v BIGINT", NULL_SAFE_KEY)
BROKEN = Feed("broken", "id STRING, missing_column STRING", CURSOR, cursor="id")


def at(hour):
    return datetime(2026, 12, 1, hour, tzinfo=timezone.utc)


def test_run_stages_promotes_and_skips_a_failed_feed(spark, workdir):
    arch = Archive(spark, workdir)
    sources = {
        "events": spark.createDataFrame([("a", at(1)), ("b", at(2))], "id string, ts timestamp"),
        "tags": spark.createDataFrame([("x", 1), ("y", None), ("y", None)], "k string, v bigint"),
        "broken": spark.createDataFrame([("z",)], "id string"),
    }
    feeds = [EVENTS, TAGS, BROKEN]
    first = {(r.feed, r.layer): r.rows_appended for r in run_archive(spark, arch, sources, to_micros(at(5)), feeds).collect()}
    assert first == {
        ("events", "staging"): 2, ("events", "mart"): 2,
        ("tags", "staging"): 3, ("tags", "mart"): 3,
        ("broken", "staging"): None, ("broken", "mart"): None,
    }
    assert not arch.exists("broken_archive")
    reasons = {r.layer: r.reason for r in run_archive(spark, arch, sources, to_micros(at(5)), [BROKEN]).collect()}
    assert "missing_column" in reasons["staging"] and "staging failed" in reasons["mart"]
    sources["events"] = spark.createDataFrame([("a", at(1)), ("c", at(3))], "id string, ts timestamp")
    second = {(r.feed, r.layer): r.rows_appended for r in run_archive(spark, arch, sources, to_micros(at(6)), feeds[:2]).collect()}
    assert second == {("events", "staging"): 1, ("events", "mart"): 1, ("tags", "staging"): 0, ("tags", "mart"): 0}
    parity = {r.feed: (r.staging_rows, r.mart_rows, r.missing_in_mart, r.extra_in_mart)
              for r in promotion_parity(spark, arch, feeds[:2]).collect()}
    assert parity == {"events": (3, 3, 0, 0), "tags": (3, 3, 0, 0)}


def test_archive_null_report_covers_staging_rules_and_mart_stamps(spark, workdir):
    from keepsake.plans.archive_run import archive_null_report

    feed = Feed("events", "id STRING, ts TIMESTAMP", CURSOR, cursor="ts", not_null=("id", "ts"))
    arch = Archive(spark, workdir)
    src = spark.createDataFrame([("a", at(1)), (None, at(2)), ("c", None)], "id string, ts timestamp")
    run_archive(spark, arch, {"events": src}, to_micros(at(5)), [feed])
    got = {(r.table_name, r.column_name): (r.null_rows, r.passed) for r in archive_null_report(spark, arch, [feed]).collect()}
    assert got == {
        ("stg_events", "id"): (1, False),
        ("stg_events", "ts"): (1, False),
        ("events_archive", "archived_at"): (0, True),
    }
    assert arch.read("stg_events").count() == 3


def test_a_run_can_be_repeated_and_limited_to_a_layer(spark, workdir):
    arch = Archive(spark, workdir)
    sources = {"events": spark.createDataFrame([("a", at(1))], "id string, ts timestamp")}
    run = lambda **options: [tuple(r)[:3] for r in run_archive(spark, arch, sources, to_micros(at(5)), [EVENTS], **options).collect()]
    assert run(layers=("staging",)) == [("events", "staging", 1)]
    assert run() == [("events", "staging", 0), ("events", "mart", 1)]
    assert run(layers=("mart",)) == [("events", "mart", 0)]


def test_batches_of_one_stamp_are_all_read(spark, workdir):
    arch = Archive(spark, workdir)
    rows = spark.createDataFrame([("a", at(1))], "id string, archived_at timestamp")
    arch.append("t", rows, 5)
    arch.append("t", rows, 5, check_stamp=False)
    assert arch.read("t").count() == 2
