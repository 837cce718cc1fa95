"""The load rules across runs, on small hand-built rows written for real."""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from keepsake.functions.timecols import to_micros
from keepsake.operators.schema import SchemaChangeError
from keepsake.plans.archive_jobs import null_counts
from keepsake.plans.staging import load, promote, rows_to_stage
from keepsake.sources.archive import Archive, StampNotIncreasingError
from keepsake.sources.feeds import CURSOR, NULL_SAFE_KEY, STRICT_KEY, Feed
from keepsake.sources.scan import MissingColumnsError

CURSOR_FEED = Feed("events", "id STRING, ts TIMESTAMP, credits DECIMAL(38,9)", CURSOR, cursor="ts")
STRICT_FEED = Feed("edges", "k STRING, v BIGINT", STRICT_KEY)
NULL_SAFE_FEED = Feed("tags", "k STRING, v BIGINT", NULL_SAFE_KEY)
SCHEMA = "id string, ts timestamp, credits decimal(38,9)"


def at(hour, day=10):
    return datetime(2026, 12, day, hour, tzinfo=timezone.utc)


def stamp(hour, day=20):
    return to_micros(datetime(2026, 12, day, hour, tzinfo=timezone.utc))


def ids(df):
    return sorted(r[0] for r in df.collect())


def cursor_rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_first_run_loads_everything_including_null_cursors(spark, workdir):
    arch = Archive(spark, workdir)
    res = load(cursor_rows(spark, [("a", at(10), None), ("b", None, None)]), CURSOR_FEED, arch, stamp(1))
    assert res.rows == 2
    assert ids(arch.read("stg_events")) == ["a", "b"]


def test_existing_empty_target_applies_the_floor(spark, workdir):
    arch = Archive(spark, workdir)
    arch.append("stg_events", cursor_rows(spark, []).withColumn("archived_at", F.current_timestamp()), stamp(1))
    floor = datetime(1900, 1, 1, tzinfo=timezone.utc)
    src = cursor_rows(spark, [("a", at(10), None), ("b", None, None), ("c", floor, None)])
    assert ids(rows_to_stage(src, CURSOR_FEED, arch)) == ["a"]


def test_null_cursor_never_passes_after_the_first_run(spark, workdir):
    arch = Archive(spark, workdir)
    load(cursor_rows(spark, [("b", None, None)]), CURSOR_FEED, arch, stamp(1))
    src = cursor_rows(spark, [("a", at(10), None), ("b", None, None)])
    assert ids(rows_to_stage(src, CURSOR_FEED, arch)) == ["a"]


def test_strict_cursor_loses_ties_and_late_rows(spark, workdir):
    arch = Archive(spark, workdir)
    load(cursor_rows(spark, [("a", at(10), None)]), CURSOR_FEED, arch, stamp(1))
    src = cursor_rows(spark, [("a", at(10), None), ("b", at(10), None), ("c", at(9), None), ("d", at(11), None), ("e", None, None)])
    assert ids(rows_to_stage(src, CURSOR_FEED, arch)) == ["d"]


def test_mark_is_table_wide(spark, workdir):
    arch = Archive(spark, workdir)
    one, two = Decimal("1.5"), Decimal("2.5")
    load(cursor_rows(spark, [("wh1", at(10), one)]), CURSOR_FEED, arch, stamp(1))
    src = cursor_rows(spark, [("wh1", at(10), two), ("wh2", at(10), one), ("wh2b", at(11), one)])
    assert ids(rows_to_stage(src, CURSOR_FEED, arch)) == ["wh2b"]


def test_future_dated_row_blocks_the_feed(spark, workdir):
    arch = Archive(spark, workdir)
    load(cursor_rows(spark, [("a", datetime(2099, 1, 1, tzinfo=timezone.utc), None)]), CURSOR_FEED, arch, stamp(1))
    assert ids(rows_to_stage(cursor_rows(spark, [("b", at(11), None)]), CURSOR_FEED, arch)) == []


def test_duplicates_within_a_batch_are_all_kept(spark, workdir):
    arch = Archive(spark, workdir)
    load(cursor_rows(spark, [("a", at(10), None)]), CURSOR_FEED, arch, stamp(1))
    res = load(cursor_rows(spark, [("d", at(11), None), ("d", at(11), None)]), CURSOR_FEED, arch, stamp(2))
    assert res.rows == 2


def key_rows(spark, rows):
    return spark.createDataFrame(rows, "k string, v bigint")


@pytest.mark.parametrize(
    "feed,expected",
    [(STRICT_FEED, [("b", None), ("c", 2)]), (NULL_SAFE_FEED, [("c", 2)])],
)
def test_key_rules_and_nulls(spark, workdir, feed, expected):
    arch = Archive(spark, workdir)
    load(key_rows(spark, [("a", 1), ("b", None)]), feed, arch, stamp(1))
    got = rows_to_stage(key_rows(spark, [("a", 1), ("b", None), ("c", 2)]), feed, arch)
    assert sorted(tuple(r) for r in got.collect()) == expected


@pytest.mark.parametrize("feed", [STRICT_FEED, NULL_SAFE_FEED])
def test_one_archived_match_suppresses_every_copy(spark, workdir, feed):
    arch = Archive(spark, workdir)
    load(key_rows(spark, [("a", 1)]), feed, arch, stamp(1))
    got = rows_to_stage(key_rows(spark, [("a", 1), ("a", 1), ("c", 2), ("c", 2)]), feed, arch)
    assert sorted(tuple(r) for r in got.collect()) == [("c", 2), ("c", 2)]


@pytest.mark.parametrize("feed", [STRICT_FEED, NULL_SAFE_FEED])
def test_changed_value_adds_a_row_and_old_rows_stay(spark, workdir, feed):
    arch = Archive(spark, workdir)
    load(key_rows(spark, [("a", 1), ("b", 1)]), feed, arch, stamp(1))
    load(key_rows(spark, [("a", 2)]), feed, arch, stamp(2))
    assert sorted(tuple(r)[:2] for r in arch.read("stg_" + feed.name).collect()) == [("a", 1), ("a", 2), ("b", 1)]
    assert rows_to_stage(key_rows(spark, [("a", 1)]), feed, arch).count() == 0


def test_promotion_copies_later_batches_with_their_stamps(spark, workdir):
    arch = Archive(spark, workdir)
    for h in (9, 10, 11, 12):
        load(cursor_rows(spark, [(f"r{h}", at(h), None)]), CURSOR_FEED, arch, stamp(h))
    early = arch.read("stg_events").where(F.col("archived_at") <= F.timestamp_micros(F.lit(stamp(10))))
    arch.append("events_archive", early, stamp(10), check_stamp=False)
    res = promote(arch, "stg_events", "events_archive")
    got = arch.read_batch("events_archive", res.stamp)
    assert sorted((r.id, to_micros(r.archived_at)) for r in got.collect()) == [("r11", stamp(11)), ("r12", stamp(12))]
    assert promote(arch, "stg_events", "events_archive").rows == 0


def test_promotion_into_a_missing_mart_takes_everything(spark, workdir):
    arch = Archive(spark, workdir)
    load(cursor_rows(spark, [("a", at(1), None), ("b", None, None)]), CURSOR_FEED, arch, stamp(1))
    assert promote(arch, "stg_events", "events_archive").rows == 2


def test_schema_grows_by_addition(spark, workdir):
    arch = Archive(spark, workdir)
    arch.append("t", spark.createDataFrame([("1", "x")], "id string, x string"), stamp(1))
    arch.append("t", spark.createDataFrame([("2", "y")], "id string, y string"), stamp(2))
    got = {r.id: (r.x, r.y) for r in arch.read("t").collect()}
    assert arch.read("t").columns == ["id", "x", "y"]
    assert got == {"1": ("x", None), "2": (None, "y")}


def test_column_names_match_case_insensitively_and_types_may_not_change(spark, workdir):
    arch = Archive(spark, workdir)
    arch.append("t", spark.createDataFrame([("1", "x")], "id string, x string"), stamp(1))
    arch.append("t", spark.createDataFrame([("2", "y")], "ID string, X string"), stamp(2))
    assert arch.read("t").columns == ["id", "x"]
    with pytest.raises(SchemaChangeError):
        arch.append("t", spark.createDataFrame([(3, "z")], "id bigint, x string"), stamp(3))


def test_projection_ignores_extra_and_fails_on_missing_columns(spark, workdir):
    arch = Archive(spark, workdir)
    extra = spark.createDataFrame([("a", at(1), None, "junk")], SCHEMA + ", extra string")
    load(extra, CURSOR_FEED, arch, stamp(1))
    assert arch.read("stg_events").columns == ["id", "ts", "credits", "archived_at"]
    with pytest.raises(MissingColumnsError):
        load(spark.createDataFrame([("a",)], "id string"), CURSOR_FEED, arch, stamp(2))


def test_stamps_must_increase(spark, workdir):
    arch = Archive(spark, workdir)
    load(cursor_rows(spark, [("a", at(1), None)]), CURSOR_FEED, arch, stamp(5))
    with pytest.raises(StampNotIncreasingError):
        load(cursor_rows(spark, [("b", at(2), None)]), CURSOR_FEED, arch, stamp(5))


def test_not_null_counts_leave_rows_in_place(spark):
    # made-up rows for the test: two NULL ids, one empty string, which is not NULL
    df = spark.createDataFrame([("q1",), (None,), (None,), ("",)], "query_id string")
    row = null_counts(df, "t", ["query_id"]).collect()[0]
    assert (row.null_rows, row.passed) == (2, False)
    assert df.count() == 4
    empty = null_counts(df.where(F.lit(False)), "t", ["query_id"]).collect()[0]
    assert (empty.null_rows, empty.passed) == (0, True)


def test_all_column_lookback_captures_revisions_once(spark, workdir):
    from keepsake.functions.timecols import MICROS_PER_HOUR
    from keepsake.plans.staging import lookback_load

    meter = Feed("meter", "hour TIMESTAMP, wh BIGINT, credits DECIMAL(38,9), note STRING", CURSOR, cursor="hour")
    schema = "hour timestamp, wh bigint, credits decimal(38,9), note string"
    arch = Archive(spark, workdir)
    load(spark.createDataFrame([(at(10), 1, Decimal("1.0"), None)], schema), meter, arch, stamp(1))
    # a revised figure for the stored hour, another warehouse's row for it, and a repeat of the stored row
    later = spark.createDataFrame(
        [(at(10), 1, Decimal("1.5"), None), (at(10), 2, Decimal("3.0"), None), (at(10), 1, Decimal("1.0"), None)], schema
    )
    cols = meter.columns
    res = lookback_load(later, meter, arch, 24 * MICROS_PER_HOUR, stamp(2), identity=cols, null_safe=True)
    assert res.rows == 2
    again = lookback_load(later, meter, arch, 24 * MICROS_PER_HOUR, stamp(3), identity=cols, null_safe=True)
    assert again.rows == 0
