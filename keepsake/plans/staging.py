"""Staging loads and mart promotion: the two steps every feed runs.

``load`` takes one source snapshot, keeps the rows the staging table lacks
under the feed's rule, stamps them and appends them as one batch.
``promote`` copies staging batches the mart lacks into the mart, unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keepsake.functions.timecols import FLOOR_MICROS, to_micros
from keepsake.operators.incremental import after_mark, lookback, stamp, unseen
from keepsake.sources.archive import STAMP_COLUMN, Archive
from keepsake.sources.feeds import CURSOR, NULL_SAFE_KEY, STRICT_KEY, Feed
from keepsake.sources.scan import project


@dataclass(frozen=True)
class LoadResult:
    table: str
    stamp: int
    rows: int


def now_stamp() -> int:
    """The load time, read once per batch."""
    return to_micros(datetime.now(timezone.utc))


def rows_to_stage(source: DataFrame, feed: Feed, archive: Archive, table: str | None = None,
                  null_safe: bool | None = None) -> DataFrame:
    """Projected source rows the staging table still lacks (unstamped).

    With no staging table every row passes, NULL cursors and repeats included.
    An existing table, even an empty one, applies the rule: the cursor mark
    falls back to 1900-01-01, which drops NULL cursors.
    """
    table = table or feed.staging_table
    src = project(source, feed.columns)
    if not archive.exists(table):
        return src
    if feed.rule == CURSOR:
        mark = archive.column_mark(table, feed.cursor)
        return after_mark(src, feed.cursor, FLOOR_MICROS if mark is None else mark)
    target = archive.read(table)
    if feed.rule in (STRICT_KEY, NULL_SAFE_KEY):
        ns = feed.rule == NULL_SAFE_KEY if null_safe is None else null_safe
        return unseen(src, target, feed.keys, null_safe=ns)
    raise ValueError(f"unknown rule {feed.rule}")


def load(source: DataFrame, feed: Feed, archive: Archive, run_ts: int | None = None,
         table: str | None = None, null_safe: bool | None = None) -> LoadResult:
    """Stage one source snapshot: rule, stamp, append as one batch.

    The stamp must be later than the staging table's latest one; a retry of
    a failed attempt may reuse its stamp since the attempt never committed.
    """
    table = table or feed.staging_table
    run_ts = now_stamp() if run_ts is None else run_ts
    delta = rows_to_stage(source, feed, archive, table, null_safe)
    n = archive.append(table, stamp(delta, run_ts), run_ts, ascending=feed.rule == CURSOR)
    return LoadResult(table, run_ts, n)


def lookback_load(source: DataFrame, feed: Feed, archive: Archive, window_micros: int,
                  run_ts: int | None = None, identity: tuple[str, ...] | None = None,
                  table: str | None = None, null_safe: bool = False) -> LoadResult:
    """Stage with a lookback: re-read ``window`` before the mark, keep unseen identities.

    Recovers rows the strict cursor rule loses (ties and late arrivals within
    the window). Both sides are cut to the window before the anti join, so
    only the archive's tail is read. The batch may hold values below the mark,
    so it notes the mark for later loads. Using every column as the identity
    (with ``null_safe``) also captures revised rows, which ``latest`` can then
    reduce to the newest version.
    """
    table = table or feed.staging_table
    run_ts = now_stamp() if run_ts is None else run_ts
    src = project(source, feed.columns)
    keys = list(identity or feed.identity or feed.columns)
    if archive.exists(table):
        mark = archive.column_mark(table, feed.cursor)
        since = FLOOR_MICROS if mark is None else mark
        delta = lookback(src, archive.read(table), feed.cursor, since, window_micros, keys, null_safe)
    else:
        mark, delta = None, src
    n = archive.append(table, stamp(delta, run_ts), run_ts, mark=mark)
    return LoadResult(table, run_ts, n)


def rows_to_promote(archive: Archive, staging: str, mart: str) -> tuple[DataFrame, int | None]:
    """Staging rows stamped after the mart's mark, and the batch stamp to use.

    Only staging batches stamped after the mark are opened. Returns a stamp of
    None when there is nothing new to promote.
    """
    staged = archive.batches(staging)
    if not archive.exists(mart):
        top = staged[-1].stamp if staged else 0
        return archive.read(staging), top
    mark = archive.stamp_mark(mart)
    mark = FLOOR_MICROS if mark is None else mark
    fresh = [b for b in staged if b.stamp > mark]
    mart_top = archive.latest_stamp(mart)
    if not fresh or fresh[-1].stamp <= mart_top:
        return archive.read(staging, after=mark).where(F.lit(False)), None
    rows = archive.read(staging, after=mark).where(F.col(STAMP_COLUMN) > F.timestamp_micros(F.lit(mark)))
    return rows, fresh[-1].stamp


def promote(archive: Archive, staging: str, mart: str) -> LoadResult:
    """Append the staging batches the mart lacks, with their original stamps."""
    rows, top = rows_to_promote(archive, staging, mart)
    if top is None:
        return LoadResult(mart, archive.latest_stamp(mart) or 0, 0)
    n = archive.append(mart, rows, top, check_stamp=archive.exists(mart))
    return LoadResult(mart, top, n)


def promote_feed(archive: Archive, feed: Feed) -> LoadResult:
    return promote(archive, feed.staging_table, feed.mart_table)
