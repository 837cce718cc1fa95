"""The incremental rules that decide which source rows an archive still lacks.

* cursor: rows whose cursor is strictly later than the archive's mark;
* strict key: rows with no stored row equal on every key under ``=``
  (a NULL never matches, so rows holding one load again on every run);
* null-safe key: the same, with two NULLs counting as equal;
* promotion: staging rows stamped after the mart's latest stamp.

All are pure ``DataFrame -> DataFrame`` functions; only the archive writes.
Marks are collected as epoch microseconds and applied as literals, so the
predicate reaches the Parquet scan as a pushed filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keepsake.functions.timecols import FLOOR_MICROS, ts_lit


def high_water_mark(df: DataFrame, column: str) -> int | None:
    """Latest non-NULL value of ``column`` in epoch micros, None if there is none."""
    row = df.agg(F.unix_micros(F.max(column)).alias("m")).first()
    return None if row is None or row["m"] is None else int(row["m"])


def mark_or_floor(df: DataFrame, column: str) -> int:
    """The mark with the 1900-01-01 floor for an empty or all-NULL table."""
    m = high_water_mark(df, column)
    return FLOOR_MICROS if m is None else m


def after_mark(df: DataFrame, column: str, mark: int) -> DataFrame:
    """Rows strictly after ``mark``; a NULL cursor never passes."""
    return df.where(F.col(column) > ts_lit(mark))


def _key_condition(left: DataFrame, right: DataFrame, pairs, null_safe: bool) -> Column:
    conds = [
        left[lk].eqNullSafe(right[rk]) if null_safe else (left[lk] == right[rk]) for lk, rk in pairs
    ]
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    return cond


def unseen(src: DataFrame, target: DataFrame, keys, null_safe: bool) -> DataFrame:
    """Source rows with no target row equal on every key column.

    Written as a left anti equi-join, so Spark plans a hash or sort-merge
    join (``<=>`` keys included) rather than a nested loop. The target is
    the build side and grows with the archive, so no broadcast is forced;
    adaptive execution may still pick one when the target is small. The
    target's keys are de-duplicated first: repeats collapse on the map side,
    so a key stored many times cannot swamp one join task (the build side of
    an anti join cannot be split for skew).
    """
    keys = list(keys)
    renamed = [f"__key{i}" for i in range(len(keys))]
    right = target.select(*[target[k].alias(r) for k, r in zip(keys, renamed)]).distinct()
    cond = _key_condition(src, right, list(zip(keys, renamed)), null_safe)
    return src.join(right, cond, "left_anti")


def stamp(df: DataFrame, stamp_micros: int, column: str = "archived_at") -> DataFrame:
    """Add the load stamp as the last column; one literal for the whole batch."""
    return df.withColumn(column, ts_lit(stamp_micros))


def lookback(
    src: DataFrame,
    target: DataFrame,
    cursor: str,
    mark: int,
    window_micros: int,
    identity,
    null_safe: bool = False,
) -> DataFrame:
    """Re-read ``[mark - window, ...)`` and keep rows whose identity is not stored.

    Both sides are cut to the same cursor range before the anti join, so the
    join's build side is only the archive's tail, not its whole history.
    With ``null_safe`` NULLs in the identity match each other (use it when the
    identity is every column); otherwise a NULL identity never matches and the
    row is kept. NULL cursors are excluded.
    """
    lower = ts_lit(mark - window_micros)
    s = src.where(F.col(cursor) >= lower)
    t = target.where(F.col(cursor) >= lower)
    return unseen(s, t, identity, null_safe=null_safe)


def latest(df: DataFrame, identity, order: list[Column]) -> DataFrame:
    """The first row per identity under ``order``.

    ``row_number() == 1`` lets Spark insert a partial per-partition group
    limit before the shuffle, so a hot identity sends one row per map task
    rather than all of its rows to a single reducer.
    """
    w = Window.partitionBy(*identity).orderBy(*order)
    return df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1).drop("__rank")
