"""Archive jobs over a folder of source views and existing staging archives.

Each job takes the session and the folder holding ``<table>.parquet`` files
(the source views as read at one instant, plus any staging archives earlier
loads left) and returns a DataFrame. Jobs that write use a fresh archive
namespace under the session's shared checkpoint folder and return what they
stored, read back from the archive.

Default instants: the views were read at ``AS_OF`` (2027-01-01 00:00 UTC) and
the nightly load that follows is stamped ``RUN_TS`` (02:00 the same day).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from keepsake.functions.timecols import (
    FLOOR_MICROS,
    MICROS_PER_DAY,
    to_micros,
    ts_lit,
    utc,
    whole_seconds_between,
)
from keepsake.operators.incremental import after_mark, latest, mark_or_floor, stamp, unseen
from keepsake.operators.schema import drift
from keepsake.plans.staging import load, lookback_load, promote
from keepsake.sources.archive import STAMP_COLUMN, Archive, StampNotIncreasingError
from keepsake.sources.feeds import FEEDS, LOGIN_HISTORY, QUERY_HISTORY, SESSIONS, TAG_REFERENCES
from keepsake.sources.scan import read_source, read_table
from keepsake.sources.storage import fresh_dir, path_exists

AS_OF = utc("2027-01-01 00:00:00")
RUN_TS = utc("2027-01-01 02:00:00")


def open_archive(spark: SparkSession, purpose: str) -> Archive:
    """A new archive namespace for one job run."""
    return Archive(spark, fresh_dir(spark, purpose))


def adopt_given(archive: Archive, spark: SparkSession, source_dir: str, table: str) -> None:
    """Bring a staging archive kept as a plain table into the batch layout."""
    archive.adopt(table, read_table(spark, source_dir, table))


# ---- staging loads --------------------------------------------------------


def stage_login_history(spark: SparkSession, source_dir: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """Append login attempts newer than the archive's latest event time.

    Returns the batch as stored in the staging archive.
    """
    archive = open_archive(spark, "stg_login_history")
    adopt_given(archive, spark, source_dir, LOGIN_HISTORY.staging_table)
    res = load(read_table(spark, source_dir, "login_history"), LOGIN_HISTORY, archive, to_micros(run_ts))
    return archive.read_batch(res.table, res.stamp)


def stage_tag_references(spark: SparkSession, source_dir: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """Append tag assignments not yet archived, matching all columns NULL-safely."""
    archive = open_archive(spark, "stg_tag_references")
    adopt_given(archive, spark, source_dir, TAG_REFERENCES.staging_table)
    res = load(read_table(spark, source_dir, "tag_references"), TAG_REFERENCES, archive, to_micros(run_ts))
    return archive.read_batch(res.table, res.stamp)


def append_login_run(spark: SparkSession, source_dir: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """Append one login load to the staging archive and return the whole table.

    Existing rows come back unchanged; the new batch is added beside them.
    Nothing is updated, deleted or deduplicated.
    """
    archive = open_archive(spark, "append_run")
    adopt_given(archive, spark, source_dir, LOGIN_HISTORY.staging_table)
    load(read_table(spark, source_dir, "login_history"), LOGIN_HISTORY, archive, to_micros(run_ts))
    return archive.read(LOGIN_HISTORY.staging_table)


def project_query_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Query history with its 54 declared columns, in order."""
    return read_source(spark, source_dir, QUERY_HISTORY)


def initial_load(spark: SparkSession, source_dir: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """First load of query history: no staging table, so every row is stored."""
    archive = open_archive(spark, "initial_load")
    load(read_table(spark, source_dir, "query_history"), QUERY_HISTORY, archive, to_micros(run_ts))
    return archive.read(QUERY_HISTORY.staging_table)


# ---- building blocks ------------------------------------------------------


def marks_of(df: DataFrame | None, table_name: str, columns: list[str]) -> DataFrame:
    """One row per cursor column: its mark with the floor, in a single pass."""
    if df is None:
        spark = SparkSession.getActiveSession()
        rows = [(table_name, c, None, False) for c in columns]
        return spark.createDataFrame(rows, "table_name string, cursor_column string, mark timestamp, table_exists boolean")
    agg = df.agg(*[F.max(c).alias(c) for c in columns])
    long = agg.unpivot([], columns, "cursor_column", "mark")
    return long.select(
        F.lit(table_name).alias("table_name"),
        "cursor_column",
        F.coalesce(F.col("mark"), ts_lit(FLOOR_MICROS)).alias("mark"),
        F.lit(True).alias("table_exists"),
    )


def high_water_marks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Marks of the staging archives' cursor and stamp columns."""
    found = [
        marks_of(
            read_table(spark, source_dir, table) if path_exists(spark, f"{source_dir}/{table}.parquet") else None,
            table,
            columns,
        )
        for table, columns in (
            ("stg_login_history", ["event_timestamp", "archived_at"]),
            ("stg_tag_references", ["archived_at", "object_deleted"]),
        )
    ]
    return found[0].unionByName(found[1])


def login_cursor_delta(spark: SparkSession, source_dir: str) -> DataFrame:
    """Login rows strictly after the staging archive's latest event time."""
    mark = mark_or_floor(read_table(spark, source_dir, "stg_login_history"), "event_timestamp")
    src = read_table(spark, source_dir, "login_history")
    return after_mark(src, "event_timestamp", mark).select("event_id", "event_timestamp", "user_name", "is_success")


def _tag_anti_join(spark: SparkSession, source_dir: str, null_safe: bool) -> DataFrame:
    src = read_source(spark, source_dir, TAG_REFERENCES)
    target = read_table(spark, source_dir, "stg_tag_references")
    return unseen(src, target, TAG_REFERENCES.columns, null_safe=null_safe)


def tag_anti_join_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tag rows with no archived row equal on all 14 columns under ``=``."""
    return _tag_anti_join(spark, source_dir, null_safe=False)


def tag_anti_join_null_safe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tag rows with no archived row equal on all 14 columns, NULL equal to NULL."""
    return _tag_anti_join(spark, source_dir, null_safe=True)


def stamp_login_batch(spark: SparkSession, source_dir: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """Stamp login rows with one load time, refusing a non-increasing stamp."""
    run = to_micros(run_ts)
    stored = read_table(spark, source_dir, "stg_login_history")
    row = stored.agg(F.unix_micros(F.max(STAMP_COLUMN)).alias("m")).first()
    if row["m"] is not None and run <= int(row["m"]):
        raise StampNotIncreasingError(f"stamp {run_ts} is not later than the archive's latest")
    return stamp(read_source(spark, source_dir, LOGIN_HISTORY), run)


def scan_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions with the declared ordered column list."""
    return read_source(spark, source_dir, SESSIONS)


def lookback_login_delta(
    spark: SparkSession, source_dir: str, run_ts: datetime = RUN_TS, window_days: int = 3
) -> DataFrame:
    """Recover late and tied logins inside a window before the mark, by event_id."""
    archive = open_archive(spark, "lookback_delta")
    adopt_given(archive, spark, source_dir, LOGIN_HISTORY.staging_table)
    src = read_table(spark, source_dir, "login_history")
    res = lookback_load(src, LOGIN_HISTORY, archive, window_days * MICROS_PER_DAY, to_micros(run_ts))
    return archive.read_batch(res.table, res.stamp)


def dedup_login_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest archived row per event_id of the login archive."""
    df = read_table(spark, source_dir, "stg_login_history").where(F.col("event_id").isNotNull())
    rest = [c for c in df.columns if c not in ("event_id", "archived_at", "event_timestamp")]
    order = [F.col("archived_at").desc_nulls_last(), F.col("event_timestamp").desc_nulls_last()]
    order += [F.col(c).asc_nulls_last() for c in rest]
    return latest(df, ["event_id"], order)


def current_tag_assignments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest archived version of each (tag, object, column) assignment."""
    df = read_table(spark, source_dir, "stg_tag_references")
    order = [
        F.col("archived_at").desc_nulls_last(),
        F.col("object_deleted").desc_nulls_first(),
        F.col("tag_value").asc_nulls_last(),
        F.col("tag_name").asc_nulls_last(),
    ]
    best = latest(df, ["tag_id", "object_id", "column_id"], order)
    return best.select("tag_id", "object_id", "column_id", "tag_name", "tag_value", "object_deleted", "archived_at")


def late_logins_lost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source logins at or before the archive's mark that the archive lacks."""
    stored = read_table(spark, source_dir, "stg_login_history")
    mark = mark_or_floor(stored, "event_timestamp")
    src = read_table(spark, source_dir, "login_history").where(
        F.col("event_timestamp").isNotNull() & (F.col("event_timestamp") <= ts_lit(mark))
    )
    lost = unseen(src, stored, ["event_id"], null_safe=False)
    return lost.select(
        "event_id",
        "event_timestamp",
        "user_name",
        whole_seconds_between(F.col("event_timestamp"), ts_lit(mark)).alias("lag_seconds"),
    )


def promote_staging_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Promote two staging archives: one into a missing mart, one into an empty mart.

    Returns the promoted rows with the staging table's name and the row's
    other columns as a JSON object.
    """
    archive = open_archive(spark, "promote_batches")
    out = None
    for staging, mart_state in (("stg_login_history", "missing"), ("stg_tag_references", "empty")):
        adopt_given(archive, spark, source_dir, staging)
        mart = f"{staging[len('stg_'):]}_archive"
        if mart_state == "empty":
            archive.adopt(mart, archive.read(staging).where(F.lit(False)))
        res = promote(archive, staging, mart)
        rows = archive.read_batch(mart, res.stamp) if res.rows else archive.read(mart).where(F.lit(False))
        others = [c for c in rows.columns if c != STAMP_COLUMN]
        part = rows.select(
            F.lit(staging).alias("table_name"),
            F.to_json(F.struct(*others)).alias("row_json"),
            STAMP_COLUMN,
        )
        out = part if out is None else out.unionByName(part)
    return out


# ---- quality checks -------------------------------------------------------


def null_counts(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """NULL count and verdict per column, from one pass over the table."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in columns])
    long = agg.unpivot([], columns, "column_name", "null_rows")
    return long.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.coalesce(F.col("null_rows"), F.lit(0).cast("bigint")).alias("null_rows"),
        (F.coalesce(F.col("null_rows"), F.lit(0)) == 0).alias("passed"),
    )


def not_null_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared not-null rules over the two given staging archives."""
    out = None
    for feed in (LOGIN_HISTORY, TAG_REFERENCES):
        df = read_table(spark, source_dir, feed.staging_table)
        part = null_counts(df, feed.staging_table, list(feed.not_null))
        out = part if out is None else out.unionByName(part)
    return out


def source_freshness(spark: SparkSession, source_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Latest load-time value per source feed and its age at ``as_of``."""
    out = None
    for feed in FEEDS.values():
        if not feed.loaded_at:
            continue
        df = read_table(spark, source_dir, feed.name)
        part = df.agg(F.max(feed.loaded_at).alias("max_loaded_at")).select(
            F.lit(feed.name).alias("feed"),
            F.lit(feed.loaded_at).alias("loaded_at_column"),
            "max_loaded_at",
            whole_seconds_between(F.col("max_loaded_at"), ts_lit(to_micros(as_of))).alias("age_seconds"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns that differ between each source and its feed's declared list.

    Declared types come from the staging archive where one is given, else
    from the feed definition. Works on schemas only; no row is read.
    """
    rows = []
    for feed in FEEDS.values():
        declared = list(feed.typed)
        if path_exists(spark, f"{source_dir.rstrip('/')}/{feed.staging_table}.parquet"):
            stored = read_table(spark, source_dir, feed.staging_table).schema
            types = {f.name.lower(): f.dataType.simpleString() for f in stored.fields}
            declared = [(n, types.get(n.lower(), t)) for n, t in declared]
        actual = read_table(spark, source_dir, feed.name).schema
        rows += [(feed.name, name, change) for name, change in drift(declared, actual)]
    schema = StructType(
        [StructField("feed", StringType()), StructField("column_name", StringType()), StructField("change", StringType())]
    )
    return spark.createDataFrame(rows, schema)
