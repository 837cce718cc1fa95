"""Event-time windowed aggregates over arriving source files.

Both streams aggregate tumbling windows under a watermark and write each
window to their sink once it is final (append mode). When the input is
finite and fully drained, the windows still open under the watermark are
final too; ``open_windows`` computes exactly those from the source tail, so
both together equal the batch answer for rows within the lateness bound.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keepsake.functions.timecols import MICROS_PER_HOUR, to_micros, ts_lit
from keepsake.sources.archive import Archive
from keepsake.sources.feeds import LOGIN_HISTORY, QUERY_HISTORY
from keepsake.sources.storage import path_exists
from keepsake.streaming.archive_stream import feed_schema

ALERTS = "failed_login_alerts"


def _run(df: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    q = (
        df.writeStream.outputMode("append")
        .format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def _watermark_micros(spark: SparkSession, q: StreamingQuery, checkpoint: str) -> int | None:
    """The last watermark any run of the stream reported, in epoch micros.

    It is kept beside the checkpoint, since a restart that finds no new files
    reports none.
    """
    path = f"{checkpoint.rstrip('/')}/last_watermark"
    reported = [(p.get("eventTime") or {}).get("watermark") for p in q.recentProgress or []]
    found = [(to_micros(datetime.fromisoformat(w.replace("Z", "+00:00"))),) for w in reported if w]
    if found:
        spark.createDataFrame([max(found)], "watermark bigint").coalesce(1).write.mode("append").json(path)
    if not path_exists(spark, f"{path}/_SUCCESS"):
        return None
    return spark.read.schema("watermark bigint").json(path).agg(F.max("watermark")).first()[0]


def hourly_counts(rows: DataFrame) -> DataFrame:
    """Statements and failures per one-hour window and warehouse."""
    return rows.groupBy(F.window("start_time", "1 hour").alias("w"), "warehouse_name").agg(
        F.count(F.lit(1)).alias("statements"),
        F.count_if(F.col("execution_status") != "SUCCESS").cast("bigint").alias("failed"),
    ).select(F.col("w.start").alias("window_start"), "warehouse_name", "statements", "failed")


def failed_login_alerts(rows: DataFrame, min_failures: int) -> DataFrame:
    """Users with at least ``min_failures`` failures in a 15-minute window.

    Failures are counted per address first, so the state holds one small row
    for each address instead of a user's growing list of them.
    """
    per_address = rows.groupBy(F.window("event_timestamp", "15 minutes"), "user_name", "client_ip").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_address.groupBy(F.window("window", "15 minutes").alias("w"), "user_name")
        .agg(F.sum("n").alias("failures"), F.count("client_ip").alias("addresses"))
        .where(F.col("failures") >= min_failures)
        .select("user_name", F.col("w.start").alias("window_start"), "failures", "addresses")
    )


def open_windows(
    sink_rows: DataFrame, source: DataFrame, time_col: str, window_micros: int, watermark: int | None, aggregate, keys: list[str]
) -> DataFrame:
    """The windows that were still open when the input ended, computed from the source's last rows.

    Only source rows whose window ends after the final watermark are read
    (a pushed-down time filter), and windows the sink already holds are left out.
    """
    tail = source
    if watermark is not None:
        tail = source.where(F.col(time_col) >= ts_lit(watermark - window_micros))
    extra = aggregate(tail)
    cond = None
    for k in keys:
        c = extra[k].eqNullSafe(sink_rows[k])
        cond = c if cond is None else cond & c
    return extra.join(sink_rows.select(*keys), cond, "left_anti")


def hourly_query_counts_stream(
    spark: SparkSession, source_path: str, sink: str, checkpoint: str, lateness_hours: int = 30,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream hourly statement counts per warehouse, accepting rows up to
    ``lateness_hours`` late; returns the final windows once the input is drained."""
    reader = spark.readStream.schema(feed_schema(QUERY_HISTORY))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(source_path).where(F.col("start_time").isNotNull())
    agg = hourly_counts(rows.withWatermark("start_time", f"{lateness_hours} hours"))
    q = _run(agg, sink, checkpoint)
    batch = spark.read.schema(feed_schema(QUERY_HISTORY)).parquet(source_path).where(F.col("start_time").isNotNull())
    done = spark.read.parquet(sink)
    return done.unionByName(open_windows(
        done, batch, "start_time", MICROS_PER_HOUR, _watermark_micros(spark, q, checkpoint), hourly_counts,
        ["window_start", "warehouse_name"],
    ))


def failed_login_alert_stream(
    spark: SparkSession, source_path: str, sink: str, checkpoint: str, min_failures: int = 5,
    lateness_days: int = 4, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream alerts for users with ``min_failures`` or more failed logins in a
    15-minute window; repeated event ids count once.

    Alerts go to an archive under ``sink``, one per user and window: those of
    closed windows as the stream runs, those of windows still open when the
    input ends right after it. Later runs do not repeat them.
    """
    reader = spark.readStream.schema(feed_schema(LOGIN_HISTORY))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    store, keys = Archive(spark, sink), ["user_name", "window_start"]

    def failures(df: DataFrame) -> DataFrame:
        return df.where((F.col("is_success") == "NO") & F.col("event_timestamp").isNotNull())

    def deliver(alerts: DataFrame, batch_id: int) -> None:
        # even stamps are the stream's batches; one that is repeated after a restart was delivered before
        if any(b.stamp == 2 * batch_id for b in store.batches(ALERTS)):
            return
        if store.exists(ALERTS):
            alerts = alerts.join(store.read(ALERTS).select(*keys), keys, "left_anti").select(*alerts.columns)
        store.append(ALERTS, alerts, 2 * batch_id, check_stamp=False)

    rows = failures(reader.parquet(source_path)).withWatermark("event_timestamp", f"{lateness_days} days")
    rows = rows.dropDuplicatesWithinWatermark(["event_id"])
    query = (
        failed_login_alerts(rows, min_failures).writeStream.outputMode("append").foreachBatch(deliver)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    batch = failures(spark.read.schema(feed_schema(LOGIN_HISTORY)).parquet(source_path))
    once = lambda df: failed_login_alerts(df.dropDuplicates(["event_id"]), min_failures)
    if not store.exists(ALERTS):
        store.append(ALERTS, once(batch), 1)
        return store.read(ALERTS)
    watermark = _watermark_micros(spark, query, checkpoint)
    still_open = open_windows(store.read(ALERTS), batch, "event_timestamp", 15 * 60 * 1_000_000, watermark, once, keys)
    store.append(ALERTS, still_open, store.latest_stamp(ALERTS) | 1, check_stamp=False)
    return store.read(ALERTS)
