"""One archive run: stage every feed, then promote each staging table.

Feeds are independent, so their staging loads may run concurrently (each
table has exactly one writer). A feed whose staging load fails is reported
and not promoted; the other feeds carry on. Counts come from the writes
themselves (``observe``), not from re-reading the tables.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from keepsake.plans.archive_jobs import null_counts
from keepsake.plans.staging import load, now_stamp, promote_feed
from keepsake.sources.archive import ASCENDING_TAG, BATCH_PREFIX, Archive
from keepsake.sources.storage import glob_dir_names
from keepsake.sources.feeds import FEEDS, Feed

log = logging.getLogger(__name__)

REPORT_SCHEMA = StructType(
    [
        StructField("feed", StringType()),
        StructField("layer", StringType()),
        StructField("rows_appended", LongType()),
        StructField("reason", StringType()),
    ]
)


def reason_of(error: Exception) -> str:
    """An error's type and the first line of its message."""
    return f"{type(error).__name__}: {error}".splitlines()[0]


def run_archive(
    spark: SparkSession,
    archive: Archive,
    sources: dict[str, DataFrame],
    run_ts: int | None = None,
    feeds: list[Feed] | None = None,
    parallelism: int = 4,
    layers: tuple[str, ...] = ("staging", "mart"),
) -> DataFrame:
    """Stage then promote the chosen feeds; one report row per feed and layer.

    ``sources`` maps feed names to their source snapshots. Every staging batch
    of this run carries the same stamp. ``rows_appended`` is NULL for a layer
    that failed or was skipped because its staging step failed; ``reason`` says
    why, and the log has the details. ``layers`` chooses what runs: ``("mart",)`` promotes what earlier runs
    staged. A run that died may be repeated with its stamp: feeds staged under
    it count as done, with 0 rows, and are promoted.
    """
    feeds = feeds or list(FEEDS.values())
    run_ts = now_stamp() if run_ts is None else run_ts

    def stage(feed: Feed):
        try:
            if any(batch.stamp == run_ts for batch in archive.batches(feed.staging_table)):
                return feed.name, (0, None)
            return feed.name, (load(sources[feed.name], feed, archive, run_ts).rows, None)
        except Exception as error:
            log.exception("staging %s failed; it is not promoted", feed.name)
            return feed.name, (None, reason_of(error))

    def publish(feed: Feed):
        if "staging" in layers and staged[feed.name][0] is None:
            return feed.name, (None, "not promoted, since staging failed")
        try:
            return feed.name, (promote_feed(archive, feed).rows, None)
        except Exception as error:
            log.exception("promoting %s failed", feed.name)
            return feed.name, (None, reason_of(error))

    results = {}
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        staged = dict(pool.map(stage, feeds)) if "staging" in layers else {}
        results["staging"] = staged
        results["mart"] = dict(pool.map(publish, feeds)) if "mart" in layers else {}

    rows = [(feed.name, layer, *results[layer][feed.name]) for feed in feeds for layer in ("staging", "mart") if layer in layers]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def archive_null_report(spark: SparkSession, archive: Archive, feeds: list[Feed] | None = None) -> DataFrame:
    """The declared not-null rules over whole archive tables, one pass per table.

    Staging tables carry their feed's rules; every mart must have a stamp on
    every row. Rows are only counted, never removed.
    """
    feeds = feeds or list(FEEDS.values())
    out = None
    for feed in feeds:
        for table, columns in ((feed.staging_table, list(feed.not_null)), (feed.mart_table, ["archived_at"])):
            if not columns or not archive.exists(table):
                continue
            part = null_counts(archive.read(table), table, columns)
            out = part if out is None else out.unionByName(part)
    if out is None:
        return spark.createDataFrame([], "table_name string, column_name string, null_rows bigint, passed boolean")
    return out


def promotion_parity(spark: SparkSession, archive: Archive, feeds: list[Feed] | None = None) -> DataFrame:
    """Per feed: staging and mart row counts and their multiset differences.

    After a complete promotion the mart equals staging as a multiset, so
    both differences are 0. Rows of both tables are tagged by side and
    grouped on every column (NULLs group together), giving each distinct
    row's multiplicity on each side in one shuffle; a row stored twice in
    staging but once in the mart counts as missing once.
    """
    feeds = feeds or list(FEEDS.values())
    out = None
    for feed in feeds:
        stg = archive.read(feed.staging_table)
        mart = archive.read(feed.mart_table) if archive.exists(feed.mart_table) else stg.where("false")
        cols = stg.columns
        both = stg.select(*cols, F.lit(1).alias("__s"), F.lit(0).alias("__m")).unionByName(
            mart.select(*cols, F.lit(0).alias("__s"), F.lit(1).alias("__m"))
        )
        per_row = both.groupBy(*cols).agg(F.sum("__s").alias("s"), F.sum("__m").alias("m"))
        part = per_row.agg(
            F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("staging_rows"),
            F.coalesce(F.sum("m"), F.lit(0)).cast("bigint").alias("mart_rows"),
            F.coalesce(F.sum(F.greatest(F.col("s") - F.col("m"), F.lit(0))), F.lit(0)).cast("bigint").alias("missing_in_mart"),
            F.coalesce(F.sum(F.greatest(F.col("m") - F.col("s"), F.lit(0))), F.lit(0)).cast("bigint").alias("extra_in_mart"),
        ).select(F.lit(feed.name).alias("feed"), "staging_rows", "mart_rows", "missing_in_mart", "extra_in_mart")
        out = part if out is None else out.unionByName(part)
    return out


def batch_inventory(spark: SparkSession, archive: Archive, tables: list[str]) -> DataFrame:
    """Every batch directory of the given tables: stamp, tag, commit state, rows.

    Committed batches are counted in one job per table from the Parquet
    files' own metadata (``_metadata.file_path``), so no column is decoded.
    Attempts without a commit marker are listed with NULL rows; readers
    ignore them.
    """
    out = None
    for table in tables:
        committed = {b.path.rsplit("/", 1)[-1] for b in archive.batches(table)}
        names = glob_dir_names(spark, f"{archive.path(table)}/{BATCH_PREFIX}*")
        meta = spark.createDataFrame(
            [(table, n, int(n[len(BATCH_PREFIX):].split("-")[0]), n.endswith("-" + ASCENDING_TAG), n in committed)
             for n in names],
            "table_name string, batch string, stamp_micros bigint, ascending boolean, committed boolean",
        )
        if committed:
            counts = (
                archive.read(table)
                .select(F.regexp_extract(F.col("_metadata.file_path"), r"/([^/]+)/[^/]+$", 1).alias("batch"))
                .groupBy("batch")
                .agg(F.count(F.lit(1)).alias("rows"))
            )
            meta = meta.join(counts, "batch", "left").withColumn(
                "rows", F.when(F.col("committed"), F.coalesce(F.col("rows"), F.lit(0)))
            )
        else:
            meta = meta.withColumn("rows", F.lit(None).cast("bigint"))
        part = meta.select(
            "table_name", "batch", F.timestamp_micros("stamp_micros").alias("stamp"), "ascending", "committed",
            F.col("rows").cast("bigint").alias("rows"),
        )
        out = part if out is None else out.unionByName(part)
    return out
