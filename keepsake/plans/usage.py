"""Warehouse usage: rollups kept up to date batch by batch, peak concurrency, samples for audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keepsake.functions.timecols import MICROS_PER_DAY, MICROS_PER_SECOND, utc_date
from keepsake.sources.archive import Archive
from keepsake.sources.scan import read_table

ROLLUPS = "usage_rollups"
#: Sizes of the sketches: distinct users to about 1.6%, ranks of latencies to about 0.4%.
USER_SKETCH = 12
LATENCY_SKETCH = 800
#: Instants of a day that one task puts in order: those of a minute.
SLOT_MICROS = 60 * MICROS_PER_SECOND


def partial_usage(statements: DataFrame) -> DataFrame:
    """One small row per UTC date and warehouse that can be merged with others of the same kind."""
    return (
        statements.where(F.col("start_time").isNotNull())
        .groupBy(utc_date("start_time").alias("usage_date"), "warehouse_name")
        .agg(
            F.count(F.lit(1)).alias("statements"),
            F.count_if(F.col("execution_status") != "SUCCESS").alias("failed"),
            F.sum("total_elapsed_time").alias("elapsed_ms"),
            F.hll_sketch_agg("user_name", USER_SKETCH).alias("users"),
            F.kll_sketch_agg_bigint("total_elapsed_time", LATENCY_SKETCH).alias("latencies"),
        )
    )


def count_batch(rollups: Archive, statements: DataFrame, stamp: int) -> bool:
    """Add one batch of statements to the stored rollups, unless its stamp was counted before.

    Only the batch is read. Its figures become visible in one step, so a batch
    whose update died can simply be counted again.
    """
    if any(b.stamp == stamp for b in rollups.batches(ROLLUPS)):
        return False
    rollups.append(ROLLUPS, partial_usage(statements), stamp, check_stamp=False, rebalance=False)
    return True


def count_new_batches(rollups: Archive, archive: Archive, table: str) -> int:
    """Add every batch of an archived statement table that the rollups lack; returns how many."""
    stamps = sorted({b.stamp for b in archive.batches(table)})
    return sum(count_batch(rollups, archive.read_batch(table, s), s) for s in stamps)


def usage_figures(rollups: Archive) -> DataFrame:
    """Statements, users and latency per warehouse for every day and month, from stored rollups alone."""
    stored = rollups.read(ROLLUPS)
    day = stored.withColumns({"period": F.lit("day"), "period_start": F.col("usage_date")})
    month = stored.withColumns({"period": F.lit("month"), "period_start": F.trunc("usage_date", "month")})
    merged = (
        day.union(month)
        .groupBy("period", "period_start", "warehouse_name")
        .agg(
            *[F.sum(c).alias(c) for c in ("statements", "failed", "elapsed_ms")],
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users"),
            F.kll_merge_agg_bigint("latencies").alias("latencies"),
        )
    )
    quantile = lambda q, name: F.kll_sketch_get_quantile_bigint("latencies", F.lit(q)).alias(name)
    return merged.select(*merged.columns[:-1], quantile(0.5, "p50_ms"), quantile(0.95, "p95_ms"))


def peak_concurrency(statements: DataFrame) -> DataFrame:
    """The most statements that ran at once per warehouse and UTC date, when, and for how long any ran.

    A statement runs up to, but not including, its end. Starts and ends are
    counted per instant and added up inside each minute; a second, small sum
    over the minutes of a day then lifts every minute to its true level. So
    the busiest warehouse's day is spread over as many tasks as it has minutes.
    """
    day_of = lambda t: f"(({t}) - pmod({t}, {MICROS_PER_DAY})) div {MICROS_PER_DAY}"
    runs = statements.select("warehouse_id", F.unix_micros("start_time").alias("s"), F.unix_micros("end_time").alias("e"))
    runs = runs.where("warehouse_id IS NOT NULL AND e > s")
    runs = runs.withColumn("day", F.explode(F.expr(f"sequence({day_of('s')}, {day_of('e - 1')})")))
    midnight = F.col("day") * MICROS_PER_DAY
    ends = F.array(
        F.struct(F.greatest("s", midnight).alias("at"), F.lit(1).alias("change"), F.lit(1).alias("started")),
        F.struct(F.least("e", midnight + MICROS_PER_DAY).alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("started")),
    )
    keys = ["warehouse_id", "day"]
    moments = runs.select(*keys, F.explode(ends).alias("end")).groupBy(*keys, "end.at")
    moments = moments.agg(F.sum("end.change").alias("change"), F.sum("end.started").alias("started"))
    moments = moments.withColumn("slot", F.expr(f"(at - day * {MICROS_PER_DAY}) div {SLOT_MICROS}"))

    # inside a minute: levels relative to its beginning, and how long each lasts
    minute = Window.partitionBy(*keys, "slot")
    in_order = minute.orderBy("at")
    moments = moments.withColumns({"level": F.sum("change").over(in_order), "lasts": F.lead("at").over(in_order) - F.col("at")})
    moments = moments.withColumn("low", F.min(F.when(F.col("lasts").isNotNull(), F.col("level"))).over(minute))
    slots = moments.groupBy(*keys, "slot").agg(
        F.sum("started").alias("started"),
        F.sum("change").alias("change"),
        F.min("at").alias("first"),
        F.max("at").alias("last"),
        F.max(F.struct("level", (-F.col("at")).alias("at"))).alias("top"),
        F.first("low").alias("low"),
        F.sum(F.when(F.col("level") == F.col("low"), F.col("lasts"))).alias("at_low"),
    )

    # over the minutes of a day: the true level, and the time up to the next minute with a change
    by_slot = Window.partitionBy(*keys).orderBy("slot")
    after = F.sum("change").over(by_slot)
    slots = slots.withColumns({"after": after, "before": after - F.col("change"), "next": F.lead("first").over(by_slot)})
    idle = F.when(F.col("before") + F.col("low") == 0, F.col("at_low")).otherwise(0)
    busy = F.col("last") - F.col("first") - idle + F.when(F.col("after") > 0, F.col("next") - F.col("last")).otherwise(0)
    top = F.max(F.struct((F.col("before") + F.col("top.level")).alias("level"), F.col("top.at").alias("at")))
    found = slots.groupBy(*keys).agg(F.sum("started").alias("statements"), top.alias("top"), F.sum(busy).alias("busy"))
    return found.select(
        "warehouse_id",
        F.date_from_unix_date(F.col("day").cast("int")).alias("usage_date"),
        "statements",
        F.col("top.level").alias("peak_statements"),
        F.timestamp_micros(-F.col("top.at")).alias("peak_at"),
        (F.col("busy") / MICROS_PER_SECOND).alias("busy_seconds"),
    )


def warehouse_peak_concurrency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Peak concurrency of every warehouse and day of the statement history."""
    return peak_concurrency(read_table(spark, sf_dir, "query_history"))


def audit_sample(spark: SparkSession, sf_dir: str, draws: int = 5) -> DataFrame:
    """Up to ``draws`` statements per user and UTC date for manual audit, long-running ones more likely.

    Drawing one after another by weight, without putting any back, gives the
    same chances as taking the smallest of ``-ln(u) / weight``. The uniform
    number ``u`` comes from the statement's id, so every run draws the same
    rows, and only the best of each task are shuffled.
    """
    rows = read_table(spark, sf_dir, "query_history").where(F.col("start_time").isNotNull())
    weight = F.greatest(F.coalesce("total_elapsed_time", F.lit(0)) + 1, F.lit(1)).cast("bigint")
    rows = rows.select("user_name", utc_date("start_time").alias("audit_date"), "query_id", weight.alias("weight"))
    uniform = (F.shiftrightunsigned(F.xxhash64("query_id"), 11) + 0.5) / float(1 << 53)
    group = ["user_name", "audit_date"]
    order = Window.partitionBy(*group).orderBy(-F.log(uniform) / F.col("weight"), "query_id")
    drawn = rows.withColumn("draw", F.row_number().over(order)).where(F.col("draw") <= draws)
    sizes = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("candidates"))
    same = drawn["user_name"].eqNullSafe(sizes["user_name"]) & (drawn["audit_date"] == sizes["audit_date"])
    return drawn.join(sizes, same).select(drawn["user_name"], drawn["audit_date"], "draw", "query_id", "weight", "candidates")
