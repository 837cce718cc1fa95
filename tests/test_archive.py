"""Batch publication: uncommitted attempts stay invisible and retries are safe."""

from __future__ import annotations

from pyspark.sql import functions as F

from keepsake.operators.incremental import high_water_mark
from keepsake.plans.staging import lookback_load
from keepsake.sources.archive import Archive
from keepsake.sources.feeds import CURSOR, Feed


def test_uncommitted_attempt_is_ignored_and_retry_reuses_the_stamp(spark, workdir):
    arch = Archive(spark, workdir)
    arch.append("t", spark.createDataFrame([(1,)], "id bigint"), 100)
    killed = spark.createDataFrame([(2,), (3,)], "id bigint").withColumn("archived_at", F.timestamp_micros(F.lit(200)))
    # an attempt that died before its job commit: files but no _SUCCESS marker
    killed.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{arch.path('t')}/batch-{200:020d}-deadattempt"
    )
    assert sorted(r.id for r in arch.read("t").collect()) == [1]
    assert arch.latest_stamp("t") == 100
    arch.append("t", spark.createDataFrame([(2,), (3,)], "id bigint"), 200)
    assert sorted(r.id for r in arch.read("t").collect()) == [1, 2, 3]


def test_read_after_skips_older_batches(spark, workdir):
    arch = Archive(spark, workdir)
    for s in (10, 20, 30):
        arch.append("t", spark.createDataFrame([(s,)], "id bigint"), s)
    assert sorted(r.id for r in arch.read("t", after=20).collect()) == [30]


def test_adopted_table_keeps_its_rows_and_stamps(spark, workdir):
    arch = Archive(spark, workdir)
    df = spark.createDataFrame([(1, 5), (2, 9)], "id bigint, s bigint").select(
        "id", F.timestamp_micros("s").alias("archived_at")
    )
    arch.adopt("t", df)
    assert arch.latest_stamp("t") == 9
    assert arch.stamp_mark("t") == 9
    assert high_water_mark(arch.read("t"), "archived_at") == 9


def test_marks_read_newest_batches_and_fall_back_below_untagged_ones(spark, workdir):
    arch = Archive(spark, workdir)

    def rows(*vals):
        return spark.createDataFrame([(v,) for v in vals], "c bigint").select(F.timestamp_micros("c").alias("ts"))

    arch.append("t", rows(5, 7), 10)
    # an untagged load holding only values below the current maximum
    arch.append("t", rows(3), 20)
    assert arch.column_mark("t", "ts") == 7
    arch.append("t", rows(9), 30, ascending=True)
    arch.append("t", spark.createDataFrame([], "ts timestamp"), 40, ascending=True)
    assert arch.column_mark("t", "ts") == 9
    assert high_water_mark(arch.read("t"), "ts") == 9
    empty = Archive(spark, workdir + "/e")
    empty.append("t", spark.createDataFrame([(None,)], "ts timestamp"), 10)
    assert empty.column_mark("t", "ts") is None


def test_inventory_lists_batches_with_rows_and_uncommitted_attempts(spark, workdir):
    from keepsake.plans.archive_run import batch_inventory

    arch = Archive(spark, workdir)
    arch.append("t", spark.createDataFrame([(1,), (2,)], "id bigint"), 100)
    arch.append("t", spark.createDataFrame([(3,)], "id bigint"), 200, ascending=True)
    # an attempt that died before its commit marker was written
    spark.createDataFrame([(9,)], "id bigint").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(f"{arch.path('t')}/batch-{300:020d}-deadattempt")
    got = sorted((r.committed, r.ascending, r.rows) for r in batch_inventory(spark, arch, ["t"]).collect())
    assert got == [(False, False, None), (True, False, 2), (True, True, 1)]


def test_stored_tables_are_exposed_to_spark_sql(spark, workdir):
    arch = Archive(spark, workdir)
    arch.append("a", spark.createDataFrame([(1,)], "id bigint"), 10)
    arch.append("b", spark.createDataFrame([(2,), (3,)], "id bigint"), 10)
    assert arch.tables() == ["a", "b"]
    assert arch.register_views("arch_") == ["arch_a", "arch_b"]
    assert spark.sql("SELECT count(*) AS n FROM arch_b").first().n == 2


def test_a_stamp_read_back_has_the_rows_of_all_its_batches(spark, workdir):
    arch = Archive(spark, workdir)
    for i in (1, 2):
        arch.append("t", spark.createDataFrame([(i,)], "id bigint"), 50, check_stamp=False)
    arch.append("t", spark.createDataFrame([(3,)], "id bigint"), 60)
    assert sorted(r.id for r in arch.read_batch("t", 50).collect()) == [1, 2]
    assert arch.read_batch("t", 55).collect() == []


def test_lookback_loads_never_scan_the_table_for_their_mark(spark, workdir, monkeypatch):
    feed = Feed(name="f", ddl="id bigint, ts timestamp", rule=CURSOR, cursor="ts", identity=("id",))
    arch, opened = Archive(spark, workdir), []
    latest = Archive._latest
    monkeypatch.setattr(Archive, "_latest", lambda self, t, batches, c: opened.append(len(batches)) or latest(self, t, batches, c))
    rows = []
    for run in range(1, 11):
        # every third run brings late rows only
        rows += [(run, 1000 - run if run % 3 == 0 else 1000 + 10 * run)]
        source = spark.createDataFrame(rows, "id bigint, t bigint").select("id", F.timestamp_micros("t").alias("ts"))
        assert lookback_load(source, feed, arch, 500, run_ts=run).rows == 1
        assert arch.column_mark(feed.staging_table, "ts") == high_water_mark(arch.read(feed.staging_table), "ts")
    assert set(opened) == {1}
