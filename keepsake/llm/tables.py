"""Helpers shared by the corpus operators: reading, storing and running totals."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keepsake.sources.storage import fresh_dir


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """One table of a source folder."""
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to the shared folder and read it back.

    Cuts the lineage, so a lost executor costs no more than the running step,
    and gives later joins a plain scan whose hot keys Spark can split.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str, *order: Column) -> DataFrame:
    """Store ``df`` in the given order with a gapless number from 0 in ``name``.

    Spark sorts by ranges; only the row count of each range meets in one place.
    """
    place = F.monotonically_increasing_id()
    rows = stored(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("__place", place), "numbered")
    part, inside = F.shiftright("__place", 33), F.col("__place").bitwiseAND(F.lit((1 << 33) - 1))
    counts = rows.groupBy(part.alias("__part")).agg(F.count("*").alias("__rows"))
    before = F.sum("__rows").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.select("__part", F.coalesce(before, F.lit(0)).alias("__before"))
    return rows.join(counts, part == F.col("__part")).select(*df.columns, (inside + F.col("__before")).alias(name))


def shuffled(df: DataFrame, *key: Column) -> DataFrame:
    """Add a pseudo-random order: ``__bucket``, about as many as a bucket has rows, and ``__order`` inside it."""
    n_buckets = max(1, math.isqrt(df.count()))
    order = F.xxhash64(*key)
    return df.withColumns({"__bucket": F.pmod(order, F.lit(n_buckets)), "__order": order})


def running_total(
    df: DataFrame, group: list[str], bucket: list[str], order: list[str], amount: Column, name: str
) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows that come earlier in the same group.

    The order is that of ``bucket``, then ``order``. Totals run inside each
    bucket and then over the buckets, so with buckets of moderate size no
    large group meets in one task. NULL is a group of its own. ``df`` is read
    twice: pass a stored table.
    """
    keys = [*group, *bucket]
    earlier = (Window.unboundedPreceding, -1)
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(*earlier)
    across = Window.partitionBy(*(group or [F.lit(0)])).orderBy(*bucket).rowsBetween(*earlier)
    sums = df.groupBy(*keys).agg(F.sum(amount).alias("__sum"))
    sums = sums.select(
        *[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)],
        F.coalesce(F.sum("__sum").over(across), F.lit(0)).alias("__before"),
    )
    rows = df.withColumn("__inside", F.coalesce(F.sum(amount).over(inside), F.lit(0)))
    same = [F.col(k).eqNullSafe(F.col(f"__k{i}")) for i, k in enumerate(keys)]
    return rows.join(sums, same).select(*df.columns, (F.col("__inside") + F.col("__before")).alias(name))
