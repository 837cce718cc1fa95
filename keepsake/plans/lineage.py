"""Object lineage from dependency edges: transitive closure and impact.

The closure is computed by path doubling: once all pairs up to a distance are
known, those exactly that far apart are joined with all of them, which gives
every pair up to twice the distance. The number of rounds thus grows with the
logarithm of the longest path. Pairs already known are removed with an anti
join, which also makes cycles terminate. Each round's new pairs are
checkpointed once to the shared checkpoint folder, cutting the lineage of the
iterative plan; the closure is the union of the rounds and is never rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepsake.sources.scan import read_table
from keepsake.sources.storage import shared_root


def edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (object_id, ancestor_id) edges: the first reads the second."""
    deps = read_table(spark, source_dir, "object_dependencies")
    return (
        deps.where(F.col("referencing_object_id").isNotNull() & F.col("referenced_object_id").isNotNull())
        .select(F.col("referencing_object_id").alias("object_id"), F.col("referenced_object_id").alias("ancestor_id"))
        .distinct()
    )


def _ensure_checkpoint_dir(spark: SparkSession) -> None:
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark))


def closure(spark: SparkSession, e: DataFrame) -> DataFrame:
    """All (object_id, ancestor_id, depth) reachable by one or more edges.

    ``depth`` is the fewest edges on a path. A shortest path longer than
    ``reach`` passes an object exactly ``reach`` edges from its start, and
    both of its parts are shortest paths, so the least sum found is exact.
    """
    _ensure_checkpoint_dir(spark)
    known = e.withColumn("depth", F.lit(1)).checkpoint()
    reach = 1
    while True:
        far = known.where(F.col("depth") == reach).select("object_id", F.col("ancestor_id").alias("__mid"))
        onward = known.select(F.col("object_id").alias("__mid"), "ancestor_id", "depth")
        step = far.join(onward, "__mid").groupBy("object_id", "ancestor_id").agg(
            (F.min("depth") + F.lit(reach)).alias("depth")
        )
        fresh = step.join(known.select("object_id", "ancestor_id"), ["object_id", "ancestor_id"], "left_anti").checkpoint()
        if fresh.isEmpty():
            return known
        known = known.unionByName(fresh)
        reach *= 2


def dependency_closure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every object each view depends on, directly or transitively, with depth."""
    return closure(spark, edges(spark, source_dir)).select(
        "object_id", "ancestor_id", F.col("depth").cast("int").alias("depth")
    )


def downstream_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per referenced object: how many objects depend on it, and how deep."""
    c = closure(spark, edges(spark, source_dir))
    impact = c.groupBy(F.col("ancestor_id").alias("object_id")).agg(
        F.count(F.lit(1)).alias("dependents"),
        F.max("depth").cast("int").alias("max_depth"),
    )
    deps = read_table(spark, source_dir, "object_dependencies")
    names = (
        deps.where(F.col("referenced_object_id").isNotNull() & F.col("referencing_object_id").isNotNull())
        .groupBy(F.col("referenced_object_id").alias("object_id"))
        .agg(F.min("referenced_object_name").alias("object_name"))
    )
    return names.join(impact, "object_id").select("object_id", "object_name", "dependents", "max_depth")


def dangling_dependencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Edges whose referenced object has no id: views pointing at dropped objects."""
    deps = read_table(spark, source_dir, "object_dependencies").where(F.col("referenced_object_id").isNull())
    return deps.groupBy(
        "referencing_object_id", "referenced_database", "referenced_schema", "referenced_object_name"
    ).agg(
        F.min("referencing_object_name").alias("referencing_object_name"),
        F.count(F.lit(1)).alias("edge_rows"),
    )
