"""How much other data depends on each object, following the flows that statements caused."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepsake.plans.access_review import object_data_flows
from keepsake.sources.storage import stored

#: Share of its influence that an object hands on to those that feed it.
HANDED_ON = 0.85
#: Largest relative error of a result, and rounds between two looks at it.
ERROR = 2e-4
ROUNDS = 5


def influence(spark: SparkSession, flows: DataFrame) -> DataFrame:
    """``object_id``, ``influence`` for every object in ``source_id``, ``target_id``, ``weight``; adds up to 1.

    An object's score is 1 plus what its targets hand on, each in proportion
    to the weights of the flows into it. What objects without an inflow would
    hand on is spread evenly, which only scales all scores; so they are
    divided by their sum at the end. Scores only grow from round to round. If
    none grows by more than a share ``g`` in a round, the relative error is at
    most ``g`` times the highest score.
    """
    into = flows.groupBy("target_id").agg(F.sum("weight").alias("whole"))
    shares = flows.join(into, "target_id").select("source_id", "target_id", (HANDED_ON * F.col("weight") / F.col("whole")).alias("share"))
    shares = stored(spark, shares, "flow-shares")
    objects = flows.select(F.col("source_id").alias("object_id")).union(flows.select("target_id")).distinct()
    scores = stored(spark, objects.withColumn("score", F.lit(1.0)), "influence")
    while True:
        before = scores
        for _ in range(ROUNDS):
            last = scores
            handed = shares.join(last, F.col("target_id") == F.col("object_id")).groupBy("source_id")
            handed = handed.agg(F.sum(F.col("share") * F.col("score")).alias("more"))
            scores = last.join(handed, F.col("object_id") == F.col("source_id"), "left")
            scores = scores.select("object_id", (1 + F.coalesce("more", F.lit(0.0))).alias("score"))
        scores = stored(spark, scores, "influence")
        growth = scores.join(before.withColumnRenamed("score", "old"), "object_id")
        seen = growth.agg(F.max(F.col("score") / F.col("old") - 1).alias("growth"), F.max("score").alias("top"), F.sum("score").alias("all"))
        found = seen.first()
        # the growth over all rounds since the last look bounds that of the latest one
        if found.growth is None or found.growth * found.top <= ERROR:
            return scores.select("object_id", (F.col("score") / F.lit(found["all"] or 1.0)).alias("influence"))


def object_influence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every object that takes part in a data flow, with its influence and its numbers of flows."""
    flows = stored(spark, object_data_flows(spark, source_dir), "data-flows")
    ranked = influence(spark, flows.select("source_id", "target_id", F.col("statements").alias("weight")))
    ends = flows.select(F.col("source_id").alias("object_id"), F.col("source_name").alias("object_name"), F.lit(1).alias("out"), F.lit(0).alias("in"))
    ends = ends.union(flows.select("target_id", "target_name", F.lit(0), F.lit(1)))
    counts = ends.groupBy("object_id").agg(
        F.min("object_name").alias("object_name"), F.sum("out").alias("feeds"), F.sum("in").alias("fed_by")
    )
    return ranked.join(counts, "object_id").select("object_id", "object_name", "influence", "feeds", "fed_by")
