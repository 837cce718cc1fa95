"""Connected components of a link table that may be too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keepsake.llm.tables import stored


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node``, ``component``: every linked node with the smallest node it reaches.

    Nodes without a link to another node are absent. Alternates two steps
    until nothing changes: each node hands its larger neighbours to its
    smallest one, then its smaller ones. Every step keeps the components and
    flattens the trees, so the number of rounds grows with the logarithm of
    the longest chain. Every intermediate table is stored, so the smallest
    neighbours join as plain scans and Spark splits the rows of a hub.
    """
    hi, lo = F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")
    edges = stored(links.where(F.col(a) != F.col(b)).select(hi, lo).distinct(), "links")
    state = _state(edges)
    while True:
        both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(edges.select("lo", "hi"))
        least = stored(both.groupBy("u").agg(F.least("u", F.min("v")).alias("m")), "least")
        far = both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo"))
        edges = stored(far.distinct(), "links")

        least = stored(edges.groupBy("hi").agg(F.min("lo").alias("m")), "least")
        near = edges.join(least, "hi").where("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        edges = stored(near.union(least).distinct(), "links")

        after = _state(edges)
        if after == state:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
        state = after


def _state(edges: DataFrame):
    """A small fingerprint of a link table that changes when a link does."""
    code = F.xxhash64("hi", "lo")
    return edges.agg(F.count("*"), F.sum(code.cast("decimal(20,0)")), F.bit_xor(code)).first()
