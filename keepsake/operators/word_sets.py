"""Links between similar word sets: short ones by the words they share, long ones compared inside candidate buckets."""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keepsake.sources.storage import stored

#: Members of a bucket's part; a tile holds one small bucket, or two parts of a large one.
PART_MEMBERS = 1024
#: Words counted at a time inside a tile.
WORDS_AT_ONCE = 2048
#: Subsets that are listed for one short word set.
MOST_SUBSETS = 128


def _most_left_out(size: int, least: float) -> int:
    """How many of its ``size`` words a set may have that a similar set lacks."""
    return max(out for out in range(size) if out == 0 or (size - out) / size >= least)


def longest_short_set(least: float) -> int:
    """The largest size at which a set has few enough subsets to list all that a similar set can share with it."""
    subsets = lambda size: sum(comb(size, out) for out in range(_most_left_out(size, least) + 1))
    return max(size for size in range(1, MOST_SUBSETS) if subsets(size) <= MOST_SUBSETS)


def similar_short_sets(sets: DataFrame, least: float) -> DataFrame:
    """``a``, ``b``: links that join all similar word sets of at most ``longest_short_set(least)`` words.

    ``sets`` has a number ``node`` and distinct ``words`` (array of longs) per
    set. Two sets are similar because of the words they share, and these are a
    subset of both. So every set lists its subsets that are large enough, and
    sets meet at equal ones; no two sets are compared. At each subset the set
    with the fewest other words is similar to all that are similar to any.
    """
    longest = longest_short_set(least)
    size = F.size("words")
    whole = F.aggregate("words", F.lit(0).cast("long"), lambda key, word: key.bitwiseXOR(word))
    level = sets.where(size <= longest).select("node", "words", whole.alias("key"), F.lit(0).alias("out"), F.lit(-1).alias("last"))
    subsets = level
    for out in range(1, _most_left_out(longest, least) + 1):
        level = level.where((size - out) / size >= least).select("node", "words", "key", "last", F.posexplode("words").alias("at", "word"))
        level = level.where("at > last").select(
            "node", "words", F.col("key").bitwiseXOR(F.col("word")).alias("key"), F.lit(out).alias("out"), F.col("at").alias("last")
        )
        subsets = subsets.union(level)
    subsets = subsets.select("node", "key", "out", (size - F.col("out")).alias("shared"))
    first = F.min(F.struct("out", "node")).over(Window.partitionBy("key", "shared"))
    met = subsets.withColumn("first", first).where("node != first.node")
    similar = F.col("shared") / (F.col("shared") + F.col("out") + F.col("first.out")) >= least
    return met.where(similar).select(F.col("first.node").alias("a"), F.col("node").alias("b")).distinct()


def _similar(words: list[np.ndarray], least: float) -> np.ndarray:
    """Which pairs of word sets have a Jaccard similarity of at least ``least``."""
    sizes = np.array([len(w) for w in words])
    owner = np.repeat(np.arange(len(words)), sizes)
    _, code = np.unique(np.concatenate(words), return_inverse=True)
    shared = np.zeros((len(words), len(words)), np.float32)
    for start in range(0, int(code.max(initial=-1)) + 1, WORDS_AT_ONCE):
        here = (code >= start) & (code < start + WORDS_AT_ONCE)
        has = np.zeros((len(words), min(WORDS_AT_ONCE, int(code.max()) + 1 - start)), np.float32)
        has[owner[here], code[here] - start] = 1
        shared += has @ has.T
    return shared / (sizes[:, None] + sizes[None, :] - shared.astype(float)) >= least


def _spanning(near: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that join whatever the pairs in ``near`` join: one per member that is not the first of its group."""
    left = np.ones(len(near), bool)
    for first in range(len(near)):
        if not left[first]:
            continue
        left[first] = False
        todo = [first]
        while todo:
            found = np.flatnonzero(near[todo.pop()] & left)
            left[found] = False
            todo.extend(found.tolist())
            yield from ((first, int(i)) for i in found)


def similar_sets(sets: DataFrame, buckets: DataFrame, least: float, part_members: int = PART_MEMBERS) -> DataFrame:
    """``a``, ``b``: links that join all word sets that share a bucket and are similar enough.

    ``sets`` has a number ``node`` and distinct ``words`` (array of longs) per
    set, ``buckets`` has ``node``, ``band`` and ``bucket``. Every pair inside a
    bucket is compared; the links are a spanning set, not all pairs. A large
    bucket is cut into parts, and each two of them meet in a tile of their own.
    Both tables are read more than once: pass stored ones.
    """

    def compare(table: pa.Table) -> pa.Table:
        tile, node = table["tile"].to_numpy(), table["node"].to_numpy()
        order = np.argsort(tile, kind="stable")
        column = table["words"].combine_chunks()
        flat, ends = column.flatten().to_numpy(), np.cumsum(column.value_lengths().to_numpy())
        links: list[tuple[int, int]] = []
        for rows in np.split(order, np.flatnonzero(np.diff(tile[order])) + 1):
            words = [flat[(ends[i - 1] if i else 0) : ends[i]] for i in rows]
            links += [(node[rows[a]], node[rows[b]]) for a, b in _spanning(_similar(words, least))]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    spark = sets.sparkSession
    sizes = buckets.groupBy("band", "bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    sizes = stored(spark, sizes.withColumn("parts", F.ceil(F.col("n") / part_members).cast("int")), "bucket-sizes")
    bundles = 1 + (sizes.agg(F.sum("n")).first()[0] or 0) // part_members
    members = buckets.join(sizes, ["band", "bucket"]).withColumn(
        "part", F.pmod(F.xxhash64("node", "band"), F.col("parts")).cast("int")
    )
    # A bucket of one part meets itself; in larger ones every part meets each other part.
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: (p != F.col("part")) | (F.col("parts") == 1))
    met = members.select("node", "band", "bucket", "parts", "part", F.explode(others).alias("other"))
    tile = F.xxhash64("band", "bucket", F.least("part", "other"), F.greatest("part", "other"))
    met = met.select("node", tile.alias("tile"), F.when(F.col("parts") == 1, F.pmod(tile, F.lit(bundles))).otherwise(tile).alias("bundle"))
    links = met.join(sets.select("node", "words"), "node").groupBy("bundle").applyInArrow(compare, "a long, b long")
    return links.distinct()
