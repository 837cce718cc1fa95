"""Hard negatives for training an embedding model: close rows that have another label.

Scores are exact inner products of integer vectors. Several rows share one wide
integer per component, each in a field of its own; a bias keeps every field
positive, so none borrows from the next. One product with an anchor's component
then serves all these rows, and the summed fields are their scores. Anchors and
rows meet in tiles of bounded size, which Spark spreads over the cluster.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keepsake.llm.tables import read, stored

#: Anchors and rows of one tile, and anchors multiplied at a time.
TILE = 8192
BLOCK = 256
#: Scaled components must be smaller than this, so that scores fit in 64 bits.
LARGEST = 1 << 28
#: Whole numbers below 2 to this power are exact in a double; wider ones use Python integers.
DOUBLE_BITS = 53


def packed_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The inner product of every anchor with every row, both integer matrices, as 64-bit integers."""
    low_a, low_r = int(anchors.min()), int(rows.min())
    a, r = anchors - low_a, rows - low_r
    width = max(1, (a.shape[1] * int(a.max()) * int(r.max())).bit_length())
    fields, kind = DOUBLE_BITS // width, float
    if not fields:
        fields, kind = 16, object
    places = np.zeros((-len(r) % fields, r.shape[1]), np.int64)
    r = np.concatenate([r, places]).reshape(-1, fields, r.shape[1]).astype(kind)
    wide = sum(r[:, f] * kind_of(kind, 1 << width * f) for f in range(fields))
    sums = a.astype(kind) @ wide.T
    if kind is float:
        sums = sums.astype(np.int64)
    mask = (1 << width) - 1
    scores = np.stack([(sums >> width * f) & mask for f in range(fields)], axis=2)
    scores = scores.reshape(len(a), -1)[:, : len(rows)]
    biased = low_a * rows.sum(axis=1)[None, :] + low_r * a.sum(axis=1)[:, None]
    return (scores + biased).astype(np.int64)


def kind_of(kind: type, value: int):
    """``value`` as a number of the matrix's kind."""
    return float(value) if kind is float else value


def highest_first(scores: np.ndarray) -> np.ndarray:
    """Per line, the positions of its scores, highest first and the earlier one first on a tie."""
    n = scores.shape[1]
    if int(np.abs(scores).max()) < (1 << 62) // n:
        return np.sort(np.arange(n) - scores * n, axis=1) % n
    return np.argsort(-scores, axis=1, kind="stable")


def _matrix(table: pa.Table) -> np.ndarray:
    return table["codes"].combine_chunks().flatten().to_numpy().astype(np.int64).reshape(len(table), -1)


def _tile(table: pa.Table, block: int):
    """A tile's anchors, its rows in the order of their ids, and the scores by block of anchors."""
    is_anchor = table["is_anchor"]
    anchors = table.filter(is_anchor)
    rows = table.filter(pa.compute.invert(is_anchor)).sort_by([("vec_id", "ascending"), ("row", "ascending")])
    if not len(anchors) or not len(rows):
        return
    left, right = _matrix(anchors), _matrix(rows)
    for start in range(0, len(anchors), block):
        yield anchors.slice(start, block), rows, packed_products(left[start : start + block], right)


def _found(anchor, level, rows, index, score) -> pa.Table:
    index = pa.array(index, pa.int64())
    return pa.table(
        {
            "anchor": pa.array(anchor, pa.int64()),
            "level": pa.array(level, pa.int64()),
            "row": rows["row"].take(index),
            "vec_id": rows["vec_id"].take(index),
            "score": pa.array(score, pa.int64()),
        }
    )


FOUND = "anchor long, level long, row long, vec_id long, score long"
NOTHING = pa.schema([(c, pa.int64()) for c in ("anchor", "level", "row", "vec_id", "score")]).empty_table()


def _closest(table: pa.Table, best: int, block: int) -> pa.Table:
    """Each anchor's best rows in a tile of one label, without the anchor itself."""
    parts = [NOTHING]
    for anchors, rows, scores in _tile(table, block):
        number = anchors["row"].to_numpy()
        order = highest_first(scores)[:, : best + 1]
        line = np.repeat(np.arange(len(order)), order.shape[1])
        index = order.ravel()
        other = rows["row"].to_numpy()[index] != number[line]
        line, index = line[other], index[other]
        parts.append(_found(number[line], np.zeros(len(line)), rows, index, scores[line, index]))
    return pa.concat_tables(parts)


def _inside(table: pa.Table, best: int, percent: tuple[int, int], block: int) -> pa.Table:
    """Each anchor's best rows of other labels in a tile, per level: the score of a positive.

    The scores that count are never below zero, so -1 stands for all others.
    """
    low, high = percent
    parts = [NOTHING]
    for anchors, rows, scores in _tile(table, block):
        same = anchors["group"].to_numpy()[:, None] == rows["group"].to_numpy()[None, :]
        scores = np.where(same, -1, np.maximum(scores, -1))
        order = highest_first(scores)
        falling = -np.take_along_axis(scores, order, axis=1)
        anchor, levels, index, score = [], [], [], []
        for i, (number, some) in enumerate(zip(anchors["row"].to_pylist(), anchors["levels"].to_pylist())):
            for level in some:
                if level < 0:
                    continue
                start = np.searchsorted(falling[i], -(high * level // 100), "left")
                end = np.searchsorted(falling[i], low * level // -100, "right")
                hits = order[i, start : min(end, start + best)]
                anchor += [number] * len(hits)
                levels += [level] * len(hits)
                index.append(hits)
                score.append(scores[i, hits])
        if index:
            parts.append(_found(anchor, levels, rows, np.concatenate(index), np.concatenate(score)))
    return pa.concat_tables(parts)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    Each component ``x`` counts as ``floor(scale * x)``; a score is the exact
    inner product of two such vectors, and equal scores are ordered by id.
    An anchor's positives are its closest rows of the same label. For each of
    them the closest rows of other labels are returned whose score is from
    ``percent[0]`` to ``percent[1]`` percent of the positive's.

    Rows take no part without a label or vector, with a NULL, infinite or
    undefined component, or with one of 2^28 or more after scaling. Vectors of
    different lengths never meet. Repeated rows count one by one, so an anchor
    can have its own copy as a positive. Rows without an id come last on a tie
    and have a NULL id in the result. Other columns may be used in
    ``is_anchor`` and are else ignored.
    """
    if not 0 <= percent[0] <= percent[1]:
        raise ValueError("the bounds must be from 0 upwards, the lower one first")
    value = lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False))
    vector, label = F.col(vector_col), F.col(label_col)
    rows = vectors.where(label.isNotNull() & (F.size(vector) > 0) & F.forall(vector, value)).select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).cast("long").alias("vec_id"),
        F.xxhash64(label).alias("group"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("codes"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    rows = stored(rows, "integer-vectors")
    anchors, block = rows.where("is_anchor"), BLOCK
    parts, blocks = (max(1, -(-some.count() // TILE)) for some in (rows, anchors))
    number = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def tiles(anchors: DataFrame, *keys: str):
        left = anchors.withColumn("block", number(blocks)).withColumn("part", every(parts))
        right = rows.withColumns({"is_anchor": F.lit(False), "part": number(parts)}).withColumn("block", every(blocks))
        both = left.unionByName(right, allowMissingColumns=True)
        return both.groupBy(F.size("codes"), "block", "part", *keys)

    def first(found: DataFrame, n: int) -> DataFrame:
        order = Window.partitionBy("anchor", "level").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"), "row")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)

    near = tiles(anchors, "group").applyInArrow(lambda t: _closest(t, positives, block), FOUND)
    near = stored(first(near, positives), "positives")
    levels = near.groupBy(F.col("anchor").alias("row")).agg(F.collect_set("score").alias("levels"))
    found = tiles(anchors.join(levels, "row")).applyInArrow(lambda t: _inside(t, negatives, percent, block), FOUND)
    found = stored(first(found, negatives), "negatives").alias("negative")
    names = anchors.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id"))
    near = near.join(names, "anchor").alias("positive")
    same = (F.col("positive.anchor") == F.col("negative.anchor")) & (F.col("positive.score") == F.col("negative.level"))
    return near.join(found, same).select(
        "anchor_id",
        F.col("positive.vec_id").alias("positive_id"),
        "negative.rank",
        F.col("negative.vec_id").alias("negative_id"),
        F.col("positive.score").alias("positive_score"),
        F.col("negative.score").alias("negative_score"),
    )


def embedding_hard_negatives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding against all others.

    One label in seven is moved on by one first, so that close rows of another label exist.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(read(spark, source_dir, "embeddings").withColumn("label", moved), F.col("vec_id") % 100 == 0)
