"""Near-duplicate vectors by PCA-ordered, tiled comparison.

Unit vectors are rotated to their principal axes, largest first. Two vectors
with a cosine of ``t`` lie at most ``sqrt(2 - 2t)`` apart, on the first axis
too, so vectors are cut into strips along it and only neighbouring strips meet,
tile by tile. Inside a tile the leading dimensions are multiplied first; a pair
is dropped as soon as its remaining norms cannot lift the cosine to ``t``.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepsake.llm.components import connected_components
from keepsake.llm.forest import Forest
from keepsake.llm.tables import read, stored

#: Vectors on one side of a tile, and compared with one another at a time.
TILE = 2048
BLOCK = 256
#: Room for rounding in bounds; every pair left is checked again on its own vectors.
SLACK = 1e-9


def _matrix(column) -> np.ndarray:
    """A column of equally long arrays as rows of doubles."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(flat), -1)


def _unit(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, without overflow or underflow on the way."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Per vector length, the axes of all its unit vectors as columns, largest first.

    Tasks send one matrix of sums per length; its size depends on the length alone.
    """

    def run(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = batch.column(0).value_lengths().to_numpy().astype(np.int64)
            for d in np.unique(sizes):
                x = _unit(_matrix(batch.column(0).filter(pa.array(sizes == d))))
                sums[d] = sums.get(d, 0) + x.T @ x
        for d, s in sums.items():
            yield pa.record_batch([pa.array(np.full(d, d)), pa.array(np.arange(d)), pa.array(list(s))], ["d", "i", "s"])

    parts = vectors.select("vector").mapInArrow(run, "d long, i long, s array<double>")
    cells = parts.select("d", "i", F.posexplode("s").alias("j", "s")).groupBy("d", "i", "j").agg(F.sum("s").alias("s"))
    found: dict[int, np.ndarray] = {}
    for r in cells.collect():
        found.setdefault(r.d, np.zeros((r.d, r.d)))[r.i, r.j] = r.s
    return {d: np.linalg.eigh(s)[1][:, ::-1] for d, s in found.items()}


def _pairs(a: np.ndarray, b: np.ndarray, least: float):
    """Index pairs of two blocks of rotated unit vectors that may reach the cosine ``least``."""
    d = a.shape[1]
    cuts = sorted({max(1, d // 4), max(1, d // 2), d})
    first = cuts[0]
    rest = lambda x, k: np.sqrt((x[:, k:] ** 2).sum(axis=1))
    so_far = a[:, :first] @ b[:, :first].T
    i, j = np.nonzero(so_far + rest(a, first)[:, None] * rest(b, first)[None, :] >= least - SLACK)
    so_far = so_far[i, j]
    for lo, hi in zip(cuts, cuts[1:]):
        so_far += np.einsum("ij,ij->i", a[i, lo:hi], b[j, lo:hi])
        alive = so_far + rest(a, hi)[i] * rest(b, hi)[j] >= least - SLACK
        i, j, so_far = i[alive], j[alive], so_far[alive]
    return i, j


def _compare(table: pa.Table, axes: dict[int, np.ndarray], least: float) -> pa.Table:
    """Per vector of a tile: how many vectors it links to there, and the root of its links."""
    rep, copies, side = (table[c].to_numpy() for c in ("rep", "copies", "side"))
    plain = _unit(_matrix(table["vector"]))
    turned = plain @ axes[plain.shape[1]]
    links, forest = np.zeros(len(rep), np.int64), Forest(len(rep))
    left, right = np.flatnonzero(side != 2), np.flatnonzero(side != 1)
    for s in range(0, len(left), BLOCK):
        for t in range(0, len(right), BLOCK):
            a, b = left[s : s + BLOCK], right[t : t + BLOCK]
            i, j = _pairs(turned[a], turned[b], least)
            a, b = a[i], b[j]
            once = (side[a] != 0) | (a < b)
            a, b = a[once], b[once]
            near = np.einsum("ij,ij->i", plain[a], plain[b]) >= least
            a, b = a[near], b[near]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            forest.join(a, b)
    some = np.flatnonzero(links)
    return pa.table({"rep": rep[some], "links": links[some], "root": rep[forest.root[some]]})


def linked_vectors(vectors: DataFrame, least_cosine: float, id_col: str = "vec_id", label: str = "label") -> DataFrame:
    """Per vector: ``vec_id``, ``n_links``, ``component_id``, ``kept``, ``is_first``.

    Two vectors are linked if their labels are equal and their cosine is
    ``least_cosine`` or more. Vectors that are NULL, zero, without a label or
    with a NULL, infinite or undefined component link with nothing, as do
    vectors of different lengths. Equal vectors are compared once and counted
    as often as they occur. ``component_id`` is the smallest id of a component,
    NULL if none of its vectors has an id. ``kept`` marks the vectors with that
    id: several if it is repeated, none if it is NULL. ``is_first`` marks one
    row of each component in every case. Rows with repeated or NULL ids count
    one by one.
    """
    if not 0 < least_cosine < 1:
        raise ValueError("the cosine must lie between 0 and 1")
    value = lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    sound = F.col("label").isNotNull() & F.forall("vector", value) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col("embedding").alias("vector"), F.col(label).alias("label"))
    rows = rows.withColumns({"sound": F.coalesce(sound, F.lit(False)), "row": F.monotonically_increasing_id()})
    rows = stored(rows, "numbered-vectors")
    first = F.min(F.struct(F.col("vec_id").isNull().alias("unnamed"), "vec_id", "row")).alias("first")
    same = rows.where("sound").groupBy("label", "vector").agg(F.min("row").alias("rep"), F.count("*").alias("copies"), first)
    same = stored(same, "vectors")
    axes = principal_axes(same)
    width = math.sqrt(2 - 2 * least_cosine) + SLACK

    def place(batches):
        for batch in batches:
            sizes = batch.column(1).value_lengths().to_numpy().astype(np.int64)
            strip = np.zeros(len(sizes), np.int64)
            for d in np.unique(sizes):
                here = sizes == d
                x = _unit(_matrix(batch.column(1).filter(pa.array(here))))
                strip[here] = np.floor(x @ axes[d][:, 0] / width)
            yield pa.record_batch([*batch.columns, pa.array(strip)], [*batch.schema.names, "strip"])

    schema = f"rep long, vector {same.schema['vector'].dataType.simpleString()}, copies long, kind long, strip long"
    kind = F.xxhash64("label", F.size("vector")).alias("kind")
    placed = stored(same.select(F.col("rep").cast("long"), "vector", "copies", kind).mapInArrow(place, schema), "strips")
    cuts = placed.groupBy("kind", "strip").agg(F.ceil(F.count("*") / TILE).cast("int").alias("cuts"))
    cuts = stored(cuts, "cuts")
    parts = cuts.select("kind", "strip", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)).alias("part"))
    ahead = parts.select("*", F.explode(F.array(F.col("strip"), F.col("strip") + 1)).alias("to"))
    one, two = ahead.alias("one"), parts.alias("two")
    tiles = one.join(two, (F.col("one.kind") == F.col("two.kind")) & (F.col("to") == F.col("two.strip")))
    tiles = tiles.where("one.strip < two.strip OR one.part <= two.part")
    alone = F.expr("one.strip = two.strip AND one.part = two.part")
    tile = F.xxhash64("one.kind", "one.strip", "one.part", "two.strip", "two.part").alias("tile")
    sides = tiles.select("one.kind", "one.strip", "one.part", F.when(alone, 0).otherwise(1).alias("side"), tile).union(
        tiles.where(~alone).select("two.kind", "two.strip", "two.part", F.lit(2).alias("side"), tile)
    )
    cut = placed.join(cuts, ["kind", "strip"]).withColumn("part", F.pmod(F.xxhash64("rep"), F.col("cuts")).cast("int"))
    cut = cut.join(stored(sides, "tiles"), ["kind", "strip", "part"]).select("tile", "side", "rep", "copies", "vector")
    found = cut.groupBy("tile").applyInArrow(
        lambda t: _compare(t, axes, least_cosine), "rep long, links long, root long"
    )
    found = stored(found, "vector-links")
    groups = connected_components(found, "rep", "root")
    counts = found.groupBy("rep").agg(F.sum("links").alias("links"))
    classes = same.join(counts, "rep", "left").join(groups, F.col("rep") == F.col("node"), "left")
    classes = stored(
        classes.select(
            "label",
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "rep").alias("component"),
            "first",
        ),
        "vector-classes",
    )
    firsts = stored(classes.groupBy("component").agg(F.min("first").alias("kept")), "kept-vectors")
    classes = stored(classes.drop("first").join(firsts, "component"), "vector-components")
    single = rows.where("NOT sound").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").cast("long").alias("component_id"), F.lit(True).alias("is_first")
    )
    linked = rows.where("sound").join(classes, ["label", "vector"]).select(
        "vec_id", "n_links", F.col("kept.vec_id").cast("long").alias("component_id"), (F.col("row") == F.col("kept.row")).alias("is_first")
    )
    kept = F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)).alias("kept")
    return linked.union(single).select("vec_id", "n_links", "component_id", kept, "is_first")


def embedding_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of 0.98 or more inside a label."""
    return linked_vectors(read(spark, source_dir, "embeddings"), least_cosine=0.98)
