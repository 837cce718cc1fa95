"""SimHash near-duplicates, found with vantage-point partitions.

Every text gets a 64-bit fingerprint; texts whose fingerprints differ in few
bits are linked. Random fingerprints lie about 32 bits apart, where the
triangle bound of a vantage point hardly prunes, so one tree over all of them
would compare nearly everything with everything. The fingerprints are
therefore first cut into blocks of bits: two fingerprints at most ``r`` bits
apart agree in at least one of ``r + 1`` blocks. Each block value is a shard,
and inside a shard vantage-point trees find the exact pairs.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keepsake.llm.components import connected_components
from keepsake.llm.forest import Forest
from keepsake.llm.tables import read, stored

#: Members of a shard that one task compares; larger shards are cut by distance to a vantage point.
SHARD_MEMBERS = 16_384
#: Members of a tree's leaf, compared without further pruning.
LEAF = 128


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The SimHash of a whole UTF-8 text: a bit is 1 if set in over half of the shingles' hashes.

    Words are runs of anything but ASCII white space, A-Z lower-cased. A text
    shorter than a shingle counts as one shingle; without a word it gets zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = [end - 1 for end in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(end + 1 for end in ends[:-1])]
    digest = xxhash.xxh64_intdigest
    last = ends[shingle_words - 1 :] or [len(line)]
    hashes = np.fromiter((digest(line[s:e], 42) for s, e in zip(starts, last)), np.uint64, len(last))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[at : at + 65_536].astype("<u8").view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``fp`` (the fingerprint's 64 bits as a long) of every row."""

    def run(batches):
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(np.array(found, np.uint64).view(np.int64))], ["id", "fp"])

    slim = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return slim.mapInArrow(run, "id long, fp long")


def distance(a, b) -> np.ndarray:
    """Differing bits, element by element."""
    return np.bitwise_count(a ^ b)


def link_within(codes: np.ndarray, members: np.ndarray, queries: np.ndarray, radius: int, forest: Forest) -> None:
    """Join each query with every member at most ``radius`` bits away.

    Walks a vantage-point tree over the members, all queries at once. A branch
    is entered only by queries whose distance to the vantage point leaves room
    for a partner there. Pairs already joined are not listed again, so a group
    of near copies costs no list of all its pairs.
    """
    todo = [(members, queries)]
    while todo:
        members, queries = todo.pop()
        if not len(members) or not len(queries):
            continue
        if len(members) > LEAF:
            point = codes[members[0]]
            away = distance(codes[members], point)
            middle = int(np.median(away))
            if (away > middle).any():
                asked = distance(codes[queries], point).astype(int)
                todo.append((members[away <= middle], queries[asked <= middle + radius]))
                todo.append((members[away > middle], queries[asked > middle - radius]))
                continue
        for i in range(0, len(members), LEAF):
            some = members[i : i + LEAF]
            for j in range(0, len(queries), 2048):
                ask = queries[j : j + 2048]
                near = distance(codes[ask][:, None], codes[some][None, :]) <= radius
                near &= forest.root[ask][:, None] != forest.root[some][None, :]
                q, m = np.nonzero(near)
                if len(q):
                    forest.join(ask[q], some[m])


def _link_shards(table: pa.Table, radius: int) -> pa.Table:
    """Links inside each shard of a bundle of shards."""
    shard = table["shard"].to_numpy()
    order = np.argsort(shard, kind="stable")
    shard, codes = shard[order], table["fp"].to_numpy()[order].view(np.uint64)
    forest = Forest(len(codes))
    edge = np.flatnonzero(np.diff(shard)) + 1
    starts, ends = np.r_[0, edge], np.r_[edge, len(shard)]
    small = ends - starts <= LEAF
    is_small = np.repeat(small, ends - starts)
    for step in range(1, int((ends - starts)[small].max(initial=0))):
        a = np.flatnonzero(is_small[:-step] & (shard[:-step] == shard[step:]))
        a = a[distance(codes[a], codes[a + step]) <= radius]
        forest.join(a, a + step)
    for s, e in zip(starts[~small], ends[~small]):
        every = np.arange(s, e)
        link_within(codes, every, every, radius, forest)
    return _as_links(forest, table["rep"].to_numpy()[order])


def _link_tile(table: pa.Table, radius: int) -> pa.Table:
    """Links between the two sides of one tile of a large shard."""
    codes, side = table["fp"].to_numpy().view(np.uint64), table["side"].to_numpy()
    forest = Forest(len(codes))
    link_within(codes, np.flatnonzero(side != 1), np.flatnonzero(side != 2), radius, forest)
    return _as_links(forest, table["rep"].to_numpy())


def _as_links(forest: Forest, rep: np.ndarray) -> pa.Table:
    item, root = forest.links()
    return pa.table({"a": pa.array(rep[item], pa.int64()), "b": pa.array(rep[root], pa.int64())})


def block_shards(fp: Column, radius: int) -> Column:
    """Per block of bits one shard number: the block's place above the block's value."""
    n = radius + 1
    cuts = [64 * i // n for i in range(n + 1)]
    return F.array(
        *[
            F.shiftrightunsigned(fp, lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1)) + F.lit(i << 58)
            for i, (lo, hi) in enumerate(zip(cuts, cuts[1:]))
        ]
    )


def near_links(codes: DataFrame, radius: int, shard_members: int = SHARD_MEMBERS) -> DataFrame:
    """``a``, ``b``: links that join all fingerprints at most ``radius`` bits apart.

    ``codes`` holds distinct fingerprints ``fp``, each with the number ``rep``
    that stands for it, and is read several times: pass a stored table. Links
    are a spanning set, not all pairs.
    """
    if not 0 < radius < 16:
        raise ValueError("the bit distance must be from 1 to 15")
    members = codes.select("fp", "rep", F.explode(block_shards(F.col("fp"), radius)).alias("shard"))
    large = members.groupBy("shard").agg(F.count("*").alias("n"), F.min("fp").alias("point"))
    large = stored(large.where(F.col("n") > shard_members).select("shard", "point"), "large-shards")
    some_large = not large.isEmpty()

    usual = members.join(large, "shard", "left_anti") if some_large else members
    bundles = max(1, codes.count() // (shard_members // 4))
    usual = usual.withColumn("bundle", F.pmod(F.xxhash64("shard"), F.lit(bundles)) + F.shiftright("shard", 58) * bundles)
    links = usual.groupBy("bundle").applyInArrow(lambda t: _link_shards(t, radius), "a long, b long")
    if not some_large:
        return links

    # Shells of equal distance to the shard's vantage point, cut further where one is large.
    away = F.bit_count(F.col("fp").bitwiseXOR(F.col("point")))
    shells = members.join(large, "shard").select("shard", "fp", "rep", away.alias("away"))
    cuts = shells.groupBy("shard", "away").agg(F.ceil(F.count("*") / (shard_members // 2)).cast("int").alias("cuts"))
    cuts = stored(cuts, "shells")
    parts = cuts.select("shard", "away", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)).alias("part"))
    one, two = parts.alias("one"), parts.alias("two")
    reach = F.col("two.away") - F.col("one.away")
    tiles = one.join(two, F.col("one.shard") == F.col("two.shard")).where(
        (reach > 0) & (reach <= radius) | (reach == 0) & (F.col("two.part") >= F.col("one.part"))
    )
    tile = F.xxhash64("one.shard", "one.away", "one.part", "two.away", "two.part").alias("tile")
    alone = (reach == 0) & (F.col("one.part") == F.col("two.part"))
    left = tiles.select("one.shard", "one.away", "one.part", F.when(alone, 0).otherwise(1).alias("side"), tile)
    right = tiles.where(~alone).select("two.shard", "two.away", "two.part", F.lit(2).alias("side"), tile)
    tiles = stored(left.union(right), "tiles")
    cut = shells.join(cuts, ["shard", "away"]).withColumn("part", F.pmod(F.xxhash64("fp"), F.col("cuts")).cast("int"))
    cut = cut.join(tiles, ["shard", "away", "part"]).select("tile", "side", "fp", "rep")
    return links.union(cut.groupBy("tile").applyInArrow(lambda t: _link_tile(t, radius), "a long, b long"))


def near_duplicates(
    docs: DataFrame, shingle_words: int, max_bits: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``fingerprint``, ``component_id`` for every row of ``docs``.

    ``fingerprint`` is 16 hexadecimal digits; ``component_id`` is the smallest
    id reachable over fingerprints at most ``max_bits`` apart. NULL and empty
    texts share fingerprint zero, linked like any other. Repeated rows stay.
    Rows with a NULL id link nothing, but get the component of their
    fingerprint if a row with an id has it, else NULL. Other columns are ignored.
    """
    marks = stored(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    codes = stored(marks.groupBy("fp").agg(F.min("id").alias("rep")).where("rep IS NOT NULL"), "codes")
    groups = connected_components(near_links(codes, max_bits), "a", "b")
    classes = codes.join(groups, F.col("rep") == F.col("node"), "left")
    classes = stored(classes.select("fp", F.coalesce("component", "rep").alias("component_id")), "classes")
    return marks.join(classes, "fp", "left").select(
        F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents: 4-word shingles, at most 4 differing bits."""
    return near_duplicates(read(spark, source_dir, "documents"), shingle_words=4, max_bits=4)
