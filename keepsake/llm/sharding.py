"""Balanced label propagation: keep linked documents in one of several even shards."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepsake.llm.tables import numbered, read, running_total, stored

MOST_ROUNDS = 5


def _accepted(flows: dict[tuple[int, int], int], load: list[int], capacity: int) -> list[float]:
    """Per shard, the share of the documents wanting in that its quota admits.

    A shard has room for what it lacks and for what leaves it.
    """
    n = len(load)
    share = [1.0] * n
    for _ in range(20):
        leave = [sum(flows.get((i, j), 0) * share[j] for j in range(n)) for i in range(n)]
        enter = [sum(flows.get((i, j), 0) for i in range(n)) for j in range(n)]
        share = [
            min(1.0, max(0.0, (capacity - load[j] + leave[j]) / enter[j])) if enter[j] else 1.0 for j in range(n)
        ]
    return share


def propagate(members: DataFrame, n_shards: int, capacity: int) -> DataFrame:
    """``node``, ``lot``, ``loose``, ``shard`` for every linked node; loose ones have only keys too large for a shard.

    ``members`` is a stored table of ``node``, ``key``: nodes with a key in
    common are neighbours. Every round, each key names the shard where most of
    its nodes are, each node wants to go where most of its keys point, and the
    quotas decide how many may. Lots are drawn per key, so that neighbours
    move together; a key with more nodes than a shard holds draws per node.
    """
    sizes = stored(members.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > capacity), "large-keys")
    lot = F.min(F.when(F.col("n").isNull(), F.col("key")).otherwise(F.xxhash64("node", "key"))).alias("lot")
    nodes = members.join(sizes, "key", "left").groupBy("node").agg(lot, F.min(F.col("n").isNotNull()).alias("loose"))
    nodes = stored(nodes.withColumn("shard", F.pmod(F.xxhash64("node"), F.lit(n_shards)).cast("int")), "labels")
    for turn in range(MOST_ROUNDS):
        held = members.join(nodes, "node").groupBy("key", "shard").agg(F.count("*").alias("n"))
        rank = F.struct("n", F.xxhash64("key", "shard"))
        pulls = stored(held.groupBy("key").agg(F.max_by("shard", rank).alias("pull")), "pulls")
        votes = members.join(pulls, "key").groupBy("node", "pull").agg(F.count("*").alias("votes"))
        wanted = votes.groupBy("node").agg(F.max_by("pull", F.struct("votes", -F.col("pull"))).alias("pull"))
        wanted = stored(nodes.join(wanted, "node"), "wanted")
        counts = wanted.groupBy("shard", "pull", "loose").agg(F.count("*").alias("n")).collect()
        if all(r["shard"] == r["pull"] for r in counts):
            break
        # Loose nodes give way: they count for their own quotas only.
        shares = []
        for loose in (False, True):
            load = [sum(r.n for r in counts if r["shard"] == j and (loose or not r.loose)) for j in range(n_shards)]
            flows = {(r["shard"], r["pull"]): r.n for r in counts if r["shard"] != r["pull"] and r.loose == loose}
            shares.append(F.array(*map(F.lit, _accepted(flows, load, capacity))))
        share = F.when(F.col("loose"), shares[1]).otherwise(shares[0])
        draw = F.pmod(F.xxhash64(F.lit(turn), "lot"), F.lit(1 << 20)) / float(1 << 20)
        moved = F.when(draw < F.get(share, F.col("pull")), F.col("pull")).otherwise(F.col("shard"))
        nodes = stored(wanted.select("node", "lot", "loose", moved.alias("shard")), "labels")
    return nodes


def balanced_shards(rows: DataFrame, n_shards: int) -> DataFrame:
    """``node``, ``shard``, ``slot`` for a stored table of ``node`` (unique) and ``keys``.

    ``keys`` is an array; rows that share a key are linked, NULL keys link
    nothing. The shards' row counts differ by one at most, and the slots of
    each are numbered from 0 without a gap. Few links are cut: linked rows
    settle first and the others fill up what is left.
    """
    total = rows.count()
    capacity = -(-total // n_shards)
    every = rows.select("node", F.explode(F.array_distinct("keys")).alias("key")).where("key IS NOT NULL")
    shared = stored(every.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), "shared-keys")
    members = stored(every.join(shared, "key"), "members")
    placed = rows.select("node").join(propagate(members, n_shards, capacity), "node", "left")
    free = F.pmod(F.xxhash64("node"), F.lit(n_shards)).cast("int")
    pieces = max(1, round(total ** (1 / 3)))
    placed = placed.select(
        "node",
        F.coalesce("shard", free).alias("shard"),
        F.when(F.col("lot").isNull(), 2).otherwise(F.col("loose").cast("int")).alias("free"),
        F.pmod(F.xxhash64("lot"), F.lit(pieces)).alias("lots"),
        F.pmod(F.xxhash64("node"), F.lit(pieces)).alias("piece"),
    )
    # Shards keep their first rows up to their quota. Rows without a link stand last and leave first, then
    # those whose links must be cut anyway.
    bucket = ["free", "lots", "piece"]
    placed = running_total(stored(placed, "placed"), ["shard"], bucket, ["node"], F.lit(1), "slot")
    placed = stored(placed, "ranked")
    quota = [total // n_shards + (j < total % n_shards) for j in range(n_shards)]
    sizes = {r["shard"]: r["count"] for r in placed.groupBy("shard").count().collect()}
    kept = [min(quota[j], sizes.get(j, 0)) for j in range(n_shards)]
    room = list(accumulate((q - k for q, k in zip(quota, kept)), initial=0))
    stays = F.col("slot") < F.get(F.array(*map(F.lit, quota)), F.col("shard"))
    moving = stored(placed.where(~stays).drop("slot"), "surplus")
    moving = running_total(moving, [], bucket, ["node"], F.lit(1), "place")
    to = F.size(F.filter(F.array(*map(F.lit, room[1:])), lambda end: end <= F.col("place")))
    shift = F.get(F.array(*[F.lit(k - r) for k, r in zip(kept, room)]), to)
    moving = moving.select("node", to.cast("int").alias("shard"), (F.col("place") + shift).cast("long").alias("slot"))
    return placed.where(stays).select("node", "shard", F.col("slot").cast("long")).union(moving)


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Put all documents into 8 shards with equal row counts, equal texts together.

    NULL texts count as empty. Repeated rows are placed one by one.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, source_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    rows = stored(numbered(docs, "node", F.col("doc_id"), F.col("text_hash")), "documents")
    shards = balanced_shards(rows.select("node", F.array("text_hash").alias("keys")), n_shards=8)
    return rows.join(shards, "node").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
