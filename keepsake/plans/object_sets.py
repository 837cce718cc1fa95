"""Sets of objects that the sessions of a role commonly read together, as a basis for smaller roles.

Only closed sets are reported: those that no further object could join without
losing a session. Every other common set is part of a closed one with as many
sessions, so nothing is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepsake.functions.objects import object_ids
from keepsake.sources.scan import read_table
from keepsake.sources.storage import stored

#: Least sessions that read a whole set.
LEAST_SESSIONS = 5
#: Different baskets that one task searches at once; larger groups are divided first.
MOST_BASKETS = 20_000

SETS = "role_name string, object_ids array<bigint>, sessions long, used long"


def closed_sets(baskets: list[tuple[set[int], int]], prefix: list[int], least: int) -> Iterator[tuple[list[int], int]]:
    """The closed sets whose smallest ids are ``prefix``, with their counts.

    ``baskets`` are all those that contain the prefix, each with its number of
    sessions. A set of baskets is an integer with one bit per basket. Each set
    is grown only by ids above the one added last; if an id below that one is
    in all baskets too, the set is found elsewhere.
    """
    holders: dict[int, int] = {}
    for i, (ids, _) in enumerate(baskets):
        for one in ids:
            holders[one] = holders.get(one, 0) | 1 << i
    digits = max(n for _, n in baskets).bit_length()
    planes = [sum(1 << i for i, (_, n) in enumerate(baskets) if n >> d & 1) for d in range(digits)]

    def sessions(some: int) -> int:
        return sum((some & plane).bit_count() << d for d, plane in enumerate(planes))

    others = [(one, held) for one, held in holders.items() if one not in prefix and sessions(held) >= least]
    waiting = [(prefix, prefix[-1], (1 << len(baskets)) - 1, others)]
    while waiting:
        found, last, within, others = waiting.pop()
        always = [one for one, held in others if held == within]
        if always and min(always) < last:
            continue
        found = found + always
        yield sorted(found), sessions(within)
        others = [(one, held) for one, held in others if held != within]
        for one, held in others:
            if one > last:
                both = [(o, h & held) for o, h in others if o != one]
                waiting.append((found + [one], one, held, [(o, h) for o, h in both if sessions(h) >= least]))


def _divide(spark: SparkSession, groups: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """The prefixes of large groups that are closed sets themselves, and the groups of their longer prefixes."""
    key, last = ["role_name", "prefix"], F.element_at("prefix", -1)
    total = groups.groupBy(*key).agg(F.sum("n").alias("sessions"))
    held = groups.select(*key, "n", F.explode("items").alias("item")).groupBy(*key, "item").agg(F.sum("n").alias("held"))
    held = stored(spark, held, "object-counts")
    same = lambda a, b: a["role_name"].eqNullSafe(b["role_name"]) & (a["prefix"] == b["prefix"])
    seen = held.join(total, same(held, total)).select(held["role_name"], held["prefix"], "item", "held", "sessions")
    always = (F.col("held") == F.col("sessions")) & ~F.array_contains("prefix", F.col("item.id"))
    seen = seen.groupBy(*key, "sessions").agg(
        F.min(F.when(always, F.col("item.id"))).alias("next"),
        F.max(F.when(F.array_contains("prefix", F.col("item.id")), F.col("item.used"))).alias("used"),
    )
    # an id below the last one that all baskets hold: these sets belong to another prefix
    seen = stored(spark, seen.where(F.col("next").isNull() | (F.col("next") > last)), "object-prefixes")
    whole = seen.where("next IS NULL").select("role_name", F.col("prefix").alias("object_ids"), "sessions", "used")
    steps = held.join(seen, same(held, seen)).where(
        (F.col("held") >= least) & (F.col("item.id") > F.element_at(held["prefix"], -1))
        & (F.col("next").isNull() | (F.col("item.id") <= F.col("next")))
    ).select(held["role_name"], held["prefix"], F.col("item.id").alias("step"))
    rows = groups.select(*key, "items", "n", F.explode("items.id").alias("id"))
    longer = rows.join(steps, same(rows, steps) & (rows["id"] == steps["step"])).select(
        rows["role_name"], F.concat(rows["prefix"], F.array("id")).alias("prefix"), "items", "n"
    )
    return whole, longer


def common_sets(
    spark: SparkSession, baskets: DataFrame, least: int = LEAST_SESSIONS, most_baskets: int = MOST_BASKETS
) -> DataFrame:
    """``role_name``, ``object_ids``, ``sessions``, ``used`` for all closed sets of two or more objects.

    ``baskets`` has ``role_name``, ``items`` (structs of ``id`` and ``used``, the
    role's sessions with that object) and ``n``, the sessions with just these
    items. Baskets are grouped by each object they hold; groups of more than
    ``most_baskets`` are divided by a second object, and so on.
    """
    def search(group: pd.DataFrame) -> pd.DataFrame:
        used = {i["id"]: i["used"] for items in group["items"] for i in items}
        rows = [({i["id"] for i in items}, int(n)) for items, n in zip(group["items"], group["n"])]
        found = closed_sets(rows, list(group["prefix"].iloc[0]), least)
        role = group["role_name"].iloc[0]
        sets = [(role, ids, n, max(used[i] for i in ids)) for ids, n in found if len(ids) > 1]
        return pd.DataFrame(sets, columns=["role_name", "object_ids", "sessions", "used"])

    key, found = ["role_name", "prefix"], []
    groups = baskets.select("role_name", F.explode("items.id").alias("id"), "items", "n")
    groups = groups.select("role_name", F.array("id").alias("prefix"), "items", "n")
    while True:
        large = groups.groupBy(*key).count().where(F.col("count") > most_baskets)
        large = stored(spark, large.select(F.col("role_name").alias("role"), F.col("prefix").alias("start")), "large-groups")
        among = groups["role_name"].eqNullSafe(large["role"]) & (groups["prefix"] == large["start"])
        if large.isEmpty():
            found.append(groups.groupBy(*key).applyInPandas(search, SETS))
            return reduce(DataFrame.union, found)
        found.append(groups.join(large, among, "left_anti").groupBy(*key).applyInPandas(search, SETS))
        whole, longer = _divide(spark, stored(spark, groups.join(large, among, "left_semi"), "large-groups"), least)
        found.append(whole.where(F.size("object_ids") > 1))
        groups = stored(spark, longer, "object-groups")


def objects_used_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per role, each closed set of objects that at least five of its sessions read.

    ``share`` is the part of the role's sessions that read the whole set;
    ``confidence`` is that part among the sessions that read its most used
    object. Sessions that read no object don't count, and neither does how
    often a session read one. Statements without a role or session form a
    group of their own.
    """
    statements = read_table(spark, source_dir, "query_history").select("query_id", "role_name", "session_id")
    access = read_table(spark, source_dir, "access_history")
    reads = access.select("query_id", F.explode(object_ids("direct_objects_accessed")).alias("id")).where("id IS NOT NULL")
    reads = reads.join(statements, "query_id").select("role_name", "session_id", "id").distinct()
    reads = stored(spark, reads, "session-objects")
    roles = reads.groupBy("role_name").agg(F.count_distinct(F.struct("session_id")).alias("all"))
    roles = roles.withColumnRenamed("role_name", "role")
    used = reads.groupBy(F.col("role_name").alias("role"), F.col("id").alias("object")).agg(F.count("*").alias("used"))
    used = used.where(F.col("used") >= LEAST_SESSIONS)
    common = reads.join(used, F.col("role_name").eqNullSafe(F.col("role")) & (F.col("id") == F.col("object")))
    baskets = common.groupBy("role_name", "session_id").agg(F.sort_array(F.collect_list(F.struct("id", "used"))).alias("items"))
    baskets = stored(spark, baskets.groupBy("role_name", "items").agg(F.count("*").alias("n")), "baskets")
    sets = common_sets(spark, baskets)
    return sets.join(roles, F.col("role_name").eqNullSafe(F.col("role"))).select(
        "role_name", "object_ids", "sessions",
        (F.col("sessions") / F.col("all")).alias("share"), (F.col("sessions") / F.col("used")).alias("confidence"),
    )
