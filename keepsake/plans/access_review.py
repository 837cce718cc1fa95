"""Who used which objects, under which role, from where, and what data moved.

These reports join access records with query history, logins and grants, and
follow each record's JSON object lists (see ``functions.objects``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepsake.functions.objects import explode_objects, object_ids
from keepsake.plans.governance import current_grants
from keepsake.sources.scan import read_table
from keepsake.sources.storage import stored


def _statements(spark: SparkSession, source_dir: str, column: str) -> DataFrame:
    """One row per statement id in query history, with ``column``."""
    return read_table(spark, source_dir, "query_history").where(F.col("query_id").isNotNull()).select(
        "query_id", column
    ).distinct()


def access_without_grant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statements that read an object under a role without any privilege on it at that time.

    Only privileges granted to the role itself count, not inherited ones. A
    statement that lists an object several times gives one row.
    """
    access = read_table(spark, source_dir, "access_history")
    reads = explode_objects(access, "direct_objects_accessed", ["query_id", "query_start_time", "user_name"])
    reads = reads.where(F.col("object_name").isNotNull()).select(
        "query_id", "object_name", "query_start_time", "user_name"
    ).distinct()
    roles = _statements(spark, source_dir, "role_name").where(F.col("role_name").isNotNull())
    used = reads.join(roles, "query_id")
    grants = read_table(spark, source_dir, "grants_to_roles").where(F.col("granted_to") == "ROLE").select(
        "grantee_name", "created_on", "deleted_on",
        F.concat("table_catalog", F.lit("."), "table_schema", F.lit("."), "name").alias("granted_name"),
    )
    held = (
        (used.role_name == grants.grantee_name)
        & (used.object_name == grants.granted_name)
        & (grants.created_on <= used.query_start_time)
        & (grants.deleted_on.isNull() | (grants.deleted_on > used.query_start_time))
    )
    return used.join(grants, held, "left_anti").select(
        "query_id", "object_name", "query_start_time", "user_name", "role_name"
    )


def object_access_origins(spark: SparkSession, source_dir: str) -> DataFrame:
    """From which client addresses each object was read, by how many users and when.

    The address is that of the login behind the statement. The login source
    is preferred; the archive fills in expired logins. Reads whose login no
    table holds form a group with a NULL address.
    """
    source, archive = [
        read_table(spark, source_dir, table).select("event_id", F.col("client_ip").alias(name), F.lit(None).alias(other))
        for table, name, other in (("login_history", "now", "kept"), ("stg_login_history", "kept", "now"))
    ]
    logins = source.unionByName(archive).where(F.col("event_id").isNotNull()).groupBy("event_id").agg(
        F.coalesce(F.min("now"), F.min("kept")).alias("client_ip")
    )
    origins = _statements(spark, source_dir, "authn_event_id").join(
        logins, F.col("authn_event_id") == F.col("event_id")
    ).select("query_id", "client_ip")
    access = read_table(spark, source_dir, "access_history")
    reads = explode_objects(access, "direct_objects_accessed", ["query_id", "user_name", "query_start_time"])
    reads = reads.where(F.col("object_id").isNotNull())
    names = reads.groupBy("object_id").agg(F.min("object_name").alias("object_name"))
    per_origin = reads.join(origins, "query_id", "left").groupBy("object_id", "client_ip").agg(
        F.count_distinct("query_id").alias("statements"),
        F.count_distinct("user_name").alias("users"),
        F.min("query_start_time").alias("first_read"),
        F.max("query_start_time").alias("last_read"),
    )
    return per_origin.join(names, "object_id").select(
        "object_id", "client_ip", "object_name", "statements", "users", "first_read", "last_read"
    )


def object_data_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which objects feed which others: statements that read the one and changed the other."""
    access = read_table(spark, source_dir, "access_history")
    moved = access.select(
        "query_id", "user_name", "query_start_time",
        F.array_distinct(object_ids("objects_modified")).alias("targets"),
        F.explode(F.array_distinct(object_ids("base_objects_accessed"))).alias("source_id"),
    ).withColumn("target_id", F.explode("targets")).where(F.col("source_id") != F.col("target_id"))
    flows = moved.groupBy("source_id", "target_id").agg(
        F.count_distinct("query_id").alias("statements"),
        F.count_distinct("user_name").alias("users"),
        F.min("query_start_time").alias("first_moved"),
        F.max("query_start_time").alias("last_moved"),
    )
    listed = explode_objects(access, "base_objects_accessed", []).unionByName(explode_objects(access, "objects_modified", []))
    names = listed.groupBy("object_id").agg(F.min("object_name").alias("object_name"))
    sources = names.select(F.col("object_id").alias("source_id"), F.col("object_name").alias("source_name"))
    targets = names.select(F.col("object_id").alias("target_id"), F.col("object_name").alias("target_name"))
    return flows.join(sources, "source_id").join(targets, "target_id").select(
        "source_id", "target_id", "source_name", "target_name", "statements", "users", "first_moved", "last_moved"
    )


def role_access_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each role's current privileges per object, and whether the role ever used the object.

    Reads and changes both count as use, at any time. Privileges with
    0 statements are candidates for revocation.
    """
    target = ["table_catalog", "table_schema", "name"]
    held = current_grants(spark, source_dir).groupBy(F.col("grantee_name").alias("role_name"), *target).agg(
        F.sort_array(F.collect_set("privilege")).alias("privileges")
    )
    access = read_table(spark, source_dir, "access_history")
    keep = ["query_id", "query_start_time"]
    touched = explode_objects(access, "direct_objects_accessed", keep).unionByName(
        explode_objects(access, "objects_modified", keep)
    )
    used = touched.join(_statements(spark, source_dir, "role_name"), "query_id").groupBy(
        F.col("role_name").alias("used_by"), "object_name"
    ).agg(F.count_distinct("query_id").alias("statements"), F.max("query_start_time").alias("last_used"))
    full_name = F.concat("table_catalog", F.lit("."), "table_schema", F.lit("."), "name")
    matched = held.join(used, (F.col("role_name") == F.col("used_by")) & (full_name == F.col("object_name")), "left")
    return matched.select(
        "role_name", *target, "privileges", F.coalesce("statements", F.lit(0)).cast("bigint").alias("statements"), "last_used"
    )


def sensitive_data_spread(spark: SparkSession, source_dir: str, tag_name: str = "PII") -> DataFrame:
    """Untagged objects that received data of tagged ones, directly or through others, and when first.

    A statement passes data on if it reads an object that is tagged or
    received such data strictly before it. Each round follows only the
    objects whose time of receipt was found or moved earlier in the last one,
    and ends when there are none; its results are written to the shared
    folder, which keeps the plan short.
    """
    tagged = read_table(spark, source_dir, "tag_references").where(
        (F.col("tag_name") == tag_name) & F.col("object_deleted").isNull() & F.col("object_id").isNotNull()
    ).select("object_id").distinct()
    access = read_table(spark, source_dir, "access_history")
    flows = access.select(
        F.unix_micros("query_start_time").alias("moved_at"),
        F.array_distinct(object_ids("objects_modified")).alias("targets"),
        F.explode(F.array_distinct(object_ids("base_objects_accessed"))).alias("source_id"),
    ).select("moved_at", "source_id", F.explode("targets").alias("target_id"))
    flows = flows.where(F.col("moved_at").isNotNull() & (F.col("source_id") != F.col("target_id"))).distinct()
    flows = stored(spark, flows.join(tagged, F.col("target_id") == F.col("object_id"), "left_anti"), "data-flows")

    # Tagged objects hold their data from the start, before any statement.
    changed = tagged.withColumn("since", F.lit(-(2**63)))
    held = stored(spark, changed.where(F.lit(False)), "data-held")
    while True:
        reached = flows.join(changed, (F.col("source_id") == F.col("object_id")) & (F.col("moved_at") > F.col("since")))
        reached = reached.groupBy(F.col("target_id").alias("object_id")).agg(F.min("moved_at").alias("found"))
        earlier = reached.join(held, "object_id", "left").where(F.col("since").isNull() | (F.col("found") < F.col("since")))
        changed = stored(spark, earlier.select("object_id", F.col("found").alias("since")), "data-reached")
        if changed.isEmpty():
            break
        held = stored(spark, held.union(changed).groupBy("object_id").agg(F.min("since").alias("since")), "data-held")
    names = explode_objects(access, "objects_modified", []).groupBy("object_id").agg(F.min("object_name").alias("object_name"))
    return held.join(names, "object_id", "left").select(
        "object_id", "object_name", F.timestamp_micros("since").alias("received_at")
    )
