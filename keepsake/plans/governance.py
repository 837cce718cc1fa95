"""Grant, tag and object-access reports for governance reviews."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keepsake.functions.objects import OBJECT_LIST_COLUMNS, explode_columns, explode_objects, object_ids
from keepsake.functions.timecols import to_micros, ts_lit, utc, utc_date
from keepsake.operators.incremental import latest, unseen
from keepsake.sources.scan import read_table

ADMIN_ROLES = ("ACCOUNTADMIN", "SECURITYADMIN", "SYSADMIN", "USERADMIN")
MEMBERSHIP_AS_OF = utc("2026-11-15 00:00:00")


def _normal_tag_value(col: str = "tag_value"):
    """Tag value trimmed of surrounding white space and upper-cased."""
    return F.upper(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))


# ---- grants -------------------------------------------------------------------


def role_membership_as_of(spark: SparkSession, source_dir: str, as_of: datetime = MEMBERSHIP_AS_OF) -> DataFrame:
    """Which users held which roles at ``as_of``, from the grant history."""
    at = ts_lit(to_micros(as_of))
    g = read_table(spark, source_dir, "grants_to_users")
    in_force = g.where((F.col("created_on") <= at) & (F.col("deleted_on").isNull() | (F.col("deleted_on") > at)))
    return in_force.groupBy("grantee_name", "role").agg(F.max("created_on").alias("granted_since"))


OPEN_END = 9_223_372_036_854_775_807


def grant_validity_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user and role, the intervals a grant was in force.

    Grant rows ``[created_on, deleted_on)`` (open while not revoked) that
    overlap or touch are merged; a re-grant after a revocation starts a new
    interval. The window runs per (user, role) pair, which holds only that
    pair's few grant rows.
    """
    g = read_table(spark, source_dir, "grants_to_users").where(F.col("created_on").isNotNull())
    g = g.select("grantee_name", "role", "created_on",
                 F.coalesce(F.unix_micros("deleted_on"), F.lit(OPEN_END)).alias("__end"))
    w = Window.partitionBy("grantee_name", "role").orderBy("created_on", "__end")
    prev_end = F.max("__end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(prev_end.isNull() | (F.unix_micros("created_on") > prev_end), 1).otherwise(0)
    g = g.withColumn("__start", starts).withColumn(
        "__island", F.sum("__start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    merged = g.groupBy("grantee_name", "role", "__island").agg(
        F.min("created_on").alias("valid_from"), F.max("__end").alias("__to"), F.count(F.lit(1)).alias("grants")
    )
    return merged.select(
        "grantee_name", "role", "valid_from",
        F.when(F.col("__to") != OPEN_END, F.timestamp_micros("__to")).alias("valid_to"),
        "grants",
    )


GRANT_IDENTITY = ["privilege", "granted_on", "table_catalog", "table_schema", "name", "grantee_name"]


def current_grants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest version of each role privilege grant, revoked ones excluded."""
    g = read_table(spark, source_dir, "grants_to_roles")
    order = [
        F.col("modified_on").desc_nulls_last(),
        F.col("deleted_on").isNull().asc(),
        F.col("created_on").desc_nulls_last(),
        F.col("grant_option").desc_nulls_last(),
        F.col("granted_by").asc_nulls_last(),
    ]
    newest = latest(g, GRANT_IDENTITY, order)
    return newest.where(F.col("deleted_on").isNull()).select(
        *GRANT_IDENTITY, "grant_option", "granted_by", "created_on", "modified_on"
    )


def privilege_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grants and revocations to users, roles and database roles as one event log.

    Each table is scanned once: every row yields a GRANT and, when revoked, a
    REVOKE event through one ``explode``, with no shuffle.
    """
    out = None
    for table in ("grants_to_users", "grants_to_roles", "grants_to_database_roles"):
        df = read_table(spark, source_dir, table)
        if table == "grants_to_users":
            privilege = F.col("role")
            obj = F.lit(None).cast("string")
        else:
            privilege = F.col("privilege")
            obj = F.concat_ws(".", "table_catalog", "table_schema", "name")
        events = F.array(
            F.struct(F.col("created_on").alias("t"), F.lit("GRANT").alias("a")),
            F.struct(F.col("deleted_on").alias("t"), F.lit("REVOKE").alias("a")),
        )
        part = df.select(
            F.explode(events).alias("e"),
            F.col("granted_to").alias("grantee_type"),
            "grantee_name",
            privilege.alias("privilege"),
            obj.alias("object_name"),
        ).select(
            F.col("e.t").alias("event_time"),
            F.col("e.a").alias("action"),
            "grantee_type",
            "grantee_name",
            "privilege",
            "object_name",
            F.lit(table).alias("source_table"),
        ).where(F.col("event_time").isNotNull())
        out = part if out is None else out.unionByName(part)
    return out


def revocations_missed(source: DataFrame, archive: DataFrame) -> DataFrame:
    """Source revocations of grants the archive holds without that revocation.

    A source row with a ``deleted_on`` qualifies when the archive has a row
    equal on (created_on, role, grantee_name, granted_by), NULL-safely, but
    none that also carries the same ``deleted_on``.
    """
    keys = ["created_on", "role", "grantee_name", "granted_by"]
    revoked = source.where(F.col("deleted_on").isNotNull())
    held = archive.select(*[F.col(k).alias(f"__{k}") for k in keys]).distinct()
    cond = None
    for k in keys:
        c = revoked[k].eqNullSafe(held[f"__{k}"])
        cond = c if cond is None else cond & c
    matched = revoked.join(held, cond, "left_semi")
    missed = unseen(matched, archive, keys + ["deleted_on"], null_safe=True)
    return missed.select("grantee_name", "role", "created_on", "deleted_on")


def privileged_role_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statements under administrative roles, per user, role and UTC day."""
    q = read_table(spark, source_dir, "query_history").where(
        F.col("role_name").isin(*ADMIN_ROLES) & F.col("start_time").isNotNull()
    )
    return q.groupBy("user_name", "role_name", utc_date("start_time").alias("query_date")).agg(
        F.count(F.lit(1)).alias("statements"),
        F.sort_array(F.collect_set("query_type")).alias("query_types"),
        F.count_if(F.col("execution_status") != "SUCCESS").cast("bigint").alias("failed"),
    )


# ---- tags -----------------------------------------------------------------------


def tag_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of live objects per database carrying each tag."""
    live = read_table(spark, source_dir, "tag_references").where(F.col("object_deleted").isNull())
    tagged = live.groupBy("object_database", "tag_name").agg(F.count_distinct("object_id").alias("tagged_objects"))
    objects = live.groupBy(F.col("object_database").alias("__db")).agg(F.count_distinct("object_id").alias("objects"))
    j = tagged.join(objects, tagged.object_database.eqNullSafe(objects["__db"]))
    return j.select(
        "object_database",
        "tag_name",
        "tagged_objects",
        "objects",
        (F.col("tagged_objects") / F.col("objects")).alias("coverage"),
    )


def tag_value_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tag values that differ only in case or surrounding white space."""
    t = read_table(spark, source_dir, "tag_references").where(F.col("tag_value").isNotNull())
    g = t.groupBy("tag_name", _normal_tag_value().alias("normal_value")).agg(
        F.sort_array(F.collect_set("tag_value")).alias("variants"),
        F.count(F.lit(1)).alias("rows"),
    )
    return g.where(F.size("variants") >= 2)


TAG_IDENTITY = ["tag_id", "object_id", "column_id"]


def tag_change_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every recorded change of value or deletion per tag assignment, in load order."""
    t = read_table(spark, source_dir, "stg_tag_references").select(
        *TAG_IDENTITY, "archived_at", "tag_value", "object_deleted"
    ).distinct()
    w = Window.partitionBy(*TAG_IDENTITY).orderBy(
        F.col("archived_at").asc_nulls_first(),
        F.col("tag_value").asc_nulls_first(),
        F.col("object_deleted").asc_nulls_first(),
    )
    prev = (
        t.withColumn("__n", F.row_number().over(w))
        .withColumn("old_value", F.lag("tag_value").over(w))
        .withColumn("old_deleted", F.lag("object_deleted").over(w))
    )
    changed = prev.where(
        (F.col("__n") > 1)
        & (~F.col("old_value").eqNullSafe(F.col("tag_value")) | ~F.col("old_deleted").eqNullSafe(F.col("object_deleted")))
    )
    return changed.select(
        *TAG_IDENTITY,
        F.col("archived_at").alias("changed_at"),
        "old_value",
        F.col("tag_value").alias("new_value"),
        "old_deleted",
        F.col("object_deleted").alias("new_deleted"),
    )


# ---- object access --------------------------------------------------------------


def direct_objects(spark: SparkSession, source_dir: str) -> DataFrame:
    acc = read_table(spark, source_dir, "access_history")
    return explode_objects(acc, "direct_objects_accessed", ["query_id", "user_name", "query_start_time"])


def object_access_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Direct reads per object and UTC day, with distinct statements and users."""
    o = direct_objects(spark, source_dir).where(
        F.col("query_start_time").isNotNull() & F.col("object_id").isNotNull()
    )
    return o.groupBy(utc_date("query_start_time").alias("access_date"), "object_id").agg(
        F.min("object_name").alias("object_name"),
        F.count(F.lit(1)).alias("accesses"),
        F.count_distinct("query_id").alias("queries"),
        F.count_distinct("user_name").alias("users"),
    )


def column_access_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column-level read counts over the whole period."""
    cols = explode_columns(direct_objects(spark, source_dir), ["query_id", "user_name", "query_start_time"])
    cols = cols.where(F.col("column_id").isNotNull())
    return cols.groupBy("column_id").agg(
        F.min("object_id").alias("object_id"),
        F.min("column_name").alias("column_name"),
        F.count_distinct("query_id").alias("queries"),
        F.count_distinct("user_name").alias("users"),
        F.max("query_start_time").alias("last_read"),
    )


def sensitive_column_access(spark: SparkSession, source_dir: str) -> DataFrame:
    """Who read columns that carry a live PII tag."""
    tags = read_table(spark, source_dir, "tag_references").where(
        (F.col("tag_name") == "PII")
        & (F.col("domain") == "COLUMN")
        & F.col("object_deleted").isNull()
        & F.col("column_id").isNotNull()
    )
    pii = tags.groupBy(F.col("column_id").alias("__cid")).agg(F.min(_normal_tag_value()).alias("tag_value"))
    reads = explode_columns(direct_objects(spark, source_dir), ["query_id", "user_name", "query_start_time"])
    j = reads.join(pii, reads.column_id == pii["__cid"])
    return j.groupBy("user_name", "column_id").agg(
        F.min("tag_value").alias("tag_value"),
        F.count_distinct("query_id").alias("reads"),
        F.min("query_start_time").alias("first_read"),
        F.max("query_start_time").alias("last_read"),
    )


def unused_objects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tagged or depended-on objects that no statement read or changed."""
    tags = read_table(spark, source_dir, "tag_references").where(F.col("object_deleted").isNull())
    deps = read_table(spark, source_dir, "object_dependencies")
    known = (
        tags.select("object_id", "object_name")
        .unionByName(deps.select(F.col("referenced_object_id").alias("object_id"), F.col("referenced_object_name").alias("object_name")))
        .unionByName(deps.select(F.col("referencing_object_id").alias("object_id"), F.col("referencing_object_name").alias("object_name")))
        .where(F.col("object_id").isNotNull())
        .groupBy("object_id")
        .agg(F.min("object_name").alias("object_name"))
    )
    lists = F.concat(*[object_ids(c) for c in OBJECT_LIST_COLUMNS])
    used = read_table(spark, source_dir, "access_history").select(F.explode(lists).alias("object_id"))
    return unseen(known, used.where(F.col("object_id").isNotNull()), ["object_id"], null_safe=False)


def heavy_hitter_objects(spark: SparkSession, source_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` most-read objects from the nested access records.

    Counts are exact: a grouped count is partially aggregated on every map
    task, so the shuffle carries one row per object per task, and the top-k
    is taken per partition before the final merge.
    """
    o = direct_objects(spark, source_dir).where(F.col("object_id").isNotNull())
    counts = o.groupBy("object_id").agg(F.count(F.lit(1)).alias("estimated_reads"))
    return counts.orderBy(F.col("estimated_reads").desc(), F.col("object_id").asc()).limit(k)
