"""The ten audit feeds: their ordered columns, load rule, cursor and checks.

A feed is one source view of the warehouse's account usage schema, copied
into an append-only staging table and then promoted into a long-term mart
table. Column names, order, cursor columns and not-null rules are those of
the archived views; types are the ones the views deliver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

CURSOR = "cursor"
STRICT_KEY = "strict_key"
NULL_SAFE_KEY = "null_safe_key"


def _parse_ddl(ddl: str) -> tuple[tuple[str, str], ...]:
    out = []
    depth = 0
    token = ""
    for ch in ddl:
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        if ch == "," and depth == 0:
            out.append(token.strip())
            token = ""
        else:
            token += ch
    if token.strip():
        out.append(token.strip())
    pairs = []
    for item in out:
        name, typ = item.split(None, 1)
        pairs.append((name, typ.strip().lower()))
    return tuple(pairs)


@dataclass(frozen=True)
class Feed:
    """Definition of one archived feed."""

    name: str
    ddl: str
    rule: str
    cursor: str | None = None
    loaded_at: str | None = None
    identity: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    typed: tuple[tuple[str, str], ...] = field(init=False)

    def __post_init__(self):
        object.__setattr__(self, "typed", _parse_ddl(self.ddl))

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(n for n, _ in self.typed)

    @property
    def keys(self) -> tuple[str, ...]:
        """Columns a key rule compares: the identity if set, else every column."""
        return self.identity or self.columns

    @property
    def staging_table(self) -> str:
        return f"stg_{self.name}"

    @property
    def mart_table(self) -> str:
        return f"{self.name}_archive"


QUERY_HISTORY = Feed(
    "query_history",
    "query_id STRING, query_text STRING, database_id BIGINT, database_name STRING, schema_id BIGINT, "
    "schema_name STRING, query_type STRING, session_id BIGINT, authn_event_id BIGINT, user_name STRING, "
    "role_name STRING, role_type STRING, warehouse_id BIGINT, warehouse_name STRING, "
    "warehouse_size STRING, warehouse_type STRING, cluster_number BIGINT, query_tag STRING, "
    "execution_status STRING, error_code STRING, error_message STRING, start_time TIMESTAMP, "
    "end_time TIMESTAMP, total_elapsed_time BIGINT, bytes_scanned BIGINT, "
    "percentage_scanned_from_cache DOUBLE, bytes_written BIGINT, bytes_written_to_result BIGINT, "
    "bytes_read_from_result BIGINT, rows_produced BIGINT, rows_inserted BIGINT, rows_updated BIGINT, "
    "rows_deleted BIGINT, rows_unloaded BIGINT, bytes_deleted BIGINT, partitions_scanned BIGINT, "
    "partitions_total BIGINT, bytes_spilled_to_local_storage BIGINT, "
    "bytes_spilled_to_remote_storage BIGINT, bytes_sent_over_the_network BIGINT, compilation_time BIGINT, "
    "execution_time BIGINT, queued_provisioning_time BIGINT, queued_repair_time BIGINT, "
    "queued_overload_time BIGINT, transaction_blocked_time BIGINT, outbound_data_transfer_cloud STRING, "
    "outbound_data_transfer_region STRING, outbound_data_transfer_bytes BIGINT, "
    "inbound_data_transfer_cloud STRING, inbound_data_transfer_region STRING, "
    "inbound_data_transfer_bytes BIGINT, list_external_files_time BIGINT, "
    "credits_used_cloud_services DECIMAL(38,9)",
    CURSOR,
    cursor="start_time",
    loaded_at="start_time",
    identity=("query_id",),
    not_null=("query_id", "start_time", "archived_at"),
)

ACCESS_HISTORY = Feed(
    "access_history",
    "query_id STRING, query_start_time TIMESTAMP, user_name STRING, direct_objects_accessed STRING, "
    "base_objects_accessed STRING, objects_modified STRING, object_modified_by_ddl STRING, "
    "policies_referenced STRING, parent_query_id STRING, root_query_id STRING, event_source STRING, "
    "additional_properties STRING",
    CURSOR,
    cursor="query_start_time",
    loaded_at="query_start_time",
    identity=("query_id",),
    not_null=("query_id", "query_start_time", "archived_at"),
)

LOGIN_HISTORY = Feed(
    "login_history",
    "event_id BIGINT, event_timestamp TIMESTAMP, event_type STRING, user_name STRING, client_ip STRING, "
    "reported_client_type STRING, reported_client_version STRING, first_authentication_factor STRING, "
    "second_authentication_factor STRING, is_success STRING, error_code STRING, error_message STRING, "
    "related_event_id BIGINT, connection STRING, client_private_link_id STRING, "
    "first_authentication_factor_id STRING, second_authentication_factor_id STRING, login_details STRING",
    CURSOR,
    cursor="event_timestamp",
    loaded_at="event_timestamp",
    identity=("event_id",),
    not_null=("event_id", "event_timestamp", "archived_at"),
)

SESSIONS = Feed(
    "sessions",
    "session_id BIGINT, created_on TIMESTAMP, user_name STRING, authentication_method STRING, "
    "login_event_id BIGINT, client_application_version STRING, client_application_id STRING, "
    "client_environment STRING, client_build_id STRING, client_version STRING, access_time TIMESTAMP, "
    "is_open BOOLEAN, closed_reason STRING",
    CURSOR,
    cursor="created_on",
    loaded_at="created_on",
    identity=("session_id",),
    not_null=("session_id", "created_on"),
)

GRANTS_TO_USERS = Feed(
    "grants_to_users",
    "created_on TIMESTAMP, deleted_on TIMESTAMP, role STRING, granted_to STRING, grantee_name STRING, "
    "granted_by STRING",
    CURSOR,
    cursor="created_on",
    loaded_at="created_on",
    not_null=("created_on",),
)

_ROLE_GRANT_COLUMNS = (
    "created_on TIMESTAMP, modified_on TIMESTAMP, privilege STRING, granted_on STRING, name STRING, "
    "table_catalog STRING, table_schema STRING, granted_to STRING, grantee_name STRING, "
    "grant_option BOOLEAN, granted_by STRING, deleted_on TIMESTAMP, granted_by_role_type STRING"
)

GRANTS_TO_ROLES = Feed(
    "grants_to_roles",
    _ROLE_GRANT_COLUMNS + ", object_instance STRING",
    CURSOR,
    cursor="modified_on",
    loaded_at="modified_on",
    not_null=("modified_on",),
)

GRANTS_TO_DATABASE_ROLES = Feed(
    "grants_to_database_roles",
    _ROLE_GRANT_COLUMNS,
    CURSOR,
    cursor="created_on",
    loaded_at="created_on",
    not_null=("created_on",),
)

OBJECT_DEPENDENCIES = Feed(
    "object_dependencies",
    "referenced_database STRING, referenced_schema STRING, referenced_object_name STRING, "
    "referenced_object_id BIGINT, referenced_object_domain STRING, referencing_database STRING, "
    "referencing_schema STRING, referencing_object_name STRING, referencing_object_id BIGINT, "
    "referencing_object_domain STRING, dependency_type STRING",
    STRICT_KEY,
)

TAG_REFERENCES = Feed(
    "tag_references",
    "tag_database STRING, tag_schema STRING, tag_id BIGINT, tag_name STRING, tag_value STRING, "
    "object_database STRING, object_schema STRING, object_id BIGINT, object_name STRING, "
    "object_deleted TIMESTAMP, domain STRING, column_id BIGINT, column_name STRING, apply_method STRING",
    NULL_SAFE_KEY,
    loaded_at="object_deleted",
    not_null=("tag_name",),
)

WAREHOUSE_METERING_HISTORY = Feed(
    "warehouse_metering_history",
    "start_time TIMESTAMP, end_time TIMESTAMP, warehouse_id BIGINT, warehouse_name STRING, "
    "credits_used DECIMAL(38,9), credits_used_compute DECIMAL(38,9), "
    "credits_used_cloud_services DECIMAL(38,9), credits_attributed_compute_queries DECIMAL(38,9)",
    CURSOR,
    cursor="start_time",
    loaded_at="start_time",
    not_null=("start_time", "warehouse_id"),
)

# In the order an archive run processes them.
FEEDS: dict[str, Feed] = {
    f.name: f
    for f in (
        QUERY_HISTORY,
        ACCESS_HISTORY,
        LOGIN_HISTORY,
        SESSIONS,
        GRANTS_TO_USERS,
        GRANTS_TO_ROLES,
        GRANTS_TO_DATABASE_ROLES,
        OBJECT_DEPENDENCIES,
        TAG_REFERENCES,
        WAREHOUSE_METERING_HISTORY,
    )
}
