-- columns that differ between each source view and its feed's declared list
WITH declared(feed, column_name, data_type) AS (VALUES
  ('query_history', 'query_id', 'VARCHAR'),
  ('query_history', 'query_text', 'VARCHAR'),
  ('query_history', 'database_id', 'BIGINT'),
  ('query_history', 'database_name', 'VARCHAR'),
  ('query_history', 'schema_id', 'BIGINT'),
  ('query_history', 'schema_name', 'VARCHAR'),
  ('query_history', 'query_type', 'VARCHAR'),
  ('query_history', 'session_id', 'BIGINT'),
  ('query_history', 'authn_event_id', 'BIGINT'),
  ('query_history', 'user_name', 'VARCHAR'),
  ('query_history', 'role_name', 'VARCHAR'),
  ('query_history', 'role_type', 'VARCHAR'),
  ('query_history', 'warehouse_id', 'BIGINT'),
  ('query_history', 'warehouse_name', 'VARCHAR'),
  ('query_history', 'warehouse_size', 'VARCHAR'),
  ('query_history', 'warehouse_type', 'VARCHAR'),
  ('query_history', 'cluster_number', 'BIGINT'),
  ('query_history', 'query_tag', 'VARCHAR'),
  ('query_history', 'execution_status', 'VARCHAR'),
  ('query_history', 'error_code', 'VARCHAR'),
  ('query_history', 'error_message', 'VARCHAR'),
  ('query_history', 'start_time', 'TIMESTAMP WITH TIME ZONE'),
  ('query_history', 'end_time', 'TIMESTAMP WITH TIME ZONE'),
  ('query_history', 'total_elapsed_time', 'BIGINT'),
  ('query_history', 'bytes_scanned', 'BIGINT'),
  ('query_history', 'percentage_scanned_from_cache', 'DOUBLE'),
  ('query_history', 'bytes_written', 'BIGINT'),
  ('query_history', 'bytes_written_to_result', 'BIGINT'),
  ('query_history', 'bytes_read_from_result', 'BIGINT'),
  ('query_history', 'rows_produced', 'BIGINT'),
  ('query_history', 'rows_inserted', 'BIGINT'),
  ('query_history', 'rows_updated', 'BIGINT'),
  ('query_history', 'rows_deleted', 'BIGINT'),
  ('query_history', 'rows_unloaded', 'BIGINT'),
  ('query_history', 'bytes_deleted', 'BIGINT'),
  ('query_history', 'partitions_scanned', 'BIGINT'),
  ('query_history', 'partitions_total', 'BIGINT'),
  ('query_history', 'bytes_spilled_to_local_storage', 'BIGINT'),
  ('query_history', 'bytes_spilled_to_remote_storage', 'BIGINT'),
  ('query_history', 'bytes_sent_over_the_network', 'BIGINT'),
  ('query_history', 'compilation_time', 'BIGINT'),
  ('query_history', 'execution_time', 'BIGINT'),
  ('query_history', 'queued_provisioning_time', 'BIGINT'),
  ('query_history', 'queued_repair_time', 'BIGINT'),
  ('query_history', 'queued_overload_time', 'BIGINT'),
  ('query_history', 'transaction_blocked_time', 'BIGINT'),
  ('query_history', 'outbound_data_transfer_cloud', 'VARCHAR'),
  ('query_history', 'outbound_data_transfer_region', 'VARCHAR'),
  ('query_history', 'outbound_data_transfer_bytes', 'BIGINT'),
  ('query_history', 'inbound_data_transfer_cloud', 'VARCHAR'),
  ('query_history', 'inbound_data_transfer_region', 'VARCHAR'),
  ('query_history', 'inbound_data_transfer_bytes', 'BIGINT'),
  ('query_history', 'list_external_files_time', 'BIGINT'),
  ('query_history', 'credits_used_cloud_services', 'DECIMAL(38,9)'),
  ('access_history', 'query_id', 'VARCHAR'),
  ('access_history', 'query_start_time', 'TIMESTAMP WITH TIME ZONE'),
  ('access_history', 'user_name', 'VARCHAR'),
  ('access_history', 'direct_objects_accessed', 'VARCHAR'),
  ('access_history', 'base_objects_accessed', 'VARCHAR'),
  ('access_history', 'objects_modified', 'VARCHAR'),
  ('access_history', 'object_modified_by_ddl', 'VARCHAR'),
  ('access_history', 'policies_referenced', 'VARCHAR'),
  ('access_history', 'parent_query_id', 'VARCHAR'),
  ('access_history', 'root_query_id', 'VARCHAR'),
  ('access_history', 'event_source', 'VARCHAR'),
  ('access_history', 'additional_properties', 'VARCHAR'),
  ('login_history', 'event_id', 'BIGINT'),
  ('login_history', 'event_timestamp', 'TIMESTAMP WITH TIME ZONE'),
  ('login_history', 'event_type', 'VARCHAR'),
  ('login_history', 'user_name', 'VARCHAR'),
  ('login_history', 'client_ip', 'VARCHAR'),
  ('login_history', 'reported_client_type', 'VARCHAR'),
  ('login_history', 'reported_client_version', 'VARCHAR'),
  ('login_history', 'first_authentication_factor', 'VARCHAR'),
  ('login_history', 'second_authentication_factor', 'VARCHAR'),
  ('login_history', 'is_success', 'VARCHAR'),
  ('login_history', 'error_code', 'VARCHAR'),
  ('login_history', 'error_message', 'VARCHAR'),
  ('login_history', 'related_event_id', 'BIGINT'),
  ('login_history', 'connection', 'VARCHAR'),
  ('login_history', 'client_private_link_id', 'VARCHAR'),
  ('login_history', 'first_authentication_factor_id', 'VARCHAR'),
  ('login_history', 'second_authentication_factor_id', 'VARCHAR'),
  ('login_history', 'login_details', 'VARCHAR'),
  ('sessions', 'session_id', 'BIGINT'),
  ('sessions', 'created_on', 'TIMESTAMP WITH TIME ZONE'),
  ('sessions', 'user_name', 'VARCHAR'),
  ('sessions', 'authentication_method', 'VARCHAR'),
  ('sessions', 'login_event_id', 'BIGINT'),
  ('sessions', 'client_application_version', 'VARCHAR'),
  ('sessions', 'client_application_id', 'VARCHAR'),
  ('sessions', 'client_environment', 'VARCHAR'),
  ('sessions', 'client_build_id', 'VARCHAR'),
  ('sessions', 'client_version', 'VARCHAR'),
  ('sessions', 'access_time', 'TIMESTAMP WITH TIME ZONE'),
  ('sessions', 'is_open', 'BOOLEAN'),
  ('sessions', 'closed_reason', 'VARCHAR'),
  ('grants_to_users', 'created_on', 'TIMESTAMP WITH TIME ZONE'),
  ('grants_to_users', 'deleted_on', 'TIMESTAMP WITH TIME ZONE'),
  ('grants_to_users', 'role', 'VARCHAR'),
  ('grants_to_users', 'granted_to', 'VARCHAR'),
  ('grants_to_users', 'grantee_name', 'VARCHAR'),
  ('grants_to_users', 'granted_by', 'VARCHAR'),
  ('grants_to_roles', 'created_on', 'TIMESTAMP WITH TIME ZONE'),
  ('grants_to_roles', 'modified_on', 'TIMESTAMP WITH TIME ZONE'),
  ('grants_to_roles', 'privilege', 'VARCHAR'),
  ('grants_to_roles', 'granted_on', 'VARCHAR'),
  ('grants_to_roles', 'name', 'VARCHAR'),
  ('grants_to_roles', 'table_catalog', 'VARCHAR'),
  ('grants_to_roles', 'table_schema', 'VARCHAR'),
  ('grants_to_roles', 'granted_to', 'VARCHAR'),
  ('grants_to_roles', 'grantee_name', 'VARCHAR'),
  ('grants_to_roles', 'grant_option', 'BOOLEAN'),
  ('grants_to_roles', 'granted_by', 'VARCHAR'),
  ('grants_to_roles', 'deleted_on', 'TIMESTAMP WITH TIME ZONE'),
  ('grants_to_roles', 'granted_by_role_type', 'VARCHAR'),
  ('grants_to_roles', 'object_instance', 'VARCHAR'),
  ('grants_to_database_roles', 'created_on', 'TIMESTAMP WITH TIME ZONE'),
  ('grants_to_database_roles', 'modified_on', 'TIMESTAMP WITH TIME ZONE'),
  ('grants_to_database_roles', 'privilege', 'VARCHAR'),
  ('grants_to_database_roles', 'granted_on', 'VARCHAR'),
  ('grants_to_database_roles', 'name', 'VARCHAR'),
  ('grants_to_database_roles', 'table_catalog', 'VARCHAR'),
  ('grants_to_database_roles', 'table_schema', 'VARCHAR'),
  ('grants_to_database_roles', 'granted_to', 'VARCHAR'),
  ('grants_to_database_roles', 'grantee_name', 'VARCHAR'),
  ('grants_to_database_roles', 'grant_option', 'BOOLEAN'),
  ('grants_to_database_roles', 'granted_by', 'VARCHAR'),
  ('grants_to_database_roles', 'deleted_on', 'TIMESTAMP WITH TIME ZONE'),
  ('grants_to_database_roles', 'granted_by_role_type', 'VARCHAR'),
  ('object_dependencies', 'referenced_database', 'VARCHAR'),
  ('object_dependencies', 'referenced_schema', 'VARCHAR'),
  ('object_dependencies', 'referenced_object_name', 'VARCHAR'),
  ('object_dependencies', 'referenced_object_id', 'BIGINT'),
  ('object_dependencies', 'referenced_object_domain', 'VARCHAR'),
  ('object_dependencies', 'referencing_database', 'VARCHAR'),
  ('object_dependencies', 'referencing_schema', 'VARCHAR'),
  ('object_dependencies', 'referencing_object_name', 'VARCHAR'),
  ('object_dependencies', 'referencing_object_id', 'BIGINT'),
  ('object_dependencies', 'referencing_object_domain', 'VARCHAR'),
  ('object_dependencies', 'dependency_type', 'VARCHAR'),
  ('tag_references', 'tag_database', 'VARCHAR'),
  ('tag_references', 'tag_schema', 'VARCHAR'),
  ('tag_references', 'tag_id', 'BIGINT'),
  ('tag_references', 'tag_name', 'VARCHAR'),
  ('tag_references', 'tag_value', 'VARCHAR'),
  ('tag_references', 'object_database', 'VARCHAR'),
  ('tag_references', 'object_schema', 'VARCHAR'),
  ('tag_references', 'object_id', 'BIGINT'),
  ('tag_references', 'object_name', 'VARCHAR'),
  ('tag_references', 'object_deleted', 'TIMESTAMP WITH TIME ZONE'),
  ('tag_references', 'domain', 'VARCHAR'),
  ('tag_references', 'column_id', 'BIGINT'),
  ('tag_references', 'column_name', 'VARCHAR'),
  ('tag_references', 'apply_method', 'VARCHAR'),
  ('warehouse_metering_history', 'start_time', 'TIMESTAMP WITH TIME ZONE'),
  ('warehouse_metering_history', 'end_time', 'TIMESTAMP WITH TIME ZONE'),
  ('warehouse_metering_history', 'warehouse_id', 'BIGINT'),
  ('warehouse_metering_history', 'warehouse_name', 'VARCHAR'),
  ('warehouse_metering_history', 'credits_used', 'DECIMAL(38,9)'),
  ('warehouse_metering_history', 'credits_used_compute', 'DECIMAL(38,9)'),
  ('warehouse_metering_history', 'credits_used_cloud_services', 'DECIMAL(38,9)'),
  ('warehouse_metering_history', 'credits_attributed_compute_queries', 'DECIMAL(38,9)')
), actual AS (
  SELECT table_name AS feed, lower(column_name) AS column_name, data_type
  FROM information_schema.columns WHERE table_name IN ('query_history', 'access_history', 'login_history', 'sessions', 'grants_to_users', 'grants_to_roles', 'grants_to_database_roles', 'object_dependencies', 'tag_references', 'warehouse_metering_history')
)
SELECT coalesce(a.feed, d.feed) AS feed, coalesce(a.column_name, d.column_name) AS column_name,
       CASE WHEN d.column_name IS NULL THEN 'added' WHEN a.column_name IS NULL THEN 'missing' ELSE 'retyped' END AS change
FROM actual a FULL OUTER JOIN declared d ON a.feed = d.feed AND a.column_name = lower(d.column_name)
WHERE d.column_name IS NULL OR a.column_name IS NULL OR a.data_type <> d.data_type
