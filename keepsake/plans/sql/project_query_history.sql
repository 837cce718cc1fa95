-- query history with its declared columns in order
SELECT query_id, query_text, database_id, database_name, schema_id, schema_name, query_type, session_id, authn_event_id, user_name, role_name, role_type, warehouse_id, warehouse_name, warehouse_size, warehouse_type, cluster_number, query_tag, execution_status, error_code, error_message, start_time, end_time, total_elapsed_time, bytes_scanned, percentage_scanned_from_cache, bytes_written, bytes_written_to_result, bytes_read_from_result, rows_produced, rows_inserted, rows_updated, rows_deleted, rows_unloaded, bytes_deleted, partitions_scanned, partitions_total, bytes_spilled_to_local_storage, bytes_spilled_to_remote_storage, bytes_sent_over_the_network, compilation_time, execution_time, queued_provisioning_time, queued_repair_time, queued_overload_time, transaction_blocked_time, outbound_data_transfer_cloud, outbound_data_transfer_region, outbound_data_transfer_bytes, inbound_data_transfer_cloud, inbound_data_transfer_region, inbound_data_transfer_bytes, list_external_files_time, credits_used_cloud_services FROM query_history
