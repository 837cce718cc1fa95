-- statements spilling remotely or over 1 GiB locally
SELECT query_id, user_name, warehouse_name, warehouse_size,
       coalesce(bytes_spilled_to_local_storage, 0) AS local_bytes, coalesce(bytes_spilled_to_remote_storage, 0) AS remote_bytes,
       total_elapsed_time
FROM query_history
WHERE coalesce(bytes_spilled_to_remote_storage, 0) > 0 OR coalesce(bytes_spilled_to_local_storage, 0) > 1073741824
