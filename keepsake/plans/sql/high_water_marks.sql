-- latest non-NULL value per cursor column, with the 1900 floor
SELECT 'stg_login_history' AS table_name, 'event_timestamp' AS cursor_column,
       coalesce(max(event_timestamp), TIMESTAMPTZ '1900-01-01 00:00:00+00') AS mark, true AS table_exists
FROM stg_login_history
UNION ALL
SELECT 'stg_login_history', 'archived_at', coalesce(max(archived_at), TIMESTAMPTZ '1900-01-01 00:00:00+00'), true
FROM stg_login_history
UNION ALL
SELECT 'stg_tag_references', 'archived_at', coalesce(max(archived_at), TIMESTAMPTZ '1900-01-01 00:00:00+00'), true
FROM stg_tag_references
UNION ALL
SELECT 'stg_tag_references', 'object_deleted', coalesce(max(object_deleted), TIMESTAMPTZ '1900-01-01 00:00:00+00'), true
FROM stg_tag_references
