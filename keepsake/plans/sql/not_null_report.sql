-- NULL count per declared not-null column of the two staging archives
SELECT 'stg_login_history' AS table_name, 'event_id' AS column_name,
       CAST(count(*) FILTER (WHERE event_id IS NULL) AS BIGINT) AS null_rows,
       count(*) FILTER (WHERE event_id IS NULL) = 0 AS passed
FROM stg_login_history
UNION ALL
SELECT 'stg_login_history', 'event_timestamp', CAST(count(*) FILTER (WHERE event_timestamp IS NULL) AS BIGINT),
       count(*) FILTER (WHERE event_timestamp IS NULL) = 0
FROM stg_login_history
UNION ALL
SELECT 'stg_login_history', 'archived_at', CAST(count(*) FILTER (WHERE archived_at IS NULL) AS BIGINT),
       count(*) FILTER (WHERE archived_at IS NULL) = 0
FROM stg_login_history
UNION ALL
SELECT 'stg_tag_references', 'tag_name', CAST(count(*) FILTER (WHERE tag_name IS NULL) AS BIGINT),
       count(*) FILTER (WHERE tag_name IS NULL) = 0
FROM stg_tag_references
