-- latest load-time value per feed and its age at 2027-01-01 00:00 UTC
SELECT 'query_history' AS feed, 'start_time' AS loaded_at_column, max(start_time) AS max_loaded_at,
       CAST(trunc((epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(max(start_time))) / 1000000.0) AS BIGINT) AS age_seconds
FROM query_history
UNION ALL
SELECT 'access_history' AS feed, 'query_start_time' AS loaded_at_column, max(query_start_time) AS max_loaded_at,
       CAST(trunc((epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(max(query_start_time))) / 1000000.0) AS BIGINT) AS age_seconds
FROM access_history
UNION ALL
SELECT 'login_history' AS feed, 'event_timestamp' AS loaded_at_column, max(event_timestamp) AS max_loaded_at,
       CAST(trunc((epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(max(event_timestamp))) / 1000000.0) AS BIGINT) AS age_seconds
FROM login_history
UNION ALL
SELECT 'sessions' AS feed, 'created_on' AS loaded_at_column, max(created_on) AS max_loaded_at,
       CAST(trunc((epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(max(created_on))) / 1000000.0) AS BIGINT) AS age_seconds
FROM sessions
UNION ALL
SELECT 'grants_to_users' AS feed, 'created_on' AS loaded_at_column, max(created_on) AS max_loaded_at,
       CAST(trunc((epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(max(created_on))) / 1000000.0) AS BIGINT) AS age_seconds
FROM grants_to_users
UNION ALL
SELECT 'grants_to_roles' AS feed, 'modified_on' AS loaded_at_column, max(modified_on) AS max_loaded_at,
       CAST(trunc((epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(max(modified_on))) / 1000000.0) AS BIGINT) AS age_seconds
FROM grants_to_roles
UNION ALL
SELECT 'grants_to_database_roles' AS feed, 'created_on' AS loaded_at_column, max(created_on) AS max_loaded_at,
       CAST(trunc((epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(max(created_on))) / 1000000.0) AS BIGINT) AS age_seconds
FROM grants_to_database_roles
UNION ALL
SELECT 'tag_references' AS feed, 'object_deleted' AS loaded_at_column, max(object_deleted) AS max_loaded_at,
       CAST(trunc((epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(max(object_deleted))) / 1000000.0) AS BIGINT) AS age_seconds
FROM tag_references
UNION ALL
SELECT 'warehouse_metering_history' AS feed, 'start_time' AS loaded_at_column, max(start_time) AS max_loaded_at,
       CAST(trunc((epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(max(start_time))) / 1000000.0) AS BIGINT) AS age_seconds
FROM warehouse_metering_history
