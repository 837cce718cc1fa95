-- per UTC day: attempts only archived, only in the source, or in both
WITH a AS (
  SELECT event_id, event_timestamp, 1 AS p FROM stg_login_history WHERE event_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY event_timestamp NULLS LAST) = 1
  UNION ALL SELECT event_id, event_timestamp, 1 FROM stg_login_history WHERE event_id IS NULL
), s AS (
  SELECT event_id, event_timestamp, 1 AS p FROM login_history WHERE event_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY event_timestamp NULLS LAST) = 1
  UNION ALL SELECT event_id, event_timestamp, 1 FROM login_history WHERE event_id IS NULL
), j AS (
  SELECT a.event_timestamp AS a_ts, s.event_timestamp AS s_ts, a.p IS NOT NULL AS in_a, s.p IS NOT NULL AS in_s
  FROM a FULL OUTER JOIN s ON a.event_id = s.event_id
)
SELECT CAST((CASE WHEN in_a THEN a_ts ELSE s_ts END) AT TIME ZONE 'UTC' AS DATE) AS event_date,
       count(*) FILTER (WHERE in_a AND NOT in_s) AS archive_only,
       count(*) FILTER (WHERE in_s AND NOT in_a) AS source_only,
       count(*) FILTER (WHERE in_a AND in_s) AS both
FROM j GROUP BY ALL
