-- newest archived row per event_id
SELECT * FROM stg_login_history
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY archived_at DESC NULLS LAST, event_timestamp DESC NULLS LAST) = 1
