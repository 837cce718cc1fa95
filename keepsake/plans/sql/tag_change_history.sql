-- value and deletion changes per tag assignment, in load order
WITH d AS (SELECT DISTINCT tag_id, object_id, column_id, archived_at, tag_value, object_deleted FROM stg_tag_references),
o AS (
  SELECT *, row_number() OVER w AS n, lag(tag_value) OVER w AS old_value, lag(object_deleted) OVER w AS old_deleted
  FROM d WINDOW w AS (PARTITION BY tag_id, object_id, column_id
                      ORDER BY archived_at NULLS FIRST, tag_value NULLS FIRST, object_deleted NULLS FIRST)
)
SELECT tag_id, object_id, column_id, archived_at AS changed_at, old_value, tag_value AS new_value,
       old_deleted, object_deleted AS new_deleted
FROM o WHERE n > 1 AND (old_value IS DISTINCT FROM tag_value OR old_deleted IS DISTINCT FROM object_deleted)
