-- the tag load: unseen rows under the null-safe rule, stamped
SELECT s.*, TIMESTAMPTZ '2027-01-01 02:00:00+00' AS archived_at FROM tag_references s
WHERE NOT EXISTS (SELECT 1 FROM stg_tag_references t WHERE t.tag_database IS NOT DISTINCT FROM s.tag_database AND t.tag_schema IS NOT DISTINCT FROM s.tag_schema AND t.tag_id IS NOT DISTINCT FROM s.tag_id AND t.tag_name IS NOT DISTINCT FROM s.tag_name AND t.tag_value IS NOT DISTINCT FROM s.tag_value AND t.object_database IS NOT DISTINCT FROM s.object_database AND t.object_schema IS NOT DISTINCT FROM s.object_schema AND t.object_id IS NOT DISTINCT FROM s.object_id AND t.object_name IS NOT DISTINCT FROM s.object_name AND t.object_deleted IS NOT DISTINCT FROM s.object_deleted AND t.domain IS NOT DISTINCT FROM s.domain AND t.column_id IS NOT DISTINCT FROM s.column_id AND t.column_name IS NOT DISTINCT FROM s.column_name AND t.apply_method IS NOT DISTINCT FROM s.apply_method)
