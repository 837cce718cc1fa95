-- newest archived version per (tag_id, object_id, column_id)
SELECT tag_id, object_id, column_id, tag_name, tag_value, object_deleted, archived_at FROM stg_tag_references
QUALIFY row_number() OVER (PARTITION BY tag_id, object_id, column_id
        ORDER BY archived_at DESC NULLS LAST, object_deleted DESC NULLS FIRST, tag_value ASC NULLS LAST, tag_name ASC NULLS LAST) = 1
