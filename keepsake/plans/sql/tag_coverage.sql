-- share of live objects per database carrying each tag
WITH live AS (SELECT * FROM tag_references WHERE object_deleted IS NULL),
t AS (SELECT object_database, tag_name, count(DISTINCT object_id) AS tagged_objects FROM live GROUP BY ALL),
o AS (SELECT object_database, count(DISTINCT object_id) AS objects FROM live GROUP BY ALL)
SELECT t.object_database, t.tag_name, t.tagged_objects, o.objects, t.tagged_objects / o.objects AS coverage
FROM t JOIN o ON t.object_database IS NOT DISTINCT FROM o.object_database
