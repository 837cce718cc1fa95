-- tag values that differ only in case or surrounding white space
SELECT tag_name, upper(regexp_replace(tag_value, '^\s+|\s+$', '', 'g')) AS normal_value,
       list_sort(list(DISTINCT tag_value)) AS variants, count(*) AS "rows"
FROM tag_references WHERE tag_value IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT tag_value) >= 2
