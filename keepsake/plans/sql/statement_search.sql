-- the 20 most relevant distinct statement texts for each of three searches
WITH searches AS (SELECT unnest(['email birth date', 'refund payment', 'résumé']) AS search),
asked AS (SELECT search, unnest(regexp_extract_all(lower(search), '[\p{L}\p{M}\p{Nd}]+')) AS word FROM searches),
texts AS (
    SELECT min(query_id) AS query_id, count(*) AS statements, regexp_extract_all(lower(query_text), '[\p{L}\p{M}\p{Nd}]+') AS words
    FROM query_history GROUP BY query_text
),
size AS (SELECT count(*) AS n, avg(len(words)) AS mean FROM texts),
postings AS (
    SELECT query_id, statements, len(words) AS l, word, count(*) AS f
    FROM (SELECT *, unnest(words) AS word FROM texts) WHERE word IN (SELECT word FROM asked) GROUP BY ALL
),
having_word AS (SELECT word, count(*) AS d FROM postings GROUP BY word),
scores AS (
    SELECT search, query_id, statements,
           round(sum(ln(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * l / mean)), 6) AS score
    FROM postings JOIN having_word USING (word) JOIN asked USING (word), size GROUP BY ALL
)
SELECT search, CAST(row_number() OVER (PARTITION BY search ORDER BY score DESC, query_id) AS INTEGER) AS position,
       query_id, statements, score
FROM scores QUALIFY position <= 20
