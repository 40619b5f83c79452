WITH k AS (SELECT * FROM film_metadata WHERE adult = 'False'),
     d AS (SELECT DISTINCT * FROM k)
SELECT k.id, CAST(count(*) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM d WHERE d.id = k.id) AS BIGINT) AS distinct_rows,
       CAST(count(DISTINCT imdb_id) AS BIGINT) AS imdb_ids
FROM k
GROUP BY k.id
HAVING count(*) >= 2
