WITH k AS (SELECT record, unnest(json_keys(record)) AS key FROM wiki_film_records)
SELECT key, CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE json_type(record, '$."' || key || '"') <> 'NULL') AS BIGINT) AS non_null,
       CAST(count(*) FILTER (WHERE json_type(record, '$."' || key || '"') = 'ARRAY') AS BIGINT) AS lists
FROM k
GROUP BY key
