WITH k AS (SELECT ordinal, record, unnest(json_keys(record)) AS key FROM wiki_film_records),
     v AS (SELECT ordinal, key AS field, json_extract(record, '$."' || key || '"') AS j FROM k WHERE key IN ('Box office', 'Budget', 'Release date', 'Running time'))
SELECT ordinal, field, CASE json_type(j) WHEN 'VARCHAR' THEN 'string' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS value_type, CAST(j AS VARCHAR) AS value_json
FROM v
WHERE json_type(j) NOT IN ('NULL', 'VARCHAR')
