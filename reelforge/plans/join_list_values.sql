WITH k AS (SELECT ordinal, record, unnest(json_keys(record)) AS key FROM wiki_film_records),
     v AS (SELECT ordinal, key AS field, json_extract(record, '$."' || key || '"') AS j FROM k WHERE key IN ('Box office', 'Budget', 'Release date', 'Running time'))
SELECT ordinal, field, CASE json_type(j) WHEN 'VARCHAR' THEN CAST(j ->> '$' AS VARCHAR) WHEN 'ARRAY' THEN CASE WHEN coalesce(list_bool_and(list_transform(CAST(j AS JSON[]), lambda x: json_type(x) = 'VARCHAR')), true) THEN array_to_string(CAST(j AS VARCHAR[]), ' ') END END AS value_text
FROM v
WHERE json_type(j) <> 'NULL'
