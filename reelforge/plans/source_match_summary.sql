WITH f AS (SELECT ordinal, record, CASE WHEN json_type(record, '$."imdb_link"') = 'VARCHAR' THEN nullif(regexp_extract(json_extract_string(record, '$."imdb_link"'), 'tt[0-9]{7}'), '') END AS imdb_id FROM wiki_film_records WHERE list_contains(json_keys(record), 'imdb_link') AND (list_contains(json_keys(record), 'Director') OR list_contains(json_keys(record), 'Directed by')) AND NOT list_contains(json_keys(record), 'No. of episodes')),
     r AS (SELECT *, row_number() OVER (PARTITION BY imdb_id ORDER BY ordinal) AS rn FROM f),
     d AS (SELECT imdb_id FROM r WHERE rn = 1),
     k AS (SELECT imdb_id FROM film_metadata WHERE adult = 'False')
SELECT 'wiki_rows' AS measure, CAST((SELECT count(*) FROM d) AS BIGINT) AS value
UNION ALL SELECT 'metadata_rows', CAST((SELECT count(*) FROM k) AS BIGINT)
UNION ALL SELECT 'joined_rows', CAST((SELECT count(*) FROM d JOIN k ON d.imdb_id = k.imdb_id) AS BIGINT)
UNION ALL SELECT 'wiki_unmatched', CAST((SELECT count(*) FROM d WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.imdb_id = d.imdb_id)) AS BIGINT)
UNION ALL SELECT 'metadata_unmatched', CAST((SELECT count(*) FROM k WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.imdb_id = k.imdb_id)) AS BIGINT)
