WITH f AS (SELECT ordinal, record, CASE WHEN json_type(record, '$."imdb_link"') = 'VARCHAR' THEN nullif(regexp_extract(json_extract_string(record, '$."imdb_link"'), 'tt[0-9]{7}'), '') END AS imdb_id FROM wiki_film_records WHERE list_contains(json_keys(record), 'imdb_link') AND (list_contains(json_keys(record), 'Director') OR list_contains(json_keys(record), 'Directed by')) AND NOT list_contains(json_keys(record), 'No. of episodes')),
     r AS (SELECT *, row_number() OVER (PARTITION BY imdb_id ORDER BY ordinal) AS rn FROM f)
SELECT ordinal, imdb_id, record FROM r WHERE rn = 1
