WITH f AS (SELECT ordinal, record, CASE WHEN json_type(record, '$."imdb_link"') = 'VARCHAR' THEN nullif(regexp_extract(json_extract_string(record, '$."imdb_link"'), 'tt[0-9]{7}'), '') END AS imdb_id FROM wiki_film_records WHERE list_contains(json_keys(record), 'imdb_link') AND (list_contains(json_keys(record), 'Director') OR list_contains(json_keys(record), 'Directed by')) AND NOT list_contains(json_keys(record), 'No. of episodes')),
     r AS (SELECT *, row_number() OVER (PARTITION BY imdb_id ORDER BY ordinal) AS rn FROM f),
     d AS (SELECT ordinal, imdb_id FROM r WHERE rn = 1),
     k AS (SELECT * FROM film_metadata WHERE adult = 'False'),
     j AS (SELECT count(*) AS n FROM d JOIN k ON d.imdb_id = k.imdb_id)
SELECT 'wiki_raw' AS stage, CAST((SELECT count(*) FROM wiki_film_records) AS BIGINT) AS rows
UNION ALL SELECT 'wiki_films', CAST((SELECT count(*) FROM f) AS BIGINT)
UNION ALL SELECT 'wiki_deduplicated', CAST((SELECT count(*) FROM d) AS BIGINT)
UNION ALL SELECT 'metadata_raw', CAST((SELECT count(*) FROM film_metadata) AS BIGINT)
UNION ALL SELECT 'metadata_kept', CAST((SELECT count(*) FROM k) AS BIGINT)
UNION ALL SELECT 'joined', CAST((SELECT n FROM j) AS BIGINT)
UNION ALL SELECT 'movies', CAST((SELECT n FROM j) AS BIGINT)
UNION ALL SELECT 'ratings_raw', CAST((SELECT count(*) FROM user_ratings) AS BIGINT)
UNION ALL SELECT 'ratings_counted', CAST((SELECT count(userId) FROM user_ratings) AS BIGINT)
