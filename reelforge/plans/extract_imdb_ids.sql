SELECT ordinal, CASE WHEN json_type(record, '$."imdb_link"') = 'VARCHAR' THEN nullif(regexp_extract(json_extract_string(record, '$."imdb_link"'), 'tt[0-9]{7}'), '') END AS imdb_id
FROM wiki_film_records
