SELECT ordinal, record,
       list_filter([CASE WHEN NOT list_contains(json_keys(record), 'imdb_link') THEN 'no_imdb_link' END,
                    CASE WHEN NOT (list_contains(json_keys(record), 'Director') OR list_contains(json_keys(record), 'Directed by')) THEN 'no_director' END,
                    CASE WHEN list_contains(json_keys(record), 'No. of episodes') THEN 'series' END], lambda x: x IS NOT NULL) AS reasons
FROM wiki_film_records
WHERE NOT (list_contains(json_keys(record), 'imdb_link') AND (list_contains(json_keys(record), 'Director') OR list_contains(json_keys(record), 'Directed by')) AND NOT list_contains(json_keys(record), 'No. of episodes'))
