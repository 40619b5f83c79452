WITH k AS (SELECT ordinal, record, unnest(json_keys(record)) AS key FROM wiki_film_records)
SELECT ordinal, key AS alt_key, CAST(json_extract(record, '$."' || key || '"') AS VARCHAR) AS alt_value
FROM k
WHERE key IN ('Also known as', 'Arabic', 'Cantonese', 'Chinese', 'French', 'Hangul', 'Hebrew', 'Hepburn', 'Japanese', 'Literally', 'Mandarin', 'McCune–Reischauer', 'Original title', 'Polish', 'Revised Romanization', 'Romanized', 'Russian', 'Simplified', 'Traditional', 'Yiddish')
