WITH keys AS (
    SELECT *, nullif(trim(regexp_replace(lower(title),
        '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '') AS key
    FROM (SELECT DISTINCT title FROM film_metadata
          UNION SELECT json_extract_string(record, '$."title"') FROM wiki_film_records WHERE json_type(record, '$."title"') = 'VARCHAR')
), films AS (
    SELECT ordinal,
           CASE WHEN json_type(record, '$."title"') = 'VARCHAR' THEN json_extract_string(record, '$."title"') END AS title,
           CASE WHEN json_type(record, '$."year"') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(record, '$."year"') AS DOUBLE) END AS year,
           CASE WHEN json_type(record, '$."imdb_link"') = 'VARCHAR' THEN nullif(regexp_extract(json_extract_string(record, '$."imdb_link"'), 'tt[0-9]{7}'), '') END AS imdb_id
    FROM wiki_film_records
    WHERE list_contains(json_keys(record), 'imdb_link') AND (list_contains(json_keys(record), 'Director') OR list_contains(json_keys(record), 'Directed by')) AND NOT list_contains(json_keys(record), 'No. of episodes')
), metadata AS (
    SELECT id, imdb_id, title,
           year(CASE WHEN regexp_full_match(trim(release_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(release_date) AS DATE) END) AS year
    FROM film_metadata WHERE adult = 'False'
), loose AS (
    SELECT m.*, key FROM metadata m JOIN keys USING (title)
    WHERE NOT EXISTS (SELECT 1 FROM films f WHERE f.imdb_id = m.imdb_id)
), candidates AS (
    SELECT key, year, count(DISTINCT id) AS candidates FROM loose GROUP BY key, year
)
SELECT f.ordinal, f.title AS wiki_title, l.id, l.title AS metadata_title, CAST(l.year AS INT) AS year, c.candidates
FROM films f JOIN keys k USING (title) JOIN loose l ON l.key = k.key AND l.year = f.year JOIN candidates c ON c.key = l.key AND c.year = l.year
WHERE NOT EXISTS (SELECT 1 FROM metadata m WHERE m.imdb_id = f.imdb_id)
