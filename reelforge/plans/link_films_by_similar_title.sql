WITH keys AS (
    SELECT *, nullif(trim(regexp_replace(lower(title),
        '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '') AS key
    FROM (SELECT DISTINCT title FROM film_metadata
          UNION SELECT json_extract_string(record, '$."title"') FROM wiki_film_records WHERE json_type(record, '$."title"') = 'VARCHAR')
), pieces AS (
    SELECT *, list_distinct(list_transform(range(1, greatest(length(key) - 1, 2)), lambda i: substr(key, i, 3))) AS pieces FROM keys WHERE key IS NOT NULL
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
), pairs AS (
    SELECT f.ordinal, f.title AS wiki_title, m.id, m.title AS metadata_title, CAST(f.year AS INT) AS wiki_year, CAST(m.year AS INT) AS metadata_year,
           len(list_intersect(a.pieces, b.pieces)) AS common, len(a.pieces) + len(b.pieces) AS both_sizes
    FROM (SELECT * FROM films f WHERE year = floor(year) AND NOT EXISTS (SELECT 1 FROM metadata m WHERE m.imdb_id = f.imdb_id)) f
    JOIN (SELECT * FROM metadata m WHERE NOT EXISTS (SELECT 1 FROM films f WHERE f.imdb_id = m.imdb_id)) m ON abs(f.year - m.year) <= 1
    JOIN pieces a ON a.title = f.title JOIN pieces b ON b.title = m.title
    WHERE a.key != b.key
)
SELECT ordinal, wiki_title, id, metadata_title, wiki_year, metadata_year, common / (both_sizes - common) AS similarity
FROM pairs WHERE common / (both_sizes - common) >= 0.5
