WITH k AS (SELECT * FROM film_metadata WHERE adult = 'False'),
     v AS (
       SELECT 'id' AS column_name, 'BIGINT' AS target_type, nullif(id, '') AS raw,
              CASE WHEN regexp_full_match(trim(id), '[+-]?[0-9]+') THEN TRY_CAST(trim(id) AS BIGINT) END IS NOT NULL AS ok FROM k
       UNION ALL
       SELECT 'budget', 'BIGINT', nullif(budget, ''),
              CASE WHEN regexp_full_match(trim(budget), '[+-]?[0-9]+') THEN TRY_CAST(trim(budget) AS BIGINT) END IS NOT NULL FROM k
       UNION ALL
       SELECT 'popularity', 'DOUBLE', nullif(popularity, ''),
              CASE WHEN regexp_full_match(trim(popularity), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   THEN TRY_CAST(trim(popularity) AS DOUBLE) END IS NOT NULL FROM k
       UNION ALL
       SELECT 'release_date', 'DATE', nullif(release_date, ''),
              CASE WHEN regexp_full_match(trim(release_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN TRY_CAST(trim(release_date) AS DATE) END IS NOT NULL FROM k)
SELECT column_name, target_type,
       CAST(count(raw) AS BIGINT) AS non_null,
       CAST(count(*) FILTER (WHERE raw IS NOT NULL AND NOT ok) AS BIGINT) AS bad,
       count(*) FILTER (WHERE raw IS NOT NULL AND NOT ok) = 0 AS converts
FROM v
GROUP BY column_name, target_type
