SELECT adult, imdb_id, title,
       CASE WHEN regexp_full_match(trim(id), '[+-]?[0-9]+') THEN TRY_CAST(trim(id) AS BIGINT) END AS id,
       CASE WHEN regexp_full_match(trim(budget), '[+-]?[0-9]+') THEN TRY_CAST(trim(budget) AS BIGINT) END AS budget,
       CASE WHEN regexp_full_match(trim(popularity), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(trim(popularity) AS DOUBLE) END AS popularity,
       CASE WHEN regexp_full_match(trim(release_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(trim(release_date) AS DATE) END AS release_date
FROM film_metadata
