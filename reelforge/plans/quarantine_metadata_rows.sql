WITH c AS (
  SELECT id, imdb_id, title,
         list_filter([CASE WHEN adult = 'True' THEN 'adult_true' END,
                      CASE WHEN adult IS NULL OR adult NOT IN ('True', 'False') THEN 'adult_invalid' END,
                      CASE WHEN (CASE WHEN regexp_full_match(trim(id), '[+-]?[0-9]+') THEN TRY_CAST(trim(id) AS BIGINT) END) IS NULL THEN 'bad_id' END,
                      CASE WHEN nullif(budget, '') IS NOT NULL AND (CASE WHEN regexp_full_match(trim(budget), '[+-]?[0-9]+') THEN TRY_CAST(trim(budget) AS BIGINT) END) IS NULL THEN 'bad_budget' END,
                      CASE WHEN nullif(popularity, '') IS NOT NULL AND (CASE WHEN regexp_full_match(trim(popularity), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(popularity) AS DOUBLE) END) IS NULL THEN 'bad_popularity' END,
                      CASE WHEN nullif(release_date, '') IS NOT NULL AND (CASE WHEN regexp_full_match(trim(release_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(release_date) AS DATE) END) IS NULL THEN 'bad_release_date' END,
                      CASE WHEN NOT coalesce(regexp_full_match(imdb_id, 'tt[0-9]{7}'), false) THEN 'bad_imdb_id' END],
                     lambda x: x IS NOT NULL) AS reasons
  FROM film_metadata)
SELECT id, imdb_id, title, reasons FROM c WHERE len(reasons) > 0
