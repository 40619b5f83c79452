WITH v AS (
  SELECT 'runtime' AS column_name, runtime AS x FROM film_metadata
  UNION ALL SELECT 'revenue', revenue FROM film_metadata
  UNION ALL SELECT 'vote_average', vote_average FROM film_metadata
  UNION ALL SELECT 'vote_count', vote_count FROM film_metadata)
SELECT column_name, CAST(count(x) AS BIGINT) AS n, avg(x) AS mean,
       CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS stddev, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM v
GROUP BY column_name
