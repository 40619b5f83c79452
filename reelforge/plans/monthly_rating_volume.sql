WITH r AS (
  SELECT *, CASE WHEN "timestamp" BETWEEN -62135596800 AND 253402300799
                 THEN make_timestamp(CAST("timestamp" AS BIGINT) * 1000000) END AS rated_at
  FROM user_ratings)
SELECT CAST(date_trunc('month', rated_at) AS DATE) AS month, CAST(count(*) AS BIGINT) AS ratings,
       CAST(count(DISTINCT userId) AS BIGINT) AS raters, avg(rating) AS mean_rating
FROM r
WHERE rated_at IS NOT NULL
GROUP BY 1
