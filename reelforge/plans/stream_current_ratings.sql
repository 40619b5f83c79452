SELECT userId, movieId, rating, rated_at
FROM (SELECT *, CASE WHEN "timestamp" BETWEEN -62135596800 AND 253402300799
                     THEN make_timestamp(CAST("timestamp" AS BIGINT) * 1000000) END AS rated_at
      FROM user_ratings WHERE userId IS NOT NULL AND movieId IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY userId, movieId ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1
