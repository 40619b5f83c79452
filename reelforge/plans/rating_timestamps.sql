SELECT userId, movieId, rating,
       CASE WHEN "timestamp" BETWEEN -62135596800 AND 253402300799
            THEN make_timestamp(CAST("timestamp" AS BIGINT) * 1000000) END AS rated_at
FROM user_ratings
