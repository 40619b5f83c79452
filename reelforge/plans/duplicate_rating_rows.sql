SELECT userId, movieId, rating, "timestamp", CAST(count(*) AS BIGINT) AS copies
FROM user_ratings
GROUP BY userId, movieId, rating, "timestamp"
HAVING count(*) >= 2
