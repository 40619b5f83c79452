SELECT movieId, rating, CAST(count(userId) AS BIGINT) AS rating_count
FROM user_ratings
GROUP BY movieId, rating
