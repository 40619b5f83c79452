SELECT movieId, CAST(count(*) AS BIGINT) AS ratings, CAST(count(DISTINCT userId) AS BIGINT) AS raters
FROM user_ratings r
WHERE NOT EXISTS (SELECT 1 FROM film_metadata m WHERE m.id = CAST(r.movieId AS VARCHAR))
GROUP BY movieId
