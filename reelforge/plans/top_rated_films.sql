WITH c AS (SELECT movieId, count(*) AS ratings FROM user_ratings GROUP BY movieId),
     ranked AS (SELECT movieId, ratings, row_number() OVER (ORDER BY ratings DESC, movieId ASC) AS rank_no FROM c),
     t AS (SELECT id, min(title) AS title FROM film_metadata WHERE adult = 'False' GROUP BY id)
SELECT CAST(rank_no AS INTEGER) AS rank_no, movieId, CAST(ratings AS BIGINT) AS ratings, t.title
FROM ranked LEFT JOIN t ON t.id = CAST(ranked.movieId AS VARCHAR)
WHERE rank_no <= 100
